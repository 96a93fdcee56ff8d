"""Landed claims and their quarantine as two written tables, and the replay that moves records between them.

Some records are only bad because a time or amount is written in another form that is known.  A replay
reads the quarantine with these forms added and moves what is valid then to the claims.

Both tables are in one folder of versions.  A version holds the claims that it adds, and the whole
quarantine as it is from then on, which is small.  Spark's ``_SUCCESS`` marker commits a version, and
with it the move in both tables: a run that stops before leaves everything as it was, and one that is
repeated after finds nothing left to move.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.operators.merge import committed_versions
from claimflow.plans.landing_jobs import CLAIM_COLUMNS, parsed_schema
from claimflow.session import fresh_dir, join_path, use_utc
from claimflow.sources import landing as L
from claimflow.sources.tables import LANDING, read_table

FIELDS = [f for f in L.RECORD_SCHEMA.fields if f.name in ("FIELD_COUNT", "HEADER_COUNT", "VALUES")]
ORIGIN = ["SOURCE_PATH", "SOURCE_MODIFIED_AT", "MEMBER_NAME", "RECORD_NO"]


class LandedClaims:
    """The two tables under ``path``.  One run at a time may write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        parsed = [f for f in parsed_schema("RECORD_STATUS").fields if f.name != "RECORD_STATUS"]
        self.schema = T.StructType([*parsed, *FIELDS, T.StructField("RECORD_STATUS", T.StringType())])

    def _versions(self) -> list[str]:
        return [join_path(self.path, name) for _, name in committed_versions(self.spark, self.path)]

    def _read(self, paths: list[str], status: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        parts = [self.spark.read.schema(self.schema).parquet(p) for p in paths]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found.filter(F.col("RECORD_STATUS") == status)

    def claims(self) -> DataFrame:
        return self._read(self._versions(), "VALID").select("SOURCE_PATH", "MEMBER_NAME", *CLAIM_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Bad records with their raw text, the reason, and the fields as they were read."""
        return self._read(self._versions()[-1:], "BAD").select(*ORIGIN, "RAW", "REASON", *[f.name for f in FIELDS])

    def _commit(self, typed: DataFrame) -> DataFrame:
        """Add the valid ones of ``typed`` to the claims, and make the others the quarantine."""
        valid = F.col("IS_VALID")
        rows = typed.withColumns(
            {"RECORD_STATUS": F.when(valid, F.lit("VALID")).otherwise(F.lit("BAD")), "REASON": F.when(~valid, L.quarantine_reason()), "VALUES": F.when(~valid, F.col("VALUES"))}
        )
        target = join_path(self.path, f"version={len(self._versions()) + 1:08d}.{uuid.uuid4().hex[:12]}")
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").partitionBy("RECORD_STATUS").parquet(target)
        return self._read([target], "VALID").select("SOURCE_PATH", "MEMBER_NAME", *CLAIM_COLUMNS)

    def load(self, landing: DataFrame) -> DataFrame:
        """Add the records of landed files: valid ones to the claims, bad ones to the quarantine."""
        typed = L.typed_records(L.tokenize_landing(landing))
        return self._commit(typed.unionByName(L.typed_records(self._bad_records())) if self._versions() else typed)

    def _bad_records(self) -> DataFrame:
        return self.quarantine().select(*L.RECORD_SCHEMA.fieldNames())

    def replay(self) -> DataFrame:
        """Move the quarantined records that are valid in another known form to the claims, and return them."""
        typed = L.typed_records(self._bad_records(), other_forms=True)
        if typed.filter("IS_VALID").isEmpty():
            return self._read([], "VALID").select("SOURCE_PATH", "MEMBER_NAME", *CLAIM_COLUMNS)
        return self._commit(typed)


def landing_quarantine_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed files with a quarantine, replay it, and return the records that this recovered."""
    use_utc(spark)
    landed = LandedClaims(spark, root or fresh_dir(spark, "landed_claims"))
    landed.load(read_table(spark, tables_dir, LANDING))
    return landed.replay()
