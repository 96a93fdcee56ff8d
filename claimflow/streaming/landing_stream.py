"""Streaming ingest of landed files: each new file's records exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.landing_jobs import CLAIM_COLUMNS, read_quarantine, read_valid
from claimflow.session import fresh_dir, join_path, use_utc
from claimflow.sources import landing as L
from claimflow.sources.tables import LANDING, read_table
from claimflow.streaming.claims_stream import run_to_completion, table_stream


def landed_records(stream: DataFrame) -> DataFrame:
    """Typed records of streamed '.csv' files and '.csv' zip members,
    tagged VALID or BAD (with a reason)."""
    files = stream.filter(F.col("PATH").endswith(".csv") | F.col("PATH").endswith(".zip"))
    typed = L.typed_records(L.tokenize_landing(files))
    return (
        typed.withColumn("RECORD_STATUS", F.when(F.col("IS_VALID"), F.lit("VALID")).otherwise(F.lit("BAD")))
        .withColumn("REASON", F.when(~F.col("IS_VALID"), L.quarantine_reason()))
        .select(
            "SOURCE_PATH", "SOURCE_MODIFIED_AT", "MEMBER_NAME", "RECORD_NO", "RAW", "REASON",
            *CLAIM_COLUMNS, "RECORD_STATUS",
        )
    )


def run_landing_stream(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """The file source's checkpoint records which landed files were processed;
    the file sink commits each micro-batch's records once."""
    writer = (
        landed_records(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .partitionBy("RECORD_STATUS")
    )
    run_to_completion(writer, checkpoint)


def read_landed_claims(spark: SparkSession, sink: str) -> DataFrame:
    return read_valid(spark, sink).select("SOURCE_PATH", "MEMBER_NAME", *CLAIM_COLUMNS)


def read_landed_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return read_quarantine(spark, sink)


def streaming_landing_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or fresh_dir(spark, "streaming_landing_ingest")
    schema = read_table(spark, tables_dir, LANDING).schema
    sink = join_path(root, "records")
    run_landing_stream(table_stream(spark, tables_dir, LANDING, schema), join_path(root, "checkpoint"), sink)
    return read_landed_claims(spark, sink)
