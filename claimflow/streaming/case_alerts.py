"""Alerts when a claim is approved while a fraud investigation on it is open.

Claim versions and investigation cases are both streams, and either may come first, by any time:
an approval can be delivered long after its case was closed, and a case long after the approval.
So both sides wait in the join's state without a limit.  Only approvals are kept there, with the
columns that an alert needs, spread by claim id.  Alerts are counted as sent by case and load time,
and the file sink commits each micro-batch once, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import fresh_dir, join_path, use_utc
from claimflow.sources.tables import CLAIMS, INVESTIGATIONS, read_table
from claimflow.streaming.claims_stream import run_to_completion, table_stream

ALERT_COLUMNS = ("CASE_ID", "TRANSACTION_ID", "LOADED_AT", "OPENED_AT", "CLAIM_AMOUNT", "AGENT_ID")


def open_case_approvals(claims: DataFrame, cases: DataFrame) -> DataFrame:
    """One alert per case and approved version of its claim that was loaded while the case was open.

    A case is open from OPENED_AT until just before CLOSED_AT, or for good without one.  Works on
    streams and on tables.
    """
    approved = claims.filter(F.col("CLAIM_STATUS") == "A").select("TRANSACTION_ID", "LOADED_AT", "CLAIM_AMOUNT", "AGENT_ID")
    opened = cases.select("CASE_ID", "TRANSACTION_ID", "OPENED_AT", "CLOSED_AT")
    while_open = (F.col("LOADED_AT") >= F.col("OPENED_AT")) & (F.col("CLOSED_AT").isNull() | (F.col("LOADED_AT") < F.col("CLOSED_AT")))
    return approved.join(opened, "TRANSACTION_ID").filter(while_open).dropDuplicates(["CASE_ID", "LOADED_AT"]).select(*ALERT_COLUMNS)


def run_open_case_approvals(claims: DataFrame, cases: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Send the alerts of all deliveries since the last run to ``sink``, and return every alert so far."""
    alerts = open_case_approvals(claims, cases)
    run_to_completion(alerts.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return claims.sparkSession.read.schema(alerts.schema).parquet(sink)


def streaming_open_case_approvals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Approvals of claims under investigation, from the streams of deliveries and cases."""
    use_utc(spark)
    root = root or fresh_dir(spark, "streaming_open_case_approvals")
    claims, cases = (table_stream(spark, tables_dir, name, read_table(spark, tables_dir, name).schema) for name in (CLAIMS, INVESTIGATIONS))
    return run_open_case_approvals(claims, cases, join_path(root, "checkpoint"), join_path(root, "alerts"))
