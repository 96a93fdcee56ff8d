"""The file of each fraud investigation as it was when the case was opened.

Reviews of past decisions, and models that are taught with them, must not see what came later: each
case shows the claim's version and the agent's record of that day, what the customer had claimed by
then, and how earlier cases of the agent had ended by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.instants import in_force, totals_by_then
from claimflow.session import stored, use_utc
from claimflow.sources.tables import AGENTS, CLAIMS, INVESTIGATIONS, read_table


def case_files(cases: DataFrame, claims: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per case, from what was loaded, opened and closed up to its OPENED_AT."""
    versions = claims.select("TRANSACTION_ID", "LOADED_AT", "CLAIM_AMOUNT", "CLAIM_STATUS", "CUSTOMER_ID", "AGENT_ID")
    investigated = versions.join(cases.select("TRANSACTION_ID").distinct(), "TRANSACTION_ID", "left_semi")
    opened = in_force(cases.select("CASE_ID", "TRANSACTION_ID", "OPENED_AT", "CLOSED_AT", "OUTCOME"), investigated, "TRANSACTION_ID", "OPENED_AT", "LOADED_AT")
    shown = stored(in_force(opened, agents.select("AGENT_ID", "LOADED_AT", "AGENT_NAME"), "AGENT_ID", "OPENED_AT", "LOADED_AT"), "cases_as_opened")

    first_loads = versions.groupBy("CUSTOMER_ID", "TRANSACTION_ID").agg(F.min("LOADED_AT").alias("FIRST_LOAD"))
    counted = totals_by_then(shown, first_loads, "CUSTOMER_ID", "OPENED_AT", "FIRST_LOAD", {"CUSTOMER_CLAIMS": F.lit(1)})

    settled_at = F.when(F.col("OUTCOME").isNotNull() & F.col("CLOSED_AT").isNotNull(), F.greatest("OPENED_AT", "CLOSED_AT"))
    fraud = F.when(F.col("OUTCOME") == "FRAUD", 1).otherwise(0)
    settled = shown.select("AGENT_ID", settled_at.alias("SETTLED_AT"), fraud.alias("IS_FRAUD"))
    counted = totals_by_then(counted, settled, "AGENT_ID", "OPENED_AT", "SETTLED_AT", {"AGENT_CASES": F.lit(1), "AGENT_FRAUDS": F.col("IS_FRAUD")})

    # Totals include the claim and case themselves: the claim always, the case if it was closed as it was opened.
    itself = F.when(F.col("AGENT_ID").isNotNull() & (settled_at <= F.col("OPENED_AT")), 1).otherwise(0)
    return counted.select(
        "CASE_ID",
        "TRANSACTION_ID",
        "OPENED_AT",
        "CLAIM_AMOUNT",
        "CLAIM_STATUS",
        "CUSTOMER_ID",
        "AGENT_ID",
        "AGENT_NAME",
        F.when(F.col("CUSTOMER_ID").isNull(), 0).otherwise(F.col("CUSTOMER_CLAIMS") - 1).cast("long").alias("OTHER_CUSTOMER_CLAIMS"),
        (F.col("AGENT_CASES") - itself).cast("long").alias("AGENT_CLOSED_CASES"),
        (F.col("AGENT_FRAUDS") - itself * fraud).cast("long").alias("AGENT_FRAUD_CASES"),
    )


def investigation_case_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known when each investigation was opened."""
    use_utc(spark)
    return case_files(*(read_table(spark, tables_dir, name) for name in (INVESTIGATIONS, CLAIMS, AGENTS)))
