"""Fraud investigations: labels for claims and how well the rules match them.

A claim is labeled when at least one investigation case on it has an outcome;
it is fraud when any such case found FRAUD.  Labels are one aggregate over the
cases, joined to current claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.timecols import month_start
from claimflow.operators import rules
from claimflow.operators.claim_windows import claim_window_features
from claimflow.plans.current import current_agents, current_claims
from claimflow.session import stored, use_utc
from claimflow.sources.tables import INVESTIGATIONS, read_table


def claim_labels(investigations: DataFrame) -> DataFrame:
    """``(TRANSACTION_ID, IS_FRAUD)`` for claims with a closed outcome."""
    return (
        investigations.filter(F.col("OUTCOME").isNotNull())
        .groupBy("TRANSACTION_ID")
        .agg(F.max(F.col("OUTCOME") == F.lit("FRAUD")).alias("IS_FRAUD"))
    )


def labeled_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = claim_labels(read_table(spark, tables_dir, INVESTIGATIONS))
    return current_claims(spark, tables_dir).join(labels, "TRANSACTION_ID", "inner")


def rule_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    s = rules.suspicious() == 1
    fraud = F.col("IS_FRAUD")
    return (
        labeled_claims(spark, tables_dir)
        .agg(
            F.count_if(fraud & s).alias("TP"),
            F.count_if(~fraud & s).alias("FP"),
            F.count_if(fraud & ~s).alias("FN"),
            F.count_if(~fraud & ~s).alias("TN"),
        )
        .withColumn("PRECISION", F.try_divide(F.col("TP"), F.col("TP") + F.col("FP")))
        .withColumn("RECALL", F.try_divide(F.col("TP"), F.col("TP") + F.col("FN")))
    )


def agent_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        labeled_claims(spark, tables_dir)
        .filter(F.col("AGENT_ID").isNotNull())
        .groupBy("AGENT_ID")
        .agg(
            F.count(F.lit(1)).alias("LABELED_CLAIMS"),
            F.count_if("IS_FRAUD").alias("FRAUD_CLAIMS"),
        )
        .withColumn("FRAUD_RATE", F.col("FRAUD_CLAIMS") / F.col("LABELED_CLAIMS"))
    )


RULE_FLAGS = ("SUSPICIOUS", "COLOCATION", "CLAIM_DEVIATION", "ELIGIBLE_FOR_DISCOUNT")


def claims_with_rule_flags(
    spark: SparkSession, tables_dir: str, claims: DataFrame | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Current claims with the four rule flags (deviation over all current claims).

    ``claims`` are the current claims if the caller has them already; ``only`` has the TRANSACTION_IDs to
    flag if not all are wanted.
    """
    claims = current_claims(spark, tables_dir) if claims is None else claims
    wanted = claims if only is None else claims.join(only, "TRANSACTION_ID", "left_semi")
    agent_state = current_agents(spark, tables_dir).select("AGENT_ID", F.col("STATE").alias("AGENT_STATE"))
    flagged = claim_window_features(wanted.withColumnRenamed("STATE", "CUSTOMER_STATE"), context=claims)
    return (
        flagged.join(stored(agent_state, "agent_states"), "AGENT_ID", "left")
        .withColumn("SUSPICIOUS", rules.suspicious())
        .withColumn("COLOCATION", rules.colocation())
        .withColumn("ELIGIBLE_FOR_DISCOUNT", rules.discount_eligible())
    )


def investigation_outcome_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    labels = claim_labels(read_table(spark, tables_dir, INVESTIGATIONS))
    labeled = claims_with_rule_flags(spark, tables_dir).join(labels, "TRANSACTION_ID", "inner")
    long_form = labeled.select(
        "IS_FRAUD",
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("RULE"), F.col(r).cast("int").alias("FLAG")) for r in RULE_FLAGS])
        ),
    )
    return (
        long_form.groupBy("RULE", "FLAG")
        .agg(F.count(F.lit(1)).alias("LABELED_CLAIMS"), F.count_if("IS_FRAUD").alias("FRAUD_CLAIMS"))
        .withColumn("FRAUD_RATE", F.col("FRAUD_CLAIMS") / F.col("LABELED_CLAIMS"))
    )


def investigation_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    cases = read_table(spark, tables_dir, INVESTIGATIONS)
    days = (F.unix_micros("CLOSED_AT") - F.unix_micros("OPENED_AT")) / F.lit(86_400_000_000.0)
    return cases.groupBy(month_start("OPENED_AT").alias("OPENED_MONTH")).agg(
        F.count(F.lit(1)).alias("CASES"),
        F.count_if(F.col("CLOSED_AT").isNull()).alias("OPEN_CASES"),
        F.count_if(F.col("OUTCOME") == "FRAUD").alias("FRAUD_CASES"),
        F.avg(F.when(F.col("CLOSED_AT").isNotNull(), days)).alias("AVG_DAYS_TO_CLOSE"),
    )
