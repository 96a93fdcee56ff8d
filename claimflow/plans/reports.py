"""Reports over claims: profiles, data quality, workload and money rollups.

Unless stated otherwise a report runs over current claims (latest LOADED_AT per
TRANSACTION_ID).  Group keys are exact text with null as its own group.  Every
rollup is a hash aggregate with a map-side partial step, so hot keys (one agent
with a tenth of all claims, Zipf-skewed vendors) are combined before the
shuffle.  Top-k reports use ``rank() <= k``, which Spark plans as a group limit
applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.timecols import month_start
from claimflow.operators import rules
from claimflow.operators.profile import null_profile, value_counts
from claimflow.operators.versions import as_of, validity_intervals
from claimflow.plans.current import current_agents, current_claims, current_vendors
from claimflow.session import stored, use_utc
from claimflow.sources.tables import AGENTS, CLAIMS, VENDORS, read_table


def _count() -> Column:
    return F.count(F.lit(1))


# --- profiles of deliveries -------------------------------------------------


def authority_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return value_counts(read_table(spark, tables_dir, CLAIMS), "AUTHORITY_CONTACTED", "CLAIM_COUNT")


def insurance_type_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return value_counts(read_table(spark, tables_dir, CLAIMS), "INSURANCE_TYPE", "CLAIM_COUNT")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return null_profile(read_table(spark, tables_dir, CLAIMS))


def clean_insurance_type(col: str = "INSURANCE_TYPE") -> Column:
    """Trim surrounding white space, first letter upper, rest lower; blank -> null."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    cleaned = F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))
    return F.when(trimmed != F.lit(""), cleaned)


def insurance_type_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .groupBy(clean_insurance_type().alias("CLEAN_TYPE"))
        .agg(_count().alias("CLAIMS"), F.countDistinct("INSURANCE_TYPE").alias("VARIANTS"))
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        read_table(spark, tables_dir, CLAIMS)
        .groupBy("TRANSACTION_ID")
        .agg(
            _count().alias("DELIVERIES"),
            F.countDistinct("LOADED_AT").alias("VERSIONS"),
            F.min("LOADED_AT").alias("FIRST_LOADED_AT"),
            F.max("LOADED_AT").alias("LAST_LOADED_AT"),
            F.coalesce(F.min("CLAIM_STATUS") != F.max("CLAIM_STATUS"), F.lit(False)).alias("STATUS_CHANGED"),
        )
        .filter(F.col("DELIVERIES") >= 2)
        .withColumn("EXACT_REPEATS", F.col("DELIVERIES") - F.col("VERSIONS"))
        .select(
            "TRANSACTION_ID",
            "DELIVERIES",
            "VERSIONS",
            "EXACT_REPEATS",
            "FIRST_LOADED_AT",
            "LAST_LOADED_AT",
            "STATUS_CHANGED",
        )
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, late_seconds: int = 2592000) -> DataFrame:
    use_utc(spark)
    rows = read_table(spark, tables_dir, CLAIMS).filter(F.col("TXN_DATE_TIME").isNotNull())
    delay_us = F.unix_micros("LOADED_AT") - F.unix_micros("TXN_DATE_TIME")
    return rows.groupBy(month_start("TXN_DATE_TIME").alias("CLAIM_MONTH")).agg(
        _count().alias("ROWS"),
        F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).alias("LATE_ROWS"),
        F.max(F.floor(delay_us / F.lit(86_400_000_000))).cast("long").alias("MAX_DELAY_DAYS"),
    )


def claim_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between successive versions of each claim."""
    use_utc(spark)
    # Rows equal in id and load time are copies: keep one (hash aggregate).
    versions = (
        read_table(spark, tables_dir, CLAIMS)
        .select("TRANSACTION_ID", "LOADED_AT", "CLAIM_STATUS", "CLAIM_AMOUNT")
        .dropDuplicates(["TRANSACTION_ID", "LOADED_AT"])
    )
    w = Window.partitionBy("TRANSACTION_ID").orderBy("LOADED_AT")
    pairs = (
        versions.withColumn("TO_STATUS", F.lead("CLAIM_STATUS").over(w))
        .withColumn("__next_amount", F.lead("CLAIM_AMOUNT").over(w))
        .withColumn("__has_next", F.lead("LOADED_AT").over(w).isNotNull())
        .filter("__has_next")
    )
    return pairs.groupBy(F.col("CLAIM_STATUS").alias("FROM_STATUS"), "TO_STATUS").agg(
        _count().alias("TRANSITIONS"),
        F.coalesce(F.sum(F.col("__next_amount") - F.col("CLAIM_AMOUNT")), F.lit(0))
        .cast("long")
        .alias("AMOUNT_CHANGE_TOTAL"),
    )


# --- versions of dimensions and claims ---------------------------------------


def agent_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return current_agents(spark, tables_dir)


def vendor_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return current_vendors(spark, tables_dir)


def agent_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return validity_intervals(read_table(spark, tables_dir, AGENTS), "AGENT_ID", "LOADED_AT").select(
        "AGENT_ID",
        "VALID_FROM",
        "VALID_TO",
        "IS_CURRENT",
        "ADDRESS_LINE1",
        "ADDRESS_LINE2",
        "CITY",
        "STATE",
        "POSTAL_CODE",
    )


def agent_record_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    agents = read_table(spark, tables_dir, AGENTS)
    state = F.col("STATE")
    return (
        agents.groupBy("AGENT_ID")
        .agg(
            F.countDistinct("LOADED_AT").alias("VERSIONS"),
            F.coalesce(F.max(F.col("AGENT_NAME").rlike(r"^\s|\s$")), F.lit(False)).alias("NAME_BLANKS"),
            F.coalesce(F.max(state != F.upper(state)), F.lit(False)).alias("STATE_NOT_UPPER"),
            F.coalesce(F.min(F.upper(state)) != F.max(F.upper(state)), F.lit(False)).alias("STATE_CHANGED"),
        )
        .filter(
            (F.col("VERSIONS") > 1) | F.col("NAME_BLANKS") | F.col("STATE_NOT_UPPER") | F.col("STATE_CHANGED")
        )
    )


CLAIMS_AS_OF = "2024-07-01 00:00:00"


def claims_as_of_snapshot(spark: SparkSession, tables_dir: str, cutoff: str = CLAIMS_AS_OF) -> DataFrame:
    """Current claims as known at ``cutoff`` (UTC)."""
    use_utc(spark)
    return as_of(
        read_table(spark, tables_dir, CLAIMS),
        ["TRANSACTION_ID"],
        "LOADED_AT",
        F.to_timestamp(F.lit(cutoff)),
    )


# --- matching against dimensions ---------------------------------------------


def unmatched_agent_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    known = stored(read_table(spark, tables_dir, AGENTS).select("AGENT_ID").distinct(), "agent_ids")
    claims = current_claims(spark, tables_dir).select("TRANSACTION_ID", "AGENT_ID")
    return claims.join(known, "AGENT_ID", "left_anti").select(
        "TRANSACTION_ID",
        "AGENT_ID",
        F.when(F.col("AGENT_ID").isNull(), F.lit("NULL_ID")).otherwise(F.lit("UNKNOWN_ID")).alias("REASON"),
    )


def unmatched_vendor_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    known = stored(read_table(spark, tables_dir, VENDORS).select("VENDOR_ID").distinct(), "vendor_ids")
    claims = (
        current_claims(spark, tables_dir)
        .select("TRANSACTION_ID", "VENDOR_ID")
        .filter(F.col("VENDOR_ID").isNotNull())
    )
    return claims.join(known, "VENDOR_ID", "left_anti").select("TRANSACTION_ID", "VENDOR_ID")


# --- workload and money rollups ------------------------------------------------


def agent_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .filter(F.col("AGENT_ID").isNotNull())
        .groupBy("AGENT_ID")
        .agg(
            _count().alias("CLAIMS"),
            F.count_if(F.col("CLAIM_STATUS") == "A").alias("APPROVED_CLAIMS"),
            F.sum("CLAIM_AMOUNT").alias("TOTAL_CLAIM_AMOUNT"),
            F.avg("CLAIM_AMOUNT").alias("AVG_CLAIM_AMOUNT"),
            F.min("TXN_DATE_TIME").alias("FIRST_CLAIM_AT"),
            F.max("TXN_DATE_TIME").alias("LAST_CLAIM_AT"),
        )
    )


def vendor_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    per_vendor = (
        current_claims(spark, tables_dir)
        .filter(F.col("VENDOR_ID").isNotNull())
        .groupBy("VENDOR_ID")
        .agg(
            _count().alias("CLAIMS"),
            F.sum("CLAIM_AMOUNT").alias("TOTAL_CLAIM_AMOUNT"),
            F.countDistinct("AGENT_ID").alias("DISTINCT_AGENTS"),
        )
    )
    names = current_vendors(spark, tables_dir).select("VENDOR_ID", "VENDOR_NAME")
    return per_vendor.join(names, "VENDOR_ID", "left").select(
        "VENDOR_ID", "VENDOR_NAME", "CLAIMS", "TOTAL_CLAIM_AMOUNT", "DISTINCT_AGENTS"
    )


def customer_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .groupBy("CUSTOMER_ID")
        .agg(
            _count().alias("CLAIMS"),
            F.sum("CLAIM_AMOUNT").alias("TOTAL_CLAIM_AMOUNT"),
            F.min("TXN_DATE_TIME").alias("FIRST_CLAIM_AT"),
            F.max("TXN_DATE_TIME").alias("LAST_CLAIM_AT"),
            F.countDistinct("INSURANCE_TYPE").alias("DISTINCT_TYPES"),
            F.count_if(F.col("CLAIM_STATUS") == "A").alias("APPROVED_CLAIMS"),
        )
    )


def daily_claims_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .filter(F.col("TXN_DATE_TIME").isNotNull())
        .groupBy(F.to_date("TXN_DATE_TIME").alias("CLAIM_DATE"), "INSURANCE_TYPE")
        .agg(
            _count().alias("CLAIMS"),
            F.sum("CLAIM_AMOUNT").alias("TOTAL_CLAIM_AMOUNT"),
            F.sum("PREMIUM_AMOUNT").alias("TOTAL_PREMIUM"),
        )
    )


def monthly_loss_ratio_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .filter(F.col("TXN_DATE_TIME").isNotNull())
        .groupBy(month_start("TXN_DATE_TIME").alias("CLAIM_MONTH"), "INSURANCE_TYPE")
        .agg(
            F.sum("CLAIM_AMOUNT").alias("TOTAL_CLAIM_AMOUNT"),
            F.sum("PREMIUM_AMOUNT").alias("TOTAL_PREMIUM"),
        )
        .withColumn("LOSS_RATIO", F.try_divide(F.col("TOTAL_CLAIM_AMOUNT").cast("double"), F.col("TOTAL_PREMIUM")))
    )


def premium_impact_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .withColumn("NEW_PREMIUM", rules.repriced_premium())
        .groupBy("INSURANCE_TYPE")
        .agg(
            _count().alias("CLAIMS"),
            F.sum("PREMIUM_AMOUNT").alias("OLD_PREMIUM_TOTAL"),
            F.sum("NEW_PREMIUM").alias("NEW_PREMIUM_TOTAL"),
        )
        .withColumn("CHANGE", F.col("NEW_PREMIUM_TOTAL") - F.col("OLD_PREMIUM_TOTAL"))
    )


def vendor_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .filter(
            (F.col("CLAIM_STATUS") == "A")
            & F.col("VENDOR_ID").isNotNull()
            & F.col("TXN_DATE_TIME").isNotNull()
        )
        .groupBy("VENDOR_ID", month_start("TXN_DATE_TIME").alias("CLAIM_MONTH"))
        .agg(_count().alias("CLAIMS"), F.sum("CLAIM_AMOUNT").alias("APPROVED_AMOUNT"))
    )


def claims_by_state_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .groupBy("INCIDENT_STATE", "INCIDENT_HOUR_OF_THE_DAY")
        .agg(_count().alias("CLAIMS"), F.sum(rules.suspicious()).cast("long").alias("SUSPICIOUS_CLAIMS"))
    )


def discount_eligible_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .groupBy("CUSTOMER_ID")
        .agg(
            F.sum(rules.discount_eligible()).cast("long").alias("ELIGIBLE_CLAIMS"),
            F.sum(rules.repriced_premium()).alias("NEW_PREMIUM_TOTAL"),
        )
        .filter(F.col("ELIGIBLE_CLAIMS") >= 1)
    )


def suspicious_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    flag = rules.suspicious()
    per_agent = (
        current_claims(spark, tables_dir)
        .filter(F.col("AGENT_ID").isNotNull())
        .groupBy("AGENT_ID")
        .agg(
            _count().alias("CLAIMS"),
            F.sum(flag).cast("long").alias("SUSPICIOUS_CLAIMS"),
            F.sum(F.when(flag == 1, F.col("CLAIM_AMOUNT"))).alias("SUSPICIOUS_AMOUNT"),
        )
        .filter(F.col("SUSPICIOUS_CLAIMS") >= 1)
        .withColumn("SUSPICIOUS_SHARE", F.col("SUSPICIOUS_CLAIMS") / F.col("CLAIMS"))
    )
    names = current_agents(spark, tables_dir).select("AGENT_ID", "AGENT_NAME")
    return per_agent.join(names, "AGENT_ID", "left").select(
        "AGENT_ID", "AGENT_NAME", "CLAIMS", "SUSPICIOUS_CLAIMS", "SUSPICIOUS_SHARE", "SUSPICIOUS_AMOUNT"
    )


def top_agents_by_approved_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Agents ranked by approved amount; rank = 1 + agents strictly ahead."""
    use_utc(spark)
    per_agent = (
        current_claims(spark, tables_dir)
        .filter(
            (F.col("CLAIM_STATUS") == "A") & F.col("AGENT_ID").isNotNull() & F.col("CLAIM_AMOUNT").isNotNull()
        )
        .groupBy("AGENT_ID")
        .agg(F.sum("CLAIM_AMOUNT").alias("APPROVED_AMOUNT"), _count().alias("APPROVED_CLAIMS"))
    )
    ranked = per_agent.withColumn("RANK", F.rank().over(Window.orderBy(F.col("APPROVED_AMOUNT").desc())))
    return ranked.filter(F.col("RANK") <= k).withColumn("RANK", F.col("RANK").cast("int"))


def top_vendors_per_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    use_utc(spark)
    vendors = (
        current_vendors(spark, tables_dir)
        .filter(F.col("STATE").isNotNull())
        .select("VENDOR_ID", F.col("STATE").alias("VENDOR_STATE"))
    )
    per_vendor = (
        current_claims(spark, tables_dir)
        .filter(F.col("VENDOR_ID").isNotNull())
        .groupBy("VENDOR_ID")
        .agg(_count().alias("CLAIMS"))
        .join(vendors, "VENDOR_ID", "inner")
    )
    w = Window.partitionBy("VENDOR_STATE").orderBy(F.col("CLAIMS").desc())
    return (
        per_vendor.withColumn("RANK", F.rank().over(w))
        .filter(F.col("RANK") <= k)
        .select("VENDOR_STATE", "VENDOR_ID", "CLAIMS", F.col("RANK").cast("int").alias("RANK"))
    )


def agent_vendor_pair_concentration(
    spark: SparkSession, tables_dir: str, min_pair_claims: int = 5, min_share: float = 0.5
) -> DataFrame:
    use_utc(spark)
    pairs = (
        current_claims(spark, tables_dir)
        .filter(F.col("AGENT_ID").isNotNull() & F.col("VENDOR_ID").isNotNull())
        .groupBy("AGENT_ID", "VENDOR_ID")
        .agg(_count().alias("PAIR_CLAIMS"))
    )
    # An agent's pairs are few (bounded by the number of vendors), so a window
    # per agent over the pre-aggregated pairs is cheap even for a hot agent.
    with_total = pairs.withColumn(
        "AGENT_CLAIMS", F.sum("PAIR_CLAIMS").over(Window.partitionBy("AGENT_ID")).cast("long")
    )
    return (
        with_total.withColumn("SHARE", F.col("PAIR_CLAIMS") / F.col("AGENT_CLAIMS"))
        .filter((F.col("PAIR_CLAIMS") >= min_pair_claims) & (F.col("SHARE") >= min_share))
    )


def distinct_customers_per_agent_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per agent.  Counting pairs first spreads a busy agent
    over many tasks, so the exact number costs no more than a sketch."""
    use_utc(spark)
    return (
        current_claims(spark, tables_dir)
        .filter(F.col("AGENT_ID").isNotNull())
        .groupBy("AGENT_ID", "CUSTOMER_ID")
        .agg(_count().alias("__claims"))
        .groupBy("AGENT_ID")
        .agg(F.sum("__claims").alias("CLAIMS"), F.count("CUSTOMER_ID").alias("APPROX_CUSTOMERS"))
    )


def claim_amount_quantiles_by_type(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate P50/P90/P99 (rank error about n / accuracy) per type."""
    use_utc(spark)
    q = F.percentile_approx("CLAIM_AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (
        current_claims(spark, tables_dir)
        .filter(F.col("CLAIM_AMOUNT").isNotNull())
        .groupBy("INSURANCE_TYPE")
        .agg(_count().alias("CLAIMS"), q.alias("__q"))
        .select(
            "INSURANCE_TYPE",
            "CLAIMS",
            F.col("__q")[0].alias("P50"),
            F.col("__q")[1].alias("P90"),
            F.col("__q")[2].alias("P99"),
        )
    )


# Renames applied at once: the claim time gets a clearer name, and the premium
# and claim amount columns swap names.
CLAIM_RENAMES = {
    "TXN_DATE_TIME": "CLAIM_TIME",
    "PREMIUM_AMOUNT": "CLAIM_AMOUNT",
    "CLAIM_AMOUNT": "PREMIUM_AMOUNT",
}


def validated_column_rename(spark: SparkSession, tables_dir: str, names: dict[str, str] | None = None) -> DataFrame:
    """All deliveries with several columns renamed at once, positions kept."""
    from claimflow.functions.columns import rename_columns

    use_utc(spark)
    return rename_columns(read_table(spark, tables_dir, CLAIMS), CLAIM_RENAMES if names is None else names)
