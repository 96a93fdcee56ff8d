"""Fraud rate of investigated claims per repair vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.current import current_vendors
from claimflow.plans.investigations import labeled_claims
from claimflow.session import use_utc


def vendor_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null VENDOR_ID of labeled current claims: labeled claims, fraud
    claims, their ratio, and the vendor's current name (null if unknown)."""
    use_utc(spark)
    per_vendor = (
        labeled_claims(spark, tables_dir)
        .filter(F.col("VENDOR_ID").isNotNull())
        .groupBy("VENDOR_ID")
        .agg(F.count(F.lit(1)).alias("LABELED_CLAIMS"), F.count_if("IS_FRAUD").alias("FRAUD_CLAIMS"))
        .withColumn("FRAUD_RATE", F.col("FRAUD_CLAIMS") / F.col("LABELED_CLAIMS"))
    )
    names = current_vendors(spark, tables_dir).select("VENDOR_ID", "VENDOR_NAME")
    return per_vendor.join(names, "VENDOR_ID", "left").select(
        "VENDOR_ID", "VENDOR_NAME", "LABELED_CLAIMS", "FRAUD_CLAIMS", "FRAUD_RATE"
    )
