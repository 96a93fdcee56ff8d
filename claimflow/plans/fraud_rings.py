"""Fraud rings: customers connected through shared repair vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.graph import connected_components
from claimflow.plans.current import current_claims
from claimflow.session import use_utc

# Node ids: customers sort before vendors, so a component's least node is its
# least customer id.
_CUSTOMER, _VENDOR = "0", "1"


def customer_vendor_rings(claims: DataFrame) -> DataFrame:
    """Per customer linked to a vendor: COMPONENT_ID (least customer id in
    the ring), COMPONENT_CUSTOMERS and COMPONENT_VENDORS."""
    links = claims.filter(F.col("CUSTOMER_ID").isNotNull() & F.col("VENDOR_ID").isNotNull()).select(
        F.concat(F.lit(_CUSTOMER), F.col("CUSTOMER_ID")).alias("u"),
        F.concat(F.lit(_VENDOR), F.col("VENDOR_ID")).alias("v"),
    )
    labelled = connected_components(links.distinct())
    is_customer = F.col("node").startswith(_CUSTOMER)
    sizes = labelled.groupBy("component").agg(
        F.count_if(is_customer).alias("COMPONENT_CUSTOMERS"),
        F.count_if(~is_customer).alias("COMPONENT_VENDORS"),
    )
    return (
        labelled.filter(is_customer)
        .join(sizes, "component")
        .select(
            F.expr("substring(node, 2)").alias("CUSTOMER_ID"),
            F.expr("substring(component, 2)").alias("COMPONENT_ID"),
            "COMPONENT_CUSTOMERS",
            "COMPONENT_VENDORS",
        )
    )


def fraud_ring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return customer_vendor_rings(current_claims(spark, tables_dir))
