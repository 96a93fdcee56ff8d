"""Current versions of the source tables.

Claims, agents and vendors are delivered repeatedly; every job works on the
latest version per id (greatest LOADED_AT).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.versions import latest_per_key
from claimflow.sources.tables import AGENTS, CLAIMS, VENDORS, read_table


def current_claims_of(claims: DataFrame) -> DataFrame:
    return latest_per_key(claims, ["TRANSACTION_ID"], "LOADED_AT")


def current_agents_of(agents: DataFrame) -> DataFrame:
    return latest_per_key(agents, ["AGENT_ID"], "LOADED_AT")


def current_vendors_of(vendors: DataFrame) -> DataFrame:
    return latest_per_key(vendors, ["VENDOR_ID"], "LOADED_AT")


def current_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_claims_of(read_table(spark, tables_dir, CLAIMS))


def current_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_agents_of(read_table(spark, tables_dir, AGENTS))


def current_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_vendors_of(read_table(spark, tables_dir, VENDORS))
