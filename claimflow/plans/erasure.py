"""Erasure of the identities of customers not heard of for long, in delivered claims and in landed files.

A customer stays while there is anything recent: a claim loaded or a landed record that arrived at the cutoff or
later, or an investigation of one of their claims that isn't closed.  Of all other customers, ids, names, policy
numbers and addresses go, also from old versions of a claim and from records that never became claims.  The claims
themselves stay, with all that the fraud and pricing signals need.

Both tables are written anew, in the layout that the jobs read.  Put them in place of the old ones once the job has
ended, and delete those: the job never changes or removes its input.  It leaves no other table with customer ids.
Archives and members that can't be read stay as they are, since nobody can tell whom they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import fresh_dir, join_path, stored_for_now, use_utc
from claimflow.sources.landed_fields import empty_fields, landed_values
from claimflow.sources.tables import CLAIMS, INVESTIGATIONS, LANDING, read_table

CUSTOMER = "CUSTOMER_ID"
IDENTITY = [CUSTOMER, "CUSTOMER_NAME", "POLICY_NUMBER", "ADDRESS_LINE1", "ADDRESS_LINE2", "CITY", "POSTAL_CODE"]
LANDED_IDENTITY = [CUSTOMER, "ADDRESS_LINE1", "POSTAL_CODE"]


def _since(column: str, cutoff: str) -> F.Column:
    return F.coalesce(F.col(column) >= F.to_timestamp(F.lit(cutoff)), F.lit(False))


def customers_to_keep(claims: DataFrame, landing: DataFrame, cases: DataFrame, cutoff: str) -> DataFrame:
    """Each CUSTOMER_ID with a recent claim or landed record, or with an open investigation."""
    open_cases = cases.filter(F.col("CLOSED_AT").isNull()).select("TRANSACTION_ID")
    found = [
        claims.filter(_since("LOADED_AT", cutoff)),
        claims.join(open_cases, "TRANSACTION_ID", "left_semi"),
        landed_values(landing.filter(_since("MODIFIED_AT", cutoff)), CUSTOMER),
    ]
    recent, investigated, landed = (df.select(CUSTOMER) for df in found)
    return recent.unionByName(investigated).unionByName(landed).filter(F.col(CUSTOMER).isNotNull()).distinct()


def without_identities(claims: DataFrame, kept: DataFrame, cutoff: str) -> DataFrame:
    """``claims`` with the identity columns null where the customer isn't in ``kept``.  Claims without a
    CUSTOMER_ID stay as they are, and so do claims since the cutoff, whose customers are all kept: only
    the others are looked up."""
    settled = _since("LOADED_AT", cutoff) | F.col(CUSTOMER).isNull()
    known = claims.filter(~settled).join(kept.withColumn("__kept", F.lit(True)), CUSTOMER, "left")
    erased = known.withColumns({c: F.when(F.col("__kept"), F.col(c)) for c in IDENTITY}).select(*claims.columns)
    return claims.filter(settled).unionByName(erased)


def landing_without_identities(landing: DataFrame, kept: DataFrame, cutoff: str) -> DataFrame:
    """``landing`` with the identity fields empty in records of customers not in ``kept``.  Files since the
    cutoff have no such records and aren't opened."""
    old = landing.filter(~_since("MODIFIED_AT", cutoff))
    expired = landed_values(old, CUSTOMER).join(kept, CUSTOMER, "left_anti")
    return landing.filter(_since("MODIFIED_AT", cutoff)).unionByName(empty_fields(old, CUSTOMER, expired, LANDED_IDENTITY))


def erase_expired_customers(claims: DataFrame, landing: DataFrame, cases: DataFrame, cutoff: str, output_dir: str) -> None:
    """Write both tables without the identities of expired customers as ``<name>.parquet`` in ``output_dir``."""
    # Written, so that the join can split a customer with very many claims; removed, since these customers expire too.
    with stored_for_now(customers_to_keep(claims, landing, cases, cutoff), "customers_to_keep") as kept:
        without_identities(claims, kept, cutoff).write.parquet(join_path(output_dir, f"{CLAIMS}.parquet"))
        landing_without_identities(landing, kept, cutoff).write.parquet(join_path(output_dir, f"{LANDING}.parquet"))


def expired_customer_erasure(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, cutoff: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Erase customers not heard of since ``cutoff`` (UTC) and return the claims as they are written."""
    use_utc(spark)
    out = output_dir or fresh_dir(spark, "expired_customer_erasure")
    claims, landing, cases = (read_table(spark, tables_dir, name) for name in (CLAIMS, LANDING, INVESTIGATIONS))
    erase_expired_customers(claims, landing, cases, cutoff, out)
    return read_table(spark, out, CLAIMS)
