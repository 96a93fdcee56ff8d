"""People who are registered as several customers.

Customers are one person if they gave the same postal code and nearly the same name, directly or by way
of others.  Names are compared through what is left of them without one character, so that no two
names of a postal code need to be compared, however many live there.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimflow.operators.graph import connected_components
from claimflow.plans.current import current_claims
from claimflow.session import stored, use_utc

# Customers sort before names, so the least node of a component is its least customer id.
_CUSTOMER, _NAME = "0", "1"


@F.pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """Names without accents, capitals and needless white space."""

    def clean(name):
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return names.map(clean, na_action="ignore")


def near_names(names: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that connect the NODEs of any two names of a POSTAL_CODE which differ by one
    character inserted, deleted or replaced.

    ``names``: distinct POSTAL_CODE and NAME, and a NODE for each.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.length("NAME")),
        lambda i: F.struct(i.alias("AT"), F.concat(F.col("NAME").substr(F.lit(1), i - 1), F.col("NAME").substr(i + 1, F.length("NAME"))).alias("REST")),
    )
    shortened = names.select("POSTAL_CODE", "NODE", F.inline(without))
    shorter = names.select("POSTAL_CODE", F.col("NAME").alias("REST"), F.col("NODE").alias("v"))
    # Names become many times as large here as the table they are read from, by whose size Spark would
    # choose to collect and broadcast them.
    inserted = shortened.join(shorter.hint("merge"), ["POSTAL_CODE", "REST"]).select(F.col("NODE").alias("u"), "v")
    # Names that are equal but for the character at one place: no more of them than there are characters.
    alike = Window.partitionBy("POSTAL_CODE", "AT", "REST")
    replaced = shortened.select(F.col("NODE").alias("u"), F.min("NODE").over(alike).alias("v")).filter("u != v")
    return inserted.unionByName(replaced).distinct()


def resolve_identities(claims: DataFrame) -> DataFrame:
    """One row per non-null CUSTOMER_ID of the current ``claims``: its PERSON_ID, the person's least
    CUSTOMER_ID, and how many customers and claims the person has."""
    given = stored(
        claims.filter("CUSTOMER_ID IS NOT NULL")
        .groupBy("CUSTOMER_ID", "POSTAL_CODE", "CUSTOMER_NAME")
        .agg(F.count(F.lit(1)).alias("CLAIMS"))
        .withColumn("NAME", clean_name("CUSTOMER_NAME")),
        "customer_names",
    )
    node = F.concat(F.lit(_NAME), F.to_json(F.array("POSTAL_CODE", "NAME")))
    named = given.filter("POSTAL_CODE IS NOT NULL AND NAME != ''").withColumn("NODE", node)
    own = named.select(F.concat(F.lit(_CUSTOMER), "CUSTOMER_ID").alias("u"), F.col("NODE").alias("v")).distinct()
    links = stored(own.unionByName(near_names(named.select("POSTAL_CODE", "NAME", "NODE").distinct())), "customer_links")
    people = connected_components(links).filter(F.col("node").startswith(_CUSTOMER))
    people = people.select(F.expr("substring(node, 2)").alias("CUSTOMER_ID"), F.expr("substring(component, 2)").alias("PERSON_ID"))
    customers = given.groupBy("CUSTOMER_ID").agg(F.sum("CLAIMS").alias("CLAIMS"))
    found = stored(customers.join(people, "CUSTOMER_ID", "left").withColumn("PERSON_ID", F.coalesce("PERSON_ID", "CUSTOMER_ID")), "people")
    sizes = found.groupBy("PERSON_ID").agg(F.count(F.lit(1)).alias("PERSON_CUSTOMERS"), F.sum("CLAIMS").alias("PERSON_CLAIMS"))
    return found.join(stored(sizes, "people_sizes"), "PERSON_ID").select("CUSTOMER_ID", "PERSON_ID", "PERSON_CUSTOMERS", "PERSON_CLAIMS")


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the person they are."""
    use_utc(spark)
    return resolve_identities(current_claims(spark, tables_dir))
