"""How the claimed amount of each quarter grew as late and corrected claims arrived: the development
triangle that reserves are set from, with the cells still to come projected by the chain ladder.

Each version of a claim adds its amount to its own cell when it is loaded, and takes it back when the
next version is.  Those steps are summed per type, quarter of the claim and quarter of the load, which
leaves a table whose size depends on the calendar only.  Everything after that works on this table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import use_utc
from claimflow.sources.tables import CLAIMS, read_table

TYPE = "INSURANCE_TYPE"


def _quarter(time: Column) -> Column:
    """Quarters since year 0."""
    return F.year(time) * 4 + F.quarter(time) - 1


def development_steps(claims: DataFrame) -> DataFrame:
    """Per type, ``origin`` and ``loaded`` (quarters): by how much the reported amount changed."""
    superseded = F.lead("LOADED_AT").over(Window.partitionBy("TRANSACTION_ID").orderBy("LOADED_AT"))
    versions = claims.select(
        TYPE, _quarter(F.col("TXN_DATE_TIME")).alias("origin"), F.coalesce("CLAIM_AMOUNT", F.lit(0)).cast("long").alias("amount"), "LOADED_AT", superseded.alias("until")
    )
    step = lambda time, amount: F.struct(_quarter(time).alias("loaded"), amount.alias("amount"))
    steps = F.array(step(F.col("LOADED_AT"), F.col("amount")), step(F.col("until"), -F.col("amount")))
    return (
        versions.filter("origin is not null")
        .select(TYPE, "origin", F.inline(steps))
        .filter("loaded is not null")
        .groupBy(TYPE, "origin", "loaded")
        .agg(F.sum("amount").alias("amount"))
    )


def development_triangle(steps: DataFrame, last: int) -> DataFrame:
    """The triangle as known at the end of quarter ``last``, a row per type, quarter and age.

    A cell still to come is the one before it times the growth, from the one age to the other, of the
    type's quarters that have both.  It is null where that growth divides by 0, and so are those after it.
    """
    per_type, per_age = Window.partitionBy(TYPE), Window.partitionBy(TYPE, "age")
    per_origin = Window.partitionBy(TYPE, "origin").orderBy("age")
    observed = F.col("origin") + F.col("age") <= last
    by_then = F.filter("steps", lambda s: s["loaded"] <= F.col("origin") + F.col("age"))
    cells = (
        steps.filter(F.col("origin") <= last)
        .groupBy(TYPE, "origin")
        .agg(F.collect_list(F.struct("loaded", "amount")).alias("steps"))
        .withColumn("oldest", last - F.min("origin").over(per_type))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("oldest"))))
        .select(TYPE, "origin", "age", F.when(observed, F.aggregate(by_then, F.lit(0).cast("long"), lambda total, s: total + s["amount"])).alias("amount"))
        .withColumn("before", F.when(observed, F.lag("amount").over(per_origin)))
        .withColumn("growth", F.try_divide(F.sum(F.when(F.col("before").isNotNull(), F.col("amount"))).over(per_age), F.sum("before").over(per_age)))
    )
    whole = per_origin.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = F.max(F.when(F.col("origin") + F.col("age") == last, F.col("amount"))).over(whole).cast("double")
    ladder = F.collect_list(F.struct("age", "growth")).over(whole)
    to_come = F.filter("ladder", lambda g: (g["age"] > last - F.col("origin")) & (g["age"] <= F.col("age")))
    first_day = F.make_date(F.floor(F.col("origin") / 4).cast("int"), F.pmod("origin", F.lit(4)) * 3 + 1, F.lit(1))
    return cells.withColumns({"latest": latest, "ladder": ladder}).select(
        TYPE,
        first_day.alias("ORIGIN_QUARTER"),
        F.col("age").cast("int").alias("AGE"),
        F.when(observed, F.col("amount").cast("double")).otherwise(F.aggregate(to_come, F.col("latest"), lambda total, g: total * g["growth"])).alias("REPORTED_AMOUNT"),
        F.when(observed, 0).otherwise(1).alias("PROJECTED"),
    )


def claim_development_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triangle at the end of the quarter of the latest load."""
    use_utc(spark)
    claims = read_table(spark, tables_dir, CLAIMS)
    last = claims.agg(F.max(_quarter(F.col("LOADED_AT")))).head()[0]
    return development_triangle(development_steps(claims), last or 0)
