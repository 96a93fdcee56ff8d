"""What was known at an instant: the row in force then, and running totals up to it.

A busy key can have a large share of all rows, so neither operator gives a key's rows to one task:
the row in force comes from a join whose other side is in a stored table, which lets adaptive
execution split a frequent key, and totals are carried from one time bucket of a key to the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.versions import validity_intervals
from claimflow.session import stored

BUCKET_DAYS = 30
_BUCKET_MICROS = BUCKET_DAYS * 86_400_000_000


def in_force(asked: DataFrame, versions: DataFrame, key: str, asked_at: str, since: str) -> DataFrame:
    """``asked`` with the other columns of the version of ``key`` that was in force at ``asked_at``: the
    one with the greatest ``since`` up to then, that instant included; null without one.

    Versions with equal ``key`` and ``since`` must be copies.
    """
    spans = validity_intervals(versions, key, since, "__from", "__to", "__now").drop("__now").withColumnRenamed(key, "__key")
    held = stored(spans, "versions_in_force")
    then = (F.col(key) == F.col("__key")) & (F.col("__from") <= F.col(asked_at)) & (F.col("__to").isNull() | (F.col(asked_at) < F.col("__to")))
    return asked.join(held, then, "left").drop("__key", "__from", "__to")


def totals_by_then(asked: DataFrame, events: DataFrame, key: str, asked_at: str, event_at: str, totals: Mapping[str, Column]) -> DataFrame:
    """``asked`` with, for each of ``totals``, the sum of that expression over the events of the same
    ``key`` up to ``asked_at``, that instant included.  Null keys and times give 0.

    Events are added up per key and instant first.  Time is cut into buckets; within one, a running
    sum passes over events and questions alike, and adds what the buckets before came to.
    """
    names = list(totals)
    counted = events.filter(F.col(key).isNotNull() & F.col(event_at).isNotNull())
    per_instant = stored(
        counted.groupBy(F.col(key).alias("__key"), F.col(event_at).alias("__at")).agg(*[F.sum(totals[n]).cast("long").alias(n) for n in names]), "events_per_instant"
    )
    bucket = F.floor(F.unix_micros("__at") / F.lit(_BUCKET_MICROS)).alias("__bucket")
    # As many rows per key as there are buckets in time.
    per_bucket = per_instant.groupBy("__key", bucket).agg(*[F.sum(n).alias(n) for n in names])
    questions = asked.withColumns({"__key": F.col(key), "__at": F.col(asked_at)})
    asks = questions.select(F.struct(*asked.columns).alias("__row"), "__key", "__at", bucket, F.lit(1).alias("__order"), *[F.lit(0).cast("long").alias(n) for n in names])
    known = per_instant.select(F.lit(None).cast(asks.schema["__row"].dataType).alias("__row"), "__key", "__at", bucket, F.lit(0).alias("__order"), *names)
    # A question's own bucket may hold no event: the latest one before it then has the total, so questions open buckets too.
    opened = asks.filter(F.col("__key").isNotNull()).select("__key", "__bucket").distinct().select("*", *[F.lit(0).cast("long").alias(n) for n in names])
    before = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        per_bucket.unionByName(opened)
        .groupBy("__key", "__bucket")
        .agg(*[F.sum(n).alias(n) for n in names])
        .select("__key", "__bucket", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])
        .select("__key", "__bucket", F.lit(None).cast(asks.schema["__row"].dataType).alias("__row"), F.lit(None).cast("timestamp").alias("__at"), F.lit(-1).alias("__order"), *names)
    )
    inside = Window.partitionBy("__key", "__bucket").orderBy(F.col("__at").asc_nulls_first(), "__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_key = asks.filter(F.col("__key").isNotNull() & F.col("__at").isNotNull())
    without = asks.filter(F.col("__key").isNull() | F.col("__at").isNull())
    found = (
        with_key.unionByName(known)
        .unionByName(carried)
        .select("__row", "__order", *[F.sum(n).over(inside).alias(n) for n in names])
        .filter("__order = 1")
        .drop("__order")
        .unionByName(without.select("__row", *names))
    )
    return found.select("__row.*", *names)
