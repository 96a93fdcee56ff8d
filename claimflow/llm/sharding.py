"""Shards by rendezvous hashing.

Every record draws one number per shard from its key and the shard's position, and goes where
the number, weighted, is best.  A new shard therefore only takes records into itself, and a
removed one only hands out its own; nothing else moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from claimflow.session import stored

ROWS_PER_CELL = 200_000
LEAST_CELLS = 64


def rendezvous_shard(key_hash: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this 64-bit key hash.

    A shard gets records in proportion to its weight; one with weight 0 gets none.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, and one of them above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            unit = (F.pmod(F.xxhash64(key_hash, F.lit(shard)), F.lit(2**53)) + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard_records(
    docs: DataFrame,
    weights: Sequence[float],
    grown_weights: Sequence[float] | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per record: its key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (its place in the shard, from 0 without gaps) and ``grown_shard`` (its
    shard under ``grown_weights``, null if there are none).

    A null text counts as empty.  A record without a key is placed by its text instead.  Records
    with the same key share a shard.  Other columns are left out, whatever their names.

    Slots are numbered in cells, many to a shard, so that neither a full shard nor a repeated key
    has to pass through one task.
    """
    body, name = F.coalesce(F.col(text), F.lit("")), F.col(key)
    key_hash = F.when(name.isNull(), F.xxhash64(F.lit("text"), body)).otherwise(F.xxhash64(name))
    placed = stored(
        docs.select(
            name.alias("key"),
            (F.octet_length(body).cast("long") + 1).alias("size"),
            F.crc32(body).alias("text_crc32"),
            key_hash.alias("key_hash"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("shard", rendezvous_shard(F.col("key_hash"), weights))
        .withColumn("grown_shard", rendezvous_shard(F.col("key_hash"), grown_weights) if grown_weights else F.lit(None).cast("int")),
        "shards",
    )
    cells = max(LEAST_CELLS, math.ceil(placed.count() / ROWS_PER_CELL))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("key_hash", "row"), F.lit(cells)))
    before = W.partitionBy("shard").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("rows"))
        .select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(W.partitionBy("shard", "cell").orderBy("key_hash", "row"))
    return (
        placed.withColumn("within", within)
        .join(starts, ["shard", "cell"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("within") - 1).alias("slot"),
            "grown_shard",
        )
    )
