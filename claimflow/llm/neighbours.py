"""Approximate nearest neighbours by cross-polytope hashing.

A random rotation turns each vector, and its largest coordinate, with its sign, is the vector's
bucket.  Rotations are products of sign flips and Hadamard transforms, which cost n log n.  Each table
has a rotation of its own.  A query looks into several buckets of every table, those of its largest
coordinates first, and ranks what it finds by the exact inner product.

Vectors and queries meet by table and bucket in the shuffle.  Large buckets are cut into parts, each
with the queries of the bucket, and every part returns no more than the nearest few.

A query whose buckets hold too few vectors, as one far from a dense crowd, is compared with all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from claimflow.session import stored

TABLES = 3
#: Share of the buckets of a table that a query looks into.
PROBED = 0.3
#: Vectors and queries in one task's matrix product.
PART = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, scaled to keep lengths. The width is a power of two."""
    width = x.shape[1]
    step = 1
    while step < width:
        pairs = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def coordinates(vectors: np.ndarray, table: int) -> np.ndarray:
    """Signed coordinates after the table's rotation: a column for each bucket."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    draw = np.random.default_rng(table)
    for _ in range(3):
        x = hadamard(x * draw.choice([-1.0, 1.0], width))
    return np.concatenate([x, -x], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """For each row that ``is_query`` (a condition) holds for, its ``k`` nearest other rows: ``query_id``,
    ``rank`` from 1, the neighbour's key and ``score``, their inner product in double precision.

    Equal scores rank by key.  Vectors that are null or zero, hold null or non-finite values or have
    another length than most take no part, nor do rows without a key.  All vectors are searched.  Vectors
    of unequal length are brought to one length by an added coordinate, so that the nearest direction is
    the largest inner product.
    """
    usable = F.exists(vector, lambda v: v != 0) & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias(vector), is_query.alias("asks")).filter(F.col("id").isNotNull() & usable)
    rows = stored(rows.withColumnRenamed(vector, "v").withColumn("width", F.size("v")), "vectors")
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").head()
    if width is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))
    rows = rows.filter(F.col("width") == width["width"])
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest, shortest = rows.agg(F.max(square), F.min(square)).head()
    uneven = longest - shortest > 1e-5 * longest

    def place(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            rest = np.sqrt(np.maximum(0, longest - (v * v).sum(axis=1)))[:, None]
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False).astype(bool))
            ours = np.concatenate([v, rest], axis=1) if uneven else v
            theirs = np.concatenate([v, 0 * rest], axis=1)[asks] if uneven else v[asks]
            for table in range(tables):
                own, asked = coordinates(ours, table).argmax(axis=1), coordinates(theirs, table)
                probes = max(1, math.ceil(probed * asked.shape[1]))
                into = np.argpartition(-asked, probes - 1, axis=1)[:, :probes]
                take = np.concatenate([np.arange(len(v)), np.repeat(asks, probes)])
                bucket = np.concatenate([own, into.ravel()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(take)),
                        pa.array(np.full(len(take), table, np.int32)),
                        pa.array(bucket.astype(np.int32)),
                        pa.array(np.arange(len(take)) >= len(v)),
                    ],
                    ["id", "table", "bucket", "asks"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    placed = stored(rows.select("id", "v", "asks").mapInArrow(place, f"id {kind}, table int, bucket int, asks boolean"), "buckets")

    def rank(asked: pa.Table, found: pa.Table) -> pa.Table:
        q, v = (_matrix(t.column("v").combine_chunks()) for t in (asked, found))
        who, ids = asked.column("id").to_numpy(), found.column("id").to_numpy()
        if not len(q) or not len(v):
            return empty
        scores = q @ v.T
        scores[who[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, [-k]] if len(ids) > k else -1e300
        # Products of whole matrices differ in their last digits; what may be among the nearest is taken anew.
        asks, near = np.nonzero(scores >= np.maximum(least - 1e-9 * np.abs(least), -1e300))
        exact = (q[asks] * v[near]).sum(axis=1)
        order = np.lexsort((ids[near], -exact, asks))
        asks, near, exact = asks[order], near[order], exact[order]
        n = np.bincount(asks, minlength=len(q))
        kept = np.arange(len(asks)) - (np.cumsum(n) - n)[asks] < k
        ends = pa.array(np.concatenate([[0], np.cumsum(np.minimum(n, k))]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[kept])) for x in (ids[near], exact)]
        return pa.table([asked.column("id"), *lists], names=["query", "ids", "scores"])

    number = {"int": pa.int32()}.get(kind, pa.int64())
    empty = pa.table([pa.array([], number), pa.array([], pa.list_(number)), pa.array([], pa.list_(pa.float64()))], names=["query", "ids", "scores"])
    def search(placed: DataFrame) -> DataFrame:
        """The nearest ``k`` in the buckets of each query that found any: ``query``, ``rank``, ``id`` and ``score``."""
        sizes = placed.groupBy("table", "bucket", "asks").count()
        parts = sizes.groupBy("table", "bucket").agg(
            *[F.ceil(F.coalesce(F.max(F.when(F.col("asks") == a, F.col("count"))), F.lit(1)) / PART).cast("int").alias(n) for a, n in ((False, "held"), (True, "asking"))]
        )
        cut = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
        every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        dealt = placed.join(parts, ["table", "bucket"]).join(rows.select("id", "v"), "id")
        held = dealt.filter("not asks").select("table", "bucket", cut("held").alias("i"), every("asking").alias("j"), "id", "v")
        asking = dealt.filter("asks").select("table", "bucket", every("held").alias("i"), cut("asking").alias("j"), "id", "v")
        asking = asking.toDF(*asking.columns)
        on = ["table", "bucket", "i", "j"]
        near = asking.groupBy(*on).cogroup(held.groupBy(*on)).applyInArrow(rank, f"query {kind}, ids array<{kind}>, scores array<double>")
        # Several tables may find the same vector.
        found = near.select("query", F.inline(F.arrays_zip("ids", "scores"))).groupBy("query", F.col("ids").alias("id")).agg(F.max("scores").alias("score"))
        rank_of = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank_of).filter(F.col("rank") <= k)

    best = stored(search(placed), "nearest")
    enough = best.filter(F.col("rank") == k).select("query")
    short = stored(rows.filter("asks").select("id").join(enough.withColumnRenamed("query", "id"), "id", "left_anti"), "short")
    if not short.isEmpty():
        whole = lambda ids, asks: ids.select("id", F.lit(0).alias("table"), F.lit(0).alias("bucket"), F.lit(asks).alias("asks"))
        best = best.join(enough, "query", "left_semi").unionByName(search(whole(rows, False).unionByName(whole(short, True))))
    return best.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
