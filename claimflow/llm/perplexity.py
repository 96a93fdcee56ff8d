"""Text quality by the perplexity of an n-gram model of trusted text.

The model is over bytes, with interpolated modified Kneser-Ney smoothing: longer contexts count as far
as they were seen, and shorter ones by how many different contexts a byte follows, not how often.  It
is built from the n-gram counts of all trusted texts by joins on the context, so a table of any length can be
counted.  The model grows with the number of different n-grams, far less than with the texts.

The model is sent to every task, which counts its documents' n-grams and looks
them up there, shard by shard.  A document is good if its perplexity is at most a high quantile of that of
trusted texts in its language.  These are left out of the model, which knows its own texts too well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import COUNTED_BYTES, blocks, bound_batches
from claimflow.session import stored

ORDER = 5
SHARDS = 8
#: Toxic texts in good prose are hardly more surprising than others. This quantile flags half of them and
#: 5 percent of the clean ones; 0.98 flags 16 and 3 percent.
QUANTILE = 0.96
#: One in so many trusted texts is left out of the model.
LEFT_OUT = 5
#: Rows of the table of hashed keys that is sent to every task, each with 64 marks.
MARK_ROWS = 1 << 18


def _grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte, in one number with its last byte lowest. Before a text it is 0."""
    out = data.astype(np.int64)
    for back in range(1, order):
        part = np.roll(data, back).astype(np.int64)
        for i in range(back):
            edge = offsets[:-1] + i
            part[edge[edge < len(data)]] = 0
        out |= part << (8 * back)
    return out


@dataclass(frozen=True)
class Shard:
    """Log-probabilities of the n-grams of one shard, and what a context leaves for unseen bytes."""

    grams: np.ndarray
    logs: np.ndarray


def _smoothed(grams: DataFrame, order: int) -> DataFrame:
    """Probabilities of ``gram`` (with its ``n``) by interpolated modified Kneser-Ney, for every order.

    Returns ``size``, ``gram``, ``p`` and ``left``, what the gram as a context leaves to shorter ones.
    """
    counts = {order: grams}
    for size in range(order - 1, 0, -1):
        mask = F.lit((1 << (8 * size)) - 1)
        # How many different bytes come before a shorter n-gram.
        counts[size] = counts[size + 1].groupBy(F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.count("*").alias("n"))
    shorter = None
    out = []
    for size in range(1, order + 1):
        counted = counts[size].withColumn("context", F.shiftright("gram", 8))
        seen = {r["n"]: r["count"] for r in counted.filter("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cut = [min(max(c, 0.05), i) for i, c in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]
        less = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        contexts = counted.groupBy("context").agg(F.sum("n").alias("total"), F.sum(less).alias("taken"))
        joined = counted.join(contexts, "context")
        if shorter is None:
            below = F.lit(1 / 256)
        else:
            mask = F.lit((1 << (8 * (size - 1))) - 1)
            joined = joined.withColumn("end", F.col("gram").bitwiseAND(mask)).join(shorter.select(F.col("gram").alias("end"), F.col("p").alias("below")), "end")
            below = F.col("below")
        p = (F.col("n") - less + F.col("taken") * below) / F.col("total")
        shorter = stored(joined.select("gram", p.alias("p")), f"order-{size}")
        out.append(shorter.select(F.lit(size).alias("size"), "gram", "p"))
        out.append(contexts.select(F.lit(-size).alias("size"), F.col("context").alias("gram"), (F.col("taken") / F.col("total")).alias("p")))
    both = out[0]
    for part in out[1:]:
        both = both.unionByName(part)
    return both


def learn_trusted(trusted: DataFrame, text: str = "text", order: int = ORDER) -> list[dict[int, Shard]]:
    """The model of all trusted texts in shards, each with the n-grams of every order that fall into it."""
    bound_batches(trusted.sparkSession)
    texts = trusted.select(F.col(text).alias("text")).filter("text <> ''")

    def count(batches):
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text"), COUNTED_BYTES):
                found, n = np.unique(_grams(data, offsets, order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["gram", "n"])

    grams = stored(texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    if grams.isEmpty():
        return []
    model = _smoothed(grams, order).withColumn("shard", F.pmod("gram", F.lit(SHARDS)))
    held = stored(model, "model")
    shards = []
    for i in range(SHARDS):
        part = held.filter(F.col("shard") == i).select("size", "gram", F.log("p").cast("float").alias("p")).toPandas().sort_values(["size", "gram"])
        shards.append({int(s): Shard(g["gram"].to_numpy(), g["p"].to_numpy()) for s, g in part.groupby("size")})
    return shards


def _look_up(grams: np.ndarray, shards: list[dict[int, Shard]], size: int) -> np.ndarray:
    """Logarithms of the grams of one order, nan where it has none, joined shard by shard."""
    out = np.full(len(grams), np.nan, np.float32)
    where = grams % SHARDS
    for i, shard in enumerate(shards):
        if size in shard:
            rows = np.flatnonzero(where == i)
            at = np.minimum(np.searchsorted(shard[size].grams, grams[rows]), len(shard[size].grams) - 1)
            out[rows] = np.where(shard[size].grams[at] == grams[rows], shard[size].logs[at], np.nan)
    return out


def _log_probabilities(grams: np.ndarray, shards: list[dict[int, Shard]], order: int) -> np.ndarray:
    """The longest known end of each gram, with what the longer contexts leave to it."""
    out, open_, left = np.zeros(len(grams), np.float32), np.arange(len(grams)), np.zeros(len(grams), np.float32)
    for size in range(order, 0, -1):
        own = grams[open_] & ((1 << (8 * size)) - 1)
        found = _look_up(own, shards, size)
        known = ~np.isnan(found)
        out[open_[known]] = found[known] + left[open_[known]]
        open_, own = open_[~known], own[~known]
        if not len(open_):
            return out
        left[open_] += np.nan_to_num(_look_up(own >> 8, shards, -size))
    out[open_] = left[open_] - np.log(np.float32(256))
    return out


def score_documents(docs: DataFrame, shards: list[dict[int, Shard]], key: str = "doc_id", text: str = "text", language: str = "lang", order: int = ORDER) -> DataFrame:
    """One row per document: its key, ``lang`` and ``perplexity`` per byte, null without text or model."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(shards)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang"))

    def score(batches):
        model = shared.value
        for batch in batches:
            out = np.full(len(batch), np.nan)
            for row, data, offsets in blocks(batch.column("text"), COUNTED_BYTES):
                found, which = np.unique(_grams(data, offsets, order), return_inverse=True)
                passed = np.concatenate([[0.0], np.cumsum(_log_probabilities(found, model, order)[which], dtype=np.float64)])
                n = np.diff(offsets)
                filled = np.flatnonzero(n) if model else []
                out[row + np.asarray(filled, int)] = np.exp(-(passed[offsets[1:]] - passed[offsets[:-1]])[filled] / n[filled])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("lang"), pa.array(out, from_pandas=True)], ["key", "lang", "perplexity"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, lang string, perplexity double").withColumnRenamed("key", key)


def trusted_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` of the documents whose key ``trusted`` has.

    Texts are picked by marks of the hashed keys, a table that stays small, so they need not be shuffled.
    Keys that share a mark by chance are found first, without their texts, and left out.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key is not null")
    keys = trusted.select(F.col(key).alias("key")).distinct()
    by_chance = stored(_marked(texts.select("key"), keys).join(keys, "key", "left_anti").distinct(), "marked_by_chance")
    # Not an anti-join: where these keys are too many to broadcast, Spark would shuffle all texts for it before the marks are seen.
    found = _marked(texts, keys).join(by_chance.withColumn("by_chance", F.lit(True)), "key", "left")
    return found.filter("by_chance is null").select("key", "text")


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows with one of the keys, and few others."""
    hashed = F.xxhash64(F.col("key").cast(rows.schema["key"].dataType))
    row, place = F.pmod(hashed, F.lit(MARK_ROWS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    marks = keys.groupBy(row.alias("row")).agg(F.bit_or(mark).alias("marks"))
    return rows.withColumn("row", row).join(F.broadcast(marks), "row").filter(F.getbit("marks", place) == 1).select(*rows.columns)


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """One row per document: its key, ``lang``, ``perplexity``, ``threshold`` and ``good``.

    ``trusted`` holds the keys of documents known to be good.  The threshold is the ``quantile`` of the
    perplexity of those that the model was not taught with, in the document's language; languages
    without such texts use that of all.  If none was left out, all trusted texts count.  A document without text has no perplexity and isn't good.
    """
    left_out = F.pmod(F.xxhash64(F.col(key), F.lit("left out")), F.lit(LEFT_OUT)) == 0
    known = trusted_texts(docs.filter(~left_out), trusted, key, text)
    scored = stored(score_documents(docs, learn_trusted(known), key, text, language), "perplexity")
    sure = scored.join(trusted.select(key).distinct(), key, "left_semi")
    edge = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("edge")
    every = sure.filter(left_out).agg(edge).head()["edge"]
    if every is None:
        every = sure.agg(edge).head()["edge"]
    else:
        sure = sure.filter(left_out)
    # Dealt out once more right before the join, so that adaptive execution can split a common language.
    edges = sure.filter("lang is not null").groupBy("lang").agg(edge).repartition("lang")
    threshold = F.coalesce("edge", F.lit(every).cast("double"))
    return scored.join(edges, "lang", "left").select(
        key, "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("good")
    )
