"""Documents whose sets of word shingles are alike, found exactly in the metric space of Jaccard distance.

1.  Every document names its first shingles in one order for all: as many as it can lose and still be
    alike, and one more.  Two like documents name a common one.  A share of all shingles, picked by
    their hash, come first in that order, and the rarest of them before all, so that few documents
    name the same shingle without cause; only that share has to be counted.  It is larger than the
    share that a document names, so that each can do without its frequent shingles.
2.  The first document of each named shingle is a pivot.  It gathers the documents that name the
    shingle, so like documents always meet at a pivot.
3.  Within a pivot's region, further pivots divide the documents into Voronoi regions.  Who lies
    closest to one pivot, but by the triangle inequality could be like a document of another, is
    copied there too.  Regions are divided again until they are small or no longer shrink, and then
    compared in full, except for documents that are connected already.

Documents with equal sets are joined before all this.  A region that is too large for a task is cut
into blocks, and each two blocks are joined in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from claimflow.llm.byte_text import ASCII_LOWER, SYMBOLS, SpanHasher, blocks, bound_batches, mix, word_spans
from claimflow.operators.graph import connected_components
from claimflow.session import stored

WORDS = 3
ALIKE = 90
REGION_SHINGLES = 1_000_000
SMALL = 32
PIVOTS = 8
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def counted_below(alike: int) -> int:
    """Shingles with a hash below this come first and are counted: five for every three that are named."""
    return min(-(2**63) + 2**64 * (100 - alike) // 60, 2**63 - 1)


class Shingler:
    """Distinct shingles of texts as 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words, self.hasher = words, SpanHasher()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each shingle, sorted by both. A text of fewer words is one shingle."""
        starts, ends, owner = word_spans(~_BLANK[data], offsets)
        words = self.hasher(SYMBOLS[ASCII_LOWER[data]], starts, ends)
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        k, n = self.words, len(words)
        with np.errstate(over="ignore"):
            joined = np.zeros(n, np.uint64)
            left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
            for i in range(k):
                there = np.flatnonzero(left > i)
                joined[there] = mix(joined[there] + np.uint64(i + 1) + words[there + i])
        first = np.zeros(n, bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        whole = (left >= k) | first
        owner, joined = owner[whole], joined[whole].view(np.int64)
        order = np.lexsort((joined, owner))
        owner, joined = owner[order], joined[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (joined[1:] != joined[:-1])
        return owner[new], joined[new]


def _profiles(texts: DataFrame, words: int, alike: int) -> DataFrame:
    """Per document its key, ``same`` (a digest of the text), ``n`` shingles, ``a`` and ``b`` (which
    agree for equal sets), ``most`` that it may name, and those to choose from, of which ``counted``
    are counted."""
    edge = counted_below(alike)

    def profile(batches):
        shingles = Shingler(words)
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                size = len(offsets) - 1
                owner, found = shingles(data, offsets)
                n = np.bincount(owner, minlength=size)
                first = np.cumsum(n) - n
                filled = first[n > 0]
                a, b = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
                if len(found):
                    a[n > 0] = np.add.reduceat(mix(found.view(np.uint64)), filled)
                    b[n > 0] = np.bitwise_xor.reduceat(mix(found.view(np.uint64) + np.uint64(1)), filled)
                most = n - (n * alike + 99) // 100 + (n > 0)
                counted = np.bincount(owner[found < edge], minlength=size)
                named = np.maximum(counted, most)
                taken = np.arange(len(found)) - first[owner] < named[owner]
                part = batch.slice(row, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        part.column("same"),
                        pa.array(n, pa.int64()),
                        pa.array(a.view(np.int64)),
                        pa.array(b.view(np.int64)),
                        pa.array(most, pa.int64()),
                        pa.array(counted, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(named)]), pa.int32()), pa.array(found[taken])),
                    ],
                    ["key", "same", "n", "a", "b", "most", "counted", "named"],
                )

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(profile, f"key {kind}, same string, n long, a long, b long, most long, counted long, named array<long>")


def _regions(classes: DataFrame) -> DataFrame:
    """Which documents (``row``, ``n``) meet at which ``pivot``.

    Shingles that only one document has come first and bring no one together, so it is enough to know
    how many of them there are."""
    low = (F.col("at") < F.col("counted")).cast("long")
    # One number for the document and whether the shingle is a counted one keeps the largest shuffle small.
    could = classes.select("row", "counted", F.posexplode("named").alias("at", "shingle")).select("shingle", (F.col("row") * 2 + low).alias("code"))
    lists = could.groupBy("shingle").agg(F.min("code").alias("pivot"), F.count("*").alias("rows")).filter("rows > 1")
    shared = could.join(stored(lists, "pivots"), "shingle").select(
        F.shiftright("code", 1).alias("row"), (F.col("code") % 2).alias("low"), F.shiftright("pivot", 1).alias("pivot"), "rows", "shingle"
    )
    own = W.partitionBy("row")
    met, turn = F.sum("low").over(own), F.row_number().over(own.orderBy(F.desc("low"), "rows", "shingle"))
    return (
        shared.withColumns({"met": met, "turn": turn})
        .join(classes.select("row", "n", "most", "counted"), "row")
        .filter((F.col("low") == 0) | (F.col("turn") + F.col("counted") - F.col("met") <= F.col("most")))
        .select("pivot", "row", "n")
        .distinct()
    )


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def shingle(batches):
        shingles = Shingler(words)
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                size = len(offsets) - 1
                owner, found = shingles(data, offsets)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, size), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))], ["row", "shingles"]
                )

    return texts.select("row", "text").mapInArrow(shingle, "row long, shingles array<long>")


class Region:
    """Links between the sets of one region, as many as connect what is alike."""

    def __init__(self, flat: np.ndarray, offsets: np.ndarray, alike: int) -> None:
        _, self.flat = np.unique(flat, return_inverse=True)
        self.offsets, self.alike, self.reach = offsets, alike, 1 - alike / 100
        self.sizes = np.diff(offsets)
        self.group = np.arange(len(self.sizes))
        self.links: list[tuple[int, int]] = []
        self.mark = np.zeros(int(self.flat.max(initial=-1)) + 1, bool)

    def distances(self, pivot: int, to: np.ndarray) -> np.ndarray:
        """Distances from one set to others; links those that are alike."""
        own = self.flat[self.offsets[pivot] : self.offsets[pivot + 1]]
        self.mark[own] = True
        sizes = self.sizes[to]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1]) + np.repeat(self.offsets[to] - (ends - sizes), sizes)
        both = np.add.reduceat(self.mark[self.flat[where]], ends - sizes, dtype=np.int64)
        self.mark[own] = False
        either = sizes + len(own) - both
        for other in to[100 * both >= self.alike * either]:
            if self.group[other] != self.group[pivot]:
                self.links.append((pivot, int(other)))
                self.group[self.group == self.group[other]] = self.group[pivot]
        return 1 - both / either

    def join(self, members: np.ndarray) -> None:
        if len(members) > SMALL:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            far = np.stack([self.distances(p, members) for p in pivots])
            near = far <= far.min(axis=0) + 2 * self.reach + 1e-9
            if near.sum() < 2 * len(members):
                for held in near:
                    if 1 < held.sum() < len(members):
                        self.join(members[held])
                    elif held.all():
                        self.compare(members)
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        for i, one in enumerate(members):
            others = members[i + 1 :]
            a, b = self.sizes[one], self.sizes[others]
            others = others[(self.group[others] != self.group[one]) & (100 * np.minimum(a, b) >= self.alike * np.maximum(a, b))]
            if len(others):
                self.distances(one, others)


def _links(regions: DataFrame, alike: int) -> DataFrame:
    def join(batches):
        for batch in batches:
            held = batch.column("held")
            u, v = [], []
            for i in range(len(held)):
                part = held[i].values
                rows, sets = part.field("row").to_numpy(), part.field("shingles")
                offsets = sets.offsets.to_numpy().astype(np.int64)
                region = Region(sets.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0], alike)
                region.join(np.arange(len(rows)))
                u += [int(rows[a]) for a, _ in region.links]
                v += [int(rows[b]) for _, b in region.links]
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return regions.select("held").mapInArrow(join, "u long, v long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, alike: int = ALIKE) -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the least key of the documents
    that it is connected with by links.

    Two documents are linked if their common shingles are at least ``alike`` percent of all shingles
    of both.  A-Z count as a-z.  A text of fewer than ``words`` words is one shingle.  Null texts and
    texts without words have none, and stand alone.  Repeated keys keep a row each.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("same", F.md5("text"))
    profiles = stored(_profiles(texts, words, alike).withColumn("row", F.monotonically_increasing_id()), "profiles")
    first = F.min_by(F.struct("row", "key", "same", "most", "counted", "named"), "row").alias("first")
    classes = stored(profiles.filter("n > 0").groupBy("a", "b", "n").agg(first), "classes")
    members = stored(_regions(classes.select("n", "first.*")), "regions")
    cuts = members.groupBy("pivot").agg(F.ceil(F.sum("n") / REGION_SHINGLES).cast("int").alias("cuts"), F.count("*").alias("rows"))
    own = F.pmod(F.xxhash64("row"), F.col("cuts")).cast("int")
    placed = (
        members.join(cuts.filter("rows > 1"), "pivot")
        .select("pivot", "row", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
        .select("pivot", "row", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    needed = members.select("row").distinct().join(classes.select("first.row", "first.key", "first.same"), "row")
    held = texts.hint("merge").join(needed.withColumnRenamed("key", "its"), "same").filter(F.col("key").eqNullSafe(F.col("its"))).dropDuplicates(["same"])
    sets = stored(_sets(held, words), "sets")
    regions = placed.join(sets, "row").groupBy("pivot", "i", "j").agg(F.collect_list(F.struct("row", "shingles")).alias("held"))
    links = stored(_links(regions, alike), "links")
    # Stored tables come to a join undivided, so that adaptive execution can split what is frequent.
    joined = stored(connected_components(links.select(F.col("u").cast("string").alias("u"), F.col("v").cast("string").alias("v"))), "joined")
    grouped = stored(
        profiles.select("key", "row", "n", "a", "b")
        .join(classes.select("a", "b", "n", F.col("first.row").alias("node")), ["a", "b", "n"], "left")
        .withColumn("node", F.coalesce("node", "row").cast("string"))
        .join(joined, "node", "left")
        .select("key", "n", F.coalesce("component", "node").alias("component")),
        "components",
    )
    least = stored(grouped.groupBy("component").agg(F.min("key").alias("least")), "names")
    return grouped.join(least, "component").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("least").alias("component_id"))
