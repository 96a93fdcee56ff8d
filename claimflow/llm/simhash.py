"""Near copies by SimHash fingerprints that differ in few bits, found by the pigeonring principle.

1.  A document's fingerprint has a bit set where more than half of the hashes of its word shingles do.
2.  The 64 bits are cut into a ring of segments, one more than bits may differ.  If two fingerprints
    are close enough, then from some segment on, the first segment is equal, the first two differ in
    one bit at most, the first three in two, and so on around the ring.
3.  So fingerprints meet by two neighbouring segments: each visits the place of its own bits, and those
    with one more bit set in the second segment.  What meets there must keep the budget of every longer
    chain before all 64 bits are compared.

Equal fingerprints are one from step 2 on.  At a place, each fingerprint that is linked to an earlier
one leaves the rest, so a crowd of near copies costs one comparison each and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import ASCII_LOWER, blocks, bound_batches, word_spans
from claimflow.operators.graph import connected_components
from claimflow.session import stored

WORDS = 4
DIFFERENT = 4
SEED = 42
#: Fingerprints of one place that a task compares at once; more are cut into parts that meet in pairs.
PART = 20_000
_HASHED = 1 << 16
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every shingle, a bounded number at a time."""
    starts, ends, owner = word_spans(~_BLANK[data], offsets)
    if not len(starts):
        return
    # Each word with one blank behind it, so that every shingle is one slice.
    keep = ~_BLANK[data]
    inside = np.concatenate([[0], np.cumsum(keep)])
    number = np.arange(len(starts))
    starts, ends = inside[starts] + number, inside[ends] + number
    joined = np.full(ends[-1] + 1, 0x20, np.uint8)
    place = np.ones(len(joined), bool)
    place[ends] = False
    joined[place] = ASCII_LOWER[data[keep]]
    spelled = joined.tobytes()
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    left = np.repeat(np.cumsum(counts), counts) - number
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    begin = np.flatnonzero((left >= words) | first)
    end = ends[begin + np.minimum(left[begin], words) - 1]
    one = xxhash.xxh64_intdigest
    for i in range(0, len(begin), _HASHED):
        spans = zip(starts[begin[i : i + _HASHED]].tolist(), end[i : i + _HASHED].tolist())
        found = np.fromiter((one(spelled[a:b], SEED) for a, b in spans), np.uint64)
        yield owner[begin[i : i + _HASHED]], found


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """One row per document: ``key`` and ``fingerprint``, a long; 0 for texts without words."""
    bound_batches(docs.sparkSession)

    def mark(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                size = len(offsets) - 1
                votes, n = np.zeros((size, 64), np.int64), np.zeros(size, np.int64)
                for owner, found in _hashes(data, offsets, words):
                    bits = np.unpackbits(found.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                    new = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                    votes[owner[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
                    n += np.bincount(owner, minlength=size)
                marks = np.packbits(2 * votes > n[:, None], axis=1).view(">u8").astype(np.uint64).ravel()
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, size), pa.array(marks.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(mark, f"key {kind}, fingerprint long")


class Ring:
    """The segments of a fingerprint: one more than ``different`` bits, so that some chain stays within
    budget from its first segment on."""

    def __init__(self, different: int) -> None:
        self.different = different
        edges = [64 * i // (different + 1) for i in range(different + 2)]
        self.edges, self.widths = edges[:-1], [b - a for a, b in zip(edges, edges[1:])]

    def turned(self, marks: np.ndarray, start: int) -> np.ndarray:
        """With segment ``start`` in the lowest bits and the next ones above it."""
        by = np.uint64(self.edges[start])
        return (marks >> by) | (marks << (np.uint64(64) - by)) if by else marks

    def reach(self, start: int, segments: int) -> np.uint64:
        """The bits of a chain in a turned fingerprint."""
        return np.uint64((1 << sum(self.widths[(start + i) % len(self.widths)] for i in range(segments))) - 1)

    def visits(self, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Places, the numbers of the fingerprints that visit them, and whether they are at home there."""
        every = np.arange(len(marks))
        for start in range(len(self.widths)):
            own = self.turned(marks, start) & self.reach(start, 2)
            number = lambda low: (low * np.uint64(len(self.widths)) + np.uint64(start)).view(np.int64)
            yield number(own), every, True
            first = self.widths[start]
            for bit in range(first, first + self.widths[(start + 1) % len(self.widths)]):
                unset = np.flatnonzero((own >> np.uint64(bit)) & np.uint64(1) == 0)
                yield number(own[unset] | np.uint64(1 << bit)), unset, False

    def links(self, place: int, marks: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
        """As many links between the fingerprints at a place as connect those that are close."""
        start = place % len(self.widths)
        turned = self.turned(marks, start)
        budgets = [(self.reach(start, n), n - 1) for n in range(3, len(self.widths))] + [(np.uint64(2**64 - 1), self.different)]
        found = []
        # Visitors of a place meet those at home there, and each other elsewhere.
        apart = [np.flatnonzero(home), np.flatnonzero(~home)]
        while len(apart[0]):
            reached, apart[0] = [int(apart[0][0])], apart[0][1:]
            while reached:
                one = reached.pop()
                for side in (0, 1) if home[one] else (0,):
                    near = np.arange(len(apart[side]))
                    differ = turned[apart[side]] ^ turned[one]
                    for mask, most in budgets:
                        kept = np.bitwise_count(differ & mask) <= most
                        near, differ = near[kept], differ[kept]
                    if len(near):
                        linked = apart[side][near].tolist()
                        apart[side] = np.delete(apart[side], near)
                        found += [(one, other) for other in linked]
                        reached += linked
        return found


def close_fingerprints(marks: DataFrame, different: int = DIFFERENT) -> DataFrame:
    """Links ``u``, ``v`` that connect the distinct ``fingerprint`` values which differ in at most
    ``different`` bits, directly or by way of others."""
    ring = Ring(different)

    def visit(batches):
        for batch in batches:
            column = batch.column("fingerprint")
            own = column.to_numpy().view(np.uint64)
            for place, who, home in ring.visits(own):
                yield pa.RecordBatch.from_arrays([pa.array(place), column.take(pa.array(who)), pa.array(np.full(len(who), home))], ["place", "mark", "home"])

    def compare(batches):
        for batch in batches:
            u, v = [], []
            for place, held in zip(batch.column("place").to_pylist(), batch.column("held")):
                values = held.values
                own = values.field("mark").to_numpy()
                for a, b in ring.links(place, own.view(np.uint64), values.field("home").to_numpy(zero_copy_only=False)):
                    u.append(own[a])
                    v.append(own[b])
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    visits = marks.select("fingerprint").mapInArrow(visit, "place long, mark long, home boolean")
    met = visits.groupBy("place").agg(F.count("*").alias("rows"), F.count_if("home").alias("homes")).filter("rows > 1 and homes > 0")
    parts = stored(met.select("place", F.ceil(F.col("rows") / PART).cast("int").alias("cuts")), "places")
    own = F.pmod(F.xxhash64("mark"), F.col("cuts")).cast("int")
    placed = visits.join(parts, "place").select("place", "mark", "home", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
    regions = placed.groupBy("place", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list(F.struct("mark", "home")).alias("held"))
    return regions.select("place", "held").mapInArrow(compare, "u long, v long").distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, different: int = DIFFERENT) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hex digits) and ``component_id``, the least key
    of the documents that it is connected with by fingerprints that differ in at most ``different`` bits.

    A-Z count as a-z.  A text of fewer than ``words`` words is one shingle.  Texts that are null or have
    no words get fingerprint zero, which links like any other.  Repeated keys keep a row each; rows
    without a key are grouped too, but never name a group that has a key.
    """
    marked = stored(fingerprints(docs, key, text, words), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "classes")
    links = stored(close_fingerprints(classes, different), "links")
    joined = connected_components(links.select(F.col("u").cast("string").alias("u"), F.col("v").cast("string").alias("v")))
    node = F.col("fingerprint").cast("string")
    grouped = stored(
        classes.join(joined, node == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", node).alias("component")), "components"
    )
    # Stored tables come to a join undivided, so that adaptive execution can split what is frequent.
    names = stored(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "names")
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "named")
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), written.alias("fingerprint"), "component_id")
