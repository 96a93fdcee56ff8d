"""Passages that documents took from earlier ones, found by runs of equal lines and aligned with them.

A line ends at a line break or with a sentence; one of under ``LINE_WORDS`` words belongs to the next,
since such lines recur by chance.  Documents meet by runs of neighbouring lines: from each line on, and
back from each line, the shortest run that has enough words.  A run names the first document that has
it whole, and its place there.  Every longer passage that two documents share is made of such runs.

Each document is aligned with each of its earlier ones by patience: runs that occur once in both anchor
the alignment, and what lies between is aligned likewise.  Aligned runs that follow one another make
the common blocks, which are deleted.  Runs outside the common order are passages that were moved or
repeated, and each of these is a block of its own.  The first copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import SYMBOLS, SpanHasher, blocks, bound_batches, word_spans
from claimflow.session import stored

LINE_WORDS = 4
BLOCK_WORDS = 20
LAST = 2**63 - 1
_BLOCKS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def _lines(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher | None = None):
    """Of each line: its text's number, first byte, number of words, place in the text and first word;
    with a hasher also a hash of every word."""
    starts, ends, owner = word_spans(~_BLANK[data], offsets)
    if not len(starts):
        return owner, starts, starts, starts, starts, None
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | _STOP[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, len(starts)))
    joins = np.concatenate([[False], (words[:-1] < LINE_WORDS) & (owner[first[1:]] == owner[first[:-1]])])
    first = first[~joins]
    last = np.append(first[1:], len(starts)) - 1
    of = owner[first]
    counts = np.bincount(of, minlength=len(offsets) - 1)
    spelled = hasher(SYMBOLS[data], starts, ends) if hasher else None
    return of, starts[first], last - first + 1, np.arange(len(of)) - (np.cumsum(counts) - counts)[of], first, spelled


def _runs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, least: int):
    """Of the shortest runs of lines with ``least`` words from each line on and back from each line:
    their text's number, first and last line, and a hash of their words, whatever blanks are between."""
    of, _, words, at, first, spelled = _lines(data, offsets, hasher)
    if not len(of):
        return of, of, of, of
    here = np.arange(len(of))
    passed = np.concatenate([[0], np.cumsum(words)])
    stop = np.searchsorted(passed, passed[:-1] + least)
    start = np.searchsorted(passed, passed[1:] - least, side="right") - 1
    onward = stop <= np.searchsorted(of, of, side="right")
    back = (start >= here - at) & (stop[start] != here + 1)
    a, b = np.concatenate([here[onward], start[back]]), np.concatenate([stop[onward] - 1, here[back]])
    return of[a], at[a], at[b], hasher(spelled, first[a], first[b] + words[b]).view(np.int64)


def patience(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Align two texts by the (place here, place there) of their equal lines, in order of both.

    Lines with one partner on both sides anchor the alignment, in their longest common order.  What
    lies between two anchors is aligned likewise, where other lines may have become unique.
    """
    found, work = [], [pairs]
    while work:
        pairs = work.pop()
        here, there = {}, {}
        for a, b in pairs:
            here[a] = here.get(a, 0) + 1
            there[b] = there.get(b, 0) + 1
        ends, chain, before = [], [], {}
        for a, b in sorted(p for p in pairs if here[p[0]] == there[p[1]] == 1):
            i = bisect_left(ends, b)
            ends[i : i + 1], chain[i : i + 1] = [b], [(a, b)]
            before[a, b] = chain[i - 1] if i else None
        step, anchors = chain[-1] if chain else None, []
        while step:
            anchors.append(step)
            step = before[step]
        if not anchors:
            if pairs:  # only repeated lines: take them in order
                a = b = -1
                for p in sorted(pairs):
                    if p[0] > a and p[1] > b:
                        a, b = p
                        found.append(p)
            continue
        found += anchors
        anchors.reverse()
        rest = sorted(set(pairs) - set(anchors))
        gaps: dict[int, list[tuple[int, int]]] = {}
        for a, b in rest:
            i = bisect_left(anchors, (a, b))
            if (i == 0 or (anchors[i - 1][0] < a and anchors[i - 1][1] < b)) and (i == len(anchors) or (a < anchors[i][0] and b < anchors[i][1])):
                gaps.setdefault(i, []).append((a, b))
        work += gaps.values()
    return sorted(found)


def common_blocks(runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """First and last line of the blocks that a text has in common with an earlier one, from the runs of
    lines (first, last, first one there) that both have."""
    last = {}
    for first, end, there in runs:
        last[first, there] = max(end, last.get((first, there), end))
    aligned = patience(sorted(last))
    blocks: list[tuple[int, int]] = []
    # What was moved stands on other diagonals, each in its own order.
    for first, there in [*aligned, *sorted(last.keys() - set(aligned), key=lambda p: (p[1] - p[0], p[0]))]:
        if blocks and blocks[-1][0] <= first <= blocks[-1][1] + 1:
            blocks[-1] = (blocks[-1][0], max(blocks[-1][1], last[first, there]))
        else:
            blocks.append((first, last[first, there]))
    return blocks


def shared_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = BLOCK_WORDS) -> DataFrame:
    """Per document with blocks to delete: ``key`` as a whole number, ``blocks`` (first and last line)
    and ``earlier`` (keys of the documents that had them before)."""
    bound_batches(docs.sparkSession)

    def runs(batches):
        hasher = SpanHasher()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, offsets in blocks(batch.column("text")):
                of, first, last, run = _runs(data, offsets, hasher, least)
                columns = [run, keys[row + of], first.astype(np.int32), last.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "key", "first", "last"])

    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"), F.col(text).alias("text"))
    found = stored(texts.mapInArrow(runs, "run long, key long, first int, last int"), "runs")
    first = F.min(F.struct("key", "first"))
    owners = found.groupBy("run").agg(first.alias("own"), F.max("key").alias("latest")).filter("own.key < latest").select("run", F.col("own.key").alias("owner"), F.col("own.first").alias("there"))
    shared = found.join(stored(owners, "owners"), "run").filter("owner < key").groupBy("key", "owner").agg(F.collect_list(F.struct("first", "last", "there")).alias("runs"))

    def align(batches):
        for batch in batches:
            found = []
            for runs in batch.column("runs"):
                held = runs.values
                found.append([{"first": a, "last": b} for a, b in common_blocks(list(zip(*(held.field(n).to_pylist() for n in ("first", "last", "there")))))])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("owner"), pa.array(found, _BLOCKS)], ["key", "owner", "blocks"])

    aligned = shared.mapInArrow(align, "key long, owner long, blocks array<struct<first int, last int>>")
    return aligned.groupBy("key").agg(F.flatten(F.collect_list("blocks")).alias("blocks"), F.sort_array(F.collect_set("owner")).alias("earlier"))


def delete_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the blocks of ``least`` words or more that earlier documents have too, with
    ``n_deleted`` (words) and ``earlier`` (the keys of those documents) in place of columns so named.

    Documents are ordered by ``key``, a whole number; those without one come last.  Rows with the same
    key don't count as earlier for each other.  Other texts stay as they are, null and empty ones too;
    one that is nothing but shared blocks becomes empty.
    """
    cuts = stored(shared_blocks(docs, key, text, least), "cuts").withColumnsRenamed({"key": "__key", "blocks": "__blocks", "earlier": "__earlier"})
    kept = docs.drop("n_deleted", "earlier")
    joined = kept.hint("merge").join(cuts, F.coalesce(F.col(key).cast("long"), F.lit(LAST)) == F.col("__key"), "left").drop("__key")
    schema = joined.withColumn("__n", F.lit(0).cast("long")).drop("__blocks").schema

    def cut(batches):
        for batch in batches:
            texts, blocked = batch.column(text), batch.column("__blocks")
            deleted = np.zeros(len(texts), np.int64)
            new = {}
            for i in np.flatnonzero(blocked.is_valid().to_numpy(zero_copy_only=False)):
                for _, data, offsets in blocks(texts.slice(i, 1)):
                    _, starts, words, *_ = _lines(data, offsets)
                    keep = np.ones(len(data), bool)
                    gone = np.zeros(len(starts), bool)
                    for b in blocked[i].as_py():
                        gone[b["first"] : b["last"] + 1] = True
                        keep[starts[b["first"]] : starts[b["last"] + 1] if b["last"] + 1 < len(starts) else len(data)] = False
                    new[int(i)] = data[keep].tobytes().decode() if not gone.all() else ""
                    deleted[i] = words[gone].sum()
            if new:
                column = texts.to_pylist()
                for i, t in new.items():
                    column[i] = t
                texts = pa.array(column, texts.type)
            names = [n for n in batch.schema.names if n != "__blocks"]
            yield pa.RecordBatch.from_arrays([*(texts if n == text else batch.column(n) for n in names), pa.array(deleted)], [*names, "__n"])

    return joined.mapInArrow(cut, schema).withColumnsRenamed({"__n": "n_deleted", "__earlier": "earlier"})
