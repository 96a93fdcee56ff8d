"""Phrases whose words stand together more often than they would by chance, from a suffix tree of words.

The tree is never held whole.  It is cut off below the longest phrase, and built in groups:

1.  Words are counted.  Those too rare for a phrase end every suffix that meets them.
2.  Prefixes of two words are counted likewise.  A prefix that too many suffixes start with is divided
    into prefixes of one word more, until each fits into a group.
3.  Suffixes that go on after their prefix are dealt to groups, each within a task's memory: the group
    comes from the hash of the prefix, so all suffixes with that prefix meet.  Every group sorts its
    suffixes, which is its part of the tree, and a phrase's count is the total of the leaves below it.

Words are 64-bit hashes until the phrases are known.  A language is part of the hash, so each has a
tree of its own.  What steps 1 and 2 keep is known to tasks as tables of bits of a fixed size: a rare
word that they let through costs time, but never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from claimflow.llm.byte_text import ASCII_LOWER, SYMBOLS, SpanHasher, blocks, bound_batches, mix, word_spans
from claimflow.session import stored

LONGEST = 5
LEAST = 100
TOP = 2000
UNKNOWN = "und"
#: Suffixes that a group may hold, and the most that share one prefix in it.
GROUP = 1 << 20
PREFIX = GROUP // 4
#: The tables of bits have two to the power of this many.
BITS = 26
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_ENDS
_INSIDE[[0x20, 0x09]] = False


def joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of words."""
    out = np.zeros(len(words[0]), np.uint64)
    with np.errstate(over="ignore"):
        for i, word in enumerate(words, 1):
            out = mix(out + word + np.uint64(i))
    return out


class Bits:
    """A set of hashes that never misses one that it was made of, and seldom has others."""

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes``: a table with a long column ``hash``."""
        self.beyond = 64 - BITS
        at = F.shiftrightunsigned("hash", self.beyond)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(31).cast("int"))
        held = hashes.groupBy(F.shiftright(at, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (BITS - 5), np.uint32)
        self.bits[held.column("at").to_numpy()] = held.column("bits").to_numpy().astype(np.uint32)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(self.beyond)
        return (self.bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


class Words:
    """The words of a block of texts: where they are, their hashes, and whether the next one follows
    without an end of a sentence or line between."""

    hasher = SpanHasher()

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array) -> None:
        self.starts, self.ends, self.owner = word_spans(_INSIDE[data], offsets)
        self.lower = ASCII_LOWER[data]
        coded = languages.dictionary_encode()
        self.names, self.language = coded.dictionary, coded.indices.to_numpy()[self.owner]
        seeds = np.array([xxhash.xxh64_intdigest(name.encode()) for name in self.names.to_pylist()], np.uint64)
        if not len(self.starts):
            self.hashes, self.follows = np.zeros(0, np.uint64), np.zeros(0, bool)
            return
        with np.errstate(over="ignore"):
            self.hashes = mix(self.hasher(SYMBOLS[self.lower], self.starts, self.ends) + seeds[self.language])
        passed = np.concatenate([[0], np.cumsum(_ENDS[data])])
        self.follows = np.zeros(len(self.starts), bool)
        self.follows[:-1] = (self.owner[1:] == self.owner[:-1]) & (passed[self.starts[1:]] == passed[self.ends[:-1]])

    def after(self, n: int, values: np.ndarray | None = None) -> np.ndarray:
        """The hash (or other value) of the word ``n`` places on, 0 behind the last."""
        values = self.hashes if values is None else values
        out = np.zeros_like(values)
        out[: max(0, len(values) - n)] = values[n:]
        return out


def _per_block(texts: DataFrame, work: Callable[[Words], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                yield work(Words(data, offsets, batch.column("lang").slice(row, len(offsets) - 1)))

    return texts.mapInArrow(run, schema)


def _spelled(words: Words) -> pa.RecordBatch:
    """Distinct words with their counts, and the number of all words of each language."""
    hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
    lower = words.lower.tobytes()
    written = [lower[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    totals = np.bincount(words.language, minlength=len(words.names))
    language = np.concatenate([words.language[first], np.arange(len(totals))])
    return pa.RecordBatch.from_arrays(
        [
            words.names.take(pa.array(language)),
            pa.array(written + [None] * len(totals), pa.binary()).view(pa.string()),
            pa.array(np.concatenate([hashes.view(np.int64), np.zeros(len(totals), np.int64)])),
            pa.array(np.concatenate([n, totals]).astype(np.int64)),
        ],
        ["lang", "word", "hash", "n"],
    )


def _prefixes(texts: DataFrame, size: int, known: Bits, divided: Bits | None) -> DataFrame:
    """Counts of the prefixes of ``size`` words ``w1``, ``w2``... that only have known words, if the prefix
    of one word less is divided."""
    names = [f"w{i + 1}" for i in range(size)]

    def count(words: Words) -> pa.RecordBatch:
        good = known.has(words.hashes)
        whole = good.copy()
        for i in range(1, size):
            whole &= words.after(i - 1, words.follows) & words.after(i, good)
        at = np.flatnonzero(whole)
        if divided:
            at = at[divided.has(joined([words.hashes[at + i] for i in range(size - 1)]))]
        _, first, n = np.unique(joined([words.hashes[at + i] for i in range(size)]), return_index=True, return_counts=True)
        columns = [words.hashes[at[first] + i].view(np.int64) for i in range(size)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, n.astype(np.int64))], [*names, "n"])

    counted = _per_block(texts, count, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _hashed(prefixes: DataFrame) -> DataFrame:
    """The joint hash of each prefix, as tasks work it out."""
    names = prefixes.columns[:-1]

    def hash_rows(batches):
        for batch in batches:
            found = joined([batch.column(name).to_numpy().view(np.uint64) for name in names])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return prefixes.select(*names).mapInArrow(hash_rows, "hash long")


def _suffixes(texts: DataFrame, longest: int, pairs: Bits, divided: list[Bits], groups: int) -> DataFrame:
    """Per block and group, the suffixes that go on after their prefix: ``longest`` hashes each (0 where
    it ends early) and how often it occurs.  A group's number also says how long its prefixes are."""

    def deal(words: Words) -> pa.RecordBatch:
        goes_on = words.follows & pairs.has(joined([words.hashes, words.after(1)]))
        at = np.flatnonzero(goes_on)
        going, suffix = np.ones(len(at), bool), [words.hashes[at]]
        for i in range(1, longest):
            going &= words.after(i - 1, goes_on)[at]
            suffix.append(np.where(going, words.after(i)[at], np.uint64(0)))
        place, prefix = joined(suffix[:2]), np.full(len(at), 2)
        for size, prefixes in enumerate(divided, 2):
            more = (prefix == size) & prefixes.has(joined(suffix[:size]))
            prefix[more] += 1
            place[more] = joined([s[more] for s in suffix[: size + 1]])
        longer = np.flatnonzero((np.stack(suffix) != 0).sum(axis=0) > prefix)
        suffix = [s[longer] for s in suffix]
        group = (place[longer] % np.uint64(groups)).astype(np.int64) + groups * prefix[longer]
        _, first, n = np.unique(joined(suffix), return_index=True, return_counts=True)
        first, n = (x[np.argsort(group[first], kind="stable")] for x in (first, n))
        numbers, begin = np.unique(group[first], return_index=True)
        table = np.stack([*(s[first].view(np.int64) for s in suffix), n.astype(np.int64)], axis=1)
        ends = np.append(begin, len(first)) * (longest + 1)
        return pa.RecordBatch.from_arrays([pa.array(numbers), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table.ravel()))], ["group", "suffixes"])

    return _per_block(texts, deal, "group long, suffixes array<long>")


def _subtrees(suffixes: DataFrame, longest: int, least: int, groups: int) -> DataFrame:
    """``words`` and ``n`` of the phrases below the prefixes of every group."""

    def count(group: pa.Table) -> pa.Table:
        prefix = group.column("group")[0].as_py() // groups
        held = np.concatenate([c.flatten().to_numpy() for c in group.column("suffixes").chunks]).reshape(-1, longest + 1)
        held = held[np.lexsort(held[:, longest - 1 :: -1].T)]
        words, leaves = held[:, :longest], held[:, longest]
        new = np.zeros(len(held), bool)
        new[0] = True
        lists, totals = [], []
        for size in range(1, longest + 1):
            new[1:] |= words[1:, size - 1] != words[:-1, size - 1]
            if size > prefix:
                nodes = np.flatnonzero(new)
                n = np.add.reduceat(leaves, nodes)
                kept = (n >= least) & (words[nodes, size - 1] != 0)
                lists += words[nodes[kept], :size].tolist()
                totals.append(n[kept])
        return pa.table([pa.array(lists, pa.list_(pa.int64())), pa.array(np.concatenate(totals))], names=["words", "n"])

    return suffixes.groupBy("group").applyInArrow(count, "words array<long>, n long")


def count_phrases(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, as ``words``
    (hashes) and ``n``; and the table of words: ``lang``, ``word``, ``hash`` and ``n``, with a row without
    a word for all words of the language."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN)).alias("lang")).filter("text <> ''")
    counted = _per_block(texts, _spelled, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
    words = stored(counted.filter((F.col("n") >= least) | F.col("word").isNull()), "words")
    known = Bits(words.filter("word is not null"))
    phrases = words.filter("word is not null").select(F.array("hash").alias("words"), "n")
    pairs, divided, load = None, [], 0
    for size in range(2, longest + 1):
        prefixes = stored(_prefixes(texts, size, known, divided[-1] if divided else None).filter(F.col("n") >= least), "prefixes")
        phrases = phrases.unionByName(prefixes.select(F.array(*prefixes.columns[:-1]).alias("words"), "n"))
        if pairs is None:
            pairs, load = Bits(_hashed(prefixes)), prefixes.agg(F.sum("n")).head()[0] or 0
        large = prefixes.filter(F.col("n") > PREFIX)
        if large.isEmpty():
            break
        divided.append(Bits(_hashed(large)))
    groups = 2 * load // GROUP + 1
    below = _subtrees(_suffixes(texts, longest, pairs, divided, groups), longest, least, groups) if longest > 2 else None
    return stored(phrases.unionByName(below) if below else phrases, "phrases"), words


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 times how much more often the parts meet than by chance, rounded down, without loss of digits."""
    wide = lambda count: count.cast("decimal(16,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide(a) * wide(n), wide(left) * wide(right))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language by ``score``: ``lang``, ``rank`` from 1, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its parts, the number ``n`` of all words, and ``score``.

    Words are what stands between blanks and tabs; A-Z count as a-z.  A phrase has 2 to ``longest`` words,
    ``least`` occurrences or more, and doesn't go beyond the marks ``.,;:!?`` or a line.  It is as good as
    where it can be cut best: into parts that are frequent by themselves.  The first such cut counts.
    A phrase that only occurs inside a longer one is left out.  Ties rank by count, then by text.

    Null texts and texts without words have none.  Documents without a language share one, ``und``.
    Repeated documents count as often as they occur.
    """
    phrases, words = count_phrases(docs, text, language, longest, least)
    found = phrases.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    shorter = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    inside = found.filter(size > 2).select(shorter.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    open_ = found.join(inside, "words", "left").filter("longer is null or longer < a").select("words", "a")
    cuts = open_.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    part = lambda name, count: phrases.select(F.col("words").alias(name), F.col("n").alias(count))
    cuts = (
        cuts.withColumns({"first": F.slice("words", 1, F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, size - F.col("cut"))})
        .join(part("first", "l"), "first")
        .join(part("rest", "r"), "rest")
    )
    totals = words.filter("word is null").select("lang", F.col("n").alias("total"))
    spelled = words.filter("word is not null").select("hash", "lang", "word")
    written = (
        open_.select("words", F.posexplode("words").alias("at", "hash"))
        .join(spelled, "hash")
        .groupBy("words")
        .agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    scored = (
        cuts.join(written.join(totals, "lang"), "words")
        .withColumn("score", _score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    order = W.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
