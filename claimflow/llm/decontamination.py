"""Passages that documents share with benchmark items, found by winnowing.

Texts are compared as words.  A run of ``span`` words that occurs in an item and in a document is a
hit.  From every such run of either side, winnowing keeps one fingerprint: the least hash of the
shorter word groups in it.  Equal runs keep equal fingerprints, so a join on the few fingerprints
finds every shared run; each match is then extended to the whole runs that the fingerprint stands
for, which must be equal too.  Runs are held as 64-bit hashes, next to an independent 64-bit
fingerprint, so that unequal ones do not match in practice.

An item of fewer than ``span`` words is one run of its own length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import let
from claimflow.session import stored

SPAN = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _word_hashes(text: Column) -> Column:
    """Hashes of the words in order.  Only A-Z change case; an ASCII text takes the faster way there."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.transform(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))


def _beside(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``step`` places on."""

    def joined(v: Column) -> Column:
        left = F.greatest(F.size(v) - step, F.lit(0))
        return F.zip_with(F.slice(v, F.lit(1), left), F.slice(v, F.lit(step + 1), left), join)

    return let(values, joined)


def _over_runs(values: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every run of ``length`` neighbours, by doubling.  Overlaps are harmless: a run's
    result depends on the run alone."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values, covered = _beside(values, step, join), covered + step
    return values


def _fingerprints(words: Column, span: int) -> Column:
    """What winnowing keeps of a text: (print, at, runs), where the runs of ``span`` words that start
    at word ``at`` and after it share the fingerprint ``print``."""
    group = (span + 1) // 2
    mixed = lambda a, b: F.xxhash64(a, b)
    least = lambda a, b: F.least(a, b)

    def kept(both: Column) -> Column:
        prints, runs = both["prints"], both["runs"]
        changes = F.filter(
            F.sequence(F.lit(0), F.size(prints) - 1),
            lambda i: (i == 0) | (F.get(prints, i) != F.get(prints, i - 1)),
        )
        each = let(
            changes,
            lambda starts: F.transform(
                starts,
                lambda at, i: F.struct(
                    F.get(prints, at).alias("print"),
                    at.alias("at"),
                    F.slice(runs, at + 1, F.coalesce(F.get(starts, i + 1), F.size(prints)) - at).alias("runs"),
                ),
            ),
        )
        return F.when(F.size(prints) > 0, each)

    return let(
        _over_runs(words, group, mixed),
        lambda groups: let(
            F.struct(
                _over_runs(groups, span + 1 - group, least).alias("prints"),
                (_beside(groups, span - group, mixed) if span > group else groups).alias("runs"),
            ),
            kept,
        ),
    )


def _runs(texts: DataFrame, spans: list[int]) -> DataFrame:
    """Every fingerprint of the column ``text`` for each run length: ``span``, ``print``, ``at``, ``runs``."""
    tagged = lambda words, span: F.transform(
        F.coalesce(_fingerprints(words, span), F.array()),
        lambda p: F.struct(F.lit(span).alias("span"), p["print"].alias("print"), p["at"].alias("at"), p["runs"].alias("runs")),
    )
    every = let(_word_hashes(F.col("text")), lambda words: F.concat(*[tagged(words, s) for s in spans]))
    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, F.explode_outer(every).alias("p")).select(*others, "p.*").filter("print is not null")


def _windows(runs: DataFrame, *keep: str) -> DataFrame:
    """One row per run: its start as ``at`` and its hash as ``run``."""
    return runs.select(*keep, "span", "print", "at", F.posexplode("runs").alias("on", "run")).withColumn("at", F.col("at") + F.col("on")).drop("on")


def shared_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    span: int = SPAN,
) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_hit`` (words inside a shared run), ``item_ids``
    (items with a shared run, as strings in string order) and ``hits`` (the runs: first word, words).

    Null and empty texts have no words and no hits; an item without words or key is never found.
    Repeated documents get a row each, but are compared once.  Other columns are left out.
    """
    length = F.size(_word_hashes(F.col("text")))
    known = stored(
        items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text"))
        .filter("text is not null and item is not null")
        .withColumn("words", length)
        .filter("words > 0"),
        "benchmark",
    )
    # At most ``span`` numbers, whatever the size of the benchmark.
    spans = sorted({min(r[0], span) for r in known.select(F.least("words", F.lit(span))).distinct().collect()})
    own = F.least(F.col("words"), F.lit(span))
    if not spans:
        spans = [span]
    runs = _runs(known.select("item", own.alias("own"), "text"), spans).filter("own = span")
    wanted = stored(_windows(runs, "item").select("item", "span", "print", "run").distinct(), "benchmark-runs")

    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = F.unhex(F.md5("text")).alias("same")
    met = _runs(texts.select(same, "text"), spans).join(wanted.select("span", "print").distinct(), ["span", "print"], "left_semi")
    hits = stored(
        _windows(met, "same")
        .join(wanted.select("span", "print", "run").distinct(), ["span", "print", "run"], "left_semi")
        .distinct(),
        "hits",
    )
    found = hits.join(wanted, ["span", "print", "run"]).groupBy("same").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    covered = lambda all_hits: F.aggregate(
        all_hits,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, h: F.struct(
            F.greatest(done["end"], h["at"] + h["span"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), h["at"] + h["span"] - F.greatest(done["end"], h["at"]))).alias("words"),
        ),
    )["words"]
    overlap = stored(
        hits.groupBy("same")
        .agg(F.sort_array(F.collect_set(F.struct("at", "span"))).alias("hits"))
        .join(found, "same")
        .select("same", covered(F.col("hits")).alias("n_hit"), "item_ids", "hits"),
        "overlap",
    )
    return (
        texts.select("key", same, F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
        .join(overlap, "same", "left")
        .select(
            F.col("key").alias(key),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            "hits",
        )
    )


def contaminated(share: int = 20) -> Column:
    """Whether hits make up at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
