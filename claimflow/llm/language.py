"""Languages of texts, by word, so that mixed texts fall into spans.

The script that a word is written in leaves only the languages that use it.  Byte trigrams, counted
in labelled texts, score the word under each of those.  Viterbi then finds the likeliest sequence of
languages, where each change of language costs a penalty, so that single odd words don't break a span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import ASCII_LOWER, blocks, bound_batches, word_spans

#: Expected number of labelled texts per language that the trigrams are counted in.
TEXTS_PER_LANGUAGE = 5_000
SWITCH_PENALTY = 8.0
UNKNOWN = "und"
CELLS = 1 << 16
#: Scripts by the first code point of their ranges; a range ends where the next starts.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0F00: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other",
}
RANGES = np.array(list(SCRIPTS))
NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_OF_RANGE = np.array([NAMES.index(s) for s in SCRIPTS.values()], np.int8)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log-probability of a trigram's cell by language, with a last cell of 0.
    ``uses``: whether a language uses a script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    uses: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the trigram around each byte of a word, and which bytes are in words. Word ends count as a byte."""
    inside = _LETTER[data]
    low = np.where(inside, ASCII_LOWER[data], 0).astype(np.uint32)
    left, right = np.roll(low, 1), np.roll(low, -1)
    first, last = offsets[:-1], offsets[1:] - 1
    full = first <= last
    left[first[full]] = right[last[full]] = 0
    code = ((left << np.uint32(16)) | (low << np.uint32(8)) | right) * np.uint32(2654435761)
    return np.where(inside, code >> np.uint32(16), CELLS).astype(np.int32), inside


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first character, from its UTF-8 bytes."""
    at = lambda k: data[np.minimum(starts + k, len(data) - 1)].astype(np.int64)
    a = at(0)
    point = np.select(
        [a < 0x80, a < 0xE0, a < 0xF0],
        [a, (a & 0x1F) << 6 | at(1) & 0x3F, (a & 0x0F) << 12 | (at(1) & 0x3F) << 6 | at(2) & 0x3F],
        0x3100,
    )
    return SCRIPT_OF_RANGE[np.searchsorted(RANGES, point, side="right") - 1]


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Count trigrams and scripts in labelled texts, about ``texts`` of each language, chosen by a hash of their key.

    Rows without text or language teach nothing.  What reaches the driver is bounded by the number
    of languages times the number of cells.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(F.col(key)).alias("draw")).filter(
        "text is not null and lang is not null"
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, CELLS + 1), np.float32), np.zeros((0, len(NAMES)), bool))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts / n))])
    chosen = rows.filter(F.pmod("draw", F.lit(1_000_000)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * 1_000_000)

    def count(batches):
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in sorted(set(names)):
                cells, scripts = np.zeros(CELLS + 1, np.int64), np.zeros(len(NAMES), np.int64)
                for _, data, offsets in blocks(batch.column("text").filter(pa.array(names == name))):
                    code, inside = _trigrams(data, offsets)
                    cells += np.bincount(code, minlength=CELLS + 1)
                    starts, _, _ = word_spans(inside, offsets)
                    scripts += np.bincount(_scripts(data, starts), minlength=len(NAMES))
                both = np.concatenate([cells[:CELLS], scripts])
                used = np.flatnonzero(both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(both[used], pa.int64())],
                    ["lang", "cell", "n"],
                )

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sizes))
    found = np.zeros((len(languages), CELLS + len(NAMES)))
    found[[languages.index(x) for x in counted["lang"]], counted["cell"]] = counted["n"]
    cells, scripts = found[:, :CELLS] + 0.1, found[:, CELLS:]
    scores = np.zeros((len(languages), CELLS + 1), np.float32)
    scores[:, :CELLS] = np.log(cells / cells.sum(axis=1, keepdims=True))
    return LanguageModel(languages, scores, scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def _paths(emissions: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for all texts at once: ``counts`` has the words of each text in turn.

    Texts are taken longest first, so that those still running are always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    stay = np.zeros(emissions.shape, bool)
    top = np.zeros(len(emissions), np.int16)
    state = np.zeros((len(counts), emissions.shape[1]), np.float32)
    for t, n in enumerate(running):
        at, live = first[:n] + t, state[:n]
        best = live.argmax(axis=1)
        least = live[np.arange(n), best][:, None] - penalty
        top[at] = best
        stay[at] = live >= least
        np.maximum(live, least, out=live)
        live += emissions[at]
        live -= live.max(axis=1, keepdims=True)
    labels = np.zeros(len(emissions), np.int16)
    now = state.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        at = first[: running[t]] + t
        labels[at] = now[: running[t]]
        now[: running[t]] = np.where(stay[at, now[: running[t]]], now[: running[t]], top[at])
    return labels


def _label(texts: pa.Array, model: LanguageModel, penalty: float):
    """For each block: its first text, and of each word the start, end, text and language."""
    for row, data, offsets in blocks(texts):
        code, inside = _trigrams(data, offsets)
        starts, ends, owner = word_spans(inside, offsets)
        if not len(starts) or not model.languages:
            yield row, offsets, starts, ends, owner, np.zeros(len(starts), np.int16)
            continue
        emissions = np.stack([np.add.reduceat(s[code], starts) for s in model.scores], axis=1)
        uses = model.uses[:, _scripts(data, starts)].T
        emissions[~uses & uses.any(axis=1, keepdims=True)] -= 50
        yield row, offsets, starts, ends, owner, _paths(emissions, np.bincount(owner, minlength=len(offsets) - 1), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per text: its key, ``lang_pred`` (the language of most of its letters), ``score`` (their
    share of all letters) and ``spans``, an array of (start, end, lang) in bytes of UTF-8.

    A text that is null or has no letter is ``und`` with score 0 and no spans.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wanted = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def identify(batches):
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            best, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            pieces, sizes = [], np.zeros(len(texts), np.int64)
            for row, offsets, starts, ends, owner, labels in _label(texts, known, penalty):
                if not len(starts) or not known.languages:
                    continue
                n = len(offsets) - 1
                letters = np.bincount(owner * len(known.languages) + labels, ends - starts, n * len(known.languages)).reshape(n, -1)
                worded = np.flatnonzero(letters.sum(axis=1))
                best[row + worded] = letters[worded].argmax(axis=1)
                share[row + worded] = letters[worded].max(axis=1) / letters[worded].sum(axis=1)
                opens = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1])]))
                closes = np.append(opens[1:], len(owner)) - 1
                base = offsets[owner[opens]]
                pieces.append((starts[opens] - base, ends[closes] - base, labels[opens]))
                sizes[row : row + n] = np.bincount(owner[opens], minlength=n)
            # Signs beyond ASCII look like letters in bytes; only texts without a-z can consist of them.
            for i in np.flatnonzero(sizes):
                if not (word := texts[int(i)].as_py()).isascii() and not any("a" <= c <= "z" or "A" <= c <= "Z" for c in word[:64]) and not any(map(str.isalpha, word)):
                    best[i], share[i] = len(names) - 1, 0
            start, end, lang = (np.concatenate(x) if pieces else np.zeros(0, np.int64) for x in (zip(*pieces) if pieces else ((), (), ())))
            flat = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(names[lang], pa.string())], fields=list(span))
            spans = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names[best], pa.string()), pa.array(share, pa.float64()), spans],
                ["key", "lang_pred", "score", "spans"],
            )

    kind = wanted.schema["key"].dataType.simpleString()
    found = wanted.mapInArrow(identify, f"key {kind}, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
    return found.withColumnRenamed("key", key)


def held_out(key: Column) -> Column:
    """A fixed third of the records, by their key, that a model isn't taught with."""
    return F.crc32(key.cast("string")) % 3 == 1
