"""Byte-level BPE as a streaming transducer, and its inverse.

A merge list looks ahead: whether two tokens merge can depend on what follows them.  How far it can
look is a property of the list alone (``lookahead``).  So a long stretch of text is encoded through
a window: tokens that end at least that far before the window's end can't change any more and are
emitted, and the window moves on to the first token that still can.  Memory stays the same however
long the text is.

Most text falls into short stretches between blanks, which are encoded once and then looked up.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import bound_batches

BLANK = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How byte-level BPE splits a text before it merges: contractions, letters, numbers, the rest, blanks.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
#: A single space between other characters. Pieces never reach over the place before it.
CUT = regex.compile(rf"(?<=[^{BLANK}]) (?=[^{BLANK}])")
UNEVEN = regex.compile(rf"^ | $| [{BLANK}]|[{BLANK}] ")
CHUNK_CHARS = 1 << 16
KEPT = 200_000
NEVER = 1 << 63


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if it is one,
    else the next unused one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges and tokens of a byte-level BPE file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, source: str) -> None:
        read = json.loads(source)
        symbols = byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        ids = {raw(token): i for token, i in read["model"]["vocab"].items()}
        self.token = {i: token for token, i in ids.items()}
        self.first = [ids[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(read["model"]["merges"]):
            left, right = map(raw, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.order = {pair: rank << 32 | whole for pair, (rank, whole) in self.merges.items()}
        self.special = {t["content"]: t["id"] for t in read.get("added_tokens", [])}
        self.token |= {i: content.encode() for content, i in self.special.items()}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """How many bytes before the end of a text its tokens can still change if it goes on.

        Take the merges in order, with the text's tokens settled up to some boundary.  A merge moves
        the boundary back over its left part if what follows may or may not start with its right
        part.  After an earlier move, that right part must start with the token moved over.  The
        longest such chain bounds all moves together.
        """
        left_of = {whole: left for (left, _), (_, whole) in self.merges.items()}
        moved: dict[int, int] = {}
        most = 0
        for left, right in self.merges:
            before, start = 0, right
            while start is not None:
                before = max(before, moved.get(start, 0))
                start = left_of.get(start)
            far = before + len(self.token[left])
            moved[left] = max(moved.get(left, 0), far)
            most = max(most, far)
        return most + max(map(len, self.token.values()))

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one piece: the earliest merge in the list first, leftmost first among equals."""
        tokens = [self.first[b] for b in data]
        merges = self.merges
        if len(tokens) <= 64:
            order = self.order
            waiting = [order.get(pair, NEVER) for pair in zip(tokens, tokens[1:])]
            while waiting and (best := min(waiting)) != NEVER:
                i = waiting.index(best)
                tokens[i : i + 2] = [best & 0xFFFFFFFF]
                del waiting[i]
                if i:
                    waiting[i - 1] = order.get((tokens[i - 1], tokens[i]), NEVER)
                if i < len(waiting):
                    waiting[i] = order.get((tokens[i], tokens[i + 1]), NEVER)
            return tokens
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        waiting = [(merges[pair][0], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapify(waiting)
        while waiting:
            _, i, left, right = heappop(waiting)
            j = after[i]
            if j < 0 or tokens[i] != left or tokens[j] != right:
                continue
            tokens[i], tokens[j], after[i] = merges[left, right][1], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (tokens[a], tokens[b]) in merges:
                    heappush(waiting, (merges[tokens[a], tokens[b]][0], a, tokens[a], tokens[b]))
        return [t for t in tokens if t >= 0]

    def encode_piece(self, data: bytes, window: int = 0) -> Iterator[int]:
        """Tokens of one piece of any length, through a window of at least twice the lookahead."""
        window = max(window, 2 * self.lookahead)
        at = 0
        while len(data) - at > window:
            settled = at + window - self.lookahead
            for token in self.merge(data[at : at + window]):
                if at + len(self.token[token]) > settled:
                    break
                at += len(self.token[token])
                yield token
        yield from self.merge(data[at:])


class _Stretches(dict):
    """Encoded stretches by their text. It starts afresh when it is full, which changes no result."""

    def __init__(self, encode: Callable[[str], str]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> str:
        if len(self) >= KEPT:
            self.clear()
        found = self.encode(text)
        if len(text) <= 64:
            self[text] = found
        return found


class Encoder:
    """Turns texts into token ids, written in decimal and joined by commas."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.stretches = _Stretches(self._stretch)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _stretch(self, text: str) -> str:
        pieces = PIECES.findall(text)
        if len(pieces) > 1:  # a piece on its own splits no further
            return ",".join([self.stretches[piece] for piece in pieces])
        return ",".join(map(str, self.vocabulary.encode_piece(text.encode())))

    def _plain(self, text: str) -> Iterator[str]:
        """Ids of a text without special tokens, a chunk at a time."""
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > CHUNK_CHARS and (cut := CUT.search(text, at + CHUNK_CHARS)):
                end = cut.start()
            chunk = text[at:end]
            if UNEVEN.search(chunk, 1):
                parts = CUT.split(chunk)
            else:
                parts = chunk[1:].split(" ")
                parts[0] = chunk[0] + parts[0]
            parts[1:] = [" " + p for p in parts[1:]]
            yield ",".join(map(self.stretches.__getitem__, parts))
            at = end

    def __call__(self, text: str) -> str:
        if not any(token in text for token in self.vocabulary.special):
            return ",".join(self._plain(text))
        return ",".join(
            ids
            for part in self.special.split(text)
            if part
            for ids in ([str(self.vocabulary.special[part])] if part in self.vocabulary.special else self._plain(part))
        )


class Decoder:
    """Turns ids back into text. Bytes of a character may be spread over tokens and blocks, so the
    UTF-8 decoder keeps its state between blocks; bytes that form no character become U+FFFD."""

    block = 1 << 14

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.token = {str(i): token for i, token in vocabulary.token.items()}

    def _text(self, ids: str) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        at = 0
        while at < len(ids):
            end = ids.find(",", at + self.block)
            end = len(ids) if end < 0 else end
            yield state.decode(b"".join(map(self.token.__getitem__, ids[at:end].split(","))))
            at = end + 1
        yield state.decode(b"", final=True)

    def __call__(self, ids: str) -> str:
        return "".join(self._text(ids))


def _vocabulary(df: DataFrame, path: str):
    """The file's text, read by Spark from wherever it lies, for all tasks. Its size is that of a tokenizer."""
    spark = df.sparkSession
    location = path if "://" in path else f"file://{path}"
    return spark.sparkContext.broadcast(spark.read.text(location, wholetext=True).head()[0])


@cache
def _encoder(source: str) -> Encoder:
    """One per worker process, so that later tasks find the stretches of earlier ones."""
    return Encoder(Vocabulary(source))


@cache
def _decoder(source: str) -> Decoder:
    return Decoder(Vocabulary(source))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``, the text's token ids in decimal joined by commas, and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE file.  Special tokens in a text become their ids;
    none are added.  Null and empty texts have no tokens.  Columns of the two names are replaced.
    """
    source = _vocabulary(docs, tokenizer)
    bound_batches(docs.sparkSession)
    kept = docs.drop(*{ids, "n_tokens"} - {text})
    schema = kept.select("*", F.lit("").alias("__ids"), F.lit(0).cast("long").alias("__n")).schema

    def encode(batches):
        encoder = _encoder(source.value)
        for batch in batches:
            found = [encoder(t) if t else "" for t in batch.column(text).to_pylist()]
            counts = [f.count(",") + 1 if f else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(counts, pa.int64())], [*batch.schema.names, "__ids", "__n"]
            )

    return kept.mapInArrow(encode, schema).withColumnsRenamed({"__ids": ids, "__n": "n_tokens"})


def decode_texts(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in place of them. Null ids give an empty text."""
    source = _vocabulary(encoded, tokenizer)
    bound_batches(encoded.sparkSession)
    kept = encoded if text == ids else encoded.drop(text)
    schema = kept.drop(ids).select("*", F.lit("").alias("__text")).schema

    def decode(batches):
        decoder = _decoder(source.value)
        for batch in batches:
            found = pa.array([decoder(i) if i else "" for i in batch.column(ids).to_pylist()], pa.string())
            rest = [n for n in batch.schema.names if n != ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), found], [*rest, "__text"])

    return kept.mapInArrow(decode, schema).withColumnRenamed("__text", text)
