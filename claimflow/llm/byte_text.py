"""Texts as UTF-8 bytes in numpy arrays, straight from Arrow.

Operators that need more than Spark's own functions work on these arrays inside tasks: no Python
object is made per word, line or character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Some steps take over thirty bytes of memory per byte of a block.
BLOCK_BYTES = 1 << 19
#: For counting n-grams: the larger a block, the more of them are repeats that are worked on once.
COUNTED_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that Python tasks receive small, whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about ``most`` bytes together: the first one's row, all bytes, and each
    text's offset in them with the end of the last.  A longer text is a block of its own; a null one
    is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, every[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def table(values: dict[int, int], rest: int = 0, dtype=np.uint8) -> np.ndarray:
    """A lookup table over all bytes."""
    out = np.full(256, rest, dtype)
    for byte, value in values.items():
        out[byte] = value
    return out


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: A fixed random number for each byte.
SYMBOLS = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits of the input."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), np.uint64(base), np.uint64)]))


class SpanHasher:
    """64-bit hashes of spans of bytes, equal wherever equal bytes stand."""

    base = int(FACTOR)
    inverse = pow(int(FACTOR), -1, 2**64)

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``symbols``: a 64-bit value per byte; 0 for bytes that don't count."""
        n = len(symbols)
        if n > len(self.up):
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        with np.errstate(over="ignore"):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * self.up[:n], dtype=np.uint64)])
            return mix((sums[ends] - sums[starts]) * self.down[np.minimum(starts, n - 1 if n else 0)])


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: a longest run of bytes ``inside`` that stays in its text."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    begins = inside & np.concatenate([[True], ~inside[:-1] | first[1:-1]])
    ends = inside & np.concatenate([~inside[1:] | first[1:-1], [True]])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1
