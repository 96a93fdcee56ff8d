"""Sums over a time range of what was known at an instant.

A row has a time of its own (when it happened) and spans of time in which it was known.  To answer "how
many rows that happened in this range were known at that instant" without comparing every two rows,
time is cut into blocks of 1, 2, 4, ... seconds.  A row belongs to one block of each size, and a range
is made up of at most two blocks of each size, so every question becomes a few running totals.

Where there are as many questions as rows, ``sums_known`` answers them together, for the rows of one stretch of
time, and needs no copies of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sizes of blocks. Ranges may be up to 2 ** SIZES seconds long.
SIZES = 22


def _block(size: int, place: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), place.cast("long").alias("place"))


def untimed() -> Column:
    """The block in which rows without a time are counted."""
    return _block(-1, F.lit(0))


def blocks_of(t: Column) -> Column:
    """The blocks that a row at second ``t`` belongs to; ``untimed`` alone for a null one."""
    return F.when(t.isNull(), F.array(untimed())).otherwise(F.array(*[_block(i, F.shiftright(t, i)) for i in range(SIZES)]))


def blocks_between(first: Column, last: Column) -> Column:
    """The fewest blocks that together hold the seconds ``first`` to ``last``, each once."""
    found: Sequence[Column] = []
    odd = lambda place: place.bitwiseAND(F.lit(1)) == 1
    for i in range(SIZES):
        # Whole blocks of this size: an odd one at either end isn't part of a larger whole block.
        start, end = -F.shiftright(-first, i), F.shiftright(last + 1, i)
        found += [F.when((start < end) & odd(start), _block(i, start)), F.when((start < end) & odd(end), _block(i, end - 1))]
    return F.array_compact(F.array(*found))


def _sums_below(places: np.ndarray, values: np.ndarray, upto: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Per question, the sums of ``values`` over the first ``upto`` rows whose place is less than ``below``.

    ``places`` are the numbers from 0, each once.  They are looked at bit by bit, highest first; after each
    bit the rows without it come first, so that a question is always about neighbouring rows.
    """
    found = np.zeros((len(values), len(upto)), np.int64)
    start, end = np.zeros(len(upto), np.int64), upto
    for bit in reversed(range(len(places).bit_length())):
        low, above = (places >> bit & 1) == 0, (below >> bit & 1) == 1
        lows = np.concatenate([[0], np.cumsum(low)])
        sums = np.concatenate([np.zeros((len(values), 1), np.int64), np.cumsum(values * low, axis=1)], axis=1)
        found[:, above] += sums[:, end[above]] - sums[:, start[above]]
        start, end = (np.where(above, lows[-1] + at - lows[at], lows[at]) for at in (start, end))
        order = np.concatenate([np.flatnonzero(low), np.flatnonzero(~low)])
        places, values = places[order], values[:, order]
    return found


def sums_known(at: np.ndarray, t: np.ndarray, values: np.ndarray, asked_at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Per question, the sums of each row of ``values`` over what became known up to ``asked_at`` (``at``) and
    happened from ``first`` to ``last`` (``t``), ends included."""
    known = np.argsort(at, kind="stable")
    happened = np.argsort(t[known], kind="stable")
    places = np.empty(len(t), np.int64)
    places[happened] = np.arange(len(t))
    upto, times, values = np.searchsorted(at[known], asked_at, "right"), t[known][happened], values[:, known]
    through, before = np.searchsorted(times, last, "right"), np.searchsorted(times, first, "left")
    return _sums_below(places, values, upto, through) - _sums_below(places, values, upto, before)
