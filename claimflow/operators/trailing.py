"""Time-range window aggregates that scale with skewed keys.

Two forms are offered:

``range_window``
    The plain Spark range frame (``Window.partitionBy(key).orderBy(order)
    .rangeBetween(lo, hi)``) for ad-hoc use on any DataFrame.

``trailing_sums``
    Counts and exact sums over one or more frames ``[t + lo, t + hi]`` (offsets
    in the order key's unit, here epoch seconds), for every distinct
    ``(keys, t)``.  A plain range window sends all rows of a key to one task and
    re-aggregates a sliding frame whenever it moves.  Here instead:

    1. rows are pre-aggregated per ``(keys, t)``, so a task never holds more
       rows than there are distinct times in its slice (map-side combine makes
       hot keys and hot instants cheap);
    2. time is cut into buckets at least as wide as the frames; each
       pre-aggregated row is copied, as context, into the few later buckets
       whose frames can reach it, so ``(keys, bucket)`` partitions are
       independent and a hot key spreads over many tasks;
    3. inside a bucket, a frame total is the difference of two running totals
       (``unboundedPreceding .. hi`` minus ``unboundedPreceding .. lo - 1``),
       which Spark evaluates incrementally in one pass over the sorted bucket.

    The difference is exact for counts and for integral or decimal sums; pass
    doubles cast to a decimal type.  Rows whose order key is null are ignored;
    callers give them the meaning their query needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_window(
    df: DataFrame,
    partition: str,
    order: str,
    range_from: int,
    range_to: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Append each aggregate evaluated over the range frame, per row.

    Bounds may be ``Window.unboundedPreceding``, ``Window.currentRow``,
    ``Window.unboundedFollowing`` or offsets in the unit of ``order``.
    """
    w = Window.partitionBy(partition).orderBy(order).rangeBetween(range_from, range_to)
    return df.withColumns({name: agg.over(w) for name, agg in aggregates.items()})


def preaggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rows, non-null value counts and value sums per distinct ``(keys, time)``.

    Rows with a null time form their own group.  This is the map-side
    combinable input of ``frame_sums``; other per-key aggregates (earliest
    time, null-time rows) can be derived from it without another pass.
    """
    values = dict(values or {})
    return (
        df.select(*keys, F.col(time_col).alias(time_col), *[c.alias(f"__v_{n}") for n, c in values.items()])
        .groupBy(*keys, time_col)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            *[
                agg
                for n in values
                for agg in (
                    F.count(f"__v_{n}").alias(f"__{n}_count"),
                    F.sum(f"__v_{n}").alias(f"__{n}_sum"),
                )
            ],
        )
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frames: Mapping[str, tuple[int, int]],
    values: Mapping[str, Column] | None = None,
    bucket_width: int | None = None,
) -> DataFrame:
    """Frame counts and sums for every distinct non-null ``(keys, time_col)``.

    ``frames`` maps a name to inclusive offsets ``(lo, hi)`` with ``lo <= hi``.
    ``values`` maps a name to an integral or decimal column to sum.  The result
    has ``keys``, ``time_col`` and, per frame ``f``: ``f_rows`` (rows in the
    frame) and, per value ``v``, ``f_v_count`` (non-null values) and ``f_v_sum``
    (their sum, null when there are none).
    """
    values = dict(values or {})
    pre = preaggregate(df, keys, time_col, values)
    return frame_sums(pre, keys, time_col, frames, list(values), bucket_width)


def frame_sums(
    pre: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frames: Mapping[str, tuple[int, int]],
    value_names: Sequence[str] = (),
    bucket_width: int | None = None,
) -> DataFrame:
    """``trailing_sums`` over the output of ``preaggregate``."""
    keys = list(keys)
    for lo, hi in frames.values():
        if lo > hi:
            raise ValueError(f"frame lower bound {lo} exceeds upper bound {hi}")
    lo_min = min(lo for lo, _ in frames.values())
    hi_max = max(hi for _, hi in frames.values())
    width = int(bucket_width or max(hi_max - lo_min, 1))
    t = F.col(time_col)

    # A row at s is visible to targets t with t + lo <= s <= t + hi, that is
    # t in [s - hi, s - lo]; copy it into every bucket holding such targets,
    # and into its own, where it is a target itself.
    own = F.floor(t / F.lit(width))
    first = F.floor((t - F.lit(hi_max)) / F.lit(width))
    last = F.floor((t - F.lit(lo_min)) / F.lit(width))
    spread = (
        pre.filter(t.isNotNull())
        .withColumn("__own", own)
        .withColumn("__bucket", F.explode(F.array_union(F.array(own), F.sequence(first, last))))
    )

    w = Window.partitionBy(*keys, "__bucket").orderBy(t)
    sums = {"rows": "__rows"}
    for n in value_names:
        sums[f"{n}_count"] = f"__{n}_count"
        sums[f"{n}_sum"] = f"__{n}_sum"
    out = {}
    for fname, (lo, hi) in frames.items():
        upper = w.rangeBetween(Window.unboundedPreceding, hi)
        below = w.rangeBetween(Window.unboundedPreceding, lo - 1)
        for sname, src in sums.items():
            total = F.coalesce(F.sum(src).over(upper), F.lit(0)) - F.coalesce(
                F.sum(src).over(below), F.lit(0)
            )
            out[f"{fname}_{sname}"] = total
    framed = spread.withColumns(out).filter(F.col("__bucket") == F.col("__own"))
    # A frame without non-null values has a null sum.
    for fname in frames:
        for n in value_names:
            framed = framed.withColumn(
                f"{fname}_{n}_sum",
                F.when(F.col(f"{fname}_{n}_count") > 0, F.col(f"{fname}_{n}_sum")),
            )
    return framed.select(*keys, time_col, *out.keys())


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality (null keys match each other).

    The right side's key columns are dropped, so the result keeps the left
    side's columns in place followed by the right side's other columns.
    """
    renamed = right.toDF(*[f"__r_{c}" if c in keys else c for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
