"""Record versions: current row per key, as-of snapshots and validity intervals.

Deliveries repeat and correct records, so every job first reduces a table to
one version per key.  ``latest_per_key`` is a single shuffle on the key with a
per-key top-1; Spark plans the ``row_number() = 1`` filter as a group limit that
already runs before the shuffle, so repeated keys are thinned map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("__version_rank", F.row_number().over(w))
        .filter(F.col("__version_rank") == 1)
        .drop("__version_rank")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are assumed to be copies, so the choice
    among them does not matter.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _top_one(df, keys, [F.col(order_col).desc_nulls_last()])


def earliest_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str) -> DataFrame:
    """One row per key: the row with the least ``order_col``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _top_one(df, keys, [F.col(order_col).asc_nulls_last()])


def as_of(df: DataFrame, keys: Sequence[str] | str, order_col: str, cutoff: Column) -> DataFrame:
    """The latest version per key among rows with ``order_col <= cutoff``.

    The cutoff filter sits below the shuffle, so Parquet scans prune by it.
    """
    return latest_per_key(df.filter(F.col(order_col) <= cutoff), keys, order_col)


def validity_intervals(
    df: DataFrame,
    key: str,
    order_col: str,
    valid_from: str = "VALID_FROM",
    valid_to: str = "VALID_TO",
    is_current: str = "IS_CURRENT",
) -> DataFrame:
    """Slowly changing history: one row per distinct (key, order_col).

    ``valid_to`` is the next greater ``order_col`` of the same key, or null for
    the current row.  Copies with the same key and time collapse first.
    """
    versions = df.dropDuplicates([key, order_col])
    w = Window.partitionBy(key).orderBy(F.col(order_col))
    return (
        versions.withColumn(valid_to, F.lead(order_col).over(w))
        .withColumnRenamed(order_col, valid_from)
        .withColumn(is_current, F.col(valid_to).isNull())
    )
