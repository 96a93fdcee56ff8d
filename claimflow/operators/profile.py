"""Profiles of a DataFrame: value counts and null/blank counts per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """``(column, count)`` most common first; ties by value descending, null last.

    Null is its own group.  An unknown column raises ``AnalysisException``.
    """
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).desc_nulls_last())
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: TOTAL_ROWS, NULL_ROWS and BLANK_ROWS.

    BLANK_ROWS counts non-null text that is empty or only spaces (0 for other
    types).  All counts come from a single aggregate pass, then are unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(F.rtrim(c) == F.lit("")).alias(f"__b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"__b{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("COLUMN_NAME"),
            F.col("__total").alias("TOTAL_ROWS"),
            F.col(f"__n{i}").alias("NULL_ROWS"),
            F.col(f"__b{i}").cast("long").alias("BLANK_ROWS"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*entries)))
