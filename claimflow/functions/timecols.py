"""Time helpers.  Jobs run with the session time zone pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = 86400


def epoch_seconds(df: DataFrame, column: str) -> Column:
    """Whole epoch seconds of a timestamp, NTZ timestamp or date column.

    Range frames need a numeric order key, so trailing windows order by this.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock time read in the session zone, which jobs pin to UTC.
        return F.unix_seconds(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long") * DAY
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(col)
    return col.cast("long")


def month_start(col: Column | str) -> Column:
    """First day of the (session zone) calendar month, as a date."""
    return F.trunc(F.to_date(col), "month")


def day_of(col: Column | str) -> Column:
    return F.to_date(col)
