import pytest
from pyspark.errors import AnalysisException
from claimflow.operators.profile import null_profile, value_counts
from tests.fixtures import gauge_frame


def test_value_counts_order_ties_by_value_descending(spark):
    rows = [r.asDict() for r in value_counts(gauge_frame(spark), "river").collect()]
    assert rows == [
        {"river": "Oder", "count": 4},
        {"river": "Isar", "count": 4},
        {"river": "Elbe", "count": 4},
    ]


def test_value_counts_null_is_a_group_and_last_among_ties(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",), (None,), ("c",)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2), (None, 2), ("c", 1), ("b", 1)]


def test_value_counts_unknown_column(spark):
    with pytest.raises(AnalysisException):
        value_counts(gauge_frame(spark), "nope")


def test_null_profile_counts_nulls_and_blanks(spark):
    df = spark.createDataFrame([("", 1), ("  ", None), (None, 3), ("x", 4)], "s string, n int")
    got = {r["COLUMN_NAME"]: (r["TOTAL_ROWS"], r["NULL_ROWS"], r["BLANK_ROWS"]) for r in null_profile(df).collect()}
    assert got == {"s": (4, 1, 2), "n": (4, 1, 0)}
