import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimflow.operators.claim_windows import claim_window_features
from claimflow.operators.trailing import range_window, trailing_sums
from tests.fixtures import GAUGE_DATES, GAUGE_TRAILING_20D, gauge_frame


def test_range_window_trailing_20_days_of_gauge_levels(spark):
    df = gauge_frame(spark).withColumn("day", F.unix_date("date"))
    out = range_window(df, "river", "day", -20, -1, {"avg20": F.avg("level")})
    got = {(r["river"], r["date"]): r["avg20"] for r in out.collect()}
    for river, expected in GAUGE_TRAILING_20D.items():
        for day, value in zip(GAUGE_DATES, expected):
            if value is None:
                assert got[(river, day)] is None
            else:
                assert got[(river, day)] == pytest.approx(value)


def test_range_window_rejects_inverted_bounds_and_unknown_columns(spark):
    df = gauge_frame(spark).withColumn("day", F.unix_date("date"))
    for partition, bounds in (("river", (5, 2)), ("nope", (-1, 0))):
        with pytest.raises(AnalysisException):
            range_window(df, partition, "day", *bounds, {"mean": F.avg("level")}).collect()


def _brute(rows, lo, hi):
    out = {}
    for key, t, v in rows:
        if t is None:
            continue
        frame = [(k2, t2, v2) for k2, t2, v2 in rows if k2 == key and t2 is not None and t + lo <= t2 <= t + hi]
        vals = [v2 for _, _, v2 in frame if v2 is not None]
        out[(key, t)] = (len(frame), len(vals), sum(vals) if vals else None)
    return out


@pytest.mark.parametrize("bucket_width", [None, 7, 50])
@pytest.mark.parametrize("frame", [(-30, -1), (-3, -1), (-10, 10), (-30, 0), (-90, -89), (60, 61)])
def test_trailing_sums_equal_brute_force(spark, frame, bucket_width):
    rng = random.Random(11)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = []
    for _ in range(400):
        t = rng.choice([None] + list(range(-40, 200)))
        v = rng.choice([None, 0, 1, 5, 17, 1000])
        rows.append((rng.choice(keys), t, v))
    rows += [("hot", 50, 3)] * 5  # repeated instants
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {
        (r["k"], r["t"]): (r["f_rows"], r["f_v_count"], r["f_v_sum"])
        for r in trailing_sums(df, ["k"], "t", {"f": frame}, {"v": F.col("v")}, bucket_width).collect()
    }
    assert got == _brute(rows, *frame)


def test_trailing_sums_rejects_inverted_frame(spark):
    df = spark.createDataFrame([("a", 1)], "k string, t long")
    with pytest.raises(ValueError):
        trailing_sums(df, ["k"], "t", {"f": (5, 2)})


def _ts(s):
    return dt.datetime.fromisoformat(s)


# Edge cases of the deviation and velocity definitions (all times UTC).
EDGE_CASES = [
    # id, type, time, amount, baseline, history, ratio, deviation, c30, c3, velocity
    ("E1", "Life", "2020-01-01 00:00", 100, None, 0, 0.0, -1, 0, 0, None),
    ("E2", "Life", "2020-01-30 00:00", 300, 100.0, 29, 0.33, -1, 1, 0, None),
    ("E3", "Life", "2020-01-31 00:00", 400, 200.0, 30, 0.5, 0, 2, 1, 2.0),
    ("E4", "Life", "2020-01-31 00:00", 404, 200.0, 30, 0.5, 0, 2, 1, 2.0),
    ("E5", "Life", "2020-01-31 00:00", 405, 200.0, 30, 0.49, 1, 2, 1, 2.0),
    ("E6", "Life", "2020-01-31 00:00", 0, 200.0, 30, None, -1, 2, 1, 2.0),
    ("E7", "Life", "2020-06-01 00:00", 50, None, 152, 0.0, 1, 0, 0, None),
    ("E8", "Motor", "2020-01-01 23:00", 100, None, 0, 0.0, -1, 0, 0, None),
    ("E9", "Motor", "2020-01-02 01:00", 200, None, 1, 0.0, -1, 0, 0, None),
    ("E10", "Motor", "2020-01-31 01:00", 1000, 150.0, 30, 0.15, 1, 2, 0, None),
]


def test_claim_window_features_edge_cases(spark):
    rows = [(c[0], c[1], _ts(c[2]), c[3]) for c in EDGE_CASES]
    rows += [("N1", "Life", None, 10), ("N2", "Life", None, None), ("N3", None, None, 5), ("U1", None, _ts("2020-03-01 00:00"), 7)]
    df = spark.createDataFrame(rows, "TRANSACTION_ID string, INSURANCE_TYPE string, TXN_DATE_TIME timestamp, CLAIM_AMOUNT long")
    got = {r["TRANSACTION_ID"]: r for r in claim_window_features(df).collect()}
    for c in EDGE_CASES:
        r = got[c[0]]
        assert (r["BASELINE"], r["HISTORY_DAYS"], r["RATIO"], r["CLAIM_DEVIATION"]) == (c[4], c[5], c[6], c[7]), c[0]
        assert (r["COUNT_30D"], r["COUNT_3D"], r["CLAIM_VELOCITY"]) == (c[8], c[9], c[10]), c[0]
    for n in ("N1", "N2"):
        assert (got[n]["COUNT_30D"], got[n]["COUNT_3D"], got[n]["CLAIM_VELOCITY"]) == (2, 2, 1.0)
        assert (got[n]["BASELINE"], got[n]["HISTORY_DAYS"], got[n]["RATIO"], got[n]["CLAIM_DEVIATION"]) == (None, None, None, -1)
    assert (got["N3"]["COUNT_30D"], got["N3"]["CLAIM_VELOCITY"]) == (1, 1.0)
    assert (got["U1"]["HISTORY_DAYS"], got["U1"]["COUNT_30D"]) == (0, 0)


def test_claim_window_features_one_row_per_input_row(spark):
    rows = [("D", "Life", _ts("2020-01-01 00:00"), 1)] * 3
    df = spark.createDataFrame(rows, "TRANSACTION_ID string, INSURANCE_TYPE string, TXN_DATE_TIME timestamp, CLAIM_AMOUNT long")
    assert claim_window_features(df).count() == 3


def test_native_window_agrees_with_bucketed_on_dense_times(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y"]), rng.randrange(0, 10 * 86400)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, t long")
    w = Window.partitionBy("k").orderBy("t").rangeBetween(-3 * 86400, -86400)
    native = {(r["k"], r["t"]): r["n"] for r in df.select("k", "t", F.count(F.lit(1)).over(w).alias("n")).collect()}
    bucketed = {(r["k"], r["t"]): r["f_rows"] for r in trailing_sums(df, ["k"], "t", {"f": (-3 * 86400, -86400)}).collect()}
    assert native == bucketed
