"""Ranges are made up of blocks exactly, and later rows change nothing that was said at an arrival."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from claimflow.operators.claim_windows import claim_window_features
from claimflow.operators.known_frames import blocks_between, blocks_of, sums_known
from claimflow.plans.arrival_signals import signals_at_arrival
from claimflow.plans.current import current_claims_of
from tests.fixtures import claim, claims_frame


def test_blocks_hold_each_second_of_a_range_once(spark):
    draw = random.Random(1)
    ranges = [(s, s + draw.randrange(300)) for s in (draw.randrange(-400, 400) for _ in range(60))] + [(0, 0), (-1, 0), (-256, 255)]
    asked = spark.createDataFrame(ranges, "first long, last long").distinct()
    seconds = spark.range(-800, 800).select(F.col("id").alias("t"), F.explode(blocks_of(F.col("id"))).alias("block"))
    met = asked.select("*", F.explode(blocks_between(F.col("first"), F.col("last"))).alias("block")).join(seconds, "block")
    got = met.groupBy("first", "last").agg(F.sort_array(F.collect_list("t")).alias("t")).collect()
    assert len(got) == len(set(ranges))
    assert all(r["t"] == list(range(r["first"], r["last"] + 1)) for r in got)


def test_same_as_the_rules_over_what_was_known(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows, loads = [], {(f"T{i}", 12 * draw.randrange(6)) for i in range(60) for _ in range(draw.choice([1, 1, 2, 3]))}
    for txn, load in sorted(loads):
        when = draw.choice([None, *[start + dt.timedelta(days=draw.randrange(50), hours=draw.randrange(24))] * 8])
        version = claim(txn, when, draw.choice([None, 0, 100, 900]), draw.choice([None, "Life", "Life"]), loaded=start + dt.timedelta(days=load))
        rows += [version] * draw.choice([1, 2])
    table = claims_frame(spark, rows).cache()
    got = {r.TRANSACTION_ID: r for r in signals_at_arrival(table).collect()}
    assert len(got) == len({txn for txn, _ in loads})
    columns = ["BASELINE", "HISTORY_DAYS", "CLAIM_DEVIATION", "COUNT_30D", "COUNT_3D", "CLAIM_VELOCITY"]
    for at in {r.ARRIVED_AT for r in got.values()}:
        then = claim_window_features(current_claims_of(table.filter(F.col("LOADED_AT") <= F.lit(at)))).collect()
        for r in then:
            if got[r.TRANSACTION_ID].ARRIVED_AT == at:
                assert [got[r.TRANSACTION_ID][c] for c in columns] == [r[c] for c in columns], r
    assert signals_at_arrival(table.limit(0)).count() == 0


def test_sums_of_what_was_known_match_counting():
    draw = np.random.default_rng(3)
    for n in (0, 1, 7, 64, 200):
        at, t, values = draw.integers(0, 40, n), draw.integers(-30, 30, n), draw.integers(-5, 6, (2, n))
        asked, first = draw.integers(-2, 42, 50), draw.integers(-35, 30, 50)
        last = first + draw.integers(0, 20, 50)
        want = [values[:, (at <= a) & (t >= x) & (t <= y)].sum(axis=1) for a, x, y in zip(asked, first, last)]
        assert (sums_known(at, t, values, asked, first, last) == np.array(want).T).all()
