"""Joins split an id that many rows have."""

import datetime as dt

import pytest

from claimflow.operators.graph import _large_star, connected_components

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_node_with_many_edges_is_split(spark, small_limits):
    spokes = [(f"n{i:06d}", "a") for i in range(6000)]
    chain = [(f"x{i:04d}", f"x{i + 1:04d}") for i in range(100)]
    edges = spark.createDataFrame(spokes + chain, "u string, v string").repartition(8)
    linked = _large_star(edges)
    linked.collect()
    assert "SortMergeJoin(skew=true)" in linked._jdf.queryExecution().executedPlan().toString()
    found = connected_components(edges).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [("a", 6001), ("x0000", 101)]
