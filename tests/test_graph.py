import random

from claimflow.operators.graph import connected_components
from claimflow.plans.fraud_rings import customer_vendor_rings
from tests.fixtures import claim, claims_frame


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find_on_random_graph(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(260)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert got == _union_find(edges)


def test_components_on_a_long_chain(spark):
    nodes = [f"c{i:04d}" for i in range(400)]
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert set(got.values()) == {min(nodes)} and len(got) == 400


def test_rings_from_claims_ignore_nulls_and_repeats(spark):
    rows = [
        claim("1", None, 1, CUSTOMER_ID="b", VENDOR_ID="V1"),
        claim("2", None, 1, CUSTOMER_ID="a", VENDOR_ID="V1"),
        claim("3", None, 1, CUSTOMER_ID="a", VENDOR_ID="V1"),
        claim("4", None, 1, CUSTOMER_ID="c", VENDOR_ID="V2"),
        claim("5", None, 1, CUSTOMER_ID="d", VENDOR_ID=None),
        claim("6", None, 1, CUSTOMER_ID=None, VENDOR_ID="V2"),
        claim("7", None, 1, CUSTOMER_ID="Z", VENDOR_ID="V2"),
    ]
    got = sorted(tuple(r) for r in customer_vendor_rings(claims_frame(spark, rows)).collect())
    assert got == [("Z", "Z", 2, 1), ("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "Z", 2, 1)]
