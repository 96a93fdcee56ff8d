"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in O(log^2 n)
rounds, unlike label propagation, whose rounds grow with the graph diameter.
Each step is a min-aggregate per node (partial aggregation keeps a node with
a huge degree cheap) joined back to the node's edges.  The aggregate is stored
first, so that adaptive execution can split such a node in the join too: the
centre of a star has as many edges as its component has nodes.  Every step's
edges are written to the shared checkpoint folder, which cuts the lineage and
lets a lost executor's work be recomputed from the last step only.

Node ids are strings; a component's label is its least node id (string order
by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with v < u, no self-loops, no repeats."""
    a, b = F.col("u"), F.col("v")
    return (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the least node of u's closed
    neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least_neighbours")
    return _canonical(
        both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "least_neighbours")
    linked = edges.join(least, "u")
    return _canonical(
        linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets, and in practice only for those."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge.

    ``edges`` has string columns ``u`` and ``v``; the component is the least
    node id in the node's component.  The edge set is written each round
    (requires a checkpoint folder on the session), until a round changes nothing.
    """
    current = stored(_canonical(edges), "component_edges")
    before, now = None, _fingerprint(current)
    while now != before:
        current = stored(_small_star(stored(_large_star(current), "component_edges")), "component_edges")
        before, now = now, _fingerprint(current)
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.join(labels, nodes.node == labels.u, "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )
