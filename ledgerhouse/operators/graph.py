"""Connected components by alternating large-star and small-star steps.

Every step rewires links towards the smallest node that both ends can see,
so that a chain of n links needs a number of rounds that grows with the
logarithm of n.  A round is a few hash-partitioned aggregations and joins over the
link list, which never grows; hot nodes are joined, not collected, and each
round's links are stored, so lineage stays short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _summary(links: DataFrame):
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node that is not the smallest of its component.

    ``component`` is the smallest node reachable.  Links may repeat, run in
    either direction or join a node to itself; links with a NULL end are
    ignored.  Nodes missing from the result are their own component.
    """
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
    current = stored(ends.toDF("a", "b", "whole").where("whole AND a <> b").select("a", "b").distinct())
    before = _summary(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)))
        after = _summary(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) of nodes that are linked when they share a group.

    ``component`` is the smallest node of the component.  Every node needs at
    least one edge (give a node its own group to keep it alone).
    """
    e = stored(edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct())
    hubs = e.groupBy("g").agg(F.min("n").alias("hub"))
    found = components_of_links(e.join(hubs, "g"), "n", "hub")
    nodes = e.select(F.col("n").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )
