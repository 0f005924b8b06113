"""Connected components by alternating large-star and small-star steps.

Every step re-links a node's neighbours to the least node the node can see, so a chain
of n links collapses in about log n rounds; the loop ends only when a round changes
nothing, never at a round limit. Minima are aggregations that Spark pre-aggregates
before the shuffle, and the joins that hand them out are plain equi-joins, whose hot
keys adaptive execution splits. Each round is cut from its lineage with a reliable
checkpoint; only a count and a hash of the links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.ids import shared_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge to another node; component is the least node reachable.

    left and right hold the two ends of each undirected edge, of one orderable type.
    Edges with a NULL end, self-loops and repeated edges change nothing; nodes without
    any other edge do not appear.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _signature(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of its neighbourhood."""
    ends = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    lows = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    return (
        ends.join(lows, "node", "left")
        .select(F.col("other").alias("high"), F.coalesce("least", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    lows = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(lows, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lows.withColumnRenamed("least", "low")).distinct()


def min_label_components(edges: DataFrame, node_cols: list[str], label_col: str) -> DataFrame:
    """(node_cols..., component) where component is the least label reachable from the node.

    edges holds (node_cols..., label_col) pairs with non-NULL labels. Nodes without
    edges do not appear; give them their own component outside.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(*node_cols, label_col).distinct()
    nodes = pairs.groupBy(*node_cols).agg(F.min(label_col).alias("_least"))
    links = pairs.join(nodes, node_cols).select(F.col(label_col).alias("_label"), "_least")
    labels = connected_components(links, "_label", "_least").withColumnRenamed("node", "_least")
    return nodes.join(labels, "_least", "left").select(*node_cols, F.coalesce("component", "_least").alias("component"))
