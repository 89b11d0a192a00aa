"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge with two different ends; the component is its smallest node.

    In each round every node joins its smallest smaller neighbour, and edges are
    redrawn between the nodes joined.  With node ids that are hashes, a few rounds
    suffice for chains too.  Every round is stored, so a lost executor costs little.
    """

    def distinct(links: DataFrame, label: str) -> DataFrame:
        ordered = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        return materialize(ordered.where("low < high").distinct(), label)

    links = distinct(edges.select(F.col(a).alias("a"), F.col(b).alias("b")), "graph-links")
    nodes = links.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        joins = materialize(links.groupBy(F.col("high").alias("from")).agg(F.min("low").alias("to")), "graph-joins")
        low, high = joins.toDF("low", "low_to"), joins.toDF("high", "high_to")
        moved = links.join(low, "low", "left").join(high, "high").select(
            F.coalesce("low_to", "low").alias("a"), F.col("high_to").alias("b")
        )
        # a node that others joined may itself have joined another one
        onward = joins.join(joins.toDF("to", "next"), "to").select(F.col("to").alias("a"), F.col("next").alias("b"))
        links = distinct(moved.union(onward), "graph-links")
        labels = labels.join(joins.toDF("component", "_to"), "component", "left").select(
            "node", F.coalesce("_to", "component").alias("component")
        )
    return materialize(labels, "graph-components")
