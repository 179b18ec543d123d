"""Connected components of a graph that may hold one huge component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored
from retail_marts.operators.hotkeys import left_join_hot


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (node, to) with the lowest end ``low`` among the node's edges."""
    return left_join_hot(edges, edges.groupBy("node").agg(F.min("to").alias("low")), ["node"])


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to an end that has none itself."""
    if edges.groupBy("node").count().where("count > 1").limit(1).count():
        return False
    ends = edges.select(F.col("to").alias("node")).distinct()
    return not edges.join(ends, "node", "left_semi").limit(1).count()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge that is not the lowest of its component.

    ``edges`` has (node, to) with to < node. Nodes are re-linked to ever lower neighbours, by
    turns through their higher and their lower ones, until each points at its component's lowest.
    """
    edges = stored(edges.distinct())
    while not _is_settled(edges):
        both = stored(edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to"))))
        higher = stored(_lowest(both).where("to > node")
                        .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())
        lower = _lowest(higher)
        edges = stored(lower.select("node", F.col("low").alias("to"))
                       .unionByName(lower.where("to > low").select(F.col("to").alias("node"),
                                                                   F.col("low").alias("to"))).distinct())
    return edges.withColumnRenamed("to", "component")
