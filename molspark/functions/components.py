"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molspark.functions.store import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component) for every node that has a link; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands the smallest of its neighbourhood first to its larger
    neighbours, then to its smaller ones. That takes a number of rounds that grows with the logarithm of the nodes, for
    long chains too. Each step is an aggregation and a join, so a node with very many links is spread over tasks.
    """
    edges = stored(_ordered(links.select(F.col(left).alias("node"), F.col(right).alias("least"))))
    while True:
        both = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
        larger = _ordered(_handed(both).where("other > node").select(F.col("other").alias("node"), "least"))
        smaller = _handed(larger, own=False)
        after = stored(_ordered(smaller.select(F.col("other").alias("node"), "least").union(smaller.select("node", "least"))))
        if _digest(after) == _digest(edges):
            break
        edges = after
    return after.select("node", F.col("least").alias("component")).union(after.select("least", "least").distinct())


def _handed(edges: DataFrame, own: bool = True) -> DataFrame:
    """(node, other, least): each link with the smallest neighbour of its first node, or that node if it is smaller."""
    least = edges.groupBy("node").agg(F.min("least").alias("smallest"))
    least = least.withColumn("smallest", F.least("node", "smallest")) if own else least
    return edges.withColumnRenamed("least", "other").join(least, "node").withColumnRenamed("smallest", "least")


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("node", "least").alias("node"), F.least("node", "least").alias("least")).where("node <> least").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())
