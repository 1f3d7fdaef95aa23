"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node that it reaches: columns node, component.

    Alternating star contraction: each step hangs a node's larger neighbours, then its smaller ones, below its
    smallest neighbour, until every component is a star.  The number of steps grows with the logarithm of the
    longest path.  Each step is checkpointed in the shared folder, so a lost executor costs one step at most.
    Nodes without a link to another node are not listed; no links give no rows.
    """
    checkpoint_root(links.sparkSession)

    def measure(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before, now = None, measure(edges)
    while now != before:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        outer = (
            both.join(least, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
            .distinct()
        )
        least = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = outer.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = inner.union(least.select("high", "least")).distinct().checkpoint()
        before, now = now, measure(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
