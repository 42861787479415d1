"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import stored


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node hangs on two others, or on one that hangs on another itself."""
    hanging = edges.select(F.col("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    holding = edges.select(F.col("root").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    seen = hanging.union(holding).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return not seen.where((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))).isEmpty()


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node (all, or only the smaller ones) on the smallest of them."""
    pairs = edges.select("node", F.col("root").alias("other"))
    if both_ways:
        pairs = pairs.union(edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    moved = pairs.join(least, "node").select(F.col("other").alias("node"), "root", F.col("node").alias("via"))
    if both_ways:
        moved = moved.where(F.col("node") > F.col("via")).select("node", "root")
    else:
        moved = moved.select("node", "root").union(least.select("node", "root"))
    return moved.where(F.col("node") > F.col("root")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has two columns of numbers; direction, repeats and loops do not
    matter. Each round is stored, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    a, b = (F.col(name) for name in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(edges.where(F.col("node") > F.col("root")).distinct(), "edges")
    while _unsettled(edges):
        edges = stored(_star(_star(edges, True), False), "edges")
    return edges
