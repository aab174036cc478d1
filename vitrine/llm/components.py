"""Connected components of a graph held in a table, by alternating star steps.

Each round links the neighbours of every node to the smallest of them, first
the larger neighbours, then the smaller ones. Rounds grow with the logarithm of
the longest path. Edges stay in tables on shared storage throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller and equal) neighbours to the least of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if larger else both.where(F.col("b") < F.col("a"))
    least = sided.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = sided.join(least, "a")
    if larger:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b"))


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b); the root is the smallest node of its component."""
    current = stored(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    size = None
    while True:
        current = stored(_star(_star(current, larger=True).distinct(), larger=False).distinct(), "edges")
        # Every node hangs on one root, and no root hangs on another node, once this pair stands still.
        now = tuple(current.agg(F.count(F.lit(1)), F.sum(F.crc32(F.concat_ws(",", "a", "b").cast("binary")))).first())
        if now == size:
            break
        size = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
