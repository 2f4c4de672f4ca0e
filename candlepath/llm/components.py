"""Connected components of an edge table by alternating star contractions.

Every round replaces the edges of each node by edges to the smallest node it
knows, first for larger and then for smaller neighbours (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  Rounds grow with the
logarithm of the longest path, no task holds a whole component, and each round is
written to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.session import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    larger = larger.where("a > b").distinct()
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    moved = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node with an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops don't matter.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        current = materialize(current, spark, "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = _towards_smallest(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
