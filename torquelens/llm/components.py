"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (a, b: long).

    Nodes are re-linked to ever smaller neighbours ("large star" and "small
    star" steps) until only stars around the roots are left.  Neighbours are
    never gathered: a step takes the minimum per node, which Spark combines
    before shuffling, and joins it back.  Each round is saved in the checkpoint
    folder, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where("a != b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        edges = small.select("link.a", "link.b").where("a != b").distinct().checkpoint()
