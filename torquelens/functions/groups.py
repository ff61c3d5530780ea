"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node it is linked to by any chain, for every node of ``links`` (a, b: long).

    Each node takes over the smallest node that a neighbour knows of, and then what
    that one knows, so long chains take few steps.  Every step is checkpointed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    known = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("first")).checkpoint()
    while True:
        heard = both.join(known, both["b"] == known["node"]).groupBy("a").agg(F.min("first").alias("heard"))
        nearer = known.join(heard, known["node"] == heard["a"]).select("node", F.col("first").alias("before"), F.least("first", "heard").alias("first"))
        theirs = nearer.select(F.col("node").alias("first"), F.col("first").alias("further"))
        step = nearer.join(theirs, "first").select("node", "before", F.least("first", "further").alias("first")).checkpoint()
        known = step.select("node", "first")
        if step.where("first != before").isEmpty():
            return known
