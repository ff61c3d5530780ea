"""Dense, deterministic sequence ids assigned in a distributed way.

Rows are range-partitioned and sorted by a total order, tagged with their
partition and position, and saved with ``checkpoint()`` so a retried task or
a lost executor cannot reshuffle them.  Each partition's offset is the
running sum of the partition sizes (one row per partition), so no step ever
gathers the rows themselves into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sequence_ids(df: DataFrame, first_id, order_cols: list, name: str) -> DataFrame:
    """Add column ``name`` = first_id, first_id + 1, ... in ``order_cols`` order.

    ``order_cols`` must be unique per row: then range partitioning splits any
    hot key evenly and the ids are reproducible.
    ``first_id`` is a Python int or a one-value Column expression.
    """
    ordered = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint())
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    start = first_id if not isinstance(first_id, int) else F.lit(first_id)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start + F.col("_offset") + local).cast("long"))
            .drop("_part", "_mono", "_offset"))
