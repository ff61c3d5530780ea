"""Which repairs follow which on the same vehicle."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repair_sequences(silver: DataFrame, days: int = 30, share: float = 0.01) -> DataFrame:
    """``sequence``, ``vehicles`` and ``confidence`` of every sequence that ``share`` of all vehicles, and at least two, show.

    Each repair of a sequence lies 1 to ``days`` days after the one before.
    Sequences grow by one component at a time, and only common ones grow further,
    as no longer one can be more common.  Of a vehicle and sequence, one row holds
    the days on which the sequence can end.  So a vehicle with very many repairs has
    no more rows than there are sequences, and vehicles are never paired.
    """
    visits = silver.groupBy("vin", "component").agg(F.collect_set("repair_date").alias("days")).checkpoint()
    least = max(2, ceil(visits.select("vin").distinct().count() * share - 1e-9))
    ends = visits.select("vin", F.array("component").alias("sequence"), "days")
    count = F.count(F.lit(1))
    common = ends.groupBy("sequence").agg(count.alias("vehicles")).where(F.col("vehicles") >= least).checkpoint()
    ends = ends.join(common.select("sequence"), "sequence", "left_semi")
    following = (visits.join(common.select(F.col("sequence")[0].alias("component")), "component", "left_semi")
                 .select("vin", "component", F.col("days").alias("next")))
    after = F.array_distinct(F.flatten(F.transform("days", lambda day: F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add(day, n)))))
    found = []
    while not common.isEmpty():
        grown = (ends.select("vin", "sequence", after.alias("after")).join(following, "vin")
                 .select("vin", "sequence", F.concat("sequence", F.array("component")).alias("longer"), F.array_intersect("next", "after").alias("days"))
                 .where(F.size("days") > 0).checkpoint())
        longer = (grown.groupBy("sequence", "longer").agg(count.alias("n")).where(F.col("n") >= least)
                  .join(common, "sequence").select(F.col("longer").alias("sequence"), F.col("n").alias("vehicles"), (F.col("n") / F.col("vehicles")).alias("confidence"))
                  .checkpoint())
        found.append(longer)
        common = longer.drop("confidence")
        ends = grown.select("vin", F.col("longer").alias("sequence"), "days").join(common.select("sequence"), "sequence", "left_semi")
    none = silver.sparkSession.createDataFrame([], "sequence array<string>, vehicles long, confidence double")
    return reduce(DataFrame.unionAll, found, none)
