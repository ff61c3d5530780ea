"""Has a field's distribution moved since the last load?

Each load leaves one quantile sketch per field.  Loads are compared through their
sketches, so an earlier load is never read again.  A day with several load runs is
judged by all its sketches as they were stored: merging them involves chance, so
earlier results would change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torquelens.session import new_work_path
from torquelens.sources.tables import read_bronze, read_parquet

FIELDS = ["mileage", "repair_cost_usd", "vehicle_year"]
#: Size of a sketch; shares read from it are off by about 0.003.
SKETCH_SIZE = 1000
#: Two loads are compared at this many quantiles of each.
GRID = 250
#: Critical value of the two-sample Kolmogorov-Smirnov test at 1%.
CRITICAL = 1.63

SUMMARY_SCHEMA = "load_day date, field string, row_count long, value_count long, sketch binary, through long"


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries, empty before the first load."""
    empty = spark.createDataFrame([], SUMMARY_SCHEMA)
    empty.write.mode("append").parquet(folder)
    return read_parquet(spark, folder, empty.schema)


def summarise_loads(bronze: DataFrame, folder: str) -> None:
    """Store summaries of the rows ingested after those summarised before (one per UTC day and field)."""
    last = read_summaries(bronze.sparkSession, folder).agg(F.max("through")).first()[0]
    new = bronze if last is None else bronze.where(F.col("ingested_at") > F.timestamp_micros(F.lit(last)))
    sums = [F.struct(F.lit(f).alias("field"), F.col(f"count_{f}").alias("value_count"), F.col(f"sketch_{f}").alias("sketch")) for f in FIELDS]
    by_day = (new.where("ingested_at IS NOT NULL")
              .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int")).alias("load_day"))
              .agg(F.count(F.lit(1)).alias("row_count"), F.max(F.unix_micros("ingested_at")).alias("through"),
                   *(F.count(f).alias(f"count_{f}") for f in FIELDS),
                   *(F.kll_sketch_agg_double(F.col(f).cast("double"), SKETCH_SIZE).alias(f"sketch_{f}") for f in FIELDS)))
    (by_day.select("load_day", "row_count", "through", F.inline(F.array(*sums)))
     .select("load_day", "field", "row_count", "value_count", "sketch", "through").write.mode("append").parquet(folder))


def largest_difference(one: Column, two: Column) -> Column:
    """The largest difference between the shares of values up to x in two loads; null if either is null.

    A load is an array of values ``x``, each with a ``weight``; its weights add up to ``GRID``.
    """
    steps = lambda load, sign: F.transform(load, lambda at: F.struct(at["x"].alias("x"), (at["weight"] * sign).alias("step")))
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0.0).alias("apart"), F.lit(0.0).alias("most"))
    # Equal values count together: the difference is looked at when the next value comes.
    walked = F.aggregate(F.array_sort(F.concat(steps(one, 1), steps(two, -1))), start, lambda seen, at: F.struct(
        at["x"].alias("x"), (seen["apart"] + at["step"]).alias("apart"),
        F.when(at["x"] == seen["x"], seen["most"]).otherwise(F.greatest(seen["most"], F.abs(seen["apart"]))).alias("most")))
    return F.round(walked["most"] / GRID, 12)  # weights of several runs are off by rounding


def judge_loads(summaries: DataFrame) -> DataFrame:
    """One row per load and field: null share, distance to the load before, and whether chance explains it.

    A load without a value, and one that follows it, has no distance and has not drifted.
    """
    ranks = F.array(*(F.lit((i + 0.5) / GRID) for i in range(GRID)))
    quantiles = F.kll_sketch_get_quantile_double(F.when(F.col("value_count") > 0, F.col("sketch")), ranks)
    loads = (summaries.withColumn("run", F.transform(quantiles, lambda x: F.struct(x.alias("x"), F.col("value_count").alias("weight"))))
             .groupBy("load_day", "field")
             .agg(F.sum("row_count").alias("row_count"), F.sum("value_count").alias("n"), F.flatten(F.collect_list("run")).alias("points"))
             .withColumn("points", F.when(F.col("n") > 0, F.transform("points", lambda at: F.struct(at["x"].alias("x"), (at["weight"] / F.col("n")).alias("weight"))))))
    before = Window.partitionBy("field").orderBy("load_day")
    compared = (loads.withColumns({"m": F.lag("n").over(before), "earlier": F.lag("points").over(before)})
                .withColumn("distance", largest_difference(F.col("points"), F.col("earlier"))))
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    return compared.select("load_day", "field", "row_count", ((F.col("row_count") - F.col("n")) / F.col("row_count")).alias("null_share"), "distance",
                           F.coalesce(F.col("distance") > CRITICAL * F.sqrt(F.try_divide(n + m, n * m)), F.lit(False)).alias("drifted"))


def load_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise every load of the bronze table and compare each with the one before."""
    folder = new_work_path(spark, "load-summaries")
    summarise_loads(read_bronze(spark, base_dir), folder)
    return judge_loads(read_summaries(spark, folder))
