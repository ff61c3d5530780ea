"""Alarms for components whose failures accelerate, from the stream of loaded repairs.

Each micro-batch adds its repairs per component, repair day and load day to a table
of counts, in a folder named after the batch, and then writes the alarms that all
counts so far give.  A batch that is replayed after a stop or crash replaces its
own folders, so it neither loses nor repeats an alarm.  The counts are the stream's
state: they grow with the days and components, not with the repairs.

Late repairs are waited for: a day is decided only when loads are ``wait`` days
further.  The newest load of any component moves that limit, so an alarm also
closes when its own component falls silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from torquelens.operators.staging import silver_repairs
from torquelens.schemas import BRONZE_SCHEMA

COUNTS = "component string, repair_date date, load_day date, failures long"
ALARMS = "component string, opened_on date, closed_on date, peak_ratio double"


def failure_counts(silver: DataFrame) -> DataFrame:
    """Repairs per component, repair day and day of load (UTC)."""
    loaded = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone())).alias("load_day")
    return silver.groupBy("component", "repair_date", loaded).agg(F.count(F.lit(1)).alias("failures"))


def alarms(counts: DataFrame, wait: int = 8, percent: int = 115) -> DataFrame:
    """Unbroken runs of days on which 30 days held ``percent`` of a third of the 90 days' failures.

    A day counts repairs loaded within ``wait`` - 1 days.  Components are judged
    from the 90th day after their first repair on.
    """
    decided = counts.agg(F.date_sub(F.max("load_day"), wait)).first()[0]
    daily = (counts.where(F.datediff("load_day", "repair_date") < wait).groupBy("component", F.col("repair_date").alias("day"))
             .agg(F.sum("failures").alias("failures")))
    until = F.lit(decided).cast("date")
    days = (daily.groupBy("component").agg(F.min("day").alias("first")).where(F.col("first") <= until)
            .select("component", "first", F.explode(F.sequence("first", until)).alias("day")))
    in_order = Window.partitionBy("component").orderBy("day")
    last = lambda n: F.sum("failures").over(in_order.rowsBetween(1 - n, 0))
    rates = (days.join(daily, ["component", "day"], "left").fillna(0, ["failures"]).withColumns({"r30": last(30), "r90": last(90)})
             .where(F.datediff("day", "first") >= 89))
    high = (F.col("r90") > 0) & (300 * F.col("r30") >= percent * F.col("r90"))
    runs = rates.withColumn("high", high).withColumn("run", F.count_if(~F.col("high")).over(in_order)).where("high")
    closed = F.date_add(F.max("day"), 1)
    return runs.groupBy("component", "run").agg(
        F.min("day").alias("opened_on"), F.when(closed <= until, closed).alias("closed_on"),
        F.max(F.col("r30") / (F.col("r90") / 3)).alias("peak_ratio")).drop("run")


def start_alarm_stream(spark: SparkSession, bronze: str, folder: str, files_per_batch: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Follow the bronze table at ``bronze``; counts, alarms and the stream's checkpoint lie under ``folder``.

    Without ``processing_time`` the stream ends once all present files are read.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def add_batch(batch: DataFrame, number: int) -> None:
        part = f"batch={number:012d}"
        failure_counts(batch).write.mode("overwrite").parquet(f"{folder}/counts/{part}")
        session = batch.sparkSession
        known = session.read.schema(f"{COUNTS}, batch long").parquet(f"{folder}/counts").where(F.col("batch") <= number)
        alarms(known).write.mode("overwrite").parquet(f"{folder}/alarms/{part}")

    # Written as a pattern, the path may also name a single file.
    rows = reader.parquet(f"{bronze[:-1]}[{bronze[-1]}]")
    writer = silver_repairs(rows).writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All alarms as of the latest batch; a batch without any has an empty folder."""
    latest = spark.read.schema(f"{COUNTS}, batch long").parquet(f"{folder}/counts").agg(F.max("batch")).first()[0]
    return spark.read.schema(f"{ALARMS}, batch long").parquet(f"{folder}/alarms").where(F.col("batch") == latest).drop("batch")
