"""Period marts that a load refreshes only where it added repairs.

Both marts are kept as one folder per month or quarter.  A row of either mart
depends on the repairs of its own period alone, so a load that adds repairs to a
few periods needs to rebuild no others.  How far bronze has been taken into the
marts is stored once both are written: a refresh that stops halfway is made up
for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators.staging import silver_repairs
from torquelens.plans.loading import RepairStore, load_landing
from torquelens.plans.refresh import GOLD_BUILDERS
from torquelens.session import new_work_path
from torquelens.sources.tables import read_landing, read_parquet, table_path

#: Gold marts and the column with the first day of their period.
PERIOD_MARTS = {"fct_component_failure_rates": "repair_month", "fct_failure_clusters": "repair_quarter"}


def _mart_path(store: RepairStore, table: str) -> str:
    return f"{store.gold_root}/by_period/{table}"


def read_period_mart(spark: SparkSession, store: RepairStore, table: str) -> DataFrame:
    """All rows of the mart, with its own columns."""
    return spark.read.parquet(_mart_path(store, table)).drop("period_start")


def _write_periods(silver: DataFrame, store: RepairStore, table: str) -> None:
    """Replace the periods that ``silver`` has rows of; the files of others stay."""
    mart = GOLD_BUILDERS[table](silver, None).withColumn("period_start", F.col(PERIOD_MARTS[table]))
    (mart.repartition("period_start").write.partitionBy("period_start").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(_mart_path(store, table)))
    silver.sparkSession.catalog.refreshByPath(_mart_path(store, table))


def _taken_in(spark: SparkSession, store: RepairStore, through: int | None = None) -> int | None:
    """The highest record_id that the marts cover, None before their first build; ``through`` moves it on."""
    path = f"{store.gold_root}/by_period/taken_in"
    marks = spark.createDataFrame([] if through is None else [(through,)], "record_id long")
    marks.write.mode("append").parquet(path)
    return read_parquet(spark, path, marks.schema).agg(F.max("record_id")).first()[0]


def build_period_marts(spark: SparkSession, store: RepairStore) -> None:
    """Build both marts from all of bronze."""
    bronze = store.bronze(spark)
    through = bronze.agg(F.max("record_id")).first()[0] or 0
    for table in PERIOD_MARTS:
        _write_periods(silver_repairs(bronze), store, table)
    _taken_in(spark, store, through)


def refresh_period_marts(spark: SparkSession, store: RepairStore) -> DataFrame:
    """Rebuild the periods with repairs loaded since the last refresh.

    Returns one row per mart and period: ``table_name``, ``period_start``,
    ``rebuilt`` and ``row_count``.
    """
    before = _taken_in(spark, store)
    bronze = store.bronze(spark)
    loaded = bronze.where(F.col("record_id") > before)
    through = loaded.agg(F.max("record_id")).first()[0]
    touched = silver_repairs(loaded).select(*PERIOD_MARTS.values()).distinct().checkpoint()
    out = []
    for table, period in PERIOD_MARTS.items():
        # At most one row per month of the calendar, so small enough to send to every task.
        periods = F.broadcast(touched.select(period).distinct())
        if through is not None:
            _write_periods(silver_repairs(bronze).join(periods, period, "left_semi"), store, table)
        held = read_period_mart(spark, store, table).groupBy(F.col(period).alias("period_start")).agg(F.count(F.lit(1)).alias("row_count"))
        rebuilt = touched.select(F.col(period).alias("period_start"), F.lit(True).alias("rebuilt")).distinct()
        out.append(held.join(rebuilt, "period_start", "left").select(
            F.lit(table).alias("table_name"), "period_start", F.coalesce("rebuilt", F.lit(False)).alias("rebuilt"), "row_count"))
    if through is not None:
        _taken_in(spark, store, through)
    return out[0].unionByName(out[1]).checkpoint()


def load_and_refresh(spark: SparkSession, landing: DataFrame, store: RepairStore) -> DataFrame:
    """Load landing files, then rebuild the periods they touched; marts not built yet are built first."""
    if _taken_in(spark, store) is None:
        build_period_marts(spark, store)
    load_landing(spark, landing, store)
    return refresh_period_marts(spark, store)


def refresh_changed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landing files under ``base_dir`` into a new store over its bronze snapshot and refresh its period marts."""
    store = RepairStore.open(spark, new_work_path(spark, "periods"), [table_path(base_dir, "repair_bronze")],
                             [table_path(base_dir, "pipeline_runs")])
    return load_and_refresh(spark, read_landing(spark, base_dir), store)
