"""Gold marts, the published SQL layers and the gated daily refresh.

Gold tables are Parquet folders under a warehouse root, each replaced in full
on every build (``mode("overwrite")``).  Every builder accepts ``dry_run``:
then it returns the computed rows and writes nothing.  The warehouse root on
a cluster is a shared folder; by default it sits under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators import forecast, hotspots, marts, reliability, staging, text, trends
from torquelens.operators.quality import bronze_quality_tests
from torquelens.operators.staging import silver_repairs, silver_view_sql
from torquelens.plans.loading import RepairStore, load_landing
from torquelens.session import new_work_path, shared_dir
from torquelens.sources.tables import read_bronze, read_landing, read_parquet, read_taxonomy, table_path


def warehouse_root(spark: SparkSession) -> str:
    """Default warehouse folder: stable for the session's shared folder."""
    return f"{shared_dir(spark)}/torquelens-warehouse"


def write_gold(df: DataFrame, gold_root: str, table: str, dry_run: bool = False) -> DataFrame:
    """Replace gold table ``table``; return its rows (read back) or, in dry-run, the computed rows."""
    if dry_run:
        return df
    path = f"{gold_root.rstrip('/')}/{table}"
    df.write.mode("overwrite").parquet(path)
    # Cached plans, and a published table over this very path, must see the new files.
    spark = df.sparkSession
    spark.catalog.refreshByPath(path)
    if spark.conf.get(_published_key(table), None) == path:
        spark.sql(f"REFRESH TABLE gold.{table}")
    return spark.read.parquet(path)


def _published_key(table: str) -> str:
    return f"torquelens.published.gold.{table}"


# Builders of the eight gold marts from silver (and the taxonomy for labels).
def _rates(silver, taxonomy):
    return marts.component_failure_rates(silver)


def _modes(silver, taxonomy):
    return marts.failure_mode_summary(silver)


def _mttf(silver, taxonomy):
    return reliability.component_mttf(silver)


def _rolling(silver, taxonomy):
    return trends.rolling_failure_rates(trends.daily_failures(silver))


def _clusters(silver, taxonomy):
    return hotspots.regional_hotspots(silver)


def _enriched(silver, taxonomy):
    return text.nlp_enrich(silver, taxonomy)


def _forecast(silver, taxonomy):
    return forecast.component_forecast(trends.daily_failures(silver))


def _forecast_summary(silver, taxonomy):
    daily = trends.daily_failures(silver)
    return forecast.forecast_summary(forecast.component_forecast(daily), daily)


GOLD_BUILDERS = {
    "fct_component_failure_rates": _rates,
    "fct_failure_mode_summary": _modes,
    "fct_component_mttf": _mttf,
    "fct_failure_rate_rolling": _rolling,
    "fct_failure_clusters": _clusters,
    "fct_repair_nlp_enriched": _enriched,
    "fct_component_failure_forecast": _forecast,
    "fct_component_forecast_summary": _forecast_summary,
}


def build_gold(spark: SparkSession, base_dir: str, table: str, dry_run: bool = False,
               gold_root: str | None = None) -> DataFrame:
    """Build one gold mart from the tables under ``base_dir``."""
    silver = silver_repairs(read_bronze(spark, base_dir))
    taxonomy = read_taxonomy(spark, base_dir)
    df = GOLD_BUILDERS[table](silver, taxonomy)
    # A new folder for each build, unless one is named: what an earlier build returned stays readable.
    return write_gold(df, gold_root or new_work_path(spark, "gold"), table, dry_run)


def forecast_run(spark: SparkSession, base_dir: str, dry_run: bool = False, gold_root: str | None = None) -> DataFrame:
    """Fit every component once and write the forecasts and their summary together.

    Returns one row per component with what was observed and forecast; a dry run writes nothing.
    """
    root = gold_root or new_work_path(spark, "gold")
    daily = trends.daily_failures(silver_repairs(read_bronze(spark, base_dir)))
    fitted = forecast.component_forecast(daily)
    forecasts = fitted.checkpoint() if dry_run else write_gold(fitted, root, "fct_component_failure_forecast")
    summary = write_gold(forecast.forecast_summary(forecasts, daily), root, "fct_component_forecast_summary", dry_run)
    observed = daily.groupBy("component").agg(F.count(F.lit(1)).alias("observed_days"), F.max("repair_date").alias("last_observed"))
    ahead = forecasts.groupBy("component").agg(F.count(F.lit(1)).alias("forecast_days"), F.sum("yhat").alias("forecast_failures"))
    return (observed.join(ahead, "component", "left").join(summary.select("component", "trend_direction", "risk_flag"), "component", "left")
            .select("component", "observed_days", "last_observed", F.coalesce("forecast_days", F.lit(0)).alias("forecast_days"),
                    "forecast_failures", "trend_direction", "risk_flag"))


def deduplicate_repairs(spark: SparkSession, base_dir: str, silver_root: str | None = None) -> DataFrame:
    """Keep the first load of every repair, put the others into quarantine and report their double-counted cost."""
    root = silver_root or new_work_path(spark, "silver")
    # Whole rows are shuffled once, before columns are derived; both tables and the report are read from the marked rows.
    marked_path = new_work_path(spark, "marked-repairs")
    marked = staging.repair_copies(read_bronze(spark, base_dir).where(staging.SILVER_FILTER))
    marked.write.parquet(marked_path)
    marked = read_parquet(spark, marked_path, marked.schema)
    silver_repairs(marked.where("kept")).write.mode("overwrite").parquet(f"{root}/stg_repair_records_dedup")
    silver_repairs(marked.where("NOT kept")).write.mode("overwrite").parquet(f"{root}/stg_repair_records_quarantine")
    return marked.where("kept").select("record_id", "copies", "surplus_cost_usd")


def gold_component_failure_rates(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_component_failure_rates", dry_run)


def gold_failure_mode_summary(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_failure_mode_summary", dry_run)


def gold_component_mttf(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_component_mttf", dry_run)


def gold_rolling_failure_rates(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_failure_rate_rolling", dry_run)


def gold_regional_hotspots(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_failure_clusters", dry_run)


def gold_nlp_enrich(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_repair_nlp_enriched", dry_run)


def gold_component_forecast(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_component_failure_forecast", dry_run)


def gold_forecast_summary(spark: SparkSession, base_dir: str, dry_run: bool = False) -> DataFrame:
    return build_gold(spark, base_dir, "fct_component_forecast_summary", dry_run)


# --- SQL layers -------------------------------------------------------------

def publish_layers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Register bronze and gold tables and the silver view under their layer names.

    Bronze is an external table over the existing Parquet data; silver is a
    view over it (the same expressions as ``silver_repairs``); each gold mart
    is written in full and registered as an external table.  Publishing
    again replaces all of them.  Returns one row per published silver or gold
    name with the row count a SQL ``count(*)`` gives.
    """
    root = (warehouse or warehouse_root(spark)).rstrip("/")
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    spark.sql("DROP VIEW IF EXISTS silver.stg_repair_records")
    spark.sql("DROP TABLE IF EXISTS bronze.repair_records_raw")
    spark.sql(f"CREATE TABLE bronze.repair_records_raw USING parquet "
              f"LOCATION '{table_path(base_dir, 'repair_bronze')}'")
    spark.sql("CREATE VIEW silver.stg_repair_records AS " + silver_view_sql("bronze.repair_records_raw"))

    silver = spark.table("silver.stg_repair_records")
    taxonomy = read_taxonomy(spark, base_dir)
    counts = [spark.table("silver.stg_repair_records").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("silver").alias("layer"), F.lit("stg_repair_records").alias("name"),
                      F.lit("view").alias("kind"), "row_count")]
    for table, builder in GOLD_BUILDERS.items():
        path = f"{root}/gold/{table}"
        if table == "fct_component_forecast_summary":  # from the forecasts just written, not from a second fit
            mart = forecast.forecast_summary(spark.table("gold.fct_component_failure_forecast"), trends.daily_failures(silver))
        else:
            mart = builder(silver, taxonomy)
        mart.write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        spark.sql(f"DROP TABLE IF EXISTS gold.{table}")
        spark.sql(f"CREATE TABLE gold.{table} USING parquet LOCATION '{path}'")
        spark.conf.set(_published_key(table), path)
        counts.append(spark.table(f"gold.{table}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit("gold").alias("layer"), F.lit(table).alias("name"),
                              F.lit("table").alias("kind"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# --- the daily job ----------------------------------------------------------

ALWAYS_BUILT = ["fct_component_failure_rates", "fct_failure_mode_summary"]
GATED = ["fct_component_mttf", "fct_failure_rate_rolling", "fct_failure_clusters"]


def run_daily_refresh(spark: SparkSession, landing: DataFrame, store: RepairStore) -> DataFrame:
    """Load landing files, test bronze, rebuild marts; gated marts only when all tests pass.

    Returns one row per mart: whether it was rebuilt and its row count.  When
    a test fails, the gated marts keep whatever the store held before.
    """
    load_landing(spark, landing, store)
    bronze = store.bronze(spark)
    tests = bronze_quality_tests(bronze).collect()
    passed = all(t.passed for t in tests)
    silver = silver_repairs(bronze)
    results = []
    for table in ALWAYS_BUILT + GATED:
        if table in GATED and not passed:
            results.append((table, False, None))
            continue
        written = write_gold(GOLD_BUILDERS[table](silver, None), store.gold_root, table)
        results.append((table, True, written.count()))
    return spark.createDataFrame(results, "table_name string, written boolean, row_count bigint")


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job over the landing files and bronze snapshot under ``base_dir``."""
    store = RepairStore.open(spark, new_work_path(spark, "daily-refresh"),
                             [table_path(base_dir, "repair_bronze")],
                             [table_path(base_dir, "pipeline_runs")])
    return run_daily_refresh(spark, read_landing(spark, base_dir), store)
