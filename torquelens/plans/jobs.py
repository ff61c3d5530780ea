"""One function per report or mart, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the repair tables as ``<name>.parquet``.
Each function composes the lazy operators over those tables and returns the
result DataFrame; nothing is collected.  Jobs that write (gold marts, loads)
live in ``torquelens.plans.refresh`` and ``torquelens.plans.loading``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators import breaks, fleet_forecast as fleet, forecast, hotspots, linking, marts, quality, reliability, risk, sequences, service, summary, text, trends
from torquelens.operators.staging import silver_repairs as _silver
from torquelens.session import new_work_path
from torquelens.sources.tables import read_bronze, read_run_log, read_taxonomy, table_path
from torquelens.streaming import alarms


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver repair rows of the bronze table under ``base_dir``."""
    return _silver(read_bronze(spark, base_dir))


# --- failure and cost marts -------------------------------------------------

def silver_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows, published to SQL users as the view ``stg_repair_records``."""
    silver(spark, base_dir).createOrReplaceTempView("stg_repair_records")
    return spark.table("stg_repair_records")


def component_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.component_failure_rates(silver(spark, base_dir))


def failure_mode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.failure_mode_summary(silver(spark, base_dir))


def component_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.component_distribution(silver(spark, base_dir))


def regional_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.regional_health(silver(spark, base_dir))


def fleet_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.fleet_overview(silver(spark, base_dir))


def fleet_overview_filtered(spark: SparkSession, base_dir: str, regions=("NA-West", "EMEA-East"), models=("Aurora", "Boreal"),
                            dates=("2023-01-01", "2023-12-31")) -> DataFrame:
    """The overview's KPI row for some regions and models within a range of days."""
    return marts.fleet_overview(silver(spark, base_dir), regions, models, dates)


def pipeline_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, failures, longest run and loaded records of each load pipeline, for every day from its first run to its last."""
    return quality.pipeline_health(read_run_log(spark, base_dir))


def component_region_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.component_region_share(read_bronze(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.value_counts(read_bronze(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.filter_options(silver(spark, base_dir))


# --- mean mileage to failure ------------------------------------------------

def component_mttf(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.component_mttf(silver(spark, base_dir))


def mttf_by_component(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.mttf_by_component(component_mttf(spark, base_dir))


def fleet_mttf(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.fleet_mttf(component_mttf(spark, base_dir))


def mttf_risk_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.mttf_risk_band(mttf_by_component(spark, base_dir))


def top_reliability_concerns(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.top_reliability_concerns(component_mttf(spark, base_dir))


def component_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of vehicles that reach each mileage without a first failure of a component."""
    return reliability.component_survival(silver(spark, base_dir))


# --- daily series and rolling trends ----------------------------------------

def daily_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.daily_failures(silver(spark, base_dir))


def daily_failures_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.daily_failures_filled(silver(spark, base_dir))


def rolling_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.rolling_failure_rates(daily_failures(spark, base_dir))


def rolling_failure_rates_by_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.rolling_failure_rates_by_days(daily_failures(spark, base_dir))


def top_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.top_components(component_distribution(spark, base_dir))


def rolling_for_components(spark: SparkSession, base_dir: str) -> DataFrame:
    top3 = trends.top_components(component_distribution(spark, base_dir), k=3)
    return trends.rolling_for_components(rolling_failure_rates(spark, base_dir), None, default_choice=top3)


def trend_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_status(rolling_failure_rates(spark, base_dir))


def recent_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.recent_rolling(rolling_failure_rates(spark, base_dir))


def fleet_rolling_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.fleet_rolling_volume(rolling_failure_rates(spark, base_dir))


def period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_over_period(fleet_rolling_volume(spark, base_dir))


# --- regional hotspots ------------------------------------------------------

def regional_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.regional_quarterly(silver(spark, base_dir))


def quarterly_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.quarterly_baseline(regional_quarterly(spark, base_dir))


def regional_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.regional_hotspots(silver(spark, base_dir))


def active_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.active_hotspots(regional_hotspots(spark, base_dir))


def top_hotspot_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.top_hotspot_pairs(regional_hotspots(spark, base_dir))


def ranked_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.ranked_hotspots(regional_hotspots(spark, base_dir))


def fleet_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.fleet_summary(silver(spark, base_dir), fleet_mttf(spark, base_dir),
                                 active_hotspots(spark, base_dir), period_over_period(spark, base_dir))


# --- data quality -----------------------------------------------------------

def bronze_quality_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bronze_quality_tests(read_bronze(spark, base_dir))


def record_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.record_hash_check(read_bronze(spark, base_dir))


def failure_mode_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failure_mode_extract(read_bronze(spark, base_dir))


def last_successful_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.last_successful_run(read_run_log(spark, base_dir))


# --- text labels ------------------------------------------------------------

def classify_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.classify_text(read_bronze(spark, base_dir), read_taxonomy(spark, base_dir))


def nlp_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.nlp_enrich(silver(spark, base_dir), read_taxonomy(spark, base_dir))


def severity_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.severity_tiers(nlp_enrich(spark, base_dir))


def severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.severity_distribution(nlp_enrich(spark, base_dir))


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.category_distribution(nlp_enrich(spark, base_dir))


def critical_by_component(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.critical_by_component(nlp_enrich(spark, base_dir))


def critical_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.critical_rate(nlp_enrich(spark, base_dir))


def top_failure_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.top_failure_modes(nlp_enrich(spark, base_dir))


# --- forecasts --------------------------------------------------------------

def component_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.component_forecast(daily_failures(spark, base_dir))


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = daily_failures(spark, base_dir)
    return forecast.forecast_summary(forecast.component_forecast(daily), daily)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the last 90 days from the days before, against what happened."""
    return forecast.forecast_backtest(daily_failures(spark, base_dir))


def fleet_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """90-day forecasts for the fleet, components, regions and their pairs that add up on every day."""
    return fleet.fleet_forecast(silver(spark, base_dir))


def forecast_with_history(spark: SparkSession, base_dir: str, component: str | None = None) -> DataFrame:
    """History and forecast of one component; by default the first in code-point order."""
    daily = daily_failures(spark, base_dir)
    if component is None:
        chosen = silver(spark, base_dir).agg(F.min("component").alias("component"))
    else:
        chosen = spark.createDataFrame([(component,)], "component string")
    shown = daily.join(chosen, "component", "left_semi")  # only this component is fitted
    return forecast.forecast_with_history(shown, forecast.component_forecast(shown), chosen)


def forecast_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_deltas(forecast_summary(spark, base_dir))


def forecast_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_kpis(forecast_summary(spark, base_dir))


def forecast_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_ranking(forecast_summary(spark, base_dir))


def hotspot_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.hotspot_matrix(regional_hotspots(spark, base_dir))


def severity_component_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.severity_component_matrix(nlp_enrich(spark, base_dir), read_taxonomy(spark, base_dir))


def rolling_failure_rates_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 30/60/90 sums over the zero-filled daily series: every calendar day is a row."""
    return trends.rolling_failure_rates(daily_failures_filled(spark, base_dir))


def component_forecast_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """90-day forecasts from the pure Spark SQL linear model (line plus weekday offsets)."""
    return forecast.component_forecast(daily_failures(spark, base_dir), model="linear")


# --- what to expect of a vehicle ----------------------------------------------

def first_failure_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How vehicle model, region and model year raise or lower the risk of each component's first failure."""
    return risk.first_failure_risk(silver(spark, base_dir))


def repair_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which components tend to fail after which on the same vehicle."""
    return sequences.repair_sequences(silver(spark, base_dir))


def repeat_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often vehicles come back to a service location's repairs within 30 days."""
    return service.repeat_repairs(silver(spark, base_dir))


def link_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that describe the same repair although typing errors or a day's difference set them apart."""
    return linking.link_repairs(silver(spark, base_dir))


# --- what recent figures mean --------------------------------------------------

def trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady failure rate of each component."""
    return breaks.trend_breaks(silver(spark, base_dir))


def significant_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions where a component fails more often in a quarter than chance explains."""
    return hotspots.significant_hotspots(silver(spark, base_dir))


def late_repair_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many repairs of each month are still to be loaded."""
    return service.late_repair_estimate(silver(spark, base_dir))


def failure_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for accelerating failures, from following the bronze table as a stream up to its end."""
    folder = new_work_path(spark, "alarms")
    alarms.start_alarm_stream(spark, table_path(base_dir, "repair_bronze"), folder).awaitTermination()
    return alarms.read_alarms(spark, folder)
