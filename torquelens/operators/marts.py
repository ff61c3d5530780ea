"""Failure and cost marts and the fleet overview queries over silver.

All of them are single aggregations: Spark runs a partial aggregate on every
input split and shuffles only one row per group and split, so a hot key (one
dealer, one vehicle, one component holding a third of the rows) never lands
whole in a single task.  The one exact distinct count (vehicles per group) is
planned as a two-level aggregate on (group, vin), which also pre-aggregates
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.functions.expressions import div_half_up, exact_mean
from torquelens.functions.reference_sql import half_up, mean_cost_half_up
from torquelens.operators.staging import with_silver
from torquelens.schemas import DEFAULT_HOTSPOT_PAIRS


def _rows():
    return F.count(F.lit(1))


def _claims():
    return F.count_if(F.col("warranty_claim"))


def component_failure_rates(silver: DataFrame) -> DataFrame:
    """Repairs, vehicles, cost, claims and age by component, region, month and mileage band."""
    keys = ["component", "region", "continent", "repair_month", "repair_year", "mileage_band"]
    agg = silver.groupBy(*keys).agg(
        _rows().alias("total_repairs"),
        F.countDistinct("vin").alias("unique_vehicles"),
        exact_mean("repair_cost_usd").cast("double").alias("avg_repair_cost_usd"),
        F.sum("repair_cost_usd").alias("total_repair_cost_usd"),
        _claims().alias("warranty_claims"),
        F.avg("vehicle_age_at_repair").alias("avg_vehicle_age_at_repair"),
        F.count_if(F.col("cost_severity") == "Critical").alias("critical_repairs"),
    )
    return agg.select(
        *keys, "total_repairs", "unique_vehicles", "avg_repair_cost_usd",
        "total_repair_cost_usd", "warranty_claims",
        div_half_up(F.col("warranty_claims") * 100, "total_repairs", 2).alias("warranty_claim_rate_pct"),
        "avg_vehicle_age_at_repair", "critical_repairs",
    )


COMPONENT_FAILURE_RATES_SQL = with_silver(f"""
SELECT component, region, continent, repair_month, repair_year, mileage_band,
       count(*) AS total_repairs,
       count(DISTINCT vin) AS unique_vehicles,
       avg(repair_cost_usd) AS avg_repair_cost_usd,
       sum(repair_cost_usd) AS total_repair_cost_usd,
       count(*) FILTER (WHERE warranty_claim) AS warranty_claims,
       {half_up("100 * count(*) FILTER (WHERE warranty_claim)", "count(*)", 2)} AS warranty_claim_rate_pct,
       avg(vehicle_age_at_repair) AS avg_vehicle_age_at_repair,
       count(*) FILTER (WHERE cost_severity = 'Critical') AS critical_repairs
FROM silver
GROUP BY ALL
""")


def failure_mode_summary(silver: DataFrame) -> DataFrame:
    """Occurrences, vehicles, cost impact, mileage, age and warranty rate per failure mode."""
    agg = silver.groupBy("component", "failure_mode").agg(
        _rows().alias("occurrence_count"),
        F.countDistinct("vin").alias("affected_vehicles"),
        exact_mean("repair_cost_usd").cast("double").alias("avg_cost_per_occurrence"),
        F.sum("repair_cost_usd").alias("total_cost_impact"),
        F.avg("mileage").alias("avg_mileage_at_failure"),
        F.avg("vehicle_age_at_repair").alias("avg_vehicle_age_at_failure"),
        _claims().alias("claims"),
    )
    return agg.select(
        "component", "failure_mode", "occurrence_count", "affected_vehicles",
        "avg_cost_per_occurrence", "total_cost_impact", "avg_mileage_at_failure",
        "avg_vehicle_age_at_failure",
        div_half_up(F.col("claims") * 100, "occurrence_count", 2).alias("warranty_claim_rate_pct"),
    )


FAILURE_MODE_SUMMARY_SQL = with_silver(f"""
SELECT component, failure_mode,
       count(*) AS occurrence_count,
       count(DISTINCT vin) AS affected_vehicles,
       avg(repair_cost_usd) AS avg_cost_per_occurrence,
       sum(repair_cost_usd) AS total_cost_impact,
       avg(mileage) AS avg_mileage_at_failure,
       avg(vehicle_age_at_repair) AS avg_vehicle_age_at_failure,
       {half_up("100 * count(*) FILTER (WHERE warranty_claim)", "count(*)", 2)} AS warranty_claim_rate_pct
FROM silver
GROUP BY ALL
""")


def component_distribution(silver: DataFrame) -> DataFrame:
    """Repairs and total cost per component, most repaired first."""
    return (silver.groupBy("component")
            .agg(_rows().alias("failure_count"), F.sum("repair_cost_usd").alias("total_cost"))
            .orderBy(F.desc("failure_count"), F.asc("component")))


COMPONENT_DISTRIBUTION_SQL = with_silver("""
SELECT component, count(*) AS failure_count, sum(repair_cost_usd) AS total_cost
FROM silver GROUP BY component ORDER BY failure_count DESC, component
""")


def regional_health(silver: DataFrame) -> DataFrame:
    """Repairs, vehicles, average cost and claims per region, busiest first."""
    return (silver.groupBy("region", "continent")
            .agg(_rows().alias("total_repairs"),
                 F.countDistinct("vin").alias("unique_vehicles"),
                 F.round(exact_mean("repair_cost_usd"), 2).cast("double").alias("avg_cost"),
                 _claims().alias("warranty_claims"))
            .orderBy(F.desc("total_repairs"), F.asc_nulls_last("region")))


REGIONAL_HEALTH_SQL = with_silver(f"""
SELECT region, continent, count(*) AS total_repairs, count(DISTINCT vin) AS unique_vehicles,
       {mean_cost_half_up("repair_cost_usd")} AS avg_cost,
       count(*) FILTER (WHERE warranty_claim) AS warranty_claims
FROM silver GROUP BY region, continent
ORDER BY total_repairs DESC, region NULLS LAST
""")


def fleet_filter(silver: DataFrame, regions: Sequence[str] | None = None,
                 models: Sequence[str] | None = None, date_range=None) -> DataFrame:
    """Keep rows in the given regions, models and inclusive date range.

    An empty or absent list means no filter on that column; NULL never
    matches a list.
    """
    out = silver
    if regions:
        out = out.where(F.col("region").isin(list(regions)))
    if models:
        out = out.where(F.col("vehicle_model").isin(list(models)))
    if date_range is not None:
        start, end = date_range
        out = out.where(F.col("repair_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return out


def fleet_overview(silver: DataFrame, regions: Sequence[str] | None = None,
                   models: Sequence[str] | None = None, date_range=None) -> DataFrame:
    """One KPI row over the filtered silver rows."""
    rows = fleet_filter(silver, regions, models, date_range)
    agg = rows.agg(
        _rows().alias("total_repairs"),
        F.countDistinct("vin").alias("unique_vehicles"),
        F.sum("repair_cost_usd").alias("total_cost"),
        exact_mean("repair_cost_usd").cast("double").alias("avg_cost"),
        _claims().alias("claims"),
    )
    has_rows = F.col("total_repairs") > 0
    return agg.select(
        "total_repairs", "unique_vehicles", "total_cost", "avg_cost",
        F.when(has_rows, F.col("claims")).alias("warranty_claims"),
        F.when(has_rows, div_half_up(F.col("claims") * 100, "total_repairs", 1)).alias("warranty_rate"),
    )


FLEET_OVERVIEW_SQL = with_silver(f"""
SELECT count(*) AS total_repairs, count(DISTINCT vin) AS unique_vehicles,
       sum(repair_cost_usd) AS total_cost, avg(repair_cost_usd) AS avg_cost,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE warranty_claim) END AS warranty_claims,
       {half_up("100 * count(*) FILTER (WHERE warranty_claim)", "count(*)", 1)} AS warranty_rate
FROM silver
""")


def component_region_share(bronze: DataFrame, pairs=None) -> DataFrame:
    """Share of each component's repairs that fall in the paired region.

    ``pairs`` is a list of (component, region); pairs whose component has no
    rows are left out.  The pair list is a caller-sized parameter, so it is
    broadcast; the records are reduced to (component, region) counts first.
    """
    spark = bronze.sparkSession
    pair_df = spark.createDataFrame(list(pairs or DEFAULT_HOTSPOT_PAIRS),
                                    "component string, region string")
    wanted = F.broadcast(pair_df.select("component").distinct())
    counts = (bronze.join(wanted, "component", "left_semi")
              .groupBy("component", "region").agg(_rows().alias("n")))
    totals = counts.groupBy("component").agg(F.sum("n").alias("total"))
    matched = (pair_df.alias("p")
               .join(counts.alias("c"),
                     (F.col("p.component") == F.col("c.component"))
                     & (F.col("p.region") == F.col("c.region")), "left")
               .select(F.col("p.component").alias("component"),
                       F.col("p.region").alias("region"),
                       F.coalesce(F.col("c.n"), F.lit(0)).alias("n")))
    return (matched.join(totals, "component", "inner")
            .select("component", "region",
                    (F.col("n") / F.col("total")).cast("double").alias("share")))


COMPONENT_REGION_SHARE_SQL = """
WITH pairs(component, region) AS (VALUES
  ('Battery Pack', 'NA-West'), ('Drive Unit', 'EMEA-East'), ('Autopilot Sensors', 'EMEA-West'),
  ('Charging Port', 'NA-East'), ('Thermal Management', 'NA-Central'))
SELECT p.component, p.region,
       CAST(count(*) FILTER (WHERE b.region = p.region) AS DOUBLE) / count(*) AS share
FROM pairs p JOIN repair_bronze b ON b.component = p.component
GROUP BY p.component, p.region
"""


def value_counts(bronze: DataFrame) -> DataFrame:
    """Frequency of every exact component and region value, NULL included."""
    long = bronze.select(
        F.expr("stack(2, 'component', component, 'region', region) AS (column_name, value)"))
    return long.groupBy("column_name", "value").agg(_rows().alias("count"))


VALUE_COUNTS_SQL = """
SELECT 'component' AS column_name, component AS value, count(*) AS count FROM repair_bronze GROUP BY component
UNION ALL
SELECT 'region', region, count(*) FROM repair_bronze GROUP BY region
"""


def _sorted_values(column: str):
    values = F.sort_array(F.collect_set(column))
    has_null = F.count_if(F.col(column).isNull()) > 0
    return F.when(has_null, F.array_append(values, F.lit(None).cast("string"))).otherwise(values)


def filter_options(silver: DataFrame) -> DataFrame:
    """Distinct regions, models and components (code-point order, NULL last) and the date range."""
    return silver.agg(
        _sorted_values("region").alias("regions"),
        _sorted_values("vehicle_model").alias("models"),
        _sorted_values("component").alias("components"),
        F.min("repair_date").alias("min_date"),
        F.max("repair_date").alias("max_date"),
    )


FILTER_OPTIONS_SQL = with_silver("""
SELECT array_agg(DISTINCT region ORDER BY region NULLS LAST) AS regions,
       array_agg(DISTINCT vehicle_model ORDER BY vehicle_model NULLS LAST) AS models,
       array_agg(DISTINCT component ORDER BY component NULLS LAST) AS components,
       min(repair_date) AS min_date, max(repair_date) AS max_date
FROM silver
""")
