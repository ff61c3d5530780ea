"""Mean mileage to failure (MTTF) per component and vehicle model, and its roll-ups.

MTTF here is the mean odometer reading at repair, with no censoring.  The
per-pair statistics use a mergeable median sketch (``percentile_approx``,
rank error at most n/10000), so partial aggregation works for any group
size; the exact vehicle count is a second aggregation joined on the pair.
Everything after that runs on the small pair table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.expressions import div_half_even, div_half_up, exact_mean
from torquelens.functions.reference_sql import half_even, half_up, mean_cost_half_up
from torquelens.operators.staging import with_silver

# Median sketch accuracy: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def component_mttf(silver: DataFrame) -> DataFrame:
    """MTTF, median, spread, counts and reliability rank per (component, vehicle_model).

    The exact vehicle count is a separate aggregation joined on the pair:
    combined with it, Spark would build a median sketch for every
    (pair, vehicle) group instead of one per pair.
    """
    keys = ["component", "vehicle_model"]
    stats = silver.groupBy(*keys).agg(
        div_half_up(F.sum("mileage"), F.count("mileage"), 0).alias("mttf_miles"),
        F.percentile_approx("mileage", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_failure_mileage"),
        F.round(F.stddev_samp("mileage"), 0).alias("stddev_failure_mileage"),
        F.count(F.lit(1)).alias("failure_count"),
        F.round(exact_mean("repair_cost_usd"), 2).cast("double").alias("avg_repair_cost_usd"),
    )
    vehicles = silver.groupBy(*keys).agg(F.countDistinct("vin").alias("unique_vehicles_affected"))
    s, v = stats.alias("s"), vehicles.alias("v")
    same_pair = (F.col("s.component") == F.col("v.component")) & F.col("s.vehicle_model").eqNullSafe(
        F.col("v.vehicle_model"))
    pairs = s.join(v, same_pair).select(
        "s.component", "s.vehicle_model", "mttf_miles", "median_failure_mileage", "stddev_failure_mileage",
        "failure_count", "unique_vehicles_affected", "avg_repair_cost_usd")
    by_model = Window.partitionBy("vehicle_model").orderBy(F.asc_nulls_first("mttf_miles"))
    return pairs.withColumn("reliability_rank_within_model", F.rank().over(by_model).cast("int"))


COMPONENT_MTTF_SQL = with_silver(f"""
SELECT *, CAST(rank() OVER (PARTITION BY vehicle_model ORDER BY mttf_miles ASC NULLS FIRST) AS INTEGER)
          AS reliability_rank_within_model
FROM (
  SELECT component, vehicle_model,
         {half_up("sum(mileage)", "count(mileage)", 0)} AS mttf_miles,
         CAST(quantile_disc(mileage, 0.5) AS INTEGER) AS median_failure_mileage,
         round(stddev_samp(mileage), 0) AS stddev_failure_mileage,
         count(*) AS failure_count,
         count(DISTINCT vin) AS unique_vehicles_affected,
         {mean_cost_half_up("repair_cost_usd")} AS avg_repair_cost_usd
  FROM silver GROUP BY component, vehicle_model)
""")


def _weighted_mttf():
    weighted = F.sum(F.when(F.col("mttf_miles").isNotNull(),
                            F.col("mttf_miles").cast("long") * F.col("failure_count")))
    return div_half_even(weighted, F.sum("failure_count"))


def mttf_by_component(mttf: DataFrame) -> DataFrame:
    """Failure-weighted MTTF per component across models, shortest first."""
    return (mttf.groupBy("component")
            .agg(_weighted_mttf().alias("mttf_miles"),
                 F.sum("failure_count").alias("failures"),
                 F.sum("unique_vehicles_affected").alias("units"))
            .orderBy(F.asc_nulls_last("mttf_miles"), F.asc("component")))


_WEIGHTED_SQL = half_even(
    "sum(CASE WHEN mttf_miles IS NOT NULL THEN CAST(mttf_miles AS BIGINT) * failure_count END)",
    "sum(failure_count)")

MTTF_BY_COMPONENT_SQL = f"""
WITH mttf AS ({COMPONENT_MTTF_SQL})
SELECT component, {_WEIGHTED_SQL} AS mttf_miles,
       CAST(sum(failure_count) AS BIGINT) AS failures,
       CAST(sum(unique_vehicles_affected) AS BIGINT) AS units
FROM mttf GROUP BY component
ORDER BY mttf_miles ASC NULLS LAST, component
"""


def fleet_mttf(mttf: DataFrame) -> DataFrame:
    """One row: the failure-weighted MTTF over all component-model pairs."""
    return mttf.agg(_weighted_mttf().alias("fleet_mttf_miles"))


FLEET_MTTF_SQL = f"""
WITH mttf AS ({COMPONENT_MTTF_SQL})
SELECT {_WEIGHTED_SQL} AS fleet_mttf_miles FROM mttf
"""


def mttf_risk_band(by_component: DataFrame) -> DataFrame:
    """Risk band from each component's quartile position in the shortest-first ranking.

    Runs on the per-component roll-up (one row per component), so the
    unpartitioned ranking window sees a handful of rows.
    """
    order = Window.orderBy(F.asc_nulls_last("mttf_miles"), F.asc("component"))
    everything = Window.partitionBy()
    ranked = (by_component
              .withColumn("position", (F.row_number().over(order) - 1).cast("int"))
              .withColumn("n", F.count(F.lit(1)).over(everything)))
    pos4 = F.col("position") * 4
    band = (F.when(pos4 < F.col("n"), "crit")
            .when(pos4 < F.col("n") * 2, "high")
            .when(pos4 < F.col("n") * 3, "warn")
            .otherwise("ok"))
    return ranked.select("component", "mttf_miles", "position", band.alias("band"))


MTTF_RISK_BAND_SQL = f"""
WITH byc AS ({MTTF_BY_COMPONENT_SQL}),
ranked AS (
  SELECT component, mttf_miles,
         CAST(row_number() OVER (ORDER BY mttf_miles ASC NULLS LAST, component) - 1 AS INTEGER) AS position,
         count(*) OVER () AS n
  FROM byc)
SELECT component, mttf_miles, position,
       CASE WHEN 4 * position < n THEN 'crit' WHEN 4 * position < 2 * n THEN 'high'
            WHEN 4 * position < 3 * n THEN 'warn' ELSE 'ok' END AS band
FROM ranked
"""


def top_reliability_concerns(mttf: DataFrame, k: int = 15) -> DataFrame:
    """The k component-model pairs with the lowest MTTF."""
    return (mttf.orderBy(F.asc_nulls_last("mttf_miles"), F.asc("component"),
                         F.asc_nulls_last("vehicle_model"))
            .limit(k)
            .select("component", "vehicle_model", "mttf_miles", "failure_count",
                    "unique_vehicles_affected", "avg_repair_cost_usd"))


TOP_RELIABILITY_CONCERNS_SQL = f"""
WITH mttf AS ({COMPONENT_MTTF_SQL})
SELECT component, vehicle_model, mttf_miles, failure_count, unique_vehicles_affected, avg_repair_cost_usd
FROM mttf ORDER BY mttf_miles ASC NULLS LAST, component, vehicle_model NULLS LAST LIMIT 15
"""


def component_survival(silver: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per component: the share of vehicles that pass each mileage without a first failure.

    Every vehicle with a known mileage counts for every component.  One that
    never had the component repaired leaves at its last known mileage, so
    vehicles that still run don't count as failures.  Vehicles are never paired
    with components: those at risk are all vehicles, less those whose last
    mileage lies below, less this component's failures below, plus the vehicles
    in both.  The windows run over counts per mileage, whose number is bounded
    by the odometer's range.
    """
    known = silver.where(F.col("mileage").isNotNull())
    last = known.groupBy("vin").agg(F.max("mileage").alias("last"))
    first = known.groupBy("component", "vin").agg(F.min("mileage").alias("mileage"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    # Each failed vehicle counts at its failure and, to be taken back, at its last mileage.
    events = (first.join(last, "vin")
              .select("component", F.explode(F.array(F.struct("mileage", one.alias("failures"), none.alias("both")),
                                                     F.struct(F.col("last").alias("mileage"), none.alias("failures"), one.alias("both")))).alias("e"))
              .groupBy("component", "e.mileage").agg(F.sum("e.failures").alias("failures"), F.sum("e.both").alias("both")))
    below = lambda window: window.orderBy("mileage").rowsBetween(Window.unboundedPreceding, -1)
    points = (last.groupBy(F.col("last").alias("mileage")).agg(F.count(F.lit(1)).alias("vehicles"))
              .unionByName(events.select("mileage", none.alias("vehicles")))
              .groupBy("mileage").agg(F.sum("vehicles").alias("vehicles")))
    remaining = points.select("mileage", (F.sum("vehicles").over(Window.partitionBy())
                                          - F.coalesce(F.sum("vehicles").over(below(Window)), none)).alias("remaining"))
    by_component = below(Window.partitionBy("component"))
    gone = F.coalesce(F.sum(F.col("failures") - F.col("both")).over(by_component), none)
    at_risk = events.withColumn("gone", gone).where("failures > 0").join(remaining, "mileage").withColumn("at_risk", F.col("remaining") - F.col("gone"))
    upto = Window.partitionBy("component").orderBy("mileage").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("component", "mileage", "failures", "at_risk",
                          F.product(1 - F.col("failures") / F.col("at_risk")).over(upto).alias("survival"))


COMPONENT_SURVIVAL_SQL = with_silver("""
, known AS (SELECT component, vin, mileage FROM silver WHERE mileage IS NOT NULL),
vehicles AS (SELECT vin, max(mileage) AS last FROM known GROUP BY vin),
failed AS (SELECT component, vin, min(mileage) AS first FROM known GROUP BY component, vin),
lives AS (SELECT c.component, coalesce(f.first, v.last) AS mileage, f.first IS NOT NULL AS fails
          FROM (SELECT DISTINCT component FROM known) c CROSS JOIN vehicles v
          LEFT JOIN failed f ON f.component = c.component AND f.vin = v.vin),
counts AS (SELECT component, mileage, count(*) FILTER (fails) AS failures,
                  CAST(sum(count(*)) OVER (PARTITION BY component ORDER BY mileage DESC) AS BIGINT) AS at_risk
           FROM lives GROUP BY component, mileage)
SELECT component, mileage, failures, at_risk,
       product(1 - failures / at_risk) OVER (PARTITION BY component ORDER BY mileage) AS survival
FROM counts WHERE failures > 0
""")
