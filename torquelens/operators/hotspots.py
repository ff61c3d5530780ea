"""Regional hotspots: each region's quarterly failures against the per-region baseline.

One scan of silver builds the regional aggregate; the baseline (all failures
of a component and quarter over the number of regions that had one) is then
a window over that small aggregate, partitioned by (component, quarter), so
silver is not aggregated twice and no join is needed.  Because continent is a
function of region, every non-null region appears once per partition, so
``count(region)`` over the window is the distinct region count.
"""

from __future__ import annotations

from math import exp, lgamma, log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.operators.service import first_loads
from torquelens.functions.expressions import exact_mean
from torquelens.functions.reference_sql import half_up, mean_cost_half_up, spark_round
from torquelens.operators.staging import with_silver

HOTSPOT_RATIO = 1.5
PAIR_HOTSPOT_MEAN = 1.4


def _regional(silver: DataFrame, cost_places: int | None) -> DataFrame:
    mean = exact_mean("repair_cost_usd")
    if cost_places is not None:
        mean = F.round(mean, cost_places)
    return (silver.groupBy("component", "region", "continent", "repair_quarter")
            .agg(F.count(F.lit(1)).alias("regional_failure_count"),
                 F.countDistinct("vin").alias("regional_vehicles_affected"),
                 mean.cast("double").alias("regional_avg_cost"),
                 F.sum("repair_cost_usd").alias("regional_total_cost")))


def regional_quarterly(silver: DataFrame) -> DataFrame:
    """Failures, vehicles and cost per component, region and quarter."""
    return _regional(silver, None)


REGIONAL_QUARTERLY_SQL = with_silver("""
SELECT component, region, continent, repair_quarter,
       count(*) AS regional_failure_count, count(DISTINCT vin) AS regional_vehicles_affected,
       avg(repair_cost_usd) AS regional_avg_cost, sum(repair_cost_usd) AS regional_total_cost
FROM silver GROUP BY component, region, continent, repair_quarter
""")


def quarterly_baseline(regional: DataFrame) -> DataFrame:
    """All failures, regions with failures and failures per region, per component and quarter."""
    return (regional.groupBy("component", "repair_quarter")
            .agg(F.sum("regional_failure_count").alias("global_failure_count"),
                 F.count("region").alias("region_count"))
            .withColumn("avg_per_region",
                        F.try_divide(F.col("global_failure_count"), F.col("region_count")).cast("double")))


QUARTERLY_BASELINE_SQL = with_silver("""
SELECT component, repair_quarter, count(*) AS global_failure_count,
       count(DISTINCT region) AS region_count,
       CASE WHEN count(DISTINCT region) > 0 THEN count(*) / count(DISTINCT region) END AS avg_per_region
FROM silver GROUP BY component, repair_quarter
""")


def regional_hotspots(silver: DataFrame, threshold: float = HOTSPOT_RATIO) -> DataFrame:
    """Regional rows with the quarterly baseline, the ratio to it and the hotspot flag."""
    quarter = Window.partitionBy("component", "repair_quarter")
    with_base = (_regional(silver, 2)
                 .withColumn("global_failure_count", F.sum("regional_failure_count").over(quarter))
                 .withColumn("region_count", F.count("region").over(quarter)))
    per_region = F.try_divide(F.col("global_failure_count"), F.col("region_count"))
    ratio = F.round(F.col("regional_failure_count") / per_region, 3)
    return with_base.select(
        "component", "repair_quarter", "region", "continent",
        "regional_failure_count", "regional_vehicles_affected",
        "regional_avg_cost",
        F.round("regional_total_cost", 2).cast("double").alias("regional_total_cost"),
        "global_failure_count", "region_count",
        F.round(per_region, 2).alias("global_avg_per_region"),
        ratio.alias("regional_vs_baseline_ratio"),
        F.coalesce(ratio >= F.lit(threshold), F.lit(False)).alias("is_hotspot"),
    )


def _regional_hotspots_sql() -> str:
    per_region = "(CASE WHEN region_count > 0 THEN global_failure_count / region_count END)"
    ratio = spark_round(f"regional_failure_count / {per_region}", 3)
    return with_silver(f"""
, regional AS (
  SELECT component, region, continent, repair_quarter, count(*) AS regional_failure_count,
         count(DISTINCT vin) AS regional_vehicles_affected,
         {mean_cost_half_up("repair_cost_usd")} AS regional_avg_cost,
         CAST(sum(repair_cost_usd) AS DOUBLE) AS regional_total_cost
  FROM silver GROUP BY component, region, continent, repair_quarter),
base AS (
  SELECT component, repair_quarter, count(*) AS global_failure_count, count(DISTINCT region) AS region_count
  FROM silver GROUP BY component, repair_quarter),
joined AS (SELECT * FROM regional JOIN base USING (component, repair_quarter))
SELECT component, repair_quarter, region, continent, regional_failure_count, regional_vehicles_affected,
       regional_avg_cost, regional_total_cost, global_failure_count, region_count,
       {spark_round(per_region, 2)} AS global_avg_per_region,
       {ratio} AS regional_vs_baseline_ratio,
       coalesce({ratio} >= 1.5, false) AS is_hotspot
FROM joined
""")


REGIONAL_HOTSPOTS_SQL = _regional_hotspots_sql()


def active_hotspots(hotspots: DataFrame) -> DataFrame:
    """Number of component-region pairs flagged in any quarter (a NULL region counts)."""
    return (hotspots.where("is_hotspot").select("component", "region").distinct()
            .agg(F.count(F.lit(1)).alias("active_hotspots")))


ACTIVE_HOTSPOTS_SQL = f"""
SELECT count(*) AS active_hotspots FROM (
  SELECT DISTINCT component, region FROM ({REGIONAL_HOTSPOTS_SQL}) WHERE is_hotspot)
"""


def top_hotspot_pairs(hotspots: DataFrame, k: int = 8, threshold: float = PAIR_HOTSPOT_MEAN) -> DataFrame:
    """The k component-region pairs with the highest mean quarterly ratio."""
    ratio_dec = F.col("regional_vs_baseline_ratio").cast("decimal(20,3)")
    pairs = (hotspots.groupBy("component", "region")
             .agg(exact_mean(ratio_dec).alias("mean_ratio"),
                  F.sum("regional_failure_count").alias("failures")))
    ranked = (pairs.select(
        "component", "region",
        F.round("mean_ratio", 2).cast("double").alias("ratio"),
        "failures",
        F.coalesce(F.col("mean_ratio") >= F.lit(threshold), F.lit(False)).alias("hotspot"))
        .orderBy(F.desc_nulls_last("ratio"), F.asc("component"), F.asc_nulls_last("region"))
        .limit(k))
    top = F.max("ratio").over(Window.partitionBy())
    return ranked.withColumn("share_of_max", F.col("ratio") * 100 / top)


TOP_HOTSPOT_PAIRS_SQL = f"""
WITH pairs AS (
  SELECT component, region,
         sum(CAST(CAST(regional_vs_baseline_ratio AS DECIMAL(20,3)) * 1000 AS BIGINT)) AS milli,
         count(regional_vs_baseline_ratio) AS n,
         CAST(sum(regional_failure_count) AS BIGINT) AS failures
  FROM ({REGIONAL_HOTSPOTS_SQL}) GROUP BY component, region),
top AS (
  SELECT component, region, {half_up("milli", "1000 * n", 2)} AS ratio, failures,
         coalesce(milli >= 1400 * n AND n > 0, false) AS hotspot
  FROM pairs ORDER BY ratio DESC NULLS LAST, component, region NULLS LAST LIMIT 8)
SELECT *, ratio * 100 / max(ratio) OVER () AS share_of_max FROM top
"""


def ranked_hotspots(hotspots: DataFrame, flagged_only: bool = True, k: int | None = 15) -> DataFrame:
    """Hotspot rows by ratio to baseline, highest first, with their 1-based rank.

    With ``k`` set, Spark plans a top-k (``TakeOrderedAndProject``) and ranks
    only those rows.  With ``k=None`` all rows are ranked by one global
    window; the hotspot table has one row per component, region and quarter,
    which does not grow with the number of repairs.
    """
    rows = hotspots.where("is_hotspot") if flagged_only else hotspots
    order = [F.desc_nulls_first("regional_vs_baseline_ratio"), F.asc("component"),
             F.asc("repair_quarter"), F.asc("region")]
    if k is not None:
        rows = rows.orderBy(*order).limit(k)
    return rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "component", "repair_quarter", "region", "regional_failure_count",
        "global_avg_per_region", "regional_vs_baseline_ratio", "is_hotspot")


RANKED_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY regional_vs_baseline_ratio DESC NULLS FIRST, component,
                                        repair_quarter, region NULLS FIRST) AS INTEGER) AS rank,
       component, repair_quarter, region, regional_failure_count, global_avg_per_region,
       regional_vs_baseline_ratio, is_hotspot
FROM ({REGIONAL_HOTSPOTS_SQL}) WHERE is_hotspot
ORDER BY rank LIMIT 15
"""


NO_REGION = "(no region)"


def hotspot_matrix(hotspots: DataFrame, k: int = 20) -> DataFrame:
    """Component x region matrix of the highest ratio among the top-k flagged rows, 0 for gaps.

    Only the k top rows are pivoted, so the matrix has at most k regions.
    A NULL region gets its own column, named ``(no region)``.
    """
    top = ranked_hotspots(hotspots, flagged_only=True, k=k)
    cells = top.select("component", F.coalesce("region", F.lit(NO_REGION)).alias("region"),
                       "regional_vs_baseline_ratio")
    # At most k rows: fetched once, so that finding the regions doesn't run the mart again.
    cells = cells.sparkSession.createDataFrame(cells.collect(), cells.schema)
    return (cells.groupBy("component").pivot("region").agg(F.max("regional_vs_baseline_ratio"))
            .fillna(0.0).orderBy("component"))


def poisson_tail(least: int, mean: float) -> float:
    """Probability that a Poisson variable reaches ``least``; sums outwards from there until terms no longer count."""
    if least <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    above = least > mean
    i = least if above else least - 1
    term = total = exp(i * log(mean) - mean - lgamma(i + 1))
    while term > total * 1e-17 and (above or i > 0):
        term, i = (term * mean / (i + 1), i + 1) if above else (term * i / mean, i - 1)
        total += term
    return min(total, 1.0) if above else max(1.0 - total, 0.0)


def significant_hotspots(silver: DataFrame, false_alarms: float = 0.05) -> DataFrame:
    """Per quarter, component and region: failures against those expected by chance, and whether they are ``significant``.

    Expected are the component's failures in the quarter by the region's share of all.
    ``q_value`` corrects for the number of combinations looked at, so that about
    ``false_alarms`` of the significant ones are chance.  Windows run over one row per
    combination.
    """
    quarter = F.trunc("repair_date", "quarter").alias("repair_quarter")
    counts = (first_loads(silver).where(F.col("region").isNotNull()).groupBy(quarter, "component", "region")
              .agg(F.count(F.lit(1)).alias("failures")).checkpoint())
    total = lambda *by: counts.groupBy("repair_quarter", *by).agg(F.sum("failures").alias("_".join(("all", *by))))
    tail = F.pandas_udf(lambda n, mean: pd.Series(map(poisson_tail, n, mean), dtype=float), "double")
    judged = (total("component").join(total("region"), "repair_quarter").join(total(), "repair_quarter")
              .join(counts, ["repair_quarter", "component", "region"], "left").fillna(0, ["failures"])
              .withColumn("expected_failures", F.col("all_component") * F.col("all_region") / F.col("all"))
              .withColumn("p_value", tail("failures", "expected_failures")).checkpoint())
    by_p = Window.partitionBy().orderBy("p_value")
    ranked = judged.withColumn("level", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / F.count(F.lit(1)).over(by_p.rangeBetween(Window.unboundedPreceding, 0)))
    return (ranked.withColumn("q_value", F.min("level").over(by_p.rangeBetween(0, Window.unboundedFollowing)))
            .select("repair_quarter", "component", "region", "failures", "expected_failures", "p_value", "q_value",
                    (F.col("q_value") <= false_alarms).alias("significant")))
