"""The one-row fleet summary behind the dashboard header.

The parts are independent one-row aggregates.  They are combined as scalar
subqueries on top of the silver totals, which keeps every part a separate
distributed aggregation and avoids a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.operators.hotspots import ACTIVE_HOTSPOTS_SQL
from torquelens.operators.reliability import FLEET_MTTF_SQL
from torquelens.operators.staging import with_silver
from torquelens.operators.trends import PERIOD_OVER_PERIOD_SQL


def fleet_summary(silver: DataFrame, fleet_mttf: DataFrame, active_hotspots: DataFrame,
                  period: DataFrame) -> DataFrame:
    """Vehicles, failures, fleet MTTF, active hotspots and the 30-row trend in one row."""
    totals = silver.agg(F.countDistinct("vin").alias("total_units"),
                        F.count(F.lit(1)).alias("total_failures"))
    trend = period.select(F.struct("overall_30d_failures", "trend_pct", "as_of").alias("trend")).scalar()
    return totals.withColumn("trend", trend).select(
        "total_units", "total_failures",
        fleet_mttf.select("fleet_mttf_miles").scalar().alias("fleet_mttf_miles"),
        active_hotspots.select("active_hotspots").scalar().alias("active_hotspots"),
        "trend.overall_30d_failures", "trend.trend_pct", "trend.as_of",
    )


FLEET_SUMMARY_SQL = with_silver(f"""
SELECT count(DISTINCT vin) AS total_units, count(*) AS total_failures,
       (SELECT fleet_mttf_miles FROM ({FLEET_MTTF_SQL})) AS fleet_mttf_miles,
       (SELECT active_hotspots FROM ({ACTIVE_HOTSPOTS_SQL})) AS active_hotspots,
       (SELECT overall_30d_failures FROM ({PERIOD_OVER_PERIOD_SQL})) AS overall_30d_failures,
       (SELECT trend_pct FROM ({PERIOD_OVER_PERIOD_SQL})) AS trend_pct,
       (SELECT as_of FROM ({PERIOD_OVER_PERIOD_SQL})) AS as_of
FROM silver
""")
