"""Repairs that come back, and repairs still to be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.operators.staging import with_silver


def repeat_repairs(silver: DataFrame, days: int = 30) -> DataFrame:
    """Per service location: ``visits``, how many ``returned`` within ``days`` days for the same component, and the share.

    A return counts wherever it was repaired.  Visits whose days aren't over yet are left out.
    """
    # A vehicle's next repair day of the component decides; visits of one day have the same.
    visits = silver.select("dealer_id", "vin", "component", "repair_date").distinct()
    repairs = visits.groupBy("vin", "component", "repair_date").agg(F.collect_set(F.coalesce(F.concat(F.lit("="), "dealer_id"), F.lit(""))).alias("dealers"))
    following = F.lead("repair_date").over(Window.partitionBy("vin", "component").orderBy("repair_date"))
    latest = F.lit(silver.agg(F.max("repair_date")).first()[0]).cast("date")
    counted = (repairs.withColumn("returned", F.coalesce(F.datediff(following, "repair_date") <= days, F.lit(False)))
               .where(F.datediff(latest, "repair_date") >= days)
               .select(F.explode("dealers").alias("dealer"), "returned"))
    return (counted.groupBy("dealer").agg(F.count(F.lit(1)).alias("visits"), F.count_if("returned").alias("returned"))
            .select(F.when(F.col("dealer") != "", F.substr("dealer", F.lit(2))).alias("dealer_id"), "visits", "returned",
                    (F.col("returned") / F.col("visits")).alias("return_rate")))


REPEAT_REPAIRS_SQL = with_silver("""
, visits AS (SELECT DISTINCT dealer_id, vin, component, repair_date FROM silver),
judged AS (SELECT dealer_id, EXISTS (SELECT 1 FROM silver s WHERE s.vin = v.vin AND s.component = v.component
               AND s.repair_date BETWEEN v.repair_date + 1 AND v.repair_date + 30) AS back
           FROM visits v WHERE repair_date <= (SELECT max(repair_date) - 30 FROM silver))
SELECT dealer_id, count(*) AS visits, count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS return_rate
FROM judged GROUP BY dealer_id
""")


def first_loads(silver: DataFrame) -> DataFrame:
    """Each repair once, as first loaded: component, region, repair_date and ingested_at."""
    first = F.min(F.struct("ingested_at", "record_id", "region")).alias("first")
    return (silver.groupBy("vin", "repair_date", "component", "repair_description", "mileage").agg(first)
            .select("component", "repair_date", "first.region", "first.ingested_at"))


FIRST_LOADS_SQL = """
SELECT component, repair_date, arg_min(coalesce(region, chr(0)), (ingested_at, record_id)) AS region, min(ingested_at) AS ingested_at
FROM silver GROUP BY vin, repair_date, component, repair_description, mileage
"""


def late_repair_estimate(silver: DataFrame) -> DataFrame:
    """Per component and month: repairs ``loaded``, and the ``expected_total`` once late ones have arrived.

    The chain-ladder method: of months old enough to tell, by how much their
    repairs grew from each month of delay to the next.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    utc = F.to_utc_timestamp("ingested_at", F.current_timezone())
    counted = (first_loads(silver).select("component", F.trunc("repair_date", "month").alias("repair_month"), months(utc).alias("loaded_in"))
               .withColumn("delay", F.greatest(F.col("loaded_in") - months("repair_month"), F.lit(0)))
               .groupBy("component", "repair_month", "delay", "loaded_in").agg(F.count(F.lit(1)).alias("loaded")).checkpoint())
    now, longest = (F.lit(x).cast("int") for x in counted.agg(F.max("loaded_in"), F.max("delay")).first())
    age = now - months("repair_month")
    by_month = counted.groupBy("repair_month", "delay").agg(F.sum("loaded").alias("loaded")).withColumn("age", age)
    # A month counts for each delay up to its age.
    grown = (by_month.where((F.col("age") >= 1) & (longest >= 1)).select("delay", "loaded", F.explode(F.sequence(F.lit(1), F.least("age", longest))).alias("k"))
             .groupBy("k").agg(F.sum(F.when(F.col("delay") <= F.col("k"), F.col("loaded")).otherwise(0)).alias("by_k"),
                               F.sum(F.when(F.col("delay") < F.col("k"), F.col("loaded")).otherwise(0)).alias("before")))
    factors = grown.select("k", F.when(F.col("before") > 0, F.col("by_k") / F.col("before")).otherwise(1.0).alias("factor"))
    to_come = factors.select((F.col("k") - 1).alias("age"), F.product("factor").over(
        Window.partitionBy().orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)).alias("growth"))
    months_loaded = counted.groupBy("component", "repair_month").agg(F.sum("loaded").alias("loaded"))
    total = F.when(F.col("age") < 0, F.col("loaded")).otherwise(F.col("loaded") * F.coalesce("growth", F.lit(1.0))).cast("double")
    return (months_loaded.withColumn("age", age).join(to_come.withColumnRenamed("age", "since"), F.greatest("age", F.lit(0)) == F.col("since"), "left")
            .select("component", "repair_month", "loaded", total.alias("expected_total"), (total - F.col("loaded")).alias("expected_late")))


LATE_REPAIR_ESTIMATE_SQL = with_silver(f"""
, kept AS ({FIRST_LOADS_SQL}),
r AS (SELECT component, CAST(date_trunc('month', repair_date) AS DATE) AS m, year(repair_date) * 12 + month(repair_date) AS mm,
             year(ingested_at AT TIME ZONE 'UTC') * 12 + month(ingested_at AT TIME ZONE 'UTC') AS lm FROM kept),
d AS (SELECT *, greatest(lm - mm, 0) AS delay, max(lm) OVER () AS l FROM r),
f AS (SELECT k, coalesce(count(*) FILTER (delay <= k) / nullif(count(*) FILTER (delay <= k - 1), 0), 1) AS factor
      FROM (SELECT unnest(generate_series(1, (SELECT max(delay) FROM d))) AS k) ks LEFT JOIN d ON mm <= l - k GROUP BY k)
SELECT component, m AS repair_month, count(*) AS loaded,
       count(*) * coalesce((SELECT product(factor) FROM f WHERE k > any_value(l - mm)), 1) AS expected_total,
       count(*) * coalesce((SELECT product(factor) FROM f WHERE k > any_value(l - mm)), 1) - count(*) AS expected_late
FROM d GROUP BY component, m
""")
