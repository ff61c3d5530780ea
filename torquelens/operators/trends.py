"""Daily failure series, rolling 30/60/90 windows and the trend reports on them.

The expensive step is the first one: repairs are reduced to one row per
(component, day) with a partially aggregated ``groupBy``.  Everything after
works on that series, whose size is bounded by components x calendar days, not
by the number of repairs, so window partitions stay small however much raw
data arrives and a hot component cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.expressions import div_half_up
from torquelens.functions.reference_sql import signed_half_up, spark_round
from torquelens.operators.staging import with_silver

WINDOWS = (30, 60, 90)


def daily_failures(silver: DataFrame) -> DataFrame:
    """Repairs and cost per component and day; days without repairs have no row."""
    return (silver.groupBy("component", "repair_date")
            .agg(F.count(F.lit(1)).alias("daily_failures"),
                 F.sum("repair_cost_usd").alias("daily_cost_usd")))


DAILY_FAILURES_SQL = with_silver("""
SELECT component, repair_date, count(*) AS daily_failures, sum(repair_cost_usd) AS daily_cost_usd
FROM silver GROUP BY component, repair_date
""")


def daily_failures_filled(silver: DataFrame) -> DataFrame:
    """Daily series with every calendar day between a component's first and last repair."""
    daily = daily_failures(silver)
    calendar = (daily.groupBy("component")
                .agg(F.min("repair_date").alias("first_day"), F.max("repair_date").alias("last_day"))
                .select("component", F.explode(F.sequence("first_day", "last_day")).alias("repair_date")))
    zero_cost = F.lit(0).cast("decimal(20,2)")
    return (calendar.join(daily, ["component", "repair_date"], "left")
            .select("component", "repair_date",
                    F.coalesce("daily_failures", F.lit(0).cast("long")).alias("daily_failures"),
                    F.coalesce("daily_cost_usd", zero_cost).alias("daily_cost_usd")))


DAILY_FAILURES_FILLED_SQL = with_silver("""
, daily AS (SELECT component, repair_date, count(*) AS n, sum(repair_cost_usd) AS cost
            FROM silver GROUP BY component, repair_date),
bounds AS (SELECT component, min(repair_date) AS lo, max(repair_date) AS hi FROM daily GROUP BY component),
calendar AS (SELECT component, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS repair_date
             FROM bounds)
SELECT c.component, c.repair_date, coalesce(d.n, 0) AS daily_failures,
       coalesce(d.cost, CAST(0 AS DECIMAL(20,2))) AS daily_cost_usd
FROM calendar c LEFT JOIN daily d USING (component, repair_date)
""")


def _rolling(daily: DataFrame, frame: str) -> DataFrame:
    if frame == "rows":
        base = Window.partitionBy("component").orderBy("repair_date")
        windows = {n: base.rowsBetween(1 - n, 0) for n in WINDOWS}
    elif frame == "days":
        base = Window.partitionBy("component").orderBy(F.unix_date("repair_date"))
        windows = {n: base.rangeBetween(1 - n, 0) for n in WINDOWS}
    else:
        raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")
    counts = [F.sum("daily_failures").over(windows[n]).alias(f"rolling_{n}d_failures") for n in WINDOWS]
    costs = [F.round(F.sum("daily_cost_usd").over(windows[n]), 2).cast("double")
             .alias(f"rolling_{n}d_cost_usd") for n in WINDOWS]
    rolled = daily.select("component", "repair_date", "daily_failures", "daily_cost_usd", *counts, *costs)
    # Same double arithmetic and half-up rounding as the published mart; a
    # window without failures (possible on a zero-filled series) has no ratio.
    ratio = F.round(F.try_divide(F.col("rolling_30d_failures"), F.col("rolling_90d_failures") / F.lit(3.0)), 3)
    return rolled.withColumn("trend_30d_vs_90d_ratio", ratio)


def rolling_failure_rates(daily: DataFrame) -> DataFrame:
    """Trailing sums over the last 30, 60 and 90 repair days (rows) per component."""
    return _rolling(daily, "rows")


def rolling_failure_rates_by_days(daily: DataFrame) -> DataFrame:
    """Trailing sums over the last 30, 60 and 90 calendar days per component."""
    return _rolling(daily, "days")


def _rolling_sql(frame_sql: str) -> str:
    sums = []
    for n in WINDOWS:
        w = f"OVER (PARTITION BY component ORDER BY {frame_sql.format(n=n - 1)})"
        sums.append(f"sum(daily_failures) {w} AS rolling_{n}d_failures")
    for n in WINDOWS:
        w = f"OVER (PARTITION BY component ORDER BY {frame_sql.format(n=n - 1)})"
        sums.append(f"CAST(round(sum(daily_cost_usd) {w}, 2) AS DOUBLE) AS rolling_{n}d_cost_usd")
    ratio = spark_round("rolling_30d_failures / (rolling_90d_failures / 3.0::DOUBLE)", 3)
    return f"""
WITH daily AS ({DAILY_FAILURES_SQL}),
rolled AS (SELECT component, repair_date, daily_failures, daily_cost_usd, {", ".join(sums)} FROM daily)
SELECT *, {ratio} AS trend_30d_vs_90d_ratio FROM rolled
"""


ROLLING_FAILURE_RATES_SQL = _rolling_sql("repair_date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW")
ROLLING_FAILURE_RATES_BY_DAYS_SQL = _rolling_sql(
    "repair_date RANGE BETWEEN INTERVAL {n} DAY PRECEDING AND CURRENT ROW")


def top_components(distribution: DataFrame, k: int = 5) -> DataFrame:
    """The k most repaired components with their 1-based rank."""
    top = distribution.orderBy(F.desc("failure_count"), F.asc("component")).limit(k)
    order = Window.orderBy(F.desc("failure_count"), F.asc("component"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "component", "failure_count")


TOP_COMPONENTS_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, component) AS INTEGER) AS rank,
       component, count(*) AS failure_count
FROM silver GROUP BY component ORDER BY failure_count DESC, component LIMIT 5
""")


def rolling_for_components(rolling: DataFrame, components: Sequence[str] | None = None,
                           default_choice: DataFrame | None = None) -> DataFrame:
    """Rolling rows of the chosen components; an empty list selects nothing.

    With ``components=None`` the choice is ``default_choice`` (a DataFrame
    with a ``component`` column, typically the top three components), applied
    as a broadcast semi-join so the choice never visits the driver.
    """
    cols = ["component", "repair_date", "daily_failures", "rolling_30d_failures",
            "rolling_60d_failures", "rolling_90d_failures", "trend_30d_vs_90d_ratio"]
    if components is None:
        if default_choice is None:
            raise ValueError("give components or a default_choice DataFrame")
        chosen = rolling.join(F.broadcast(default_choice.select("component")), "component", "left_semi")
    elif len(components) == 0:
        chosen = rolling.where(F.lit(False))
    else:
        chosen = rolling.where(F.col("component").isin(list(components)))
    return chosen.select(*cols)


ROLLING_FOR_COMPONENTS_SQL = f"""
WITH rolling AS ({ROLLING_FAILURE_RATES_SQL}),
top3 AS (SELECT component FROM ({TOP_COMPONENTS_SQL}) WHERE rank <= 3)
SELECT component, repair_date, daily_failures, rolling_30d_failures, rolling_60d_failures,
       rolling_90d_failures, trend_30d_vs_90d_ratio
FROM rolling WHERE component IN (SELECT component FROM top3)
"""


def trend_status(rolling: DataFrame) -> DataFrame:
    """Status of each component's latest non-null trend ratio."""
    latest = (rolling.where(F.col("trend_30d_vs_90d_ratio").isNotNull())
              .groupBy("component")
              .agg(F.max("repair_date").alias("repair_date"),
                   F.max_by("trend_30d_vs_90d_ratio", "repair_date").alias("trend_30d_vs_90d_ratio")))
    ratio = F.col("trend_30d_vs_90d_ratio")
    status = (F.when(ratio >= 1.15, "Accelerating").when(ratio >= 1.05, "Slight uptick").otherwise("Stable"))
    return latest.select("component", "repair_date", "trend_30d_vs_90d_ratio", status.alias("status"))


TREND_STATUS_SQL = f"""
WITH rolling AS ({ROLLING_FAILURE_RATES_SQL})
SELECT component, max(repair_date) AS repair_date,
       arg_max(trend_30d_vs_90d_ratio, repair_date) AS trend_30d_vs_90d_ratio,
       CASE WHEN arg_max(trend_30d_vs_90d_ratio, repair_date) >= 1.15 THEN 'Accelerating'
            WHEN arg_max(trend_30d_vs_90d_ratio, repair_date) >= 1.05 THEN 'Slight uptick'
            ELSE 'Stable' END AS status
FROM rolling WHERE trend_30d_vs_90d_ratio IS NOT NULL GROUP BY component
"""


def recent_rolling(rolling: DataFrame, k: int = 15) -> DataFrame:
    """The k most recent rolling rows across components."""
    return rolling.orderBy(F.desc("repair_date"), F.asc("component")).limit(k)


RECENT_ROLLING_SQL = f"""
SELECT * FROM ({ROLLING_FAILURE_RATES_SQL}) ORDER BY repair_date DESC, component LIMIT 15
"""


def fleet_rolling_volume(rolling: DataFrame) -> DataFrame:
    """Rolling counts summed over the components that had a repair on each date."""
    return (rolling.groupBy("repair_date")
            .agg(*[F.sum(f"rolling_{n}d_failures").alias(f"roll_{n}d") for n in WINDOWS])
            .orderBy("repair_date")
            .select(F.date_format("repair_date", "yyyy-MM-dd").alias("date"),
                    *[f"roll_{n}d" for n in WINDOWS]))


FLEET_ROLLING_VOLUME_SQL = f"""
SELECT strftime(repair_date, '%Y-%m-%d') AS date,
       CAST(sum(rolling_30d_failures) AS BIGINT) AS roll_30d,
       CAST(sum(rolling_60d_failures) AS BIGINT) AS roll_60d,
       CAST(sum(rolling_90d_failures) AS BIGINT) AS roll_90d
FROM ({ROLLING_FAILURE_RATES_SQL}) GROUP BY repair_date ORDER BY repair_date
"""


def period_over_period(volume: DataFrame, lag_rows: int = 30) -> DataFrame:
    """Latest fleet 30-row total against the value ``lag_rows`` rows earlier.

    The input has one row per repair date, so the ranking window is bounded
    by the calendar, not by the data volume.
    """
    ranked = volume.withColumn("rn", F.row_number().over(Window.orderBy(F.desc("date"))))
    rn = F.col("rn")
    agg = ranked.agg(F.max(F.when(rn == 1, F.col("roll_30d"))).alias("latest"),
                     F.max(F.when(rn == lag_rows + 1, F.col("roll_30d"))).alias("prior"),
                     F.max(F.when(rn == 1, F.col("date"))).alias("as_of"))
    prior = F.col("prior")
    pct = F.when(prior.isNull() | (prior == 0), F.lit(0.0)).otherwise(
        div_half_up((F.col("latest") - prior) * 100, prior, 1))
    return agg.select(F.coalesce("latest", F.lit(0).cast("long")).alias("overall_30d_failures"),
                      pct.alias("trend_pct"), "as_of")


PERIOD_OVER_PERIOD_SQL = f"""
WITH vol AS ({FLEET_ROLLING_VOLUME_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY date DESC) AS rn FROM vol),
pick AS (SELECT max(CASE WHEN rn = 1 THEN roll_30d END) AS latest,
                max(CASE WHEN rn = 31 THEN roll_30d END) AS prior,
                max(CASE WHEN rn = 1 THEN date END) AS as_of FROM ranked)
SELECT coalesce(latest, 0) AS overall_30d_failures,
       CASE WHEN prior IS NULL OR prior = 0 THEN 0.0
            ELSE {signed_half_up("100 * (latest - prior)", "prior", 1)} END AS trend_pct,
       as_of
FROM pick
"""
