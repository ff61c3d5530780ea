"""90-day failure forecasts per component and the summaries built on them.

Input is the daily series (one row per component and observed day), so every
component's history is at most a few thousand rows whatever the raw data
volume.  Components are fitted in parallel with ``applyInPandas``, one group
per component, each group fitted with NumPy.

The model is an additive decomposition in the spirit of Taylor and Letham,
"Forecasting at Scale" (2018): a piecewise-linear trend with changepoints in
the first 80% of the history, whose slope changes get a Laplace prior (scale
0.05, approximated by iteratively reweighted ridge regression), plus Fourier
terms for yearly (order 10) and weekly (order 3) seasonality with a Gaussian
prior.  Time is scaled to [0, 1] and the series by its maximum.  The 80%
interval is the prediction +-1.2816 residual standard deviations; it omits
trend uncertainty, so it is narrower than a sampled interval.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_OBSERVED_DAYS = 30
HORIZON_DAYS = 90
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
Z80 = 1.2815515655446004  # standard normal quantile of 0.9

FORECAST_SCHEMA = ("component string, ds date, horizon_days int, horizon_bucket string, "
                   "yhat double, yhat_lower double, yhat_upper double, trend double")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])


def _changepoints(t: np.ndarray) -> np.ndarray:
    n_hist = int(np.floor(len(t) * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(n_hist - 1, 0))
    if n_cp == 0:
        return np.array([])
    idx = np.linspace(0, n_hist - 1, n_cp + 1).round().astype(int)[1:]
    return t[idx]


def _design(t: np.ndarray, days: np.ndarray, cps: np.ndarray) -> tuple[np.ndarray, int]:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    season = np.hstack([_fourier(days, 365.25, YEARLY_ORDER), _fourier(days, 7.0, WEEKLY_ORDER)])
    cols = [np.ones_like(t)[:, None], t[:, None], hinge, season]
    return np.hstack(cols), hinge.shape[1]


def fit_predict(days: np.ndarray, y: np.ndarray, horizon: int = HORIZON_DAYS):
    """Fit one series (days as integers, y as counts); return future (yhat, lower, upper, trend)."""
    order = np.argsort(days)
    days, y = days[order].astype(float), y[order].astype(float)
    start, span = days[0], max(days[-1] - days[0], 1.0)
    scale = max(np.abs(y).max(), 1.0)
    t = (days - start) / span
    ys = y / scale
    cps = _changepoints(t)
    X, n_cp = _design(t, days, cps)
    p = X.shape[1]
    season_slice = slice(2 + n_cp, p)
    # The yearly cycle can't be told from the trend in a single year: its terms
    # come in between one and two years of history.
    season_prior = np.full(p - 2 - n_cp, SEASONALITY_PRIOR)
    season_prior[:2 * YEARLY_ORDER] *= np.clip((days[-1] - days[0]) / 365.25 - 1.0, 1e-6, 1.0)
    cp_slice = slice(2, 2 + n_cp)

    sigma2 = max(float(np.var(ys)), 1e-6)
    beta = np.zeros(p)
    for _ in range(25):
        penalty = np.zeros(p)
        penalty[:2] = sigma2 / 25.0
        penalty[season_slice] = sigma2 / season_prior ** 2
        penalty[cp_slice] = sigma2 / (CHANGEPOINT_PRIOR * np.maximum(np.abs(beta[cp_slice]), 1e-4))
        new = np.linalg.solve(X.T @ X + np.diag(penalty), X.T @ ys)
        resid = ys - X @ new
        sigma2 = max(float(np.mean(resid ** 2)), 1e-6)
        done = np.max(np.abs(new - beta)) < 1e-7
        beta = new
        if done:
            break

    future_days = days[-1] + np.arange(1, horizon + 1, dtype=float)
    ft = (future_days - start) / span
    FX, _ = _design(ft, future_days, cps)
    trend = FX[:, :2 + n_cp] @ beta[:2 + n_cp]
    yhat = FX @ beta
    sd = np.sqrt(sigma2)
    return (yhat * scale, (yhat - Z80 * sd) * scale, (yhat + Z80 * sd) * scale, trend * scale)


def _bucket(h: np.ndarray) -> np.ndarray:
    return np.where(h <= 30, "30d", np.where(h <= 60, "60d", "90d"))


def _forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    if len(pdf) < MIN_OBSERVED_DAYS:
        return pd.DataFrame(columns=["component", "ds", "horizon_days", "horizon_bucket",
                                     "yhat", "yhat_lower", "yhat_upper", "trend"])
    dates = pd.to_datetime(pdf["ds"])
    days = (dates - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
    yhat, lower, upper, trend = fit_predict(days, pdf["y"].to_numpy())
    h = np.arange(1, HORIZON_DAYS + 1)
    last = dates.max()
    yhat_c = np.maximum(yhat, 0.0)
    return pd.DataFrame({
        "component": pdf["component"].iloc[0],
        "ds": (last + pd.to_timedelta(h, unit="D")).date,
        "horizon_days": h.astype("int32"),
        "horizon_bucket": _bucket(h),
        "yhat": np.round(yhat_c, 2),
        "yhat_lower": np.round(np.maximum(lower, 0.0), 2),
        "yhat_upper": np.round(np.maximum(upper, 0.0), 2),
        "trend": np.round(trend, 2),
    })


def component_forecast(daily: DataFrame, model: str = "additive") -> DataFrame:
    """90 daily forecasts per component with at least 30 observed days.

    ``model="additive"`` fits the trend-plus-seasonality model per component
    in parallel; ``model="linear"`` is a pure Spark SQL alternative (a line
    per component plus weekday offsets) with the same output.
    """
    if model == "linear":
        return linear_forecast(daily)
    if model != "additive":
        raise ValueError(f"model must be 'additive' or 'linear', not {model!r}")
    series = daily.select("component", F.col("repair_date").alias("ds"), F.col("daily_failures").alias("y"))
    return series.groupBy("component").applyInPandas(_forecast_group, FORECAST_SCHEMA)


def linear_forecast(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Least-squares line on the day number per component, plus the mean residual per weekday.

    The 80% band is +-1.2816 standard deviations of what the line and the
    weekday offsets leave unexplained.  Everything is built-in aggregation,
    so it runs without Python on the executors.
    """
    x = F.unix_date("repair_date").cast("double")
    y = F.col("daily_failures").cast("double")
    series = daily.select("component", "repair_date", x.alias("x"), y.alias("y"),
                          F.dayofweek("repair_date").alias("dow"))
    lines = (series.groupBy("component")
             .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                  F.regr_intercept("y", "x").alias("intercept"), F.max("repair_date").alias("last_day"))
             .where(F.col("n") >= MIN_OBSERVED_DAYS))
    resid = (series.join(lines, "component")
             .withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))))
    weekday = resid.groupBy("component", "dow").agg(F.avg("r").alias("offset"))
    spread = (resid.join(weekday, ["component", "dow"])
              .groupBy("component")
              .agg(F.sqrt(F.avg((F.col("r") - F.col("offset")) ** 2)).alias("sd")))
    future = (lines.join(spread, "component")
              .select("component", "slope", "intercept", "sd",
                      F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_day")
              .withColumn("ds", F.date_add("last_day", F.col("h")))
              .withColumn("dow", F.dayofweek("ds")))
    trend = F.col("intercept") + F.col("slope") * F.unix_date("ds").cast("double")
    raw = trend + F.coalesce(F.col("offset"), F.lit(0.0))
    out = future.join(weekday, ["component", "dow"], "left")
    h = F.col("h")
    return out.select(
        "component", "ds", h.cast("int").alias("horizon_days"),
        F.when(h <= 30, "30d").when(h <= 60, "60d").otherwise("90d").alias("horizon_bucket"),
        F.round(F.greatest(raw, F.lit(0.0)), 2).alias("yhat"),
        F.round(F.greatest(raw - Z80 * F.col("sd"), F.lit(0.0)), 2).alias("yhat_lower"),
        F.round(F.greatest(raw + Z80 * F.col("sd"), F.lit(0.0)), 2).alias("yhat_upper"),
        F.round(trend, 2).alias("trend"),
    )


def forecast_summary(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Historical mean, bucket means and totals, trend direction and risk per component."""
    history = (daily.groupBy("component")
               .agg(F.sum("daily_failures").cast("decimal(20,0)").alias("h_sum"),
                    F.count(F.lit(1)).cast("decimal(20,0)").alias("h_n")))
    yhat = F.col("yhat").cast("decimal(12,2)")
    aggs = [F.max_by("trend", "horizon_days").alias("trend_last"),
            F.min_by("trend", "horizon_days").alias("trend_first")]
    for b in ("30d", "60d", "90d"):
        inside = F.col("horizon_bucket") == b
        aggs += [F.sum(F.when(inside, yhat)).alias(f"s{b}"),
                 F.count(F.when(inside, F.lit(1))).cast("decimal(20,0)").alias(f"n{b}")]
    per = forecast.groupBy("component").agg(*aggs).join(history, "component")
    cols = [F.bround(F.col("h_sum") / F.col("h_n"), 2).cast("double").alias("historical_daily_avg")]
    for b in ("30d", "60d", "90d"):
        cols.append(F.bround(F.col(f"s{b}") / F.col(f"n{b}"), 2).cast("double").alias(f"forecast_{b}_avg"))
    for b in ("30d", "60d", "90d"):
        cols.append(F.bround(F.col(f"s{b}"), 0).cast("double").alias(f"forecast_{b}_total"))
    direction = F.when(F.col("trend_last") > F.col("trend_first"), "upward").otherwise("downward")
    risky = F.col("s30d") * F.col("h_n") * 5 > F.col("h_sum") * F.col("n30d") * 6
    return per.select("component", *cols, direction.alias("trend_direction"),
                      F.when(risky, "high").otherwise("normal").alias("risk_flag"))


def forecast_backtest(daily: DataFrame, held_days: int = HORIZON_DAYS) -> DataFrame:
    """How far forecasts were off: fit on all but each component's last days, then compare with what happened.

    One row per component and horizon bucket.  The baseline predicts the mean of
    the training days for every day; a useful forecast has the smaller error.
    Days without repairs have no count and are not compared.
    """
    last = daily.groupBy("component").agg(F.max("repair_date").alias("last_day"))
    training = (daily.join(last, "component").where(F.col("repair_date") <= F.date_sub("last_day", held_days))
                .select("component", "repair_date", "daily_failures"))
    mean = training.groupBy("component").agg(F.avg("daily_failures").alias("usual"))
    seen = daily.select("component", F.col("repair_date").alias("ds"), F.col("daily_failures").alias("observed"))
    off = lambda guess: F.avg(F.abs(F.col(guess) - F.col("observed")))
    inside = F.col("observed").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return (component_forecast(training).join(seen, ["component", "ds"]).join(mean, "component")
            .groupBy("component", "horizon_bucket")
            .agg(F.count(F.lit(1)).alias("days_compared"), F.sum("observed").alias("actual_failures"),
                 F.sum(F.col("yhat").cast("decimal(20,2)")).cast("double").alias("forecast_failures"),
                 off("yhat").alias("mean_abs_error"), off("usual").alias("baseline_abs_error"),
                 F.avg(inside.cast("int")).alias("interval_coverage")))


def forecast_with_history(daily: DataFrame, forecast: DataFrame, component: DataFrame) -> DataFrame:
    """Observed days then forecast days of the chosen component, by date.

    ``component`` is a one-column DataFrame naming the component; it is
    applied as a broadcast semi-join.
    """
    pick = F.broadcast(component.select("component"))
    history = (daily.join(pick, "component", "left_semi")
               .select(F.lit("history").alias("kind"), F.col("repair_date").alias("ds"),
                       F.col("daily_failures").alias("y")))
    future = (forecast.join(pick, "component", "left_semi")
              .select(F.lit("forecast").alias("kind"), "ds", "yhat", "yhat_lower", "yhat_upper",
                      "horizon_bucket"))
    return (history.unionByName(future, allowMissingColumns=True)
            .select("kind", "ds", F.col("y").cast("long").alias("y"), "yhat", "yhat_lower", "yhat_upper",
                    "horizon_bucket")
            .orderBy("ds", F.desc("kind")))


def forecast_deltas(summary: DataFrame) -> DataFrame:
    """Percentage change of each bucket's mean forecast from the historical mean."""
    hist = F.col("historical_daily_avg").cast("decimal(20,2)")
    per_bucket = F.explode(F.array(*[
        F.struct(F.lit(b).alias("horizon_bucket"), F.col(f"forecast_{b}_avg").alias("avg"))
        for b in ("30d", "60d", "90d")]))
    long = summary.select("component", hist.alias("hist"), per_bucket.alias("b"))
    delta = F.when(F.col("hist") != 0, F.bround(
        (F.col("b.avg").cast("decimal(20,2)") - F.col("hist")) * 100 / F.col("hist"), 1).cast("double"))
    return long.select("component", F.col("b.horizon_bucket").alias("horizon_bucket"),
                       delta.alias("delta_pct"),
                       F.when(delta > 0, "up").otherwise("down").alias("direction"))


def forecast_kpis(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count(F.lit(1)).alias("components_forecast"),
                       F.count_if(F.col("trend_direction") == "upward").alias("trending_up"),
                       F.count_if(F.col("risk_flag") == "high").alias("high_risk"))


def forecast_ranking(summary: DataFrame) -> DataFrame:
    """Summaries by expected daily failures in days 61-90, highest first.

    One row per forecast component, so the ranking window is small.
    """
    order = Window.orderBy(F.desc_nulls_first("forecast_90d_avg"), F.asc("component"))
    return summary.select(F.row_number().over(order).cast("int").alias("rank"), *summary.columns)
