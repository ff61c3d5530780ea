"""Forecast laws, planted-signal recovery and exact summaries on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from torquelens.operators import forecast


def _daily(spark, series: dict[str, list[tuple[dt.date, int]]]):
    rows = [(c, d, n, None) for c, pts in series.items() for d, n in pts]
    return spark.createDataFrame(rows, "component string, repair_date date, daily_failures long, "
                                       "daily_cost_usd decimal(20,2)")


def test_minimum_history_and_laws(spark):
    start = dt.date(2024, 1, 1)
    short = [(start + dt.timedelta(days=2 * i), 1 + i % 3) for i in range(29)]
    enough = [(start + dt.timedelta(days=2 * i), 1 + i % 3) for i in range(30)]
    out = forecast.component_forecast(_daily(spark, {"short": short, "enough": enough})).collect()
    assert {r.component for r in out} == {"enough"}
    assert len(out) == 90
    last = max(d for d, _ in enough)
    for r in out:
        assert r.ds == last + dt.timedelta(days=r.horizon_days)
        assert r.horizon_bucket == ("30d" if r.horizon_days <= 30 else "60d" if r.horizon_days <= 60 else "90d")
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper
        assert round(r.yhat, 2) == r.yhat and round(r.trend, 2) == r.trend


def test_planted_trend_and_weekly_cycle_are_recovered():
    days = np.arange(19000, 19000 + 730)
    weekly = np.array([0.0, 1.0, 2.0, 3.0, 2.0, -4.0, -4.0])
    y = 20.0 + 0.02 * (days - days[0]) + weekly[days % 7]
    yhat, lower, upper, trend = forecast.fit_predict(days, y)
    future = days[-1] + np.arange(1, 91)
    truth = 20.0 + 0.02 * (future - days[0]) + weekly[future % 7]
    assert np.mean(np.abs(yhat - truth)) < 1.0
    assert trend[-1] > trend[0]
    by_weekday = [yhat[(future % 7) == k].mean() for k in range(7)]
    assert np.corrcoef(by_weekday, weekly)[0, 1] > 0.95
    assert np.all(lower <= yhat) and np.all(yhat <= upper)


def _forecast_rows(spark, component: str, values: dict[str, float], trend: float):
    start = dt.date(2025, 1, 1)
    rows = []
    for h in range(1, 91):
        bucket = "30d" if h <= 30 else "60d" if h <= 60 else "90d"
        v = values[bucket]
        rows.append((component, start + dt.timedelta(days=h), h, bucket, v, v, v, trend))
    return spark.createDataFrame(rows, forecast.FORECAST_SCHEMA)


def test_summary_example_from_bucket_values(spark):
    fc = _forecast_rows(spark, "Brakes", {"30d": 1.0, "60d": 2.0, "90d": 3.0}, 0.5)
    daily = _daily(spark, {"Brakes": [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(40)]})
    s = forecast.forecast_summary(fc, daily).first()
    assert (s.forecast_30d_total, s.forecast_60d_total, s.forecast_90d_total) == (30.0, 60.0, 90.0)
    assert (s.forecast_30d_avg, s.forecast_60d_avg, s.forecast_90d_avg) == (1.0, 2.0, 3.0)
    assert s.historical_daily_avg == 1.0
    assert s.trend_direction == "downward"
    assert s.risk_flag == "normal"

    deltas = {r.horizon_bucket: (r.delta_pct, r.direction)
              for r in forecast.forecast_deltas(forecast.forecast_summary(fc, daily)).collect()}
    assert deltas == {"30d": (0.0, "down"), "60d": (100.0, "up"), "90d": (200.0, "up")}


def test_risk_flag_compares_unrounded_means(spark):
    # 30d mean 1.2 exactly against historical 1.0: not above 1.2x, so normal;
    # a slightly higher mean is high.
    daily = _daily(spark, {"A": [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(40)],
                           "B": [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(40)]})
    fc = _forecast_rows(spark, "A", {"30d": 1.2, "60d": 1.0, "90d": 1.0}, 1.0).unionByName(
        _forecast_rows(spark, "B", {"30d": 1.21, "60d": 1.0, "90d": 1.0}, 1.0))
    flags = {r.component: r.risk_flag for r in forecast.forecast_summary(fc, daily).collect()}
    assert flags == {"A": "normal", "B": "high"}
    kpis = forecast.forecast_kpis(forecast.forecast_summary(fc, daily)).first()
    assert (kpis.components_forecast, kpis.trending_up, kpis.high_risk) == (2, 0, 1)
    ranking = forecast.forecast_ranking(forecast.forecast_summary(fc, daily)).collect()
    assert [r["rank"] for r in ranking] == [1, 2]


def test_history_then_forecast_for_one_component(spark):
    daily = _daily(spark, {"A": [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 2) for i in range(40)]})
    fc = forecast.component_forecast(daily)
    pick = spark.createDataFrame([("A",)], "component string")
    rows = forecast.forecast_with_history(daily, fc, pick).collect()
    assert sum(r.kind == "history" for r in rows) == 40 and sum(r.kind == "forecast" for r in rows) == 90
    assert all(r.y is None for r in rows if r.kind == "forecast")
    unknown = spark.createDataFrame([("nope",)], "component string")
    assert forecast.forecast_with_history(daily, fc, unknown).count() == 0
    assert fc.where(F.col("yhat") < 0).count() == 0


def test_linear_model_matches_numpy_fit(spark):
    start = dt.date(2024, 1, 1)
    pts = [(start + dt.timedelta(days=i), 3 + (i % 7 == 5) * 4 + i // 20) for i in range(70)]
    daily = _daily(spark, {"A": pts})
    out = forecast.component_forecast(daily, model="linear").orderBy("horizon_days").collect()
    assert len(out) == 90
    x = np.array([(d - dt.date(1970, 1, 1)).days for d, _ in pts], dtype=float)
    y = np.array([v for _, v in pts], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    dows = np.array([(d.isoweekday() % 7) + 1 for d, _ in pts])
    offsets = {k: resid[dows == k].mean() for k in set(dows)}
    for r in out[:10]:
        fx = (r.ds - dt.date(1970, 1, 1)).days
        dow = (r.ds.isoweekday() % 7) + 1
        want = max(intercept + slope * fx + offsets[dow], 0.0)
        assert abs(r.yhat - want) <= 0.006
        assert abs(r.trend - (intercept + slope * fx)) <= 0.006
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper


def test_backtest_sees_only_earlier_days(spark):
    """A made-up trend with a weekly cycle beats the plain mean, and later counts change no forecast."""
    start = dt.date(2023, 1, 1)
    series = [("Brakes", start + dt.timedelta(days=i), 20 + i // 10 + 8 * (i % 7 < 5)) for i in range(500)]
    schema = "component string, repair_date date, daily_failures long"
    got = forecast.forecast_backtest(spark.createDataFrame(series, schema)).orderBy("horizon_bucket").collect()
    assert sum(r["days_compared"] for r in got) == 90 and len(got) == 3
    assert all(r["mean_abs_error"] < r["baseline_abs_error"] / 3 for r in got)
    changed = [(c, day, n if i < 410 else 0) for i, (c, day, n) in enumerate(series)]
    again = forecast.forecast_backtest(spark.createDataFrame(changed, schema)).orderBy("horizon_bucket").collect()
    assert [r["forecast_failures"] for r in again] == [r["forecast_failures"] for r in got]
    assert forecast.forecast_backtest(spark.createDataFrame(series[:110], schema)).count() == 0
