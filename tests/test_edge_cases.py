"""Hand-derived answers on small, made-up repair rows (including NULLs and ties)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from torquelens.operators import hotspots, marts, reliability, trends
from torquelens.operators.staging import silver_repairs
from torquelens.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
NULLABLE_BRONZE = T.StructType([T.StructField(f.name, f.dataType, True) for f in BRONZE_SCHEMA.fields])


def bronze_rows(spark, rows: list[dict]):
    """Made-up bronze rows for the tests; unspecified columns get plain defaults."""
    defaults = dict(vin="V0000000000000001", repair_date=dt.date(2024, 1, 15), component="Brakes",
                    failure_mode=None, repair_description="pad worn", mileage=1000,
                    repair_cost_usd=Decimal("100.00"), region="NA-West", dealer_id="DLR-1000",
                    vehicle_model="Aurora", vehicle_year=2022, warranty_claim=False,
                    source_system="test", ingested_at=LOAD_TIME, record_hash=None)
    data = []
    for i, r in enumerate(rows):
        full = dict(defaults, record_id=i + 1, **r)
        data.append(tuple(full[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(data, NULLABLE_BRONZE)


def test_silver_derivations(spark):
    df = bronze_rows(spark, [dict(repair_date=dt.date(2021, 5, 17), vehicle_year=2024, region="APAC"),
                             dict(region=" EMEA-East", mileage=None, repair_cost_usd=None),
                             dict(vin=None), dict(component=None)])
    rows = silver_repairs(df).orderBy("record_id").collect()
    assert len(rows) == 2
    first, second = rows
    assert (first.repair_month, first.repair_quarter) == (dt.date(2021, 5, 1), dt.date(2021, 4, 1))
    assert (first.vehicle_age_at_repair, first.continent) == (-3, "APAC")
    assert second.continent == " EMEA"
    assert (second.mileage_band, second.cost_severity) == ("Very High (100k+)", "Critical")


@pytest.mark.parametrize("mileage,band", [(19999, "Low (<20k)"), (20000, "Mid (20-50k)"),
                                          (50000, "High (50-100k)"), (100000, "Very High (100k+)")])
def test_mileage_bands(spark, mileage, band):
    assert silver_repairs(bronze_rows(spark, [dict(mileage=mileage)])).first().mileage_band == band


@pytest.mark.parametrize("cost,tier", [("499.99", "Low"), ("500", "Medium"), ("2000", "High"), ("5000", "Critical")])
def test_cost_tiers(spark, cost, tier):
    assert silver_repairs(bronze_rows(spark, [dict(repair_cost_usd=Decimal(cost))])).first().cost_severity == tier


def test_mttf_median_spread_and_counts(spark):
    df = bronze_rows(spark, [dict(mileage=m) for m in (10, 20, 30, 40, None)])
    r = reliability.component_mttf(silver_repairs(df)).first()
    assert (r.mttf_miles, r.median_failure_mileage, r.stddev_failure_mileage, r.failure_count) == (25.0, 20, 13.0, 5)


def test_rank_ties_leave_gaps(spark):
    rows = ([dict(component="A", mileage=100), dict(component="A", mileage=100)]
            + [dict(component="B", mileage=100)] + [dict(component="C", mileage=200)])
    got = {r.component: r.reliability_rank_within_model
           for r in reliability.component_mttf(silver_repairs(bronze_rows(spark, rows))).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_weighted_mttf_rounds_half_to_even(spark):
    rows = [dict(component="X", vehicle_model="M1", mileage=100), dict(component="X", vehicle_model="M2", mileage=101)]
    mttf = reliability.component_mttf(silver_repairs(bronze_rows(spark, rows)))
    assert reliability.mttf_by_component(mttf).first().mttf_miles == 100
    assert reliability.fleet_mttf(mttf).first().fleet_mttf_miles == 100


def test_risk_bands_for_ten_components(spark):
    rows = [dict(component=f"C{i}", mileage=1000 * (i + 1)) for i in range(10)]
    by = reliability.mttf_by_component(reliability.component_mttf(silver_repairs(bronze_rows(spark, rows))))
    bands = [r.band for r in reliability.mttf_risk_band(by).orderBy("position").collect()]
    assert [bands.count(b) for b in ("crit", "high", "warn", "ok")] == [3, 2, 3, 2]


def test_rows_versus_calendar_days(spark):
    rows = [dict(repair_date=dt.date(2024, 1, 1)), dict(repair_date=dt.date(2024, 6, 1))]
    daily = trends.daily_failures(silver_repairs(bronze_rows(spark, rows)))
    by_rows = trends.rolling_failure_rates(daily).orderBy("repair_date").collect()[1]
    by_days = trends.rolling_failure_rates_by_days(daily).orderBy("repair_date").collect()[1]
    assert (by_rows.rolling_30d_failures, by_rows.trend_30d_vs_90d_ratio) == (2, 3.0)
    assert by_days.rolling_30d_failures == 1


def test_filled_series_adds_zero_days(spark):
    rows = [dict(repair_date=dt.date(2024, 1, 1)), dict(repair_date=dt.date(2024, 1, 4), repair_cost_usd=None)]
    filled = trends.daily_failures_filled(silver_repairs(bronze_rows(spark, rows))).orderBy("repair_date").collect()
    assert [r.daily_failures for r in filled] == [1, 0, 0, 1]
    assert [r.daily_cost_usd for r in filled] == [Decimal("100.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_hotspot_ratios_and_null_regions(spark):
    rows = ([dict(component="A", region="R1")] * 3 + [dict(component="A", region="R2")]
            + [dict(component="B", region=None, repair_date=dt.date(2024, 1, 2))]
            + [dict(component="C", region="Solo", repair_date=dt.date(2024, 1, 3))] * 50)
    got = {(r.component, r.region): (r.global_avg_per_region, r.regional_vs_baseline_ratio, r.is_hotspot)
           for r in hotspots.regional_hotspots(silver_repairs(bronze_rows(spark, rows))).collect()}
    assert got[("A", "R1")] == (2.0, 1.5, True)
    assert got[("A", "R2")] == (2.0, 0.5, False)
    assert got[("B", None)] == (None, None, False)
    assert got[("C", "Solo")] == (50.0, 1.0, False)


def test_overview_with_no_matching_rows(spark):
    silver = silver_repairs(bronze_rows(spark, [dict()]))
    r = marts.fleet_overview(silver, regions=["nowhere"]).first()
    assert tuple(r) == (0, 0, None, None, None, None)


def test_trend_status_thresholds(spark):
    # Made-up rolling rows: only the latest non-null ratio of each component counts.
    rolled = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 9.0), ("A", dt.date(2024, 1, 2), 1.15), ("B", dt.date(2024, 1, 2), 1.05),
         ("C", dt.date(2024, 1, 2), 1.049), ("C", dt.date(2024, 1, 3), None)],
        "component string, repair_date date, trend_30d_vs_90d_ratio double")
    got = {r.component: r.status for r in trends.trend_status(rolled).collect()}
    assert got == {"A": "Accelerating", "B": "Slight uptick", "C": "Stable"}


def test_period_over_period(spark):
    start = dt.date(2024, 1, 1)
    thirty = spark.createDataFrame([((start + dt.timedelta(days=i)).isoformat(), 100, 0, 0) for i in range(30)],
                                   "date string, roll_30d long, roll_60d long, roll_90d long")
    r = trends.period_over_period(thirty).first()
    assert (r.overall_30d_failures, r.trend_pct) == (100, 0.0)
    vals = [100] + [105] * 29 + [110]
    dated = [((start + dt.timedelta(days=i)).isoformat(), v, 0, 0) for i, v in enumerate(vals)]
    r = trends.period_over_period(spark.createDataFrame(dated, thirty.schema)).first()
    assert (r.overall_30d_failures, r.trend_pct, r.as_of) == (110, 10.0, "2024-01-31")
    empty = trends.period_over_period(spark.createDataFrame([], thirty.schema)).first()
    assert tuple(empty) == (0, 0.0, None)


def test_share_of_component_in_region(spark):
    rows = [dict(component="Battery Pack", region="NA-West")] * 3 + [dict(component="Battery Pack", region=None)]
    got = {(r.component, r.region): r.share
           for r in marts.component_region_share(bronze_rows(spark, rows)).collect()}
    assert got == {("Battery Pack", "NA-West"): 0.75}


def test_filled_rolling_equals_calendar_rolling_on_repair_days(spark, odd_dir):
    from torquelens.plans import jobs
    filled = jobs.rolling_failure_rates_filled(spark, odd_dir)
    by_days = jobs.rolling_failure_rates_by_days(spark, odd_dir)
    cols = ["component", "repair_date", "rolling_30d_failures", "rolling_60d_failures", "rolling_90d_failures"]
    on_repair_days = filled.where("daily_failures > 0").select(*cols)
    assert on_repair_days.exceptAll(by_days.select(*cols)).count() == 0
    assert by_days.select(*cols).exceptAll(on_repair_days).count() == 0
    assert filled.where("rolling_90d_failures = 0 AND trend_30d_vs_90d_ratio IS NOT NULL").count() == 0


def test_vehicles_that_still_run_are_not_failures(spark):
    # "b" last seen at 15 leaves the risk set without a failure.
    rows = [("a", "Brakes", 10), ("a", "Brakes", 10), ("b", "HVAC System", 15), ("c", "Brakes", 20), ("c", "Brakes", 30), ("d", "Brakes", None)]
    silver = spark.createDataFrame(rows, "vin string, component string, mileage int")
    got = [tuple(r) for r in reliability.component_survival(silver).where("component = 'Brakes'").orderBy("mileage").collect()]
    assert got == [("Brakes", 10, 1, 3, pytest.approx(2 / 3)), ("Brakes", 20, 1, 1, 0.0)]
