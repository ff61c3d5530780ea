"""Landing files with unusual headers, exact parsing, and what stays behind when something fails."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from torquelens.functions.expressions import div_half_even
from torquelens.operators.forecast import fit_predict
from torquelens.plans import refresh
from torquelens.schemas import LANDING_COLUMNS, LANDING_FIELDS, LANDING_SCHEMA

# A made-up repair.
ROW = dict(zip(LANDING_FIELDS, ["V" * 17, "2025-01-05", "Brakes", "worn pad", "worn pad, front", "120", "35.50", "NA-West",
                                "DLR-0001", "Aurora", "2021", "True", "shop", "abc"]))


def write_csv(path: str, columns: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(columns) + "\n" + ",".join(f'"{ROW.get(c, "other")}"' for c in columns) + "\n")


def landing(spark, **fields):
    row = {"landing_file": "a.csv", "arrived_at": dt.datetime(2025, 1, 6), **ROW, **fields}
    return spark.createDataFrame([tuple(row[c] for c in LANDING_COLUMNS)], LANDING_SCHEMA)


def test_rounding_is_exact_beyond_double_precision(spark):
    row = spark.range(1).select(div_half_even(F.lit(47960156340489343), F.lit(955748599853)).alias("mean")).first()
    assert row["mean"] == 50181


@pytest.mark.parametrize("n", [60, 120, 180, 300, 730])
def test_short_histories_give_sane_forecasts(n):
    days = np.arange(n + 90)
    level = 20 + 0.01 * days + 4 * (days % 7 < 5)
    noisy = level + np.random.default_rng(1).normal(0, 1, n + 90)
    got = fit_predict(days[:n], noisy[:n])[0]
    assert np.abs(got - level[n:]).mean() < 3


def test_a_later_build_leaves_earlier_results_readable(spark):
    first = refresh.gold_component_mttf(spark, f"{data_root()}/sf0.001")
    rows = first.count()
    refresh.gold_component_mttf(spark, f"{data_root()}/odd")
    assert first.count() == rows == len(first.collect())


def test_forecast_run_agrees_with_its_tables(spark, scratch_dir):
    run = refresh.forecast_run(spark, f"{data_root()}/sf0.001", gold_root=scratch_dir).collect()
    table = spark.read.parquet(f"{scratch_dir}/fct_component_failure_forecast")
    sums = {r["component"]: r["total"] for r in table.groupBy("component").agg(F.sum("yhat").alias("total")).collect()}
    assert {r["component"]: r["forecast_days"] for r in run if r["forecast_days"]} == dict.fromkeys(sums, 90)
    assert all(r["forecast_failures"] == pytest.approx(sums[r["component"]]) for r in run if r["forecast_days"])
    assert all((r["forecast_days"] == 90) == (r["observed_days"] >= 30) for r in run)
