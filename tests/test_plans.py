"""Physical-plan properties that matter at scale, and results independent of partitioning."""

from __future__ import annotations

import re

import pytest

from compare import assert_same_rows, spark_rows
from torquelens.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE_JVM = ["component_failure_rates", "failure_mode_summary", "component_mttf", "rolling_failure_rates",
            "regional_hotspots", "fleet_summary", "top_hotspot_pairs", "nlp_enrich", "bronze_quality_tests"]


@pytest.mark.parametrize("name", PURE_JVM)
def test_no_python_evaluation(spark, sf_small, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_forecast_is_the_only_grouped_pandas_step(spark, sf_small):
    assert "FlatMapGroupsInPandas" in plan_text(jobs.component_forecast(spark, sf_small))


def test_rolling_frames_share_one_window(spark, sf_small):
    plan = plan_text(jobs.rolling_failure_rates(spark, sf_small))
    windows = [line for line in plan.splitlines() if re.search(r"^\W*Window \[", line)]
    assert len(windows) == 1
    assert windows[0].count("windowspecdefinition") == 6


def test_scans_read_only_needed_columns_and_push_filters(spark, sf_small):
    plan = plan_text(jobs.component_mttf(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
        assert "repair_description" not in read and "record_hash" not in read
        assert "isnotnull(vin" in scan


@pytest.mark.parametrize("name", ["component_failure_rates", "regional_hotspots", "rolling_failure_rates",
                                  "component_mttf", "trend_status"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, odd_dir).repartition(5))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, context=name)
