"""Failure risk, repair sequences, trend breaks, significant hotspots and alarms against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import exp, factorial, log

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from torquelens.operators import breaks, hotspots, risk, sequences
from torquelens.operators.staging import silver_repairs
from torquelens.schemas import BRONZE_SCHEMA
from torquelens.sources.tables import read_bronze
from torquelens.streaming import alarms

DAY = dt.date(2024, 1, 1)


def repairs(spark, rows: list[dict]):
    """Bronze rows made up for the test; fields not given are null."""
    names = BRONZE_SCHEMA.names
    filled = [{"record_id": i, "ingested_at": dt.datetime(2024, 12, 1), "source_system": "test", **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], BRONZE_SCHEMA)


def test_relative_risks_are_the_best_ones_and_show_planted_effects(spark):
    """At the optimum the penalised likelihood has no slope."""
    pick, rows = random.Random(2), []
    for v in range(900):
        model, year = pick.choice(["Frail", "Solid", None]), pick.choice([2019, 2020])
        fails = pick.expovariate(3.0 if model == "Frail" else 1.0) * 50_000
        end = pick.uniform(0, 90_000)
        base = {"vin": f"v{v}", "vehicle_model": model, "vehicle_year": year, "region": "r", "repair_date": DAY}
        rows.append(base | {"component": "Other", "mileage": int(end) // 100 * 100})
        if fails < end:
            rows.append(base | {"component": "Brakes", "mileage": int(fails) // 100 * 100, "repair_date": DAY + dt.timedelta(1)})
    found = {(r["covariate"], r["level"]): r for r in risk.first_failure_risk(silver_repairs(repairs(spark, rows))).where("component = 'Brakes'").collect()}
    effects = {k: log(r["relative_risk"]) for k, r in found.items()}
    last, first, levels = {}, {}, {}
    for r in rows:
        last[r["vin"]] = max(last.get(r["vin"], 0), r["mileage"])
        levels[r["vin"]] = [("vehicle_model", r["vehicle_model"]), ("region", "r"), ("vehicle_year", str(r["vehicle_year"]))]
        if r["component"] == "Brakes":
            first[r["vin"]] = r["mileage"]
    hazard = {v: exp(sum(effects[k] for k in levels[v])) for v in last}
    slope = Counter({k: -e for k, e in effects.items()})
    for failed, mileage in first.items():
        at_risk = [v for v in last if first.get(v, last[v]) >= mileage]
        total = sum(hazard[v] for v in at_risk)
        slope.update(levels[failed])
        for v in at_risk:
            slope.subtract({k: hazard[v] / total for k in levels[v]})
    assert max(map(abs, slope.values())) < 1e-6
    assert 2 < found["vehicle_model", "Frail"]["relative_risk"] / found["vehicle_model", "Solid"]["relative_risk"] < 4.5
    assert risk.first_failure_risk(silver_repairs(repairs(spark, []))).count() == 0


def test_vehicles_are_kept_once_for_all_components(spark, monkeypatch):
    """What a step reads doesn't grow with vehicles times components."""
    names = "ABCDEFGH"
    rows = [{"vin": f"v{v}", "component": names[v % 8], "mileage": 1000 * v + 100 * k, "repair_date": DAY, "vehicle_model": "m"} for v in range(40) for k in (1, 2)]
    kept, checkpoint = [], type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df, *a: kept.append(done := checkpoint(df, *a)) or done)
    got = risk.first_failure_risk(silver_repairs(repairs(spark, rows))).where("covariate = 'vehicle_model'").collect()
    assert {(r["component"], r["level"], r["vehicles"], r["failures"]) for r in got} == {(c, "m", 40, 5) for c in names}
    assert max(df.count() for df in kept) <= 40


def test_sequences_match_a_count_of_all(spark, sf_small):
    silver = silver_repairs(read_bronze(spark, sf_small))
    by_vehicle = defaultdict(set)
    for r in silver.select("vin", "repair_date", "component").distinct().collect():
        by_vehicle[r["vin"]].add((r["repair_date"], r["component"]))
    shown = defaultdict(set)
    for vin, visits in by_vehicle.items():
        ends = {((c,), d) for d, c in visits}
        for _ in range(4):
            for s, _ in ends:
                shown[s].add(vin)
            ends = {(s + (c,), e) for s, d in ends for e, c in visits if 1 <= (e - d).days <= 30}
    want = {s: (len(v), len(v) / len(shown[s[:-1]])) for s, v in shown.items() if len(s) > 1 and len(v) >= max(2, 0.05 * len(by_vehicle))}
    got = {tuple(r["sequence"]): (r["vehicles"], r["confidence"]) for r in sequences.repair_sequences(silver, share=0.05).collect()}
    assert {s: v for s, v in got.items() if len(s) <= 4} == want


def test_a_vehicle_repaired_every_day_adds_one_row_per_sequence(spark, monkeypatch):
    """Days are kept together, so intermediate rows don't multiply with the days of a busy vehicle."""
    rows = [{"vin": v, "component": c, "repair_date": DAY + dt.timedelta(days=3 * d + (c == "B"))} for v in "vw" for d in range(40) for c in "AB"]
    rows += [{"vin": f"x{i}", "component": "C", "repair_date": DAY} for i in range(6)]
    kept, checkpoint = [], type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df, *a: kept.append(done := checkpoint(df, *a)) or done)
    got = {tuple(r["sequence"]): r["vehicles"] for r in sequences.repair_sequences(silver_repairs(repairs(spark, rows)), days=1, share=0.25).collect()}
    assert got == {("A", "B"): 2}
    assert max(df.count() for df in kept) <= 10


def test_periods_are_the_best_of_all_divisions():
    pick = np.random.default_rng(1)
    for _ in range(60):
        counts = pick.poisson(pick.choice([0.3, 2, 9], 9))
        def value(cuts: tuple) -> float:
            bounds = [0, *cuts, 9]
            sums = [(counts[a:b].sum(), b - a) for a, b in zip(bounds, bounds[1:])]
            return round(sum((s * log(s / n) if s else 0) - 2 * log(9) for s, n in sums), 9)
        best = min((c for k in range(9) for c in combinations(range(1, 9), k)), key=lambda c: (-value(c), len(c), c))
        assert tuple(a for a, _ in breaks.best_periods(counts))[1:] == best
    assert [a for a, _ in breaks.best_periods(np.array([4, 5] * 40 + [15, 14] * 40))] == [0, 80]


def test_a_new_level_is_found_on_its_monday(spark):
    days = [d for w in range(40) for d in [DAY + dt.timedelta(weeks=w)] * (3 if w < 20 else 12)] + [DAY + dt.timedelta(weeks=40)]
    rows = [{"vin": "v", "component": "HVAC", "repair_date": d} for d in days] + [{"vin": "v", "component": "One", "repair_date": DAY}]
    got = [tuple(r) for r in breaks.trend_breaks(silver_repairs(repairs(spark, rows))).orderBy("starts_on").collect()]
    assert got == [("HVAC", DAY, 20, 60, 3.0), ("HVAC", DAY + dt.timedelta(weeks=20), 20, 240, 12.0)]


def test_poisson_tail_equals_its_definition():
    for least in (0, 1, 3, 20, 60):
        for mean in (0.2, 3.0, 25.0):
            want = 1 - sum(exp(-mean) * mean**i / factorial(i) for i in range(least))
            assert hotspots.poisson_tail(least, mean) == pytest.approx(want, abs=1e-13)
    assert 0 < hotspots.poisson_tail(400, 100.0) < 1e-100


def test_hotspots_are_rare_when_regions_are_shuffled(spark, sf_mid):
    silver = silver_repairs(read_bronze(spark, sf_mid))
    found = hotspots.significant_hotspots(silver).toPandas()
    p = found["p_value"].to_numpy()
    by_p = np.sort(p)
    level = by_p * len(p) / np.searchsorted(by_p, by_p, "right")
    want = np.minimum.accumulate(level[::-1])[::-1][np.searchsorted(by_p, p)]
    assert np.allclose(found["q_value"], want) and found["significant"].any()
    regions = [r[0] for r in silver.select("region").where("region IS NOT NULL").collect()]
    random.Random(4).shuffle(regions)
    dealt = silver.withColumn("region", F.get(F.lit(np.array(regions)), F.pmod(F.xxhash64("vin", "repair_date"), F.lit(len(regions))).cast("int")))
    assert hotspots.significant_hotspots(dealt).where("significant").count() <= 5


def test_alarms_survive_stops_and_close_in_silence(spark, scratch_dir):
    """The same alarms from three loads with a stop after each as from one."""
    rows = [{"vin": "v", "component": "Brakes", "repair_date": DAY + dt.timedelta(d)} for d in range(0, 120, 6)]
    rows += [{"vin": "v", "component": "Brakes", "repair_date": DAY + dt.timedelta(d)} for d in range(120, 140) for _ in range(3)]
    rows += [{"vin": "v", "component": "HVAC", "repair_date": DAY + dt.timedelta(d)} for d in range(0, 330, 3)]
    rows.append({"vin": "v", "component": "Brakes", "repair_date": DAY + dt.timedelta(1), "ingested_at": dt.datetime(2024, 12, 1)})  # too late to count
    rows = [{"ingested_at": dt.datetime.combine(r["repair_date"] + dt.timedelta(2), dt.time(12))} | r for r in rows]
    bronze = repairs(spark, rows).withColumn("load", F.ntile(3).over(Window.orderBy("ingested_at", "record_id")))
    seen = []
    for load in (1, 2, 3):
        bronze.where(F.col("load") == load).drop("load").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/bronze")
        for _ in range(2):  # a restart without news changes nothing
            alarms.start_alarm_stream(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/alarms").awaitTermination()
        seen.append(sorted(map(tuple, alarms.read_alarms(spark, f"{scratch_dir}/alarms").collect())))
    whole = sorted(map(tuple, alarms.alarms(alarms.failure_counts(silver_repairs(bronze))).collect()))
    assert seen[-1] == whole
    (alarm,) = [a for a in whole if a[0] == "Brakes"]
    assert DAY + dt.timedelta(120) <= alarm[1] <= DAY + dt.timedelta(123) and alarm[2] is not None
