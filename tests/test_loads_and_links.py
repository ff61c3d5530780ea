"""Period refreshes, drift between loads, linked repairs and forecasts that add up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from torquelens.operators import linking
from torquelens.operators.fleet_forecast import fleet_forecast
from torquelens.operators.linking import link_repairs
from torquelens.operators.staging import repair_copies, silver_repairs
from torquelens.plans import drift
from torquelens.schemas import BRONZE_SCHEMA
from torquelens.sources.tables import read_bronze

DAY = dt.date(2024, 1, 1)


def repairs(spark, rows: list[dict]):
    """Bronze rows made up for the test; fields not given are null."""
    filled = [{"record_id": i, "vin": "v", "component": "Brakes", "repair_date": DAY, "ingested_at": dt.datetime(2024, 12, 1), "source_system": "test", **r}
              for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in BRONZE_SCHEMA.names) for r in filled], BRONZE_SCHEMA)


def files(folder: str) -> dict[str, float]:
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(folder) for n in names if n.startswith("part-")}


def test_drift_is_the_distance_between_loads(spark, scratch_dir):
    """Made-up loads: alike, shifted, without values, and one that comes in two runs."""
    pick = random.Random(5)
    loads = [[pick.gauss(50_000, 9_000) for _ in range(3_000)], [pick.gauss(50_000, 9_000) for _ in range(2_500)],
             [pick.gauss(56_000, 9_000) for _ in range(3_000)], [None] * 5, [pick.gauss(50_000, 9_000) for _ in range(1_000)] + [None] * 10]
    rows = [{"mileage": None if v is None else int(v), "vehicle_year": 2020 + i % 3, "ingested_at": dt.datetime(2024, 3, 1 + 2 * day, 5 + i % 2, tzinfo=dt.timezone.utc)}
            for day, values in enumerate(loads) for i, v in enumerate(values)]
    whole = repairs(spark, rows).checkpoint()
    results = []
    for until in ["2024-03-03T05:30:00Z", "2024-03-05T20:00:00Z", "2024-04-01T00:00:00Z"]:
        drift.summarise_loads(whole.where(F.col("ingested_at") < F.lit(until).cast("timestamp")), scratch_dir)
        results.append({(r.load_day.day, r.field): r for r in drift.judge_loads(drift.read_summaries(spark, scratch_dir)).collect()})
    found = results[-1]
    assert results[1] == {k: r for k, r in found.items() if k[0] <= 5}  # later loads change nothing
    assert [found[d, "mileage"].row_count for d in (1, 3, 5, 7, 9)] == [len(v) for v in loads]
    assert [found[d, "mileage"].drifted for d in (1, 3, 5, 7, 9)] == [False, False, True, False, False]
    assert [found[d, "mileage"].distance is None for d in (1, 3, 5, 7, 9)] == [True, False, False, True, True]
    assert found[9, "mileage"].null_share == 10 / 1010 and found[3, "repair_cost_usd"].null_share == 1
    for one, two, day in [(0, 1, 3), (1, 2, 5)]:
        a, b = (np.sort(np.array(loads[i]).astype(int)) for i in (one, two))
        at = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert abs(found[day, "mileage"].distance - exact) < 0.02
    assert found[3, "vehicle_year"].distance < 0.01
    before = len(files(scratch_dir))
    drift.summarise_loads(whole, scratch_dir)
    assert drift.read_summaries(spark, scratch_dir).count() == 3 * 6, before  # nothing is summarised twice


def test_days_of_several_loads_are_judged_alike_each_time(spark, scratch_dir):
    """Made-up mileages of twelve days, each loaded in three runs."""
    pick = random.Random(7)
    rows = [{"mileage": int(pick.gauss(50_000 + 100 * day * day, 9_000)), "vehicle_year": 2020 + i % 3, "ingested_at": dt.datetime(2024, 3, day, run, tzinfo=dt.timezone.utc)}
            for day in range(1, 13) for run in range(3) for i in range(900 + 300 * run)]
    whole = repairs(spark, rows).checkpoint()
    for run in range(3):
        drift.summarise_loads(whole.where(F.hour("ingested_at") == run), f"{scratch_dir}/{run}")
    first, second, third = (drift.read_summaries(spark, f"{scratch_dir}/{run}") for run in range(3))
    stored = first.union(second).union(third)
    judged = [{(r.load_day.day, r.field): r for r in drift.judge_loads(stored).collect()} for _ in range(4)]
    assert all(j == judged[0] for j in judged)
    loads = {day: np.sort([r["mileage"] for r in rows if r["ingested_at"].day == day]) for day in range(1, 13)}
    for day in range(2, 13):
        one, two = loads[day - 1], loads[day]
        at = np.concatenate([one, two])
        exact = np.abs(np.searchsorted(one, at, "right") / len(one) - np.searchsorted(two, at, "right") / len(two)).max()
        assert abs(judged[0][day, "mileage"].distance - exact) < 0.02
        assert judged[0][day, "vehicle_year"].distance < 0.01


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_links(rows) -> dict[int, tuple[int, int]]:
    """Every pair of rows compared."""
    level = lambda t: None if t is None else " ".join(t.lower().split())
    close = lambda a, b, most: a is None and b is None or a is not None and b is not None and edits(a, b) <= most
    first = {r.record_id: r.record_id for r in rows}

    def root(n):
        while first[n] != n:
            n = first[n]
        return n
    by_component = defaultdict(list)
    for r in rows:
        by_component[level(r.component)].append(r)
    for group in by_component.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                if abs((a.repair_date - b.repair_date).days) > 1 or edits(a.vin, b.vin) > 1:
                    continue
                text_a, text_b = level(a.repair_description), level(b.repair_description)
                if close(*(None if r.mileage is None else str(r.mileage) for r in (a, b)), 1) and close(text_a, text_b, max(len(text_a or ""), len(text_b or "")) // 10):
                    low, high = sorted((root(a.record_id), root(b.record_id)))
                    first[high] = low
    sizes = Counter(map(root, first))
    return {n: (root(n), sizes[root(n)]) for n in first}


def test_linked_repairs_equal_a_comparison_of_all_pairs(spark, sf_small):
    """Made-up repairs with typing errors in every field, chains over several days, nulls and copies."""
    pick = random.Random(9)
    slip = lambda t: (lambda i: pick.choice([t[:i] + t[i + 1:], t[:i] + "x" + t[i:], t[:i] + "é" + t[i + 1:]]))(pick.randrange(len(t) + 1)) if pick.random() < 0.4 else t
    rows = []
    for i in range(60):
        vin, text = f"ABCDEFGHJK{pick.randrange(20):07d}", pick.choice(["Replaced the worn brake pads", "pump noise 𝒳 under load, refilled", "", "ok"])
        mileage = pick.choice([None, 5, 31, 40_123, 199_999])
        for n in range(pick.randrange(1, 7)):
            rows.append({"vin": slip(vin), "repair_date": DAY + dt.timedelta(i // 8 + pick.randrange(3)), "component": pick.choice(["Brakes", " brakes ", "BRAKES\t", "Pump"]),
                         "mileage": mileage if mileage is None or pick.random() < 0.6 else mileage + pick.choice([1, 10, 7 * mileage]),
                         "repair_description": None if pick.random() < 0.1 else slip(slip(text)).replace(" ", pick.choice([" ", "  ", " "]))})
    rows += [rows[0]] * 5 + [{"vin": "", "mileage": 1}, {"vin": "Z", "mileage": 2}]
    rows += [{"vin": "chain", "mileage": 7, "repair_date": DAY + dt.timedelta(40 + i)} for i in range(30)]
    for table in (repairs(spark, rows), read_bronze(spark, sf_small)):
        silver = silver_repairs(table).checkpoint()
        found = {r.record_id: (r.repair_id, r.records) for r in link_repairs(silver).collect()}
        assert found == plain_links(silver.collect())
    assert link_repairs(silver_repairs(repairs(spark, [])).where("false")).isEmpty()


def test_only_repairs_with_others_around_are_compared(spark):
    later = lambda days: DAY + dt.timedelta(days=days)
    rows = repairs(spark, [{}, {"repair_date": later(2)}, {"repair_date": later(9), "vin": "long"}, {"repair_date": later(10), "vin": "lung"}, {"component": "HVAC"}])
    similar = linking.similar_vins(rows)
    assert sorted(map(tuple, similar.collect())) == [("long", "lung"), ("lung", "long")]
    assert sorted(r["record_id"] for r in linking.with_neighbours(rows, similar).collect()) == [2, 3]


def test_repairs_are_shuffled_once_to_find_copies(spark):
    """Of three copies the first loaded is kept, and carries the cost of the others."""
    marked = repair_copies(silver_repairs(repairs(spark, [{"repair_cost_usd": Decimal(c)} for c in (5, 7, 9)] + [{"mileage": 1}])))
    got = {r["record_id"]: (r["kept"], r["copies"], r["surplus_cost_usd"]) for r in marked.collect()}
    assert got[0] == (True, 3, 16) and got[3] == (True, 1, 0)
    assert [got[i][:2] for i in (1, 2)] == [(False, 3)] * 2
    assert marked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_fleet_forecasts_add_up_and_keep_trend_and_week(spark):
    """A made-up fleet that grows, rests on Sundays and has a rare pair, a missing region and one that went quiet."""
    pick, rows = np.random.default_rng(3), []
    level = {("Brakes", "N"): 6, ("Brakes", None): 3, ("Pump", "N"): 4, ("Pump", "S"): 2}
    expected = lambda pair, i: level[pair] * (1 + i / 800) * (0.2 if (DAY + dt.timedelta(i)).weekday() == 6 else 1)
    for i in range(800):
        for pair in level:
            rows += [{"component": pair[0], "region": pair[1], "repair_date": DAY + dt.timedelta(i)}] * pick.poisson(expected(pair, i))
    rows += [{"component": "Odd", "region": "S", "repair_date": DAY}, {"component": "Brakes", "region": "S", "repair_date": DAY + dt.timedelta(799)}]
    table = repairs(spark, rows).select("component", "region", "repair_date")
    found = {(r.level, r.component, r.region, (r.ds - DAY).days): r.yhat for r in fleet_forecast(table).collect()}
    assert len(found) == 90 * (1 + 3 + 3 + 6) and min(found.values()) >= 0
    assert {k[3] for k in found} == set(range(800, 890))
    sums = Counter()
    for (name, component, region, day), yhat in found.items():
        if name == "component_region":
            sums.update({("component", component, None, day): yhat, ("fleet", None, None, day): yhat})
            sums["region", None, region, day] += yhat
    assert all(abs(found[k] / v - 1) < 1e-6 for k, v in sums.items())
    for key, pairs in [(("fleet", None, None), list(level)), (("component", "Brakes", None), [("Brakes", "N"), ("Brakes", None)]),
                       (("region", None, "N"), [("Brakes", "N"), ("Pump", "N")]), (("component_region", "Brakes", "N"), [("Brakes", "N")])]:
        error = sum(abs(found[*key, d] - sum(expected(p, d) for p in pairs)) for d in range(800, 890))
        assert error < 0.15 * sum(expected(p, d) for p in pairs for d in range(800, 890)), key
    assert fleet_forecast(table.where("false")).isEmpty()
