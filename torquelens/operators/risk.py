"""What raises the risk of a component's first failure, other things equal.

A proportional-hazards model with one relative risk for each level of vehicle
model, region and model year.  Vehicles that have not failed count up to their
last known mileage.  They are packed once into blocks of neighbouring mileages,
each vehicle once for all components and once more for each one that failed.  A
Newton step goes through the blocks in parallel and sends only sums to the driver,
whose number depends on the blocks, components and levels and not on the vehicles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVARIATES = ("vehicle_model", "region", "vehicle_year")


def _vehicles(silver: DataFrame) -> DataFrame:
    """Last mileage and covariates of each vehicle, with the mileage at which each component first failed."""
    known = silver.where(F.col("mileage").isNotNull())
    first = F.min(F.struct("repair_date", "record_id", *(F.col(c).cast("string").alias(c) for c in COVARIATES)))
    # By component first, so that no task gets all repairs of a vehicle that has very many.
    failed = known.groupBy("vin", "component").agg(F.min("mileage").alias("mileage"), F.max("mileage").alias("last"), first.alias("first"))
    return (failed.groupBy("vin").agg(F.max("last").alias("last"), F.min("first").alias("first"), F.collect_list(F.struct("component", "mileage")).alias("failed"))
            .select("last", *(F.col(f"first.{c}") for c in COVARIATES), "failed"))


def _blocks(vehicles: DataFrame, components: list[str], levels: dict) -> RDD:
    """Lowest mileage and cells of each block: int32 rows of component, place of the mileage, three levels, vehicles and failures.

    Component -1 holds all vehicles at their last mileage.  A failed vehicle leaves at
    its failure instead, so it is added there and taken back here for that component.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    everyone = vehicles.select(F.lit(None).cast("string").alias("component"), F.col("last").alias("mileage"), *COVARIATES, one.alias("n"), none.alias("failures"))
    moved = vehicles.select("last", *COVARIATES, F.explode("failed").alias("f")).select("f.component", *COVARIATES, F.explode(F.array(
        F.struct("f.mileage", one.alias("n"), one.alias("failures")),
        F.struct(F.col("last").alias("mileage"), (-one).alias("n"), none.alias("failures")))).alias("e")).select("component", "e.mileage", *COVARIATES, "e.n", "e.failures")
    cells = everyone.unionByName(moved).groupBy("component", "mileage", *COVARIATES).agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"))
    numbers = {c: (min(i for (name, _), i in levels.items() if name == c), [level for name, level in levels if name == c]) for c in COVARIATES}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [b for b in batches if b.num_rows]
        if not read:
            return
        table = pa.Table.from_batches(read)
        mileages, place = np.unique(table["mileage"].to_numpy(), return_inverse=True)
        component = pc.fill_null(pc.index_in(table["component"], pa.array(components, table["component"].type)), -1).to_numpy()
        level = [start + pc.index_in(table[c], pa.array(names, table[c].type)).to_numpy() for c, (start, names) in numbers.items()]
        cells = np.stack([component, place, *level, table["n"].to_numpy(), table["failures"].to_numpy()]).astype(np.int32)
        cells = cells[:, np.argsort(component, kind="stable")]
        yield pa.RecordBatch.from_pydict({"low": pa.array(mileages[:1], pa.int64()), "cells": pa.array([cells.tobytes()], pa.binary())})

    return cells.repartitionByRange("mileage").mapInArrow(pack, "low long, cells binary").checkpoint().rdd


def first_failure_risk(silver: DataFrame, tolerance: float = 1e-7, rounds: int = 100) -> DataFrame:
    """``component``, ``covariate``, ``level``, ``vehicles``, ``failures`` and ``relative_risk``.

    A vehicle's risk is the product of its levels' relative risks, those of its
    first repair with a mileage; null is a level of its own.  Half the summed squares
    of their logarithms are taken off the likelihood, so levels with few failures
    stay near 1, and each covariate's relative risks multiply to 1.
    """
    spark = silver.sparkSession
    vehicles = _vehicles(silver).checkpoint()
    # Each vehicle counts once under no component and once under each that failed.
    level = F.explode(F.array(*(F.struct(F.lit(c).alias("covariate"), F.col(c).alias("level")) for c in COVARIATES)))
    counts = {(r[0], (r[1], r[2])): r[3] for r in
              vehicles.select(*COVARIATES, F.explode(F.concat(F.array(F.lit(None).cast("string")), "failed.component")).alias("component"))
              .groupBy("component", *COVARIATES).agg(F.count(F.lit(1)).alias("n"))
              .select("component", "n", level.alias("l")).groupBy("component", "l.covariate", "l.level").agg(F.sum("n")).collect()}
    components = sorted({c for c, _ in counts if c is not None})
    levels = {k: i for i, k in enumerate(sorted({k for _, k in counts}, key=lambda k: (k[0], k[1] is not None, k[1])))}
    seen = np.array([[counts.get((c, k), 0) for k in levels] for c in components], float).reshape(len(components), len(levels))
    members = [np.array([i for (name, _), i in levels.items() if name == c], int) for c in COVARIATES]
    blocks = _blocks(vehicles, components, levels) if components else None
    effects = np.zeros_like(seen)
    trail: list[tuple[np.ndarray, np.ndarray]] = []

    for _ in range(rounds):
        expected = _expected(blocks, effects) if components else []
        step = np.zeros_like(effects)
        for c, pairs in enumerate(expected):
            means = pairs.diagonal()
            # Of the vehicles at risk the model expects ``means`` failures; how they vary with mileage is left out of the slope.
            slope = pairs - np.outer(means, means) / max(seen[c, members[0]].sum(), 1) + np.eye(len(levels))
            step[c] = np.linalg.solve(slope, seen[c] - means - effects[c])
        settled = not step.size or np.abs(step).max() < tolerance
        trail.append((effects.copy(), step))
        # From steps this small, looking ahead can lead away from the optimum again.
        effects = effects + step if settled else np.stack([_ahead([(x[c], f[c]) for x, f in trail[-6:]]) for c in range(len(components))])
        for own in members:
            effects[:, own] -= effects[:, own].mean(axis=1, keepdims=True) if len(own) else 0
        if settled:
            break
    else:
        raise ArithmeticError(f"relative risks did not settle in {rounds} rounds")
    rows = [(c, *k, counts[None, k], int(seen[i, j]), float(np.exp(effects[i, j]))) for i, c in enumerate(components) for k, j in levels.items()]
    return spark.createDataFrame(rows, "component string, covariate string, level string, vehicles long, failures long, relative_risk double")


def _ahead(trail: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where the next step leads, given how steps changed between the last points."""
    point, step = trail[-1]
    if len(trail) == 1 or np.abs(step).max() > 0.5:
        return point + step
    points, steps = (np.diff(np.stack(x, axis=1), axis=1) for x in zip(*trail))
    share = np.linalg.lstsq(steps, step, rcond=1e-10)[0]
    return point + step - (points + steps) @ share


def _expected(blocks: RDD, effects: np.ndarray) -> np.ndarray:
    """Failures that each component's model expects, by pair of levels; a level's own are on the diagonal."""
    size = effects.shape[1]

    def lives(cells: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each component: places, levels, risks and failures."""
        cells = np.frombuffer(cells, np.int32).reshape(4 + len(COVARIATES), -1)
        starts = np.searchsorted(cells[0], np.arange(len(effects) + 1))
        for c, risks in enumerate(np.exp(effects)):
            place, *level, n, failures = np.concatenate([cells[1:, :starts[0]], cells[1:, starts[c]:starts[c + 1]]], axis=1)
            yield place, level, n * np.prod([risks[x] for x in level], axis=0), failures

    def hazards(place: np.ndarray, risk: np.ndarray, failures: np.ndarray, above: float) -> np.ndarray:
        """Hazard summed up to each place; ``above`` is the risk of vehicles that leave in later blocks."""
        at_risk = above + np.bincount(place, risk, 1)[::-1].cumsum()[::-1]
        failed = np.bincount(place, failures, 1)
        return np.divide(failed, at_risk, out=np.zeros_like(at_risk), where=failed > 0).cumsum()

    def pairs(cells: bytes, above: np.ndarray, before: np.ndarray) -> np.ndarray:
        out = np.zeros((len(effects), size, size))
        for c, (place, level, risk, failures) in enumerate(lives(cells)):
            expected = risk * (before[c] + hazards(place, risk, failures, above[c])[place])
            for a, b in combinations_with_replacement(level, 2):
                found = np.bincount(a * size + b, expected, size * size).reshape(size, size)
                out[c] += found if a is b else found + found.T
        return out

    risks = dict(blocks.map(lambda b: (b.low, np.array([risk.sum() for _, _, risk, _ in lives(b.cells)]))).collect())
    order = sorted(risks)
    above = dict(zip(order[::-1], _sums_before([risks[b] for b in order[::-1]])))
    hazard = dict(blocks.map(lambda b: (b.low, np.array([hazards(place, risk, failures, above[b.low][c])[-1]
                                                         for c, (place, _, risk, failures) in enumerate(lives(b.cells))]))).collect())
    before = dict(zip(order, _sums_before([hazard[b] for b in order])))
    return blocks.map(lambda b: pairs(b.cells, above[b.low], before[b.low])).treeReduce(np.add)


def _sums_before(parts: list[np.ndarray]) -> np.ndarray:
    """For each part the sum of those before it."""
    return np.cumsum([np.zeros_like(parts[0]), *parts[:-1]], axis=0)
