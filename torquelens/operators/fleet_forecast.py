"""Failure forecasts for the fleet, its components and its regions that add up on every day.

Each series is forecast on its own, as the fleet's history shows things that a rare
pair's can't.  Then the pairs of each day are scaled, in turn, to what was forecast
for components and for regions, until they meet both; all sums are taken from them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.operators.forecast import HORIZON_DAYS, fit_predict

#: With this many failures a series' own trend and cycles count as much as its plain mean.
OWN_SHAPE = 500
COLUMNS = "level string, component string, region string, ds date, yhat double"


def at_all_levels(pairs: DataFrame, day: str, value: str) -> DataFrame:
    """Sums of ``value`` by day for the fleet, components, regions and pairs (component, region)."""
    none = F.lit(None).cast("string")
    level = lambda name, component, region: F.struct(F.lit(name).alias("level"), component.alias("component"), region.alias("region"))
    component, region = F.col("component"), F.col("region")
    levels = F.array(level("fleet", none, none), level("component", component, none), level("region", none, region), level("component_region", component, region))
    return pairs.select(F.inline(levels), day, value).groupBy("level", "component", "region", day).agg(F.sum(value).alias(value))


def balance(pairs: np.ndarray, rows: np.ndarray, columns: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray) -> np.ndarray:
    """Positive ``pairs`` scaled until those of each row and column come to the given sums, as far as both can be met."""
    for _ in range(200):
        pairs = pairs * (row_sums / np.bincount(rows, pairs))[rows]
        scale = column_sums / np.bincount(columns, pairs)
        pairs = pairs * scale[columns]
        if np.abs(scale - 1).max() < 1e-9:
            break
    return pairs


def fleet_forecast(silver: DataFrame) -> DataFrame:
    """``level``, ``component``, ``region``, ``ds`` and ``yhat`` for the 90 days after the last repair.

    Days without repairs count as zero, a missing region is a region of its own,
    and a forecast is never negative.  No repairs give no rows.
    """
    daily = (silver.groupBy("component", "region", F.unix_date("repair_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("failures")).checkpoint())
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return silver.sparkSession.createDataFrame([], COLUMNS)

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        counts[series["day"].to_numpy() - first] = series["failures"]
        fitted = np.maximum(fit_predict(np.arange(first, last + 1), counts)[0], 0)
        year = counts[-365:]
        # One average day more keeps a series that has gone quiet above zero.
        recent = (year.sum() + counts.mean()) / (len(year) + 1)
        own = counts.sum() / (counts.sum() + OWN_SHAPE)
        days = pd.to_datetime(np.arange(last + 1, last + 1 + HORIZON_DAYS), unit="D").date
        names = {name: [series[name].iloc[0]] * HORIZON_DAYS for name in ("level", "component", "region")}
        return pd.DataFrame(names | {"ds": days, "yhat": own * fitted + (1 - own) * recent})

    def reconcile(day: pd.DataFrame) -> pd.DataFrame:
        levels = {name: rows.reset_index(drop=True) for name, rows in day.groupby("level")}
        pairs, fleet = levels["component_region"], levels["fleet"]["yhat"].iloc[0]
        codes, sums = [], []
        for name in ("component", "region"):
            # Missing names sort last here, and so do they in the codes.
            side = levels[name].sort_values(name, na_position="last")
            known = {None if pd.isna(n) else n: i for i, n in enumerate(side[name])}
            codes.append(np.array([known[None if pd.isna(n) else n] for n in pairs[name]]))
            sums.append(side["yhat"].to_numpy() * fleet / side["yhat"].sum())
        return pairs.assign(yhat=balance(pairs["yhat"].to_numpy(), *codes, *sums))

    series = at_all_levels(daily, "day", "failures").groupBy("level", "component", "region").applyInPandas(forecast, COLUMNS)
    pairs = series.groupBy("ds").applyInPandas(reconcile, COLUMNS).drop("level").checkpoint()
    return at_all_levels(pairs, "ds", "yhat").select("level", "component", "region", "ds", "yhat")
