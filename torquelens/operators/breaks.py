"""When a component's failure rate changed to a new level."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """(first week, end) of the periods that explain weekly ``counts`` best.

    A period of n weeks with S failures is worth S ln(S / n) and costs 2 ln N.  Of
    equal divisions the one with fewer periods counts, then the one that breaks
    earlier.  The best division from each week on is built from those of later
    weeks, so all divisions are covered.
    """
    n = len(counts)
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    worth, periods, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        total, weeks = upto[i + 1:] - upto[i], np.arange(1, n - i + 1)
        value = np.where(total > 0, total * np.log(np.maximum(total, 1) / weeks), 0.0) - 2 * log(n) + worth[i + 1:]
        equal = np.flatnonzero(value >= value.max() - 1e-9 * max(1.0, abs(value.max())))
        best = equal[np.argmin(periods[i + 1 + equal])]  # the first of the fewest
        worth[i], periods[i], end[i] = value[best], periods[i + 1 + best] + 1, i + 1 + best
    out, at = [], 0
    while at < n:
        out.append((at, int(end[at])))
        at = int(end[at])
    return out


def trend_breaks(silver: DataFrame) -> DataFrame:
    """One row per component and period of steady rate: ``starts_on``, ``weeks``, ``failures``, ``weekly_failures``.

    Only weeks, Monday to Sunday, that lie wholly between a component's first and
    last repair count.  Spark counts the weeks; one component's weeks are one task.
    """
    monday = lambda day: F.trunc(day, "week")
    weekly = silver.groupBy("component", monday("repair_date").alias("week")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("repair_date").alias("first"), F.max("repair_date").alias("last"))

    def divide(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        weeks = pd.to_datetime(found["week"])
        first, last = pd.Timestamp(found["first"].min()), pd.Timestamp(found["last"].max())
        low = first + pd.Timedelta(days=-first.weekday() % 7)
        whole = pd.date_range(low, last - pd.Timedelta(days=6), freq="7D")
        counts = pd.Series(found["failures"].to_numpy(), weeks).reindex(whole, fill_value=0).to_numpy()
        rows = [(key[0], whole[a].date(), b - a, int(counts[a:b].sum()), counts[a:b].sum() / (b - a)) for a, b in best_periods(counts)]
        return pd.DataFrame(rows, columns=["component", "starts_on", "weeks", "failures", "weekly_failures"])

    return weekly.groupBy("component").applyInPandas(divide, "component string, starts_on date, weeks int, failures long, weekly_failures double")
