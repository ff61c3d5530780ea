"""Reusable column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation.  Ratios of counts are rounded with exact integer
arithmetic, because a double quotient can land on the wrong side of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c








def failure_mode_of(description) -> Column:
    """First four space-separated tokens of a description (empty tokens count)."""
    return F.substring_index(_col(description), " ", 4)


def content_hash(vin, repair_date, component, description, mileage) -> Column:
    """Hex SHA-256 of ``vin|yyyy-MM-dd|component|description|mileage``.

    Missing values are written as ``None``, the way the record producer
    renders them, so the hash matches the one sent with each record.
    """
    parts = [
        F.coalesce(_col(vin), F.lit("None")),
        F.coalesce(F.date_format(_col(repair_date), "yyyy-MM-dd"), F.lit("None")),
        F.coalesce(_col(component), F.lit("None")),
        F.coalesce(_col(description), F.lit("None")),
        F.coalesce(_col(mileage).cast("string"), F.lit("None")),
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


# The one-word tiers a severity label can map to, in display order.
SEVERITY_TIERS = ["critical", "high", "medium", "low"]


def severity_tier(severity) -> Column:
    """Lower-cased first word of a severity label when it is a known tier, else medium."""
    first = F.lower(F.substring_index(_col(severity), " ", 1))
    return F.when(first.isin(*SEVERITY_TIERS), first).otherwise(F.lit("medium"))


def _exact_div(num: Column, den: Column) -> Column:
    """Floor of num / den for long num >= 0 and den > 0, exactly."""
    return F.call_function("div", num, den)


def div_half_up(num, den, places: int = 0) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` are integral; ``den`` must be positive.  NULL when
    ``den`` is NULL or 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10 ** places
    a = F.abs(n) * scale
    q = _exact_div(a * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def div_half_even(num, den) -> Column:
    """num / den rounded half to even to a whole number, as long (num >= 0, den > 0)."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = _exact_div(n, d)
    r2 = (n - q * d) * 2
    rounded = (F.when(r2 > d, q + 1)
               .when((r2 == d) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return F.when(d > 0, rounded)




def exact_mean(column) -> Column:
    """Mean of the non-null values of a decimal or integral column, as decimal.

    Sum and count are exact; for decimal(10,2) input the quotient keeps 20
    decimals, so a later rounding to a few places is exact.
    """
    c = _col(column)
    return F.sum(c) / F.count(c).cast("decimal(20,0)")
