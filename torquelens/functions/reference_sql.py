"""Snippets for the DuckDB reference queries that test the operators.

They state the same exact roundings the operators use, in DuckDB syntax.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int) -> str:
    """DuckDB text for num/den (integers, num >= 0, den > 0) rounded half up."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(((2 * CAST({num} AS HUGEINT) * {scale} + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {scale} END)")


def signed_half_up(num: str, den: str, places: int) -> str:
    """Like ``half_up`` but ``num`` may be negative (rounds away from zero)."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * CAST(((2 * abs(CAST({num} AS HUGEINT)) * {scale} "
            f"+ ({den})) // (2 * ({den}))) AS DOUBLE) / {scale} END)")


def half_even(num: str, den: str) -> str:
    """DuckDB text for num/den (num >= 0, den > 0) rounded half to even, as BIGINT."""
    q = f"(CAST({num} AS HUGEINT) // ({den}))"
    r2 = f"(2 * (CAST({num} AS HUGEINT) - {q} * ({den})))"
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(CASE WHEN {r2} > ({den}) THEN {q} + 1 "
            f"WHEN {r2} = ({den}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END AS BIGINT) END)")


def mean_cost_half_up(column: str, places: int = 2) -> str:
    """Mean of a non-negative decimal(10,2) column rounded half up, exactly."""
    cents = f"CAST(sum({column}) * 100 AS HUGEINT)"
    n = f"count({column})"
    scale = 10 ** places
    return (f"(CASE WHEN {n} > 0 THEN CAST((2 * {cents} * {scale} + 100 * {n}) "
            f"// (200 * {n}) AS DOUBLE) / {scale} END)")


def spark_round(expr: str, places: int) -> str:
    """Round a double the way Spark's ``round`` does: half up on its shortest decimal text."""
    return (f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,24)), {places}) AS DOUBLE)")
