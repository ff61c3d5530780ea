"""Tell rows apart by all that they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(df: DataFrame) -> Column:
    """128 bits of hash over all columns, maps included; equal rows have equal keys."""
    columns = [F.to_json(F.struct(c)) if "map<" in kind or kind == "variant" else F.col(c) for c, kind in df.dtypes]
    return F.struct(F.xxhash64(*columns).alias("one"), F.xxhash64(F.lit("other"), *columns).alias("other"))
