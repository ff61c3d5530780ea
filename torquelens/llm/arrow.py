"""Run a small Python function over the rows of a DataFrame, a few hundred at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Rows turned into Python objects at once; Arrow batches can be much larger.
ROWS = 256


def add_columns(df: DataFrame, inputs: list[str], compute: Callable[..., list[tuple]], fields: list[StructField],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` (its columns ``keep``, default all) with the columns ``fields``.

    ``compute`` gets one list of values for each of ``inputs`` and returns one
    tuple for each row.  A column of ``df`` named like a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    read = list(dict.fromkeys([*kept, *inputs]))
    schema = StructType([*(df.schema[c] for c in kept), *fields])
    types = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = compute(*(part.column(read.index(c)).to_pylist() for c in inputs))
                columns = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(read.index(c)) for c in kept),
                     *(pa.array(values, kind) for values, kind in zip(columns, types, strict=True))], names)

    return df.select(*read).mapInArrow(run, schema)
