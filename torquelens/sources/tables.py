"""Parquet table access with declared schemas.

A table is addressed by a base folder and a name: ``{base}/{name}.parquet``
(a file or a folder of part files).  Schemas are declared, never inferred, so
a missing column reads as NULL instead of changing the plan, and Spark can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from torquelens.schemas import BRONZE_SCHEMA, LABEL_TAXONOMY_SCHEMA, LANDING_SCHEMA, RUN_LOG_SCHEMA

TABLE_SCHEMAS = {
    "repair_bronze": BRONZE_SCHEMA,
    "repair_landing": LANDING_SCHEMA,
    "pipeline_runs": RUN_LOG_SCHEMA,
    "label_taxonomy": LABEL_TAXONOMY_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None,
                 recursive: bool = False) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if isinstance(paths, str):
        return reader.parquet(paths)
    return reader.parquet(*paths)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema (if it has one)."""
    return read_parquet(spark, table_path(base_dir, name), TABLE_SCHEMAS.get(name))


def read_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repair_bronze")


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repair_landing")


def read_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pipeline_runs")


def read_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "label_taxonomy")
