"""Silver layer: cleaned repair records with derived dimensions.

Silver keeps every bronze row whose vin, repair_date and component are set,
without deduplication, trimming or case folding, and adds calendar, geography,
vehicle age, mileage band and cost severity.  It is a projection plus a
filter, so Spark fuses it into the scan of every mart built on it and pushes
the three IS NOT NULL predicates into the Parquet reader.

The derivation is written once as Spark SQL expressions so the same text can
back the published ``silver.stg_repair_records`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Silver columns, in order, as Spark SQL expressions over bronze.
SILVER_SELECT_EXPRS = [
    "record_id",
    "vin",
    "repair_date",
    "trunc(repair_date, 'MM') AS repair_month",
    "trunc(repair_date, 'QUARTER') AS repair_quarter",
    "year(repair_date) AS repair_year",
    "component",
    "failure_mode",
    "repair_description",
    "mileage",
    "repair_cost_usd",
    "region",
    "substring_index(region, '-', 1) AS continent",
    "dealer_id",
    "vehicle_model",
    "vehicle_year",
    "year(repair_date) - vehicle_year AS vehicle_age_at_repair",
    "warranty_claim",
    "CASE WHEN mileage < 20000 THEN 'Low (<20k)' "
    "WHEN mileage < 50000 THEN 'Mid (20-50k)' "
    "WHEN mileage < 100000 THEN 'High (50-100k)' "
    "ELSE 'Very High (100k+)' END AS mileage_band",
    "CASE WHEN repair_cost_usd < 500 THEN 'Low' "
    "WHEN repair_cost_usd < 2000 THEN 'Medium' "
    "WHEN repair_cost_usd < 5000 THEN 'High' "
    "ELSE 'Critical' END AS cost_severity",
    "source_system",
    "ingested_at",
    "record_hash",
]

SILVER_FILTER = "vin IS NOT NULL AND repair_date IS NOT NULL AND component IS NOT NULL"


def silver_view_sql(bronze_table: str) -> str:
    """Spark SQL body of the silver view over a named bronze table."""
    return (f"SELECT {', '.join(SILVER_SELECT_EXPRS)} FROM {bronze_table} "
            f"WHERE {SILVER_FILTER}")


def silver_repairs(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a vin, date and component, plus derived dimensions."""
    return bronze.where(SILVER_FILTER).selectExpr(*SILVER_SELECT_EXPRS)


# Reference SQL (DuckDB) for the silver rows over table repair_bronze.
SILVER_REPAIRS_SQL = """
SELECT record_id, vin, repair_date,
       CAST(date_trunc('month', repair_date) AS DATE) AS repair_month,
       CAST(date_trunc('quarter', repair_date) AS DATE) AS repair_quarter,
       CAST(year(repair_date) AS INTEGER) AS repair_year,
       component, failure_mode, repair_description, mileage, repair_cost_usd, region,
       split_part(region, '-', 1) AS continent,
       dealer_id, vehicle_model, vehicle_year,
       CAST(year(repair_date) - vehicle_year AS INTEGER) AS vehicle_age_at_repair,
       warranty_claim,
       CASE WHEN mileage < 20000 THEN 'Low (<20k)'
            WHEN mileage < 50000 THEN 'Mid (20-50k)'
            WHEN mileage < 100000 THEN 'High (50-100k)'
            ELSE 'Very High (100k+)' END AS mileage_band,
       CASE WHEN repair_cost_usd < 500 THEN 'Low'
            WHEN repair_cost_usd < 2000 THEN 'Medium'
            WHEN repair_cost_usd < 5000 THEN 'High'
            ELSE 'Critical' END AS cost_severity,
       source_system, ingested_at, record_hash
FROM repair_bronze
WHERE vin IS NOT NULL AND repair_date IS NOT NULL AND component IS NOT NULL
"""


def with_silver(sql_body: str) -> str:
    """Prefix a reference query with the silver rows as CTE ``silver``."""
    return f"WITH silver AS ({SILVER_REPAIRS_SQL})\n{sql_body}"


def repair_copies(repairs: DataFrame) -> DataFrame:
    """``repairs`` with ``kept`` (the first loaded row of its repair), ``copies`` (how often the repair was loaded) and
    ``surplus_cost_usd`` (the cost of the repair's other rows than the kept one, if this is the kept one).

    Rows are the same repair when vehicle, day, component, description and mileage are equal.
    """
    repair = Window.partitionBy("vin", "repair_date", "component", "repair_description", "mileage")
    loaded = repair.orderBy("ingested_at", "record_id", "repair_cost_usd")
    everywhere = loaded.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    none = F.lit(0).cast("decimal(20,2)")
    surplus = F.coalesce(F.sum("repair_cost_usd").over(everywhere), none) - F.coalesce("repair_cost_usd", none)
    return repairs.withColumns({"kept": F.row_number().over(loaded) == 1, "copies": F.count(F.lit(1)).over(everywhere),
                               "surplus_cost_usd": surplus.cast("decimal(20,2)")})


REPAIR_COPIES_SQL = """
SELECT arg_min(record_id, (ingested_at, record_id)) AS record_id, count(*) AS copies,
       CAST(coalesce(sum(repair_cost_usd), 0) - coalesce(first(repair_cost_usd ORDER BY ingested_at, record_id), 0) AS DECIMAL(20,2)) AS surplus_cost_usd
FROM repair_bronze GROUP BY vin, repair_date, component, repair_description, mileage
"""
