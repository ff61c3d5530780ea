"""Declared schemas and fixed vocabularies of the repair data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze repair records: one row per load of a repair.
BRONZE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("vin", T.StringType(), False),
    T.StructField("repair_date", T.DateType(), False),
    T.StructField("component", T.StringType(), False),
    T.StructField("failure_mode", T.StringType(), True),
    T.StructField("repair_description", T.StringType(), True),
    T.StructField("mileage", T.IntegerType(), True),
    T.StructField("repair_cost_usd", T.DecimalType(10, 2), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("dealer_id", T.StringType(), True),
    T.StructField("vehicle_model", T.StringType(), True),
    T.StructField("vehicle_year", T.IntegerType(), True),
    T.StructField("warranty_claim", T.BooleanType(), True),
    T.StructField("source_system", T.StringType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("record_hash", T.StringType(), True),
])

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The 14 fields of a landing CSV file, in file order.
LANDING_FIELDS = [
    "vin", "repair_date", "component", "failure_mode", "repair_description",
    "mileage", "repair_cost_usd", "region", "dealer_id", "vehicle_model",
    "vehicle_year", "warranty_claim", "source_system", "record_hash",
]

LANDING_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_FIELDS])

# Landing rows as a table: the file they came from, the raw fields, arrival time.
LANDING_SCHEMA = T.StructType(
    [T.StructField("landing_file", T.StringType(), False)]
    + list(LANDING_CSV_SCHEMA.fields)
    + [T.StructField("arrived_at", T.TimestampType(), False)]
)

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# Run log of record loads.
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("completed_at", T.TimestampType(), True),
    T.StructField("records_processed", T.LongType(), True),
    T.StructField("records_failed", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
])

LABEL_TAXONOMY_SCHEMA = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("dimension", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
])

# The ten accepted component names, as the bronze source test expects them.
ACCEPTED_COMPONENTS = [
    "Battery Pack", "Drive Unit", "Suspension", "Brakes", "HVAC System",
    "Autopilot Sensors", "Charging Port", "Thermal Management",
    "Power Electronics", "Body & Trim",
]

# Planted hotspot pairs used by the share check: (component, region).
DEFAULT_HOTSPOT_PAIRS = [
    ("Battery Pack", "NA-West"),
    ("Drive Unit", "EMEA-East"),
    ("Autopilot Sensors", "EMEA-West"),
    ("Charging Port", "NA-East"),
    ("Thermal Management", "NA-Central"),
]

# Maximum text widths of bronze columns.
BRONZE_WIDTHS = {
    "component": 100, "failure_mode": 200, "region": 50, "dealer_id": 20,
    "vehicle_model": 50, "source_system": 50, "record_hash": 64,
}

LOADER_NAME = "bronze_repair_records_ingestion"
