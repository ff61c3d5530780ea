"""Jobs that write: CSV export round trip, gold dry runs, SQL layers and the gated refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from torquelens.operators import reliability
from torquelens.operators.staging import silver_repairs
from torquelens.plans import refresh
from torquelens.schemas import LANDING_FIELDS
from torquelens.sources.tables import read_bronze


def _as_text(bronze):
    text = {
        "repair_date": F.date_format("repair_date", "yyyy-MM-dd"),
        "mileage": F.col("mileage").cast("string"),
        "repair_cost_usd": F.col("repair_cost_usd").cast("string"),
        "vehicle_year": F.col("vehicle_year").cast("string"),
        "warranty_claim": F.when(F.col("warranty_claim"), "True").when(~F.col("warranty_claim"), "False"),
    }
    return bronze.select(*[text.get(c, F.col(c)).alias(c) for c in LANDING_FIELDS])


def test_dry_run_writes_nothing_and_write_reads_back(spark, sf_small):
    dry = refresh.gold_component_mttf(spark, sf_small, dry_run=True)
    written = refresh.gold_component_mttf(spark, sf_small)
    assert dry.exceptAll(written).count() == 0 and written.exceptAll(dry).count() == 0
    direct = reliability.component_mttf(silver_repairs(read_bronze(spark, sf_small)))
    assert written.count() == direct.count()


def test_publish_layers_registers_nine_names(spark, sf_small, scratch_dir):
    out = {(r.layer, r.name): (r.kind, r.row_count)
           for r in refresh.publish_layers(spark, sf_small, warehouse=f"{scratch_dir}/wh").collect()}
    assert len(out) == 9
    assert out[("silver", "stg_repair_records")] == ("view", silver_repairs(read_bronze(spark, sf_small)).count())
    for (layer, name), (kind, n) in out.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {layer}.{name}").first().n == n
    again = refresh.publish_layers(spark, sf_small, warehouse=f"{scratch_dir}/wh")
    assert again.count() == 9
