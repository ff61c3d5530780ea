"""Each SQL-expressible report equals its DuckDB reference query.

Run over the mid-size tables and over the small table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows


def test_overview_filters_match_reference_sql(spark):
    from compare import data_root
    from torquelens.functions.reference_sql import half_up
    from torquelens.operators.marts import fleet_overview
    from torquelens.operators.staging import SILVER_REPAIRS_SQL, silver_repairs
    from torquelens.sources.tables import read_bronze
    base = f"{data_root()}/odd"
    got = spark_rows(fleet_overview(silver_repairs(read_bronze(spark, base)), regions=["NA-West", "EMEA-East"],
                                    models=["Aurora", "Cascade"], date_range=("2022-03-01", "2023-06-30")))
    sql = f"""
    WITH silver AS ({SILVER_REPAIRS_SQL}),
    kept AS (SELECT * FROM silver WHERE region IN ('NA-West', 'EMEA-East') AND vehicle_model IN ('Aurora', 'Cascade')
             AND repair_date BETWEEN DATE '2022-03-01' AND DATE '2023-06-30')
    SELECT count(*), count(DISTINCT vin), sum(repair_cost_usd), avg(repair_cost_usd),
           CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE warranty_claim) END,
           {half_up("100 * count(*) FILTER (WHERE warranty_claim)", "count(*)", 1)}
    FROM kept"""
    want = duck_rows(duck(base), sql)
    assert got[0][0] > 0
    assert_same_rows(got, want, context="fleet_overview filtered")
