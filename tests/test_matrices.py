"""The two matrix pivots equal Python tallies of the rows they pivot."""

from __future__ import annotations

from collections import Counter

from torquelens.operators import hotspots, text
from torquelens.operators.staging import silver_repairs
from torquelens.sources.tables import read_bronze, read_taxonomy


def test_hotspot_matrix_pivots_top_flagged_rows(spark, odd_dir):
    hot = hotspots.regional_hotspots(silver_repairs(read_bronze(spark, odd_dir)))
    top = hotspots.ranked_hotspots(hot, flagged_only=True, k=20).collect()
    want = {}
    for r in top:
        key = (r.component, r.region if r.region is not None else hotspots.NO_REGION)
        want[key] = max(want.get(key, 0.0), r.regional_vs_baseline_ratio)
    matrix = hotspots.hotspot_matrix(hot).collect()
    regions = {region for _, region in want}
    assert {r.component for r in matrix} == {c for c, _ in want}
    for row in matrix:
        d = row.asDict()
        assert set(d) == {"component"} | regions
        for region in regions:
            assert d[region] == want.get((row.component, region), 0.0)


def test_severity_matrix_counts_every_enriched_row(spark, odd_dir):
    taxonomy = read_taxonomy(spark, odd_dir)
    enriched = text.nlp_enrich(silver_repairs(read_bronze(spark, odd_dir)), taxonomy)
    rows = enriched.select("component", "nlp_severity").collect()
    labels = text.load_taxonomy(taxonomy)["severity"]
    counts = Counter((r.component, r.nlp_severity) for r in rows if r.nlp_severity is not None)
    matrix = text.severity_component_matrix(enriched, taxonomy).collect()
    assert [c for c in matrix[0].asDict()][1:] == labels
    assert {r.component for r in matrix} == {r.component for r in rows}
    for row in matrix:
        for label in labels:
            assert row[label] == counts.get((row.component, label), 0)
