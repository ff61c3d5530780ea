"""Text labels equal a plain-Python scorer; the label reports equal Python tallies."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from torquelens.operators import text
from torquelens.operators.staging import silver_repairs
from torquelens.sources.tables import read_bronze, read_taxonomy


def py_tokens(s: str) -> set[str]:
    return {t for t in re.split(r"[^\w]+", s.lower()) if t and "_" not in t}


def py_classify(description: str, labels: list[str]):
    toks = py_tokens(description)
    evidence = [len(toks & set(text.keywords_for(lab))) for lab in labels]
    top = max(evidence)
    if top == 0:
        return None, None
    best = labels[evidence.index(top)]
    share = math.exp(top) / sum(math.exp(e) for e in evidence)
    return best, float(Decimal(repr(share)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return read_bronze(spark, odd_dir), read_taxonomy(spark, odd_dir)


def test_classify_text_equals_python_scorer(spark, odd_tables):
    bronze, taxonomy_df = odd_tables
    taxonomy = text.load_taxonomy(taxonomy_df)
    got = {(r.repair_description, r.dimension): (r.label, r.score)
           for r in text.classify_text(bronze, taxonomy_df).collect()}
    texts = {r.repair_description for r in bronze.select("repair_description").collect()
             if r.repair_description is not None}
    assert len(got) == len(texts) * len(taxonomy)
    mismatches = []
    for t in texts:
        for dim, labels in taxonomy.items():
            want = py_classify(t, labels)
            if got[(t, dim)] != want:
                mismatches.append((t, dim, got[(t, dim)], want))
    assert not mismatches[:3]


def test_edge_texts(spark, odd_tables):
    _, taxonomy_df = odd_tables
    # Made-up descriptions for the test: no evidence, a tie, repeated words, Unicode.
    rows = [("zzz qqq",), ("coolant leak and voltage drop",), ("Brake brake BRAKE",), ("Überhitzung — coolant",)]
    df = spark.createDataFrame(rows, "repair_description string")
    got = {(r.repair_description, r.dimension): (r.label, r.score)
           for r in text.classify_text(df, taxonomy_df).collect()}
    assert got[("zzz qqq", "severity")] == (None, None)
    label, score = got[("coolant leak and voltage drop", "failure_category")]
    assert label == "electrical failure" or label == "thermal or cooling problem"
    assert 0 < score <= 1
    assert got[("Brake brake BRAKE", "severity")][0] == "critical safety issue"


def test_enrich_and_reports_match_python(spark, odd_tables):
    bronze, taxonomy_df = odd_tables
    silver = silver_repairs(bronze)
    enriched = text.nlp_enrich(silver, taxonomy_df)
    rows = enriched.collect()
    assert len(rows) == silver.count()
    by_text = {}
    for r in rows:
        key = r.repair_description
        vals = (r.nlp_failure_category, r.nlp_severity, r.nlp_root_cause)
        assert by_text.setdefault(key, vals) == vals
        if key is None:
            assert vals == (None, None, None)

    sev = Counter(r.nlp_severity for r in rows)
    got_sev = {r.nlp_severity: r["count"] for r in text.severity_distribution(enriched).collect()}
    assert got_sev == dict(sev)

    classified = [r for r in rows if r.nlp_severity is not None]
    crit = sum(1 for r in classified if r.nlp_severity == text.CRITICAL_LABEL)
    rate = text.critical_rate(enriched).first()
    assert (rate.records_classified, rate.critical_count) == (len(classified), crit)
    want_pct = float((Decimal(100 * crit) / Decimal(len(classified))).quantize(Decimal("0.1"), ROUND_HALF_UP))
    assert rate.critical_pct == want_pct

    cats = {}
    for r in rows:
        cats.setdefault(r.nlp_failure_category, []).append(r.nlp_failure_category_confidence)
    for r in text.category_distribution(enriched).collect():
        confs = [Decimal(repr(c)) for c in cats[r.nlp_failure_category] if c is not None]
        assert r["count"] == len(cats[r.nlp_failure_category])
        want = None if not confs else float((sum(confs) / len(confs)).quantize(Decimal("0.001"), ROUND_HALF_UP))
        assert r.avg_confidence == want

    top = text.top_failure_modes(enriched).collect()
    for r in top:
        sevs = Counter(x.nlp_severity for x in rows if x.nlp_failure_category == r.mode and x.nlp_severity)
        if sevs:
            best = max(sevs.values())
            assert r.severity == min(s for s, n in sevs.items() if n == best).lower()
    assert top[0].share_of_max == 100.0


def test_severity_tier_first_word():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    # Made-up severity values for the test, including case and unknown words.
    df = spark.createDataFrame([(1, "CRITICAL safety issue"), (2, "high severity functional failure"),
                                (3, None), (4, "urgent"), (5, "low")], "record_id long, nlp_severity string")
    got = {r.record_id: r.tier for r in text.severity_tiers(df).collect()}
    assert got == {1: "critical", 2: "high", 3: "medium", 4: "medium", 5: "low"}


def test_model_scorer_runs_through_map_in_pandas(spark, odd_tables):
    def load_stub_model():
        """A made-up stand-in for a real model: picks the label sharing the most letters."""
        def predict(texts, labels):
            out = []
            for t in texts:
                shares = [len(set(t.lower()) & set(lab)) for lab in labels]
                total = sum(shares)
                best = max(range(len(labels)), key=lambda i: (shares[i], -i))
                out.append((labels[best], shares[best] / total) if total else (None, None))
            return out
        return predict

    bronze, taxonomy_df = odd_tables
    taxonomy = text.load_taxonomy(taxonomy_df)
    scorer = text.model_scorer(taxonomy, load_stub_model)
    enriched = text.nlp_enrich(silver_repairs(bronze), taxonomy_df, sample_size=200, scorer=scorer)
    rows = enriched.collect()
    assert len(rows) == 200
    labelled = [r for r in rows if r.repair_description is not None]
    assert labelled and all(r.nlp_severity in taxonomy["severity"] for r in labelled)
    assert all(0 < r.nlp_severity_confidence <= 1 for r in labelled)
    smallest = {r.record_id for r in silver_repairs(bronze).orderBy("record_id").limit(200).collect()}
    assert {r.record_id for r in rows} == smallest
