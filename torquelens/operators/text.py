"""Zero-shot labelling of repair descriptions and the reports on the labels.

The labels come from the taxonomy table (dimension, label, position).  The
default scorer needs no training and no model download: each label has a set
of keywords (its own words plus the domain terms below), a description's
evidence for a label is the number of distinct keywords it contains, and a
softmax over all labels of a dimension turns evidence into a confidence.  The
best label wins, ties going to the lower position; a text with no evidence at
all gets no label.  This is a transparent keyword scorer, not a language
model, so its labels will differ from a pretrained entailment model's.

Scoring is a pure projection of the text, compiled to JVM expressions.  Each
distinct text is scored once, the score table is saved with ``checkpoint()``
and joined back to the repairs; adaptive execution broadcasts the score table
when its measured size allows and otherwise splits skewed text keys of the
shuffled join.

A caller with a real model can pass ``scorer=`` any function that maps a
DataFrame of distinct texts to the wide score table, for example one built on
``mapInPandas`` that loads the model once per worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.expressions import div_half_up, exact_mean, severity_tier

# Domain keywords that count as evidence for each taxonomy label (lower case).
LABEL_KEYWORDS = {
    # failure categories
    "mechanical failure": [
        "mechanical", "grinding", "knocking", "clunk", "clunking", "rattle", "rattling", "vibration",
        "vibrates", "whine", "worn", "bearing", "bushing", "strut", "damper", "rotor", "pads", "pad",
        "latch", "hinge", "seized", "squeal", "squealing", "shudder", "sway", "axle", "alignment",
        "tire", "caliper", "gear", "brake", "brakes", "suspension", "compressor",
    ],
    "electrical failure": [
        "electrical", "voltage", "contactor", "wiring", "wire", "harness", "fuse", "short", "battery",
        "cell", "cells", "pack", "inverter", "connector", "pin", "relay", "current", "isolation",
        "power", "module", "charging", "charge", "charger", "12v",
    ],
    "software or firmware issue": [
        "software", "firmware", "update", "remote", "ota", "reboot", "reboots", "reset", "freeze",
        "freezes", "screen", "display", "bug", "glitch", "app", "version", "disengages", "logic",
    ],
    "thermal or cooling problem": [
        "thermal", "cooling", "coolant", "overheating", "overheats", "overheat", "heat", "heater",
        "heating", "hot", "warm", "temperature", "chiller", "refrigerant", "hvac", "pump", "radiator",
        "fan", "defrost", "freezing", "fogs", "vents", "climate", "ac",
    ],
    "structural or body damage": [
        "structural", "body", "paint", "panel", "trim", "dent", "scratch", "bubbling", "crack",
        "cracked", "windshield", "door", "trunk", "bumper", "rust", "seal", "gap", "glass", "mirror",
        "hail", "frame",
    ],
    "sensor or calibration issue": [
        "sensor", "sensors", "calibration", "calibrate", "misaligned", "camera", "radar", "lidar",
        "ultrasonic", "lane", "assist", "autopilot", "reading", "readings", "flickers", "detection",
        "gauge", "repeater",
    ],
    # severities
    "critical safety issue": [
        "critical", "safety", "fire", "smoke", "runaway", "steering", "crash", "collision", "airbag",
        "shutdown", "stall", "braking", "brake", "unsafe",
    ],
    "high severity functional failure": [
        "functional", "fails", "fault", "inoperative", "refused", "stops", "dead", "cannot", "leak",
        "leaking", "cuts", "drops", "overheats", "loss", "stuck", "shuts",
    ],
    "medium severity inconvenience": [
        "inconvenience", "intermittent", "intermittently", "noise", "whine", "rattle", "rattling",
        "squeal", "weak", "slow", "smell", "musty", "flickers", "occasional", "reduced", "warm",
    ],
    "low severity cosmetic issue": [
        "cosmetic", "paint", "scratch", "trim", "bubbling", "dent", "chip", "stain", "fade", "minor",
        "appearance",
    ],
    # root causes
    "manufacturing defect": [
        "manufacturing", "defect", "defective", "factory", "assembly", "campaign", "recall", "batch",
        "supplier", "tolerance",
    ],
    "wear and tear": [
        "wear", "tear", "worn", "aging", "degraded", "degradation", "fatigue", "bushing", "pads",
        "limit", "mileage",
    ],
    "environmental damage": [
        "environmental", "corrosion", "rust", "salt", "hail", "water", "moisture", "cold", "freezing",
        "weather", "flood", "dust", "temperature",
    ],
    "user-induced damage": [
        "user", "induced", "impact", "curb", "misuse", "accident", "abuse", "driver", "overload",
        "towing",
    ],
    "design flaw": [
        "design", "flaw", "software", "firmware", "update", "inadequate", "insufficient", "undersized",
        "logic",
    ],
}

# Words of a label that carry no evidence on their own.
GENERIC_WORDS = {"or", "and", "issue", "problem", "failure", "damage", "severity"}

# Columns of the enriched mart for each taxonomy dimension.
DIMENSION_COLUMNS = {
    "failure_category": "nlp_failure_category",
    "severity": "nlp_severity",
    "root_cause": "nlp_root_cause",
}

MAX_TAXONOMY_ROWS = 1000
SCORE_PLACES = 4


def load_taxonomy(taxonomy: DataFrame) -> dict[str, list[str]]:
    """Labels per dimension in position order.

    The taxonomy is a fixed vocabulary (tens of rows); its size is checked
    before it is brought to the driver to build the scoring expressions.
    """
    rows = taxonomy.select("dimension", "position", "label").limit(MAX_TAXONOMY_ROWS + 1).collect()
    if len(rows) > MAX_TAXONOMY_ROWS:
        raise ValueError(f"taxonomy has more than {MAX_TAXONOMY_ROWS} rows; expected a small fixed label list")
    out: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        out.setdefault(row.dimension, []).append((row.position, row.label))
    return {d: [label for _, label in sorted(items)] for d, items in out.items()}


def keywords_for(label: str) -> list[str]:
    own = [w for w in _tokens_py(label) if w not in GENERIC_WORDS]
    return sorted(set(own) | set(LABEL_KEYWORDS.get(label, [])))


def _tokens_py(text: str) -> list[str]:
    import re
    return [t for t in re.split(r"[^\w]+", text.lower()) if t]


def tokens(text: Column) -> Column:
    """Distinct lower-cased word tokens of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def _evidence_column(dim: str, position: int) -> str:
    return f"_ev_{dim}_{position}"


def _dimension_scores(dim: str, labels: list[str]) -> tuple[Column, Column]:
    """(best label, rounded softmax score) for one dimension from its evidence columns."""
    evidence = [F.col(_evidence_column(dim, i)) for i in range(len(labels))]
    top = F.greatest(*evidence) if len(evidence) > 1 else evidence[0]
    best = F.lit(None).cast("string")
    for lab, ev in reversed(list(zip(labels, evidence))):
        best = F.when(ev == top, F.lit(lab)).otherwise(best)
    denom = F.exp(evidence[0].cast("double"))
    for ev in evidence[1:]:
        denom = denom + F.exp(ev.cast("double"))
    share = F.exp(top.cast("double")) / denom
    has_evidence = top > 0
    return (F.when(has_evidence, best),
            F.when(has_evidence, F.round(share, SCORE_PLACES)))


def keyword_scorer(taxonomy: dict[str, list[str]]) -> Callable[[DataFrame], DataFrame]:
    """The default scorer: distinct texts -> one wide row of labels and scores per text.

    Tokens, then the evidence count of every label, are separate projections
    so each is computed once per text (the optimizer keeps a projection whose
    expensive outputs are used more than once).
    """
    def score(texts: DataFrame) -> DataFrame:
        with_tokens = texts.select("repair_description", tokens(F.col("repair_description")).alias("_tokens"))
        evidence = []
        for dim, labels in taxonomy.items():
            for i, lab in enumerate(labels):
                terms = F.array(*[F.lit(w) for w in keywords_for(lab)])
                evidence.append(F.size(F.array_intersect("_tokens", terms)).alias(_evidence_column(dim, i)))
        counted = with_tokens.select("repair_description", *evidence)
        cols = []
        for dim, labels in taxonomy.items():
            label, conf = _dimension_scores(dim, labels)
            cols += [label.alias(f"{dim}__label"), conf.alias(f"{dim}__score")]
        return counted.select("repair_description", *cols)
    return score


def score_distinct_texts(texts: DataFrame, taxonomy: dict[str, list[str]],
                         scorer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Wide scores for every distinct non-null description in ``texts``."""
    distinct = texts.select("repair_description").where(F.col("repair_description").isNotNull()).distinct()
    return (scorer or keyword_scorer(taxonomy))(distinct)


def classify_text(bronze: DataFrame, taxonomy_df: DataFrame, scorer=None) -> DataFrame:
    """One row per distinct description and taxonomy dimension: best label and score."""
    taxonomy = load_taxonomy(taxonomy_df)
    wide = score_distinct_texts(bronze, taxonomy, scorer)
    per_dim = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}__label").alias("label"),
                                 F.col(f"{d}__score").alias("score")) for d in taxonomy])
    return (wide.select("repair_description", F.explode(per_dim).alias("s"))
            .select("repair_description", "s.dimension", "s.label", "s.score"))


def nlp_enrich(silver: DataFrame, taxonomy_df: DataFrame, sample_size: int | None = None,
               scorer=None) -> DataFrame:
    """Repairs with category, severity and root-cause labels and confidences.

    ``sample_size`` of None or 0 enriches every silver row; n > 0 the n rows
    with the smallest record_id.
    """
    taxonomy = load_taxonomy(taxonomy_df)
    missing = set(DIMENSION_COLUMNS) - set(taxonomy)
    if missing:
        raise ValueError(f"taxonomy lacks dimensions {sorted(missing)}")
    rows = silver.select("record_id", "component", "repair_description", "mileage",
                         "repair_cost_usd", "region")
    if sample_size:
        rows = rows.orderBy("record_id").limit(sample_size)
    # Score each distinct text once and save the scores (reliable checkpoint):
    # otherwise a later filter on a label is pushed through the join and
    # re-derived on the repair side, which would score every repair row.
    # Adaptive execution broadcasts the saved table when its size allows.
    wide = score_distinct_texts(rows, taxonomy, scorer).checkpoint()
    out = rows.join(wide, "repair_description", "left")
    cols = []
    for dim, name in DIMENSION_COLUMNS.items():
        cols += [F.col(f"{dim}__label").alias(name), F.col(f"{dim}__score").alias(f"{name}_confidence")]
    return out.select("record_id", "component", "repair_description", "mileage",
                      "repair_cost_usd", "region", *cols)


# --- reports on the enriched rows ------------------------------------------

CRITICAL_LABEL = "critical safety issue"


def severity_tiers(enriched: DataFrame) -> DataFrame:
    """One-word display tier of each enriched repair's severity."""
    return enriched.select("record_id", "nlp_severity", severity_tier("nlp_severity").alias("tier"))


def severity_distribution(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("nlp_severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("nlp_severity")))


def category_distribution(enriched: DataFrame) -> DataFrame:
    conf = F.col("nlp_failure_category_confidence").cast("decimal(10,4)")
    return (enriched.groupBy("nlp_failure_category")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.round(exact_mean(conf), 3).cast("double").alias("avg_confidence"))
            .orderBy(F.desc("count"), F.asc("nlp_failure_category")))


def critical_by_component(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("nlp_severity") == CRITICAL_LABEL)
            .groupBy("component")
            .agg(F.count(F.lit(1)).alias("critical_count"),
                 F.round(exact_mean("repair_cost_usd"), 2).cast("double").alias("avg_cost"),
                 F.round(F.sum("repair_cost_usd"), 2).cast("double").alias("total_cost"))
            .orderBy(F.desc("critical_count"), F.asc("component")))


def critical_rate(enriched: DataFrame) -> DataFrame:
    agg = (enriched.where(F.col("nlp_severity").isNotNull())
           .agg(F.count(F.lit(1)).alias("records_classified"),
                F.count_if(F.col("nlp_severity") == CRITICAL_LABEL).alias("critical_count")))
    pct = F.coalesce(div_half_up(F.col("critical_count") * 100, "records_classified", 1), F.lit(0.0))
    return agg.select("records_classified", "critical_count", pct.alias("critical_pct"))


def top_failure_modes(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent predicted categories with their most common severity."""
    per_mode = (enriched.where(F.col("nlp_failure_category").isNotNull())
                .groupBy(F.col("nlp_failure_category").alias("mode"))
                .agg(F.count(F.lit(1)).alias("count"),
                     F.lower(F.mode("nlp_severity", deterministic=True)).alias("severity")))
    top = per_mode.orderBy(F.desc("count"), F.asc("mode")).limit(k)
    share = F.col("count") * 100.0 / F.max("count").over(Window.partitionBy())
    return top.select("mode", "severity", severity_tier("severity").alias("tier"), "count",
                      share.cast("double").alias("share_of_max"))


def severity_component_matrix(enriched: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Enriched repairs counted by component and predicted severity, 0 for gaps.

    The severity columns are the taxonomy's labels in position order, so the
    schema does not depend on which labels were predicted.
    """
    labels = load_taxonomy(taxonomy_df).get("severity", [])
    return (enriched.groupBy("component").pivot("nlp_severity", labels).count()
            .fillna(0, subset=labels).orderBy("component"))


def model_scorer(taxonomy: dict[str, list[str]],
                 load_predict: Callable[[], Callable[[list[str], list[str]], list[tuple[str | None, float | None]]]],
                 ) -> Callable[[DataFrame], DataFrame]:
    """A scorer that runs a model over distinct texts with ``mapInPandas``.

    ``load_predict()`` is called once per Python worker and returns
    ``predict(texts, labels) -> [(label, score), ...]`` for one batch of
    texts and one dimension's candidate labels.  Scores are rounded to four
    places; ``(None, None)`` means no label.  Use it as ``nlp_enrich(...,
    scorer=model_scorer(load_taxonomy(tax), load_my_model))``.
    """
    import pandas as pd

    fields = ["repair_description string"]
    for dim in taxonomy:
        fields += [f"{dim}__label string", f"{dim}__score double"]
    schema = ", ".join(fields)

    def score_batches(batches):
        predict = load_predict()
        for pdf in batches:
            texts = pdf["repair_description"].tolist()
            out = {"repair_description": texts}
            for dim, labels in taxonomy.items():
                pairs = predict(texts, labels) if texts else []
                out[f"{dim}__label"] = [p[0] for p in pairs]
                out[f"{dim}__score"] = [None if p[1] is None else round(float(p[1]), SCORE_PLACES) for p in pairs]
            yield pd.DataFrame(out)

    def score(texts: DataFrame) -> DataFrame:
        return texts.mapInPandas(score_batches, schema)
    return score
