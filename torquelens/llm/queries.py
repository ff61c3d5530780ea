"""The operators applied to the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.llm import decontaminate, divergence, html_text, licenses, mixing, pii, repeats, secrets, simhash, toxicity
from torquelens.session import new_work_path
from torquelens.sources.tables import read_table

#: Labelled documents per class that the toxicity model is fitted on, at most.
LABELLED_PER_CLASS = 4000


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fitted on a bounded sample of the labelled documents that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    chosen = toxicity.sample_labels(labels, "toxic", LABELLED_PER_CLASS, "doc_id")
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts, and all places as text and digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, keep=["doc_id"])
    base = pii.KINDS[:4]
    return found.select(
        "doc_id", *(_count("pii", k).alias(f"n_{k}") for k in base),
        F.sha2(_listed(F.filter("pii", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_main_text(pages, html_text.fit_tree_model(pages), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts, and all places as text and digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.col("text").alias("content"))
    found = secrets.scan_versions(docs, new_work_path(spark, "secret-ledger"))
    base = [r.kind for r in secrets.RULES[:3]]
    return found.select(
        "doc_id", *(_count("findings", k).alias(f"n_{k}") for k in base),
        F.sha2(_listed(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of each document and the smallest document it is a near copy of."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.col("simhash").alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence of each document's whole text, and licence notices among its lines."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, licenses.known_licenses(spark)).select("doc_id", "text_license", "notices")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.source_divergence(read_table(spark, sf_dir, "documents"))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of twenty words, and a digest of the others."""
    kept = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
