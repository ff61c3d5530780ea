"""Token alignment, repeated passages, source divergence, long inputs and the pipeline's stages, on rows made up here."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from test_text_operators import prose, table, texts
from torquelens.llm import chat, decontaminate, divergence, html_text, licenses, pii, repeats

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


@pytest.mark.parametrize("tree_rows", [5_000, 2])
def test_repeats_match_a_search_of_all_windows(spark, tree_rows):
    """Copies, passages inside others, one word over and over, and prefixes that need several trees."""
    rows = [*texts(), "so " * 22, "so " * 300 + prose(9, 30), prose(9, 50), prose(9, 19)]
    want = plain.without_repeats(list(enumerate(rows)))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, rows), tree_rows=tree_rows).collect()}
    assert {i: r["kept"] for i, r in got.items()} == want
    assert all(r["n_words"] - r["n_removed"] == len(want[i].split()) for i, r in got.items())


def test_repeats_with_null_and_repeated_ids(spark):
    """Equal rows count as one; a null id comes last."""
    text = prose(1, 40)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, prose(2, 30))], "doc_id long, text string")
    got = sorted((r["doc_id"] is None, r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(False, 0), (False, 0), (False, 0), (True, 40)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_divergence_matches_reference_sql(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice([None, "", "en", "de"]), pick.choice([None, "a", "b", "é"]), prose(i % 90, 60).replace("9x", "ÉTÉ's")) for i in range(300)]
    rows += [(900, "fr", "a", None), (901, "fr", "b", "rare words"), (902, "en", "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    frame = docs.toPandas()
    with duckdb.connect() as db:
        db.register("documents", frame)
        want = db.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in divergence.source_divergence(docs.withColumn("term", F.lit("x"))).collect()]
    assert len(got) == len(want) and set(got) == set(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_long_and_badly_formed_inputs_finish():
    assert pii.find_spans("0" * 5_000 + ".1.1.1")[0].kind == "ip"
    assert html_text.Page("<div>" * 15_000 + "</section>" * 15_000 + "end").runs


def test_a_conversation_of_megabytes_reads_back_whole(spark):
    """Made-up turns of a thousand characters each."""
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    turns = spark.range(4_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role, F.repeat(F.lit("0123456789"), 100).alias("text"))
    said = chat.read_windows(chat.format_windows(turns)).select(F.size("turns"), F.length(F.array_join("targets", ""))).first()
    assert tuple(said) == (4_000, 2_000_000)


def test_a_title_in_an_article_header_is_kept(spark):
    """Made-up pages of one layout."""
    pages = [f"<body><div class='header'>Menu {i}</div><article><div class='entry-header'><h1>Title {i}</h1></div><p>{prose(i, 40)}</p></article>"
             f"<div class='footer'>About {i}</div></body>" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    texts_of = {r["page_id"]: r["text"] for r in html_text.extract_main_text(df, html_text.fit_tree_model(df), keep=["page_id"]).collect()}
    assert texts_of == {i: f"Title {i}\n\n{prose(i, 40)}" for i in range(60)}


def test_rows_with_maps_are_told_apart(spark):
    docs = table(spark, [prose(1, 30), prose(2, 30)]).withColumn("extra", F.create_map(F.lit("k"), F.col("doc_id")))
    items = spark.createDataFrame([("i", prose(1, 30))], "item_id string, text string")
    assert {r["doc_id"]: r["n_hit"] for r in decontaminate.find_contamination(docs, items).collect()} == {0: 30, 1: 0}
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]
    assert licenses.find_licenses(docs, licenses.known_licenses(spark)).count() == 2


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Labelled documents, some toxic, and a benchmark; all made up for the tests."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    toxic = lambda i: prose(i, 30) + " you worthless idiot " + prose(i + 500, 5)
    rows = [(i, toxic(i) if i % 4 == 0 else prose(i, 40), "en", f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", prose(7001, 15)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage_docs(spark, rows: list[tuple]):
    """Rows for one stage: (doc_id, text, source)."""
    docs = spark.createDataFrame([(i, t, "en", s) for i, t, s in rows], "doc_id long, text string, lang string, source string")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_drops_what_it_should(spark, corpus):
    base = prose(8000, 400)
    rows = [(1, base, "a"), (2, base.replace(base.split()[7], "changed", 1), "a"), (3, prose(8001, 60), "b"), (3, prose(8001, 60), "b"), (None, None, None),
            (4, prose(8002, 20) + " " + prose(7001, 15), "b"), (5, "password = abcdefgh12345678 " + prose(8003, 9), None),
            (6, prose(8004, 30) + " you worthless idiot " + prose(8005, 5), "a")]
    docs = stage_docs(spark, rows)
    ids = lambda stage: sorted((-1 if r["doc_id"] is None else r["doc_id"]) for r in stage(spark, docs, corpus).collect())
    assert ids(corpus_pipeline.drop_toxic) == [-1, 1, 2, 3, 3, 4, 5]
    assert ids(corpus_pipeline.drop_near_duplicates) == [-1, 1, 3, 4, 5, 6]
    assert ids(corpus_pipeline.drop_benchmark_leaks) == [-1, 1, 2, 3, 3, 5, 6]
    clean = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, corpus).collect()}
    assert clean[5]["text"] == "[SECRET] " + prose(8003, 9) and clean[5]["n_chars"] == len(clean[5]["text"])
    assert clean[1]["text"] == base and clean[None]["text"] in (None, "")
    mixed = corpus_pipeline.mix(spark, docs, corpus)
    assert mixed.where("copies < 1 OR copies > IF(doc_id = 3, 6, 3)").isEmpty() and mixed.count() >= 3
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), corpus).count() == 0


def test_a_lasting_ledger_scans_only_new_texts(spark, corpus, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    spark.conf.set(corpus_pipeline.LEDGER_SETTING, ledger)
    try:
        docs = spark.read.parquet(f"{corpus}/documents.parquet")
        for rows, scanned in ((docs.where("doc_id < 50"), 50), (docs.where("doc_id < 50"), 50), (docs.where("doc_id < 60"), 60)):
            assert corpus_pipeline.redact_secrets(spark, rows, corpus).count() == scanned
            assert spark.read.parquet(ledger).count() == scanned
    finally:
        spark.conf.unset(corpus_pipeline.LEDGER_SETTING)
