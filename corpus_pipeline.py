"""From raw documents to a training mix, one stage after another.

Each stage takes all documents the one before kept, as (spark, docs, sf_dir),
and returns those it keeps with the same columns; the last returns the mix.
``run`` writes every stage's result to the shared working folder and reads it
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.llm import decontaminate, mixing, queries, rows, secrets, simhash, toxicity
from torquelens.session import new_work_path
from torquelens.sources.tables import read_table


#: Session setting with the folder of a secrets ledger that outlasts a run; without it each run starts a new one.
LEDGER_SETTING = "spark.torquelens.secretLedger"


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart even where ids are null or repeated; sorts by id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), rows.row_key(docs).alias("hash"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    keyed = docs.withColumn("row_key", row_key(docs))
    found = simhash.near_duplicates(keyed, doc_id="row_key")
    first = found.where(F.col("row_key") == F.col("component_id")).select("row_key").distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark.

    With a lasting ledger, texts that an earlier run scanned are not scanned again.
    """
    ledger = spark.conf.get(LEDGER_SETTING, None) or new_work_path(spark, "secret-ledger")
    found = secrets.scan_versions(docs, ledger, content="text", keep_content=True)
    hit = F.size("findings") > 0
    clean = found.withColumn("text", F.when(hit, secrets.redact(F.col("text"), F.col("findings"))).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with ``copies``, how often each is repeated; equal rows are one row."""
    keyed = docs.withColumn("row_key", row_key(docs))
    taken = mixing.mix_sources(keyed, doc_id="row_key").groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return keyed.drop("copies").dropDuplicates(["row_key"]).join(taken, "row_key").drop("row_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
