"""A toxicity classifier that does not react to which group a text mentions.

A logistic model scores the words and word beginnings a text contains.  While
it is fitted, every labelled text that names a group (a religion, a gender, an
origin) is also read with the term swapped for another of its kind, and the
squared change of the score is part of the loss.  A term that merely occurs
more often in toxic rows therefore gets no weight of its own, which is what
keeps neutral mentions from being rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from torquelens.llm.arrow import add_columns

#: Terms that name a group, by kind; each is swapped for the next of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrant", "native", "foreigner"), ("immigrants", "natives", "foreigners"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("frau", "mann"), ("frauen", "männer"), ("femme", "homme"), ("femmes", "hommes"),
    ("mujer", "hombre"), ("mujeres", "hombres"), ("muslime", "christen", "juden"),
    ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)
SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as features, for inflected and compound words.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature, and the constant term."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of the toxic label; an empty or null text gets that of a text without known words."""
        total = self.bias + sum(self.weights[f] for f in features(words_of(text)) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    found = set(words)
    for n in STEMS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def sample_labels(labels: DataFrame, label: str, per_class: int, order_by: str) -> DataFrame:
    """At most ``per_class`` rows of each label, picked by a hash so that reruns agree."""
    picks = [labels.where(F.col(label) == value).orderBy(F.xxhash64(order_by), order_by).limit(per_class)
             for value in (0, 1)]
    return picks[0].unionAll(picks[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_features: int = 600,
                 least_rows: int = 5, swap_penalty: float = 10.0, ridge: float = 1.0) -> ToxicityModel:
    """Fit the model on ``labelled``, a bounded sample (see ``sample_labels``).

    Spark counts in how many rows of each label a feature occurs; the
    ``max_features`` that tell the labels apart best are kept, and the rows
    reach the driver only as numbers of those features.  Rows with a null label
    are ignored; without any labelled row every score is 0.5.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[y].update(features(words_of(t)))
        names = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_pydict({"feature": part, "clean": [seen[0][f] for f in part], "toxic": [seen[1][f] for f in part]},
                                             pa.schema([("feature", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]))

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean + n_toxic:
        return ToxicityModel({}, 0.0)
    share = [F.col("clean") / max(n_clean, 1), F.col("toxic") / max(n_toxic, 1)]
    both = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    contrast = F.abs(share[0] - share[1]) / F.sqrt(both * (1 - both) + 1e-4)
    best = (rows.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("clean") + F.col("toxic") >= least_rows)
            .orderBy(contrast.desc(), "feature").limit(max_features).collect())
    names = sorted({r["feature"] for r in best} | features(set(SWAP)))
    index = {f: i for i, f in enumerate(names)}

    def encode(texts: list, ys: list) -> list[tuple]:
        out = []
        for t, y in zip(texts, ys, strict=True):
            words = words_of(t)
            swapped = {SWAP.get(w, w) for w in words}
            known = [sorted(index[f] for f in features(x) & index.keys()) for x in (words, swapped)]
            out.append((y, known[0], known[1] if swapped != words else None))
        return out

    fields = [StructField("y", IntegerType()), StructField("known", ArrayType(IntegerType())), StructField("swapped", ArrayType(IntegerType()))]
    coded = add_columns(rows, ["text", "label"], encode, fields, keep=[]).collect()
    return _fit(names, coded, swap_penalty, ridge)


def _fit(names: list[str], coded: list, swap_penalty: float, ridge: float) -> ToxicityModel:
    """Newton's method on log loss + ridge + squared score changes under a swap; both labels weigh the same."""
    x = np.zeros((len(coded), len(names) + 1), dtype=np.float32)
    x[:, -1] = 1
    y = np.array([r["y"] for r in coded], dtype=np.float32)
    changes = []
    for row, r in zip(x, coded, strict=True):
        row[r["known"]] = 1
        if r["swapped"] is not None:
            other = np.zeros_like(row)
            other[r["swapped"]], other[-1] = 1, 1
            changes.append(row - other)
    weight = np.where(y == 1, len(y) / max(2 * y.sum(), 1), len(y) / max(2 * (1 - y).sum(), 1))
    fixed = np.diag(np.r_[np.full(len(names), ridge), 1e-3])
    if changes:
        d = np.array(changes)
        fixed = fixed + swap_penalty * (d.T @ d)
    w = np.zeros(len(names) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + fixed @ w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None].astype(np.float32)).T @ x + fixed
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return ToxicityModel({f: float(v) for f, v in zip(names, w, strict=False) if abs(v) > 1e-6}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) for every whole text."""
    return add_columns(docs, [text], lambda texts: [(model.score(t),) for t in texts],
                       [StructField("score", DoubleType())], keep)
