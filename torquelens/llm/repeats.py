"""Remove passages that occurred before, by suffix trees that each hold the suffixes with one prefix.

A passage is ``length`` consecutive words.  Every suffix is looked at from its
anchor, the word sequence with the smallest hash within its first ``length`` words:
equal passages have equal anchors, and neighbouring suffixes mostly share one and
travel as one row.  The anchor's first words are the prefix that decides the tree.
Prefixes with too many suffixes get several trees first, and what those leave
is brought together in a second step.  A node at the depth of a passage that more
than one suffix reaches is a repeat; all but its first place are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField

from torquelens.llm.arrow import ROWS, add_columns

#: Words of a prefix, and rows with one prefix that share a tree at first.
PREFIX, TREE_ROWS = 5, 5_000


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(words: list[bytes], length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one prefix: its hash, the first suffix, their number, and how often the text has it."""
    if len(words) < length:
        return (np.empty(0, np.int64),) * 4
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - prefix + 1
    hashed = np.zeros(n, np.uint64)
    for i in range(prefix):
        hashed = (hashed ^ single[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    hashed = hashed.view(np.int64)
    least = smallest(hashed, length - prefix + 1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ranked, found = np.sort(hashed), least[first]
    return found, first, np.diff(first, append=len(least)), np.searchsorted(ranked, found, "right") - np.searchsorted(ranked, found)


def find_repeats(docs: DataFrame, length: int = 20, prefix: int = PREFIX, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``id``, ``tie`` and ``places`` of the rows of ``docs`` (id, tie, text) with words to remove.

    ``places`` packs where each removed passage begins and ends, as begin x 2^32 + end.
    """
    key = [docs.schema["id"], docs.schema["tie"]]
    arrow = lambda fields: to_arrow_schema(type(docs.schema)([*key, *(StructField(n, t) for n, t in fields)]))
    number = LongType()
    key_types = f"id {docs.schema['id'].dataType.simpleString()}, tie int"

    run_schema = arrow([("prefix", number), ("run", number), ("times", number)])

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                found = [anchored_runs(t.encode().split(), length, prefix) for t in batch.column(2).to_pylist()]
                # A run's first suffix and their number as one value, as these rows are most of what is shuffled.
                runs = [(prefixes, first << 32 | suffixes, times) for prefixes, first, suffixes, times in found]
                owner = np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs])
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(owner) for i in (0, 1)), *(pa.array(np.concatenate(c)) for c in zip(*runs, strict=True))], schema=run_schema)

    # Found twice, once to count prefixes, as keeping them would take more disk than the texts take time.
    runs = docs.mapInArrow(to_runs, key_types + ", prefix long, run long, times long")
    several = runs.groupBy("prefix").agg(F.sum("times").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / tree_rows)
    # The tree among those of a large prefix; 0 for the only one.
    tree = F.when(trees > 1, F.pmod(F.xxhash64("id", "tie"), trees) + 1).otherwise(0)
    wanted = (runs.join(several, "prefix").groupBy("id", "tie")
              .agg(F.collect_list(F.struct("prefix", tree.cast("long").alias("tree"), "run")).alias("runs")))

    row_schema = arrow([("prefix", number), ("tree", number), ("first", number), ("words", StringType()), ("place", number)])
    row_types = key_types + ", prefix long, tree long, first long, words string, place long"

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                runs = batch.column(3)
                owner = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
                fields = runs.flatten()
                texts = [t.encode().split() for t in batch.column(2).to_pylist()]
                packed = fields.field("run").to_numpy()
                first, suffixes = packed >> 32, packed & 0xFFFFFFFF
                words = [b" ".join(texts[o][a:a + n + length - 1]) for o, a, n in zip(owner.tolist(), first.tolist(), suffixes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(owner) for i in (0, 1)), fields.field("prefix"), fields.field("tree"), pa.array(first),
                     pa.array(words, pa.binary()).cast(pa.string()), pa.nulls(len(words), pa.int64())], schema=row_schema)

    def grow(last: bool) -> object:
        """Put suffixes into their trees in order of place; rows that still have to meet those of other trees keep their words."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, before, nodes = None, None, set()
            for batch in batches:
                owner, places, on = [], [], []
                ids, ties, prefixes, trees, firsts = (batch.column(i).to_pylist() for i in range(5))
                for row, words in enumerate(batch.column(5)):
                    if not words.is_valid:  # found before
                        owner.append(row)
                        places.append(batch.column(6)[row].as_py())
                        on.append(False)
                        continue
                    if at != (here := (prefixes[row], 0 if last else trees[row])):
                        at, before, nodes = here, None, set()
                    if before == (before := (ids[row], ties[row], firsts[row])):
                        continue  # of an equal row
                    text = words.as_py().encode()
                    ends = np.cumsum([len(w) + 1 for w in text.split(b" ")]).tolist()
                    begin, open_at, new = 0, None, False
                    for i in range(len(ends) - length + 1):
                        path = text[begin:ends[i + length - 1] - 1]
                        begin = ends[i]
                        if path in nodes:
                            open_at = i if open_at is None else open_at
                            continue
                        nodes.add(path)
                        new = True
                        if open_at is not None:
                            owner.append(row)
                            places.append((firsts[row] + open_at << 32) + firsts[row] + i + length - 1)
                            on.append(False)
                            open_at = None
                    if open_at is not None:
                        owner.append(row)
                        places.append((firsts[row] + open_at << 32) + firsts[row] + len(ends))
                        on.append(False)
                    if new and trees[row] and not last:
                        owner.append(row)
                        places.append(None)
                        on.append(True)
                picked = batch.take(pa.array(owner, pa.int64()))
                words = pa.array([w if go else None for w, go in zip(picked.column(5).to_pylist(), on, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*(picked.column(i) for i in range(5)), words, pa.array(places, pa.int64())], schema=row_schema)
        return run

    order = [F.col("id").asc_nulls_last(), "tie", "first"]
    same = docs["id"].eqNullSafe(wanted["id"]) & (docs["tie"] == wanted["tie"])
    rows = docs.join(wanted, same).select(docs["id"], docs["tie"], "text", "runs").mapInArrow(to_rows, row_types)
    found = rows.repartition("prefix", "tree").sortWithinPartitions("prefix", "tree", *order).mapInArrow(grow(False), row_types)
    # What was found needs no company; it is spread by row.
    group = F.when(F.col("words").isNull(), F.xxhash64("id", "first")).otherwise(F.col("prefix"))
    found = found.repartition(group).sortWithinPartitions("prefix", *order).mapInArrow(grow(True), row_types)
    return found.groupBy("id", "tie").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 20, **settings) -> DataFrame:
    """``doc_id``, ``kept`` (the words left, joined by a space), ``n_words`` and ``n_removed`` for each row.

    A word goes when it lies in ``length`` consecutive words that also begin
    earlier: in a row with a smaller id (null last; rows with equal ids are ordered
    by their texts' hashes) or before in the same row.  Passages are looked for in
    the texts as given.  Words end at ASCII white space; a null text has none.
    Equal rows count as one and all keep what the first may keep.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select("id", F.hash("text").alias("tie"), "text")
    found = find_repeats(plain, length, **settings)

    def cut(texts: list[str], places: list[list[int] | None]) -> list[tuple]:
        out = []
        for words, packed in ((t.encode().split(), p) for t, p in zip(texts, places, strict=True)):
            change = np.zeros(len(words) + 1, np.int64)
            at = np.array(packed or [], np.int64)
            np.add.at(change, at >> 32, 1)
            np.add.at(change, at & 0xFFFFFFFF, -1)
            stays = np.cumsum(change[:-1]) == 0
            kept = [w for w, s in zip(words, stays.tolist(), strict=True) if s] if len(at) else words
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return out

    same = plain["id"].eqNullSafe(found["id"]) & (plain["tie"] == found["tie"])
    joined = plain.join(found, same, "left").select(plain["id"], "text", "places")
    fields = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return add_columns(joined, ["text", "places"], cut, fields, keep=["id"]).withColumnRenamed("id", doc_id)
