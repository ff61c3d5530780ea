"""Find benchmark passages in training documents by winnowing.

Of every ``guarantee`` consecutive words, both sides keep the smallest hash of
the word sequences of length ``gram`` in there.  A shared run of ``guarantee``
words therefore always has a kept hash in common.  Hits are then extended: around a
common hash, document and item are compared word by word, so results are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.rows import row_key
from torquelens.session import new_work_path

#: A kept hash carries its position in its lowest bits.
POSITION_BITS = 30
#: Numbers of 64 bits in the bitmap of the items' hashes.
BITMAP = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, A-Z as a-z; none for null."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _grams(words: str, length: int) -> Column:
    """Hash and position of each sequence of ``length`` words."""
    mask = -(1 << POSITION_BITS)
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda i: F.xxhash64(F.slice(words, i, length)).bitwiseAND(F.lit(mask)).bitwiseOR(i.cast("long")))).otherwise(F.array().cast("array<bigint>"))


def _kept(grams: str, window: int) -> Column:
    """The smallest of each ``window`` neighbours, or of all if there are fewer."""
    return F.when(F.size(grams) > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grams) - window + 1, F.lit(1))), lambda i: F.array_min(F.slice(grams, i, window)))))


def find_passages(docs: DataFrame, items: DataFrame, key: Column, doc_text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", guarantee: int = 10, gram: int = 6) -> DataFrame:
    """Columns ``key``, ``item``, ``begin`` and ``end``: the words of a document (from 1) that are a passage of an item.

    A passage is ``guarantee`` consecutive words of an item, or the whole item if
    it has fewer.  Every kept hash takes along the words around it, which hold all
    passages it stands for, so documents themselves are never shuffled.
    """
    tests = (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words_of(F.col(item_text)).alias("words"))
             .where(F.size("words") > 0).distinct())
    short = sorted(r[0] for r in tests.where(F.size("words") < guarantee).select(F.size("words")).distinct().collect())  # below guarantee
    window, before = guarantee - gram + 1, guarantee - gram
    place = lambda packed: packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def around(packed: Column) -> Column:
        """A kept hash with its place, and the words from ``before`` it to the end of the last passage with it."""
        first = F.greatest(place(packed) - before, F.lit(1))
        return F.struct(F.shiftright(packed, POSITION_BITS).alias("hash"), place(packed).alias("at"), first.alias("first"),
                        F.slice("words", first, place(packed) - first + guarantee).alias("near"))

    own = F.when(F.size("words") >= guarantee, _kept("grams", window))
    for n in short:
        own = F.when(F.size("words") == n, _grams("words", n)).otherwise(own)
    marks = (tests.withColumn("grams", _grams("words", gram))
             .select("item", F.least(F.size("words"), F.lit(guarantee)).alias("need"), F.explode(F.transform(own, around)).alias("i"))
             .select("item", "need", "i", F.col("i.hash").alias("hash")))

    # A bitmap of fixed size tells most hashes that no item has before they become rows.
    bit = F.pmod("hash", F.lit(64 * BITMAP))
    bitmap = np.zeros(BITMAP, dtype=np.int64)
    for r in marks.groupBy(F.shiftright(bit, 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))")).alias("bits")).collect():
        bitmap[r["part"]] = r["bits"]
    known = F.lit(bitmap)
    maybe = lambda packed: F.getbit(F.get(known, F.shiftright(F.pmod(F.shiftright(packed, POSITION_BITS), F.lit(64 * BITMAP)), 6).cast("int")),
                                    F.pmod(F.shiftright(packed, POSITION_BITS), F.lit(64)).cast("int")) == 1

    wanted = F.coalesce(_kept("grams", window), F.array().cast("array<bigint>"))
    if short:
        wanted = F.concat(wanted, *(_grams("words", n) for n in short))
    hits = (docs.select(key.alias("key"), words_of(F.col(doc_text)).alias("words")).withColumn("grams", _grams("words", gram))
            .select("key", F.explode(F.transform(F.filter(wanted, maybe), around)).alias("d")).withColumn("hash", F.col("d.hash")).join(marks, "hash"))

    # A passage may begin up to ``before`` words ahead of the common hash.
    starts = F.filter(F.sequence(F.lit(0), F.lit(before)), lambda back: _same(F.col("d"), F.col("i"), back, F.col("need")))
    return (hits.select("key", "item", "need", F.col("d.at").alias("at"), F.explode(starts).alias("back"))
            .select("key", "item", (F.col("at") - F.col("back")).alias("begin"), (F.col("at") - F.col("back") + F.col("need") - 1).alias("end")).distinct())


def _same(doc: Column, item: Column, back: Column, need: Column) -> Column:
    """Whether both have the same ``need`` words from ``back`` words before their common hash."""
    cut = lambda side: F.slice(side["near"], F.greatest(side["at"] - back - side["first"] + 1, F.lit(1)), need)
    return (doc["at"] - back >= doc["first"]) & (item["at"] - back >= item["first"]) & (F.size(cut(item)) == need) & (cut(doc) == cut(item))


def find_contamination(docs: DataFrame, items: DataFrame, doc_text: str = "text", **settings) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``, the sorted ids of items with a passage in the document.

    ``n_hit`` counts the document's words inside a passage (see ``find_passages``,
    which takes ``settings``).  Items and documents without words match nothing, a
    null item id is listed as "".
    """
    key = row_key(docs)
    found = (find_passages(docs, items, key, doc_text, **settings).groupBy(F.col("key").alias("_passages_of"))
             .agg(F.collect_set("item").alias("_items"), F.collect_set(F.struct("begin", "end")).alias("_places")))
    hit = F.size(F.array_distinct(F.flatten(F.transform("_places", lambda p: F.sequence(p["begin"], p["end"])))))
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    return (docs.select(*kept, F.size(words_of(F.col(doc_text))).cast("long").alias("n_words"), key.alias("_passages_of"))
            .join(found, "_passages_of", "left")
            .select(*kept, "n_words", F.coalesce(F.when(F.col("_places").isNotNull(), hit), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort("_items"), F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``docs`` without those that hold a passage of an item."""
    key = row_key(docs)
    # Saved first, so that Spark knows how few they are when it joins them.
    path = new_work_path(docs.sparkSession, "contaminated")
    find_passages(docs, items, key, **settings).select(F.col("key").alias("_passages_of")).distinct().write.parquet(path)
    return docs.withColumn("_passages_of", key).join(docs.sparkSession.read.parquet(path), "_passages_of", "left_anti").select(*docs.columns)
