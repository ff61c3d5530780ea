"""Mix sources to target weights by entropy balancing.

Each document gets a rate at which the mix repeats it.  Of all rates that give
every source its target number of words, those closest to 1 in relative entropy
grow exponentially with the document's size: rate = exp(tilt * size), with one
tilt for each source and rates held at the highest allowed repetition.  The tilts
solve a convex dual problem; Newton steps, kept inside a shrinking bracket, find
them from sums that Spark takes over all documents.  Rates become whole copies
by running sums in order of size, and the smallest documents make good what is
missing after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.ids import with_sequence_ids

#: Rates are summed as whole numbers of this part, so that sums don't depend on their order.
PARTS = 20


def count_words(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with ``weight``, dealt in turn by code point of ``source``, null last."""
    ranked = with_sequence_ids(sources, 0, [F.col("source").asc_nulls_last()], "rank")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))).drop("rank")


def share_out(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: all words shared by weight.

    No target exceeds ``most`` times its source's size; what is above goes to the
    others by weight, until none is above.
    """
    sources = sources.checkpoint()
    cap = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        n, held, weight = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("source_size"))), F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        full, level = n, (total - most * (held or 0)) / weight


def _tilts(sizes: DataFrame, sources: DataFrame, most: float, tolerance: float = 1e-6) -> DataFrame:
    """``key`` and ``tilt`` of each source; ``sizes`` counts documents by key and size."""
    size, tilt, target = F.col("size"), F.col("tilt"), F.col("target")
    top = F.log(F.lit(float(most)))
    bounds = sizes.groupBy("key").agg(F.min("size").alias("least"))
    state = (sources.where("source_size > 0").join(bounds, "key")
             .select("key", "target", F.lit(0.0).alias("tilt"), F.lit(False).alias("settled"),
                     (F.least(F.log(target / F.col("source_size")), F.lit(0.0)) / F.col("least") - 1e-12).alias("low"),
                     (top / F.col("least") + 1e-12).alias("high"),
                     (target >= F.col("source_size") * most * (1 - 1e-12)).alias("all"))
             .withColumns({"tilt": F.when(F.col("all"), F.col("high")).otherwise(tilt), "settled": F.col("all")}).drop("all").checkpoint())
    columns = ["key", "target", "tilt", "settled", "low", "high"]
    while not state.where(~F.col("settled")).isEmpty():
        power = tilt * size
        words = F.col("documents") * size * F.exp(F.least(power, top))
        exact = lambda c: F.sum(c.cast("decimal(38,6)")).cast("double")
        sums = (sizes.join(state, "key").groupBy(*columns)
                .agg(exact(words).alias("words"), exact(F.when(power < top, words * size).otherwise(0.0)).alias("slope")))
        short = F.col("words") < target
        low, high = F.when(short, tilt).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(tilt)
        newton = tilt + F.log(F.try_divide(target, F.col("words"))) * F.try_divide(F.col("words"), F.col("slope"))
        done = F.col("settled") | (F.abs(F.col("words") - target) <= target * tolerance) | (high - low <= 1e-15)
        state = (sums.select("key", "target", "settled", "tilt", low.alias("low"), high.alias("high"), newton.alias("newton"), done.alias("done"))
                 .select("key", "target",
                         F.when(F.col("done"), tilt).when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                         .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
                         F.col("done").alias("settled"), "low", "high").checkpoint())
    return state.select("key", "tilt")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``, ``source``, ``copies``.

    ``taken`` = ``copies`` x ``size``, at most ``most`` times the size.  A null
    source is a source of its own; documents without words are taken once.
    Reruns give the same copies.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(text).alias("size")).withColumn("key", key).checkpoint()
    sizes = sized.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = share_out(cyclic_weights(totals, weights), most).checkpoint()
    tilts = _tilts(sizes, sources, most)

    rate = F.exp(F.least(F.coalesce("tilt", F.lit(0.0)) * F.col("size"), F.log(F.lit(float(most)))))
    order = ["key", "size", "shuffled", "doc_id"]
    # Saved, so that Spark sees how small it is and need not gather a large source in one task to join it.
    tilted = sources.join(tilts, "key", "left").select("key", "source_size", "target", "tilt").checkpoint()
    rated = (sized.join(tilted, "key")
             .withColumn("parts", F.round(rate * (1 << PARTS)).cast("long")).withColumn("shuffled", F.xxhash64("doc_id"))
             .repartitionByRange(*order).withColumn("place", F.spark_partition_id()).checkpoint())
    upto = F.col("upto") + (1 << PARTS - 1)
    copies = F.shiftright(upto, PARTS) - F.shiftright(upto - F.col("parts"), PARTS)
    whole = _running(rated, "parts").withColumn("copies", copies).drop("upto").checkpoint()

    # What is still missing or too much is made good with the smallest documents, the rest of that with yet smaller ones.
    for _ in range(2):
        # By range as well, so that the join doesn't gather a large source in one task.
        taken = whole.groupBy("key", "place").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
        missing = taken.select("key", "place", F.round(F.col("target") - F.sum("taken").over(Window.partitionBy("key"))).cast("long").alias("missing"))
        free = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        fitted = _running(whole.join(missing, ["key", "place"]).withColumn("words", F.when(free, F.col("size")).otherwise(0)), "words")
        nearer = 2 * F.col("upto") - F.col("words") <= 2 * F.abs("missing")
        step = F.when((F.col("words") > 0) & nearer, F.signum("missing")).otherwise(0).cast("long")
        whole = fitted.withColumn("copies", F.col("copies") + step).drop("missing", "words", "upto").checkpoint()
    return whole.select(F.col("doc_id").alias(doc_id), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), F.col("source").alias(source), "copies")


def _running(rated: DataFrame, value: str) -> DataFrame:
    """``rated`` with ``upto``, the sum of ``value`` up to each row of its key by size.

    The rows lie in ranges (``place``); a sum within the range and the sums of the ranges before make the whole.
    """
    before = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rated.groupBy("key", "place").agg(F.sum(value).alias("all"))
              .select("key", "place", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("key", "place").orderBy("size", "shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rated.withColumn("inside", F.sum(value).over(inside)).join(starts, ["key", "place"])
            .withColumn("upto", F.col("before") + F.col("inside")).drop("before", "inside"))
