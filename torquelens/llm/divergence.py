"""How far the sources of a language differ in the words they use.

Identical texts are collapsed first: each is taken apart once and counts as often
as each source holds it.  Every source's share of each common term is smoothed, so
terms that a source lacks all have one and the same share there.  Two sources are
therefore compared over the terms that occur, and the rest is a product.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of terms, A-Z as a-z; all others separate terms.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)).lower()
#: Terms counted in one task before their sums are handed on.
HELD = 800_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over texts (lang, text, sources with their copies) for each lang, source and term."""
    times: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counted in times.items():
            terms, n = list(counted), len(counted)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(map(documents[lang, source].__getitem__, terms), pa.int64()), pa.array(counted.values(), pa.int64())],
                ["lang", "source", "term", "documents", "times"])
        times.clear()
        documents.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(i) for i in range(3)), strict=True):
            terms = text.as_py().encode().translate(TERM_BYTES).split()
            for copy in copies.as_py():
                key, n = (lang.as_py(), copy["source"]), copy["copies"]
                if n == 1:
                    times[key].update(terms)
                    documents[key].update(set(terms))
                else:
                    for term, m in Counter(terms).items():
                        times[key][term] += n * m
                        documents[key][term] += n
            if sum(map(len, times.values())) > HELD:
                yield from handed_on()
    yield from handed_on()


def share(times: Column, total: Column, terms: Column) -> Column:
    """One plus the smoothed share of a term in billionths, rounded down; exact."""
    whole = lambda c: c.cast("decimal(18,0)")
    return (1 + F.call_function("div", (whole(times) + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), whole(total) + 5 * whole(terms))).cast("long")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = 30, top: int = 50) -> DataFrame:
    """Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part "pair" has the distance of each source to each other source (item) of its
    language: the summed difference of their shares over all terms that occur in
    ``least_documents`` documents of the language.  Part "term" has the ``top``
    terms whose share is further above that of the whole language.  Nulls count as
    "", copies count each time, and a source without terms has pairs, but no terms.
    """
    named = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    by_source = named.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
    copies = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("copies"))
    once = named.select("lang", "digest", "text").dropDuplicates(["lang", "digest"]).join(copies, ["lang", "digest"])
    # Dealt out by term alone, so that one shuffle serves the sums of each source and of the whole language.
    whole = Window.partitionBy("lang", "term")
    kept = (once.select("lang", "text", "copies").mapInArrow(count_terms, "lang string, source string, term string, documents long, times long")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"))
            .withColumns({"documents": F.sum("documents").over(whole), "lang_times": F.sum("times").over(whole)})
            .where(F.col("documents") >= least_documents).drop("documents").checkpoint())
    common = kept.select("lang", "term", "lang_times").distinct()
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total"))
    sources = (named.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
               .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)).checkpoint())
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent", share(F.col("times"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_times"), F.col("lang_total"), F.col("terms")).alias("lang_share")).checkpoint()

    one = shares.select("lang", "term", F.col("source").alias("a"), F.col("share").alias("share_a"), F.col("absent").alias("absent_a"))
    two = shares.select("lang", "term", F.col("source").alias("b"), F.col("share").alias("share_b"), F.col("absent").alias("absent_b"))
    apart = lambda x, y: F.abs(F.col(x) - F.col(y))
    # As if all terms were absent in both; then terms that only one of both is sure to have; then what that misses where both have them.
    other = sources.select("lang", F.col("source").alias("b"), F.col("absent").alias("absent_b"))
    neither = (sources.select("lang", F.col("source").alias("a"), F.col("absent").alias("absent_a"), "terms").join(other, "lang").where("a < b")
               .select("lang", "a", "b", (F.col("terms") * apart("absent_a", "absent_b")).alias("value")))
    levels = one.groupBy("lang", "a", "absent_a", "share_a").agg(F.count(F.lit(1)).alias("n"))
    either = (levels.join(other, "lang").where("a != b")
              .select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                      (F.col("n") * (apart("share_a", "absent_b") - apart("absent_a", "absent_b"))).alias("value")))
    both = (one.join(two, ["lang", "term"]).where("a < b")
            .select("lang", "a", "b", (apart("share_a", "share_b") - apart("share_a", "absent_b") - apart("share_b", "absent_a")
                                       + apart("absent_a", "absent_b")).alias("value")))
    pairs = neither.unionAll(either).unionAll(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    telling = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return (ranked(pairs.select("lang", sides.alias("s"), "value").select("lang", "s.source", "s.item", "value"), "pair")
            .unionAll(ranked(telling, "term").where(F.col("rank") <= top)))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS times FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(times)::HUGEINT AS n FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT g.lang, g.source, k.term, k.times AS lang_times, count(w.term) AS times
    FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term GROUP BY ALL),
totals AS (SELECT lang, source, sum(times)::HUGEINT AS n FROM counts GROUP BY ALL),
shares AS (SELECT c.lang, c.source, c.term, c.times, 1 + 1000000000::HUGEINT * (c.times + 5) // (t.n + 5 * l.v) AS p,
    1 + 1000000000::HUGEINT * (c.lang_times + 5) // (l.n + 5 * l.v) AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN langs l USING (lang)),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
        WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE times > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
