"""Records of the same repair that typing errors or a day's difference set apart.

Texts within one edit of each other are found by equality: leaving out one
character of either, or none, makes them equal.  Vehicles are matched first,
each once, and then repairs by vehicle, day, component and mileage together, so
that a vehicle or component with very many repairs makes no large group.  Only
repairs that agree in all of these have their descriptions compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.groups import linked_groups


def levelled(text: str) -> Column:
    """Lower case, single blanks, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def one_left_out(text: Column) -> Column:
    """The text and all texts with one character less."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.array_distinct(F.concat(F.array(text), F.when(text == "", F.array(text)).otherwise(F.transform(F.sequence(F.lit(1), F.length(text)), without))))


def similar_vins(repairs: DataFrame) -> DataFrame:
    """``vin`` and ``other`` for all different vehicle ids at most one edit apart."""
    near = repairs.select("vin").distinct().select("vin", F.explode(one_left_out(F.col("vin"))).alias("text")).select("vin", F.xxhash64("text").alias("near"))
    # Few shortened ids belong to several vehicles; only those are paired.
    shared = near.groupBy("near").agg(F.count(F.lit(1)).alias("vins")).where("vins > 1").select("near")
    near = near.join(shared, "near", "left_semi")
    pairs = near.join(near.withColumnRenamed("vin", "other"), "near").where("vin != other").where(F.levenshtein("vin", "other") <= 1)
    return pairs.select("vin", "other").distinct()


def with_neighbours(repairs: DataFrame, similar: DataFrame) -> DataFrame:
    """Repairs that have another one of the same component on a similar vehicle at most a day apart, and maybe a few more."""
    node = lambda vin: F.xxhash64(vin)
    vehicles = linked_groups(similar.select(node("vin").alias("a"), node("other").alias("b")))
    grouped = repairs.withColumn("node", node("vin")).join(vehicles, "node", "left").withColumn("vehicle", F.coalesce("first", "node"))
    days = Window.partitionBy("vehicle", "component").orderBy("repair_date")
    apart = F.least(F.datediff("repair_date", F.lag("repair_date").over(days)), F.datediff(F.lead("repair_date").over(days), "repair_date"))
    return grouped.withColumn("apart", apart).where("apart <= 1").select(*repairs.columns)


def link_repairs(silver: DataFrame) -> DataFrame:
    """``record_id``, ``repair_id`` (the smallest record_id of its repair) and ``records`` (how many the repair has).

    Two records match when vehicle id and mileage are at most one edit apart, the
    dates at most one day, the components equal, and the descriptions apart by at
    most a tenth of the longer one; chains of matches are one repair.  Case and
    white space of components and descriptions don't count.  A missing mileage or
    description matches only a missing one.  ``record_id`` tells rows apart.
    """
    content = [F.col("vin"), F.col("repair_date"), F.col("component"), F.col("mileage"), F.col("description")]
    rows = (silver.select("record_id", "vin", "repair_date", levelled("component").alias("component"), "mileage", levelled("repair_description").alias("description"))
            .select("record_id", "vin", "repair_date", "component", "mileage", F.length("description").alias("size"),
                    F.xxhash64(*content).alias("hash"), F.xxhash64(F.lit("second"), *content).alias("hash2")))
    # Copies are one from here on; descriptions stay behind until few pairs are left.
    same = ["hash", "hash2", "vin", "repair_date", "component", "mileage", "size"]
    repairs = rows.groupBy(*same).agg(F.min("record_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    mileage = F.coalesce(F.col("mileage").cast("string"), F.lit("none"))
    place = lambda vin, day: F.xxhash64(vin, day, "component", "near")
    # Most repairs have no other one around them, so only the rest is spread over all it could match.
    similar = similar_vins(repairs).checkpoint()
    near = with_neighbours(repairs.drop("hash", "hash2", "copies"), similar).checkpoint().withColumn("near", F.explode(F.when(F.col("mileage").isNull(), F.array(mileage)).otherwise(one_left_out(mileage))))
    here = near.select(F.col("id").alias("b"), F.col("size").alias("size_b"), place("vin", "repair_date").alias("place"))
    days = F.explode(F.array("repair_date", F.date_add("repair_date", 1))).alias("day")
    around = (near.withColumn("other", F.col("vin")).unionByName(near.join(similar, "vin")).select("id", "size", "component", "near", "other", days)
              .select(F.col("id").alias("a"), F.col("size").alias("size_a"), place("other", "day").alias("place")))
    alike = F.col("size_a").eqNullSafe(F.col("size_b")) | (F.abs(F.col("size_a") - F.col("size_b")) * 10 <= F.greatest("size_a", "size_b"))
    pairs = around.join(here, "place").where(F.col("a") != F.col("b")).where(alike).select("a", "b").distinct()

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("record_id")).distinct()
    texts = (silver.join(wanted, "record_id", "left_semi")
             .select("record_id", "mileage", levelled("repair_description").alias("description")).dropDuplicates(["record_id"]))
    side = lambda name: texts.select(F.col("record_id").alias(name), F.col("mileage").cast("string").alias(f"mileage_{name}"), F.col("description").alias(f"description_{name}"))
    within = lambda field, most: F.expr(f"({field}_a IS NULL AND {field}_b IS NULL) OR levenshtein({field}_a, {field}_b, {most}) >= 0")
    links = (pairs.join(side("a"), "a").join(side("b"), "b").where(within("mileage", "1"))
             .where(within("description", "CAST(greatest(length(description_a), length(description_b)) DIV 10 AS INT)")))

    first = linked_groups(links)
    grouped = repairs.join(first, repairs["id"] == first["node"], "left").select("hash", "hash2", "copies", F.coalesce("first", "id").alias("repair_id"))
    sizes = grouped.groupBy("repair_id").agg(F.sum("copies").alias("records"))
    return (rows.select("record_id", "hash", "hash2").join(grouped.drop("copies").distinct(), ["hash", "hash2"])
            .join(sizes, "repair_id").select("record_id", "repair_id", "records"))
