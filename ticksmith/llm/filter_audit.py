"""How document filters interact: what each removes first, again, or alone.

Every document gets a mask of the filters that it fails.  The documents that a
coalition of filters removes together are a game; its values for all coalitions
answer every question about any order of the filters.  What a filter removes at
its step is the value of the coalition with it, less the value without it.

The potential of a coalition is its value plus the potentials of the coalitions
that have one filter less, divided by its number of filters (Hart and
Mas-Colell).  A filter's Shapley value, its mean removals over all orders, is the
potential of all filters less the potential of all others.
"""

from __future__ import annotations

import string
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, stored, whole_text

SPACES = "\\x20\\x09-\\x0D"


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(doc_id, part, mask) of each document; bit ``i`` of the mask stands for a failed filter.

    The filters, from bit 0: under 100 words; under 80 % distinct words; over
    10 % capital letters A to Z; any of ``#$%&*|``; a text that a document with a
    smaller id has too.  A missing text is empty, a missing part an empty string.
    Rows that repeat an id aren't copies of each other.
    """
    body = F.col("body")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       whole_text(text).alias("body"))
    rows = rows.withColumn("words", F.filter(F.split(body, f"[{SPACES}]+"), lambda word: word != ""))
    n_words, n_points = F.size("words").cast("long"), F.length(body).cast("long")
    capitals = n_points - F.length(F.translate(body, string.ascii_uppercase, ""))
    fails = [n_words < 100, 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
             100 * capitals > 10 * n_points, body.rlike("[#$%&*|]")]
    rows = stored(rows.select("doc_id", "part", _mask(fails).alias("mask"), F.unhex(F.sha2(body, 256)).alias("key")),
                  "failed-filters")
    first = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.when(F.col("first").isNull(), 1 << len(fails)).otherwise(0)
    return rows.join(first, ["doc_id", "key"], "left").select("doc_id", "part", (F.col("mask") + copied).alias("mask"))


def _mask(fails: list[Column]) -> Column:
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def coalition_values(failed: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """One row for each part: ``docs`` and ``lost``, what each coalition of filters removes, by its mask.

    An entry of ``lost`` has the numbers of all documents, good ones and toxic
    ones.  ``labels`` (doc_id, quality, toxic) may lack documents; of several rows
    for one id, any that says 1 counts.
    """
    labels = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    masks = failed.join(labels, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("quality", "toxic")))
    counts = ("docs", "quality", "toxic")
    hit = F.col("mask").bitwiseAND(F.col("coalition")) != 0
    lost = masks.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)))).groupBy(
        "part", "coalition").agg(F.sum("docs").alias("all"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in counts))
    return lost.groupBy("part").agg(
        F.max("all").alias("docs"), F.array_sort(F.collect_list(F.struct("coalition", *counts))).alias("lost"))


def potentials(lost: Column, n_filters: int) -> Column:
    """The potential of every coalition of ``n`` filters times ``n!``, which is a whole number."""
    factorials = F.array(*(F.lit(factorial(n)).cast("long") for n in range(n_filters)))

    def with_next(known: Column, coalition: Column) -> Column:
        own = F.get(factorials, F.bit_count(coalition) - 1) * F.get(lost, coalition).docs
        smaller = [F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0)
                   for i in range(n_filters)]
        return F.concat(known, F.array(sum(smaller, own)))

    # A coalition's number is larger than those of all its parts, so these are known.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n_filters) - 1)), F.array(F.lit(0).cast("long")), with_next)


def filter_steps(values: DataFrame, filters: str) -> DataFrame:
    """What happens at each step of each order of the filters, for each part of ``coalition_values``.

    Columns: part, filter_order, step (from 1), kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley (times the number of orders).
    """
    everyone = (1 << len(filters)) - 1
    orders = " ".join("".join(order) for order in permutations(filters))
    place = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1

    def lost(coalition: Column | int) -> Column:
        return F.get("lost", coalition if isinstance(coalition, Column) else F.lit(coalition))

    def bits(letters: Column) -> Column:
        return F.aggregate(letters, F.lit(0), lambda mask, letter: mask + F.call_function(
            "shiftleft", F.lit(1), F.instr(F.lit(filters), letter) - 1))

    steps = values.withColumn("potential", potentials(F.col("lost"), len(filters))).withColumn(
        "filter_order", F.explode(F.split(F.lit(orders), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))).withColumn(
        "own", F.call_function("shiftleft", F.lit(1), place)).withColumn(
        "before", bits(F.slice(F.split("filter_order", ""), F.lit(1), F.col("step") - 1)))
    after = F.col("before") + F.col("own")
    others = F.lit(everyone) - F.col("own")
    removed = lost(after).docs - lost(F.col("before")).docs
    return steps.select(
        "part", "filter_order", "step", (F.col("docs") - lost(after).docs).alias("kept"), removed.alias("removed"),
        (lost(F.col("own")).docs - removed).alias("redundant"),
        (lost(everyone).docs - lost(others).docs).alias("unique_fails"),
        (lost(after).quality - lost(F.col("before")).quality).alias("good_lost"),
        (lost(after).toxic - lost(F.col("before")).toxic).alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - len(filters) * F.get("potential", others)).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of all orders of the five filters over all documents, by language."""
    filters = "ABCDE"
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    failed = failed_filters(read_documents(spark, data_dir, "doc_id", "lang", "text"))
    return filter_steps(coalition_values(failed, labels, filters), filters)
