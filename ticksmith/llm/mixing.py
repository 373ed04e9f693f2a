"""Mixes sources to target weights by sampling whole documents.

A source's target, divided by its size, says how many copies of each of its
documents the mix should have.  Whole copies are certain.  For the fraction that
is left, Pareto order sampling ranks documents by random odds divided by the odds
of that fraction, and takes them in this order until the source's words are used
up.  One more document then closes most of the gap that the last one left.

The place where a source stops is found from sums over ranges of ranks, so no
source, however large, is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, stored, whole_text

WORD = "[^\\x20\\x09-\\x0D]+"
RANGES = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size and ``target``, the words that the mix should take from it.

    ``sizes`` has source and size.  Sources in code-point order, a missing one
    last, have the weights in turn and share ``share`` times all words.  No target
    exceeds ``most`` times its source; what is over goes to the others by weight.
    """
    everything, by_need = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "place")
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights))).withColumn(
        "limit", most * F.col("source_size"))
    # Sources that reach their limit first come first; what is left is shared by weight among the others.
    left = share * F.sum("source_size").over(everything) - (F.sum("limit").over(by_need) - F.col("limit"))
    others = F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")
    rows = rows.withColumn("level", left / others).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(everything).level
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        level * F.col("weight")).alias("target"))


def _rank(doc_id: Column, fraction: Column, seed: int) -> Column:
    """Random odds of a document, divided by the odds of its inclusion."""
    chance = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return chance / (1 - chance) / (fraction / (1 - fraction))


def with_copies(rows: DataFrame, targets: DataFrame, seed: int = 13) -> DataFrame:
    """``rows`` (doc_id, source, size) with source_size, target and ``copies``, how often the mix takes each document.

    The same rows always give the same mix.  Documents that repeat an id are
    taken or left together.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("open_words", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = targets.withColumn("fraction", F.when(F.col("open_words") > 0, F.col("open_words") / F.col("source_size")))
    rows = _beside(rows, stored(targets, "mix-targets")).withColumn("rank", _rank(F.col("doc_id"), F.col("fraction"), seed))
    drawn = rows.where("rank is not null and size > 0").withColumn(
        "range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    ranges = drawn.groupBy("source", "open_words", "range").agg(F.sum("size").alias("words"), F.max("rank").alias("last")).withColumn(
        "until", F.sum("words").over(Window.partitionBy("source").orderBy("range")))
    ranges = stored(ranges, "mix-ranges")
    # The range in which a source's words are used up is looked at rank by rank.
    parted = ranges.where("until > open_words").groupBy("source").agg(F.min("range").alias("range"), F.min_by(
        F.col("until") - F.col("words"), "range").alias("before"))
    inside = _beside(drawn, parted, "range").withColumn(
        "until", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    taken = ranges.select("source", "open_words", "until", "last").unionByName(
        inside.select("source", "open_words", "until", F.col("rank").alias("last"))).where("until <= open_words")
    cuts = targets.select("source", "open_words").join(
        taken.groupBy(F.col("source").alias("of")).agg(F.max("last").alias("last"), F.max("until").alias("taken")),
        F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", F.coalesce("last", F.lit(-1.0)).alias("last"), (F.col("open_words") - F.coalesce("taken", F.lit(0))).alias("gap"))
    cuts = stored(cuts, "mix-cuts")
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = _beside(drawn, cuts).where((F.col("rank") > F.col("last")) & (miss < F.col("gap"))).groupBy("source").agg(
        F.min_by("doc_id", F.struct(miss, "rank")).alias("closing_id"))
    cuts = cuts.join(closing.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "gap")
    chosen = (F.col("rank") <= F.col("last")) | (F.col("doc_id") == F.col("closing_id"))
    return _beside(rows, stored(cuts, "mix-cuts")).withColumn(
        "copies", F.col("whole") + F.coalesce(chosen, F.lit(False)).cast("int"))


def _beside(rows: DataFrame, by_source: DataFrame, *also: str) -> DataFrame:
    """Add the columns of a table with one row per source; a missing source is one, too."""
    other = by_source.withColumnsRenamed({c: f"other_{c}" for c in ("source", *also)})
    same = F.col("source").eqNullSafe(F.col("other_source"))
    for c in also:
        same &= F.col(c) == F.col(f"other_{c}")
    return rows.join(other, same).drop("other_source", *(f"other_{c}" for c in also))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix: doc_id, size, source_size, target, taken."""
    docs = read_documents(spark, data_dir, "doc_id", "source", "text")
    rows = stored(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")), "sizes")
    return with_copies(rows, source_targets(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
