"""Training dialogues from every participant's point of view.

For each participant of a conversation the dialogue is rendered once with that
speaker as the assistant and all others as named users, and the assistant's own
words are marked as the part to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
NOBODY = "unknown"
TURNS_PER_PART = 32


def participant_views(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", speaker: str = "role",
                      text: str = "text", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row for each conversation, participant and part of ``turns_per_part`` turn numbers.

    Columns: the conversation id, ``participant``, ``part``, ``n_turns``,
    ``rendered`` and ``learn``, the (start, stop) code points of the
    participant's own words in ``rendered``.  Parts follow each other without
    anything between, so a long conversation is many tasks, not one.

    Turns come in the order of their number, then speaker and text; those
    without a number come last, in part -1.  Repeated rows are repeated turns.
    System turns belong to nobody and keep their role.  A missing speaker is
    ``unknown``, and a missing text is empty.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv"), F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(-1)).alias("part"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker).cast("string"), F.lit(NOBODY)).alias("speaker"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    speakers = rows.where(F.col("t.speaker") != SYSTEM).select(
        F.col("conv").alias("of_conv"), F.col("t.speaker").alias("participant")).distinct()
    parts = rows.groupBy("conv", "part").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of_conv")))
    own = F.col("participant")
    pieces = F.transform("turns", lambda t: F.struct(
        F.when(t.speaker == own, "<|assistant|>\n").when(t.speaker == SYSTEM, "<|system|>\n").otherwise(
            F.concat(F.lit("<|user name="), t.speaker, F.lit("|>\n"))).alias("head"),
        F.concat(t.text, F.lit("\n")).alias("body"), (t.speaker == own).alias("own")))
    views = views.select("conv", "participant", "part", pieces.alias("pieces"))
    sizes = F.transform("pieces", lambda p: F.length(p.head) + F.length(p.body))
    views = views.withColumn("sizes", sizes)
    spans = F.transform("pieces", lambda p, i: F.struct(p.own.alias("own"), (F.aggregate(
        F.slice("sizes", F.lit(1), i), F.lit(0), lambda total, n: total + n) + F.length(p.head)).alias("start"),
        F.length(p.body).alias("size")))
    return views.select(
        F.col("conv").alias(conv_id), "participant", "part", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body)), "").alias("rendered"),
        F.transform(F.filter(spans, lambda s: s.own), lambda s: F.struct(
            s.start.alias("start"), (s.start + s["size"]).alias("stop"))).alias("learn"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as seen by each of their participants."""
    return participant_views(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
