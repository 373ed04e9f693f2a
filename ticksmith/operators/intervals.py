"""Readings inside time intervals, without repeating them for every long interval.

Time is cut into buckets.  Where a bucket lies wholly inside an interval, sums
made once for the bucket serve; only readings in buckets at an interval's ends
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import MICROS_PER_SECOND


def readings_in_frames(frames: DataFrame, readings: DataFrame, frame_id: str, key: str, group: Sequence[str],
                       before_s: int = 600, bucket_s: int = 600, ts: str = "timestamp", value: str = "value") -> DataFrame:
    """What was read during each frame and in the ``before_s`` seconds before it.

    ``frames`` has ``frame_id``, ``key``, start_time and end_time (both included).
    One row per frame and ``group`` with any reading: reading_count, min_value,
    max_value and mean_value during the frame, and mean_before.
    """
    width, group = bucket_s * MICROS_PER_SECOND, list(group)
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    earliest = start - before_s * MICROS_PER_SECOND

    def bucket(micros):
        return F.floor(micros / F.lit(width).cast("decimal(20,0)")).cast("long")

    parts = frames.select(frame_id, key, start.alias("_start"), end.alias("_end"), earliest.alias("_earliest"),
                          F.explode(F.sequence(bucket(earliest), bucket(end))).alias("_bucket"))
    low, high = F.col("_bucket") * width, F.col("_bucket") * width + width
    parts = parts.withColumn("_whole", F.when((low >= F.col("_start")) & (high <= F.col("_end")), "during").when(
        (low >= F.col("_earliest")) & (high <= F.col("_start")), "before"))
    rows = readings.select(key, *group, F.unix_micros(ts).alias("_at"), F.col(value).alias("_value")).withColumn("_bucket", bucket(F.col("_at")))
    sums = rows.groupBy(key, *group, "_bucket").agg(
        F.count("*").alias("_n"), F.min("_value").alias("_min"), F.max("_value").alias("_max"), F.sum("_value").alias("_sum"))
    columns = [frame_id, *group, "_during", "_n", "_min", "_max", "_sum"]
    whole = parts.where("_whole is not null").join(sums, [key, "_bucket"]).withColumn("_during", F.col("_whole") == "during").select(*columns)
    ends = parts.where("_whole is null").join(rows, [key, "_bucket"]).where("_at between _earliest and _end").select(
        frame_id, *group, (F.col("_at") >= F.col("_start")).alias("_during"), F.lit(1).cast("long").alias("_n"),
        *(F.col("_value").alias(c) for c in ("_min", "_max", "_sum")))

    def during(c: str, inside: bool = True):
        return F.when(F.col("_during") == inside, F.col(c))

    return whole.unionByName(ends).groupBy(frame_id, *group).agg(
        F.coalesce(F.sum(during("_n")), F.lit(0)).alias("reading_count"), F.min(during("_min")).alias("min_value"),
        F.max(during("_max")).alias("max_value"), (F.sum(during("_sum")) / F.sum(during("_n"))).alias("mean_value"),
        (F.sum(during("_sum", False)) / F.sum(during("_n", False))).alias("mean_before"))
