"""How late rows arrive: their own time against the times that arrived before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.time import bar_index


def arrival_lag(rows: DataFrame, ts: str, arrival: str, seen_us: int | None = None, chunk_s: float = 60) -> DataFrame:
    """Add ``lag_us``: microseconds from a row's time to the greatest one that arrived earlier, at least 0.

    Rows that arrive at the same moment don't affect each other.  ``seen_us``
    is the greatest time from before these rows.  Only arrival moments are put
    in order, a chunk at a time; one row per chunk carries the maximum on.
    """
    moments = rows.groupBy(arrival).agg(F.max(F.unix_micros(ts)).alias("_top")).withColumn("_chunk", bar_index(arrival, chunk_s))
    chunks = moments.groupBy("_chunk").agg(F.max("_top").alias("_top"))
    earlier = (Window.unboundedPreceding, -1)
    before = chunks.select("_chunk", F.max("_top").over(Window.orderBy("_chunk").rowsBetween(*earlier)).alias("_before"))
    inside = F.max("_top").over(Window.partitionBy("_chunk").orderBy(arrival).rowsBetween(*earlier))
    top = moments.withColumn("_inside", inside).join(before, "_chunk").select(
        arrival, F.greatest("_inside", "_before", F.lit(seen_us).cast("long")).alias("_seen"))
    lag = F.greatest(F.coalesce(F.col("_seen") - F.unix_micros(ts), F.lit(0)), F.lit(0))
    return rows.join(top, arrival, "left").select(*rows.columns, lag.alias("lag_us"))
