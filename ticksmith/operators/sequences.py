"""Sequences of bars per span and window snapshots.

A span is ``[span_start, span_start + span)``; spans start every ``slide``
seconds on the epoch grid, and a bar belongs to every span that contains its
whole window, so leading and trailing partial spans are included.  Each bar
is copied into ``span / slide`` spans by an ``explode`` and the copies are
grouped per series and span; a group never holds more than ``span / width``
bars, so the collected arrays are small and bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import width_micros


def assign_spans(bars: DataFrame, span_s: float, slide_s: float,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add ``span_start`` / ``span_end``: one row per (bar, span holding the bar)."""
    span, slide = width_micros(span_s), width_micros(slide_s)
    s_us, e_us = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    # First span index k with k*slide + span >= end; last with k*slide <= start.
    lo = F.ceil((e_us - F.lit(span)) / F.lit(slide)).cast("long")
    hi = F.floor(s_us / F.lit(slide)).cast("long")
    out = bars.withColumn("_span", F.explode(F.sequence(lo, hi)))
    return out.withColumns({
        "span_start": F.timestamp_micros(F.col("_span") * F.lit(slide)),
        "span_end": F.timestamp_micros(F.col("_span") * F.lit(slide) + F.lit(span)),
    }).drop("_span")


def bar_sequences(bars: DataFrame, keys: Sequence[str], span_s: float, slide_s: float,
                  fields: Sequence[str], exact_count: int | None = None,
                  even_metrics: bool = True) -> DataFrame:
    """Time-ordered bars per series and span.

    Output: keys, ``span_start``, ``span_end``, ``bar_count`` and ``bars``
    (array of structs of ``fields``, the first being the window start, in
    time order).  ``exact_count`` keeps only spans with exactly that many
    bars; ``even_metrics`` drops spans whose bars differ in which metrics
    are null.
    """
    keys = list(keys)
    spans = assign_spans(bars, span_s, slide_s)
    metric_fields = [f for f in fields if f != "window_start"]
    null_mask = F.concat_ws("", *[F.when(F.col(f).isNull(), F.lit("1")).otherwise(F.lit("0"))
                                  for f in metric_fields]) if metric_fields else F.lit("")
    grouped = spans.groupBy(*keys, "span_start", "span_end").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("bars"),
        F.count(F.lit(1)).alias("bar_count"),
        F.min(null_mask).alias("_mask_lo"), F.max(null_mask).alias("_mask_hi"))
    if even_metrics:
        grouped = grouped.where(F.col("_mask_lo") == F.col("_mask_hi"))
    if exact_count is not None:
        grouped = grouped.where(F.col("bar_count") == exact_count)
    return grouped.select(*keys, "span_start", "span_end", "bar_count", "bars")


def window_snapshot(bars: DataFrame, group: Sequence[str], fields: Sequence[str],
                    window: str = "window_start") -> DataFrame:
    """One row per window (and ``group`` keys) with all its bars, sorted by ``fields``.

    The snapshot of a window holds one entry per series in it, so its size is
    the number of series, not the number of points; prefer a per-entity
    ``group`` when series are very many.
    """
    return (bars.groupBy(*group, window)
            .agg(F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("bars")))
