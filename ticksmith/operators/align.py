"""Cross-series work: regrouping, dense alignment, weighted indexes, bounds.

All of these re-key series onto a group (an index, a remap group, a
window) with a join against a membership table, and one aggregation per group and
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import window_last_milli
from ticksmith.operators.bars import latest_point_per_window
from ticksmith.operators.gapfill import gap_fill

SERIES = ["major_key", "minor_key"]


def members_of(weights: DataFrame, index_key: str | None = None) -> DataFrame:
    """Distinct member series of one index (or all indexes)."""
    w = weights if index_key is None else weights.where(F.col("index_key") == index_key)
    return w.select(*SERIES).distinct()


def keep_series(points: DataFrame, members: DataFrame) -> DataFrame:
    """Points of the listed series only (a semi join)."""
    return points.join(members, on=SERIES, how="left_semi")


def remap_groups(bars: DataFrame, groups: DataFrame, fields: Sequence[str],
                 window: str = "window_start") -> DataFrame:
    """One row per group and window with the bars of the group's members.

    ``groups`` has ``index_key`` and the member series; a series may be in
    several groups and keeps its own key.  Members are sorted by key.
    """
    g = groups.select("index_key", *SERIES).distinct()
    joined = bars.join(g, on=SERIES, how="inner")
    return joined.groupBy("index_key", window).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in [*SERIES, *fields]]))).alias("members"))


def dense_points(points: DataFrame, width_s: float, ttl_s: float | None = None, stop=None,
                 hold: bool = True) -> DataFrame:
    """Sparse series held through gaps onto the ``width_s`` grid."""
    return gap_fill(points, SERIES, width_s, ttl_s=ttl_s, stop=stop, hold=hold)


def align_windows(filled: DataFrame, width_s: float) -> DataFrame:
    """All (real and filled) points per window, sorted by series, time and value."""
    from ticksmith.functions.time import bar_index, window_start
    d = filled.withColumn("_bar", bar_index("ts", width_s))
    return d.groupBy("_bar").agg(F.array_sort(F.collect_list(
        F.struct("major_key", "minor_key", "ts", "value", "is_gap_fill"))).alias("points")) \
        .select(window_start("_bar", width_s).alias("window_start"), "points")


def blended_index(filled: DataFrame, weights: DataFrame, width_s: float) -> DataFrame:
    """Σ weight × member value per index and window, only when every member
    has a value there; stamped window end − 1 ms.

    A member's value in a window is its latest point (real or filled, ties:
    largest value).  Weights are taken as given.
    """
    latest = latest_point_per_window(filled, SERIES, width_s)
    w = weights.select("index_key", *SERIES, "weight")
    sizes = w.groupBy("index_key").agg(F.count(F.lit(1)).alias("_n"))
    w_small = w.join(sizes, "index_key")
    joined = latest.join(w_small, on=SERIES, how="inner")
    agg = joined.groupBy("index_key", "bar").agg(
        F.sum(F.col("weight") * F.col("value")).alias("value"), F.count(F.lit(1)).alias("_k"),
        F.first("_n").alias("_n"))
    return agg.where(F.col("_k") == F.col("_n")).select(
        "index_key", window_last_milli("bar", width_s).alias("ts"), "value")


def clamped(last: Column, metric: Column, lower: Column, upper: Column, unfilled: Column) -> Column:
    """The metric of a bar with real points or without a bound; of others the last value, kept inside the bounds."""
    return F.when(unfilled, metric).when(last <= lower, lower).when(last >= upper, upper).otherwise(last)


def value_in_bounds(bars: DataFrame, series: str, primary: str, lower: str, upper: str, metric: str, out: str,
                    key: str = "major_key", window: str = "window_start") -> DataFrame:
    """Bars of the ``primary`` series with ``metric`` and ``out``: the metric, or on
    filled bars the last value clamped to the lower and upper series' last values.

    First matching case wins: the primary bar has a real point, or a bound
    bar is missing → the metric; else last ≤ lower → lower; last ≥ upper →
    upper; else last.  Nulls are not skipped, and bars without a key have no bounds.
    ``bars`` holds all three series, named in the column ``series``, one bar each per key and window.
    """
    def bar_of(name: str) -> Column:
        return F.first(F.when(F.col(series) == name, F.struct("last_value", F.col(metric).alias("m"), "is_all_gap_fill")), ignorenulls=True)

    d = bars.where(F.col(series).isin(primary, lower, upper)).groupBy(key, window).agg(
        bar_of(primary).alias("p"), bar_of(lower).alias("lo"), bar_of(upper).alias("hi")).where("p is not null")
    unbounded = F.col("lo").isNull() | F.col("hi").isNull() | F.col(key).isNull()
    bounded = clamped(F.col("p.last_value"), F.col("p.m"), F.col("lo.last_value"), F.col("hi.last_value"), ~F.col("p.is_all_gap_fill") | unbounded)
    return d.select(key, window, F.col("p.m").alias(metric), bounded.alias(out))
