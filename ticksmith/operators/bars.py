"""Tumbling bars: one row per series and epoch-aligned window.

A bar summarises the points of one series in ``[start, start + w)``:
first and last value and time, min, max, sum, the number of real points and
two gap-fill flags.  Gap-fill points count towards first, last, min, max and
sum but not towards the point count.  Extra per-bar aggregates (a user's
own mergeable aggregate, or price-volume totals) ride in the same ``agg``,
so every bar metric is computed in one pass with map-side partial
aggregation before the single shuffle on ``(series, window)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import bar_index, window_end, window_start

BAR_COLUMNS = ["window_start", "window_end", "first_value", "first_ts", "last_value", "last_ts",
               "min_value", "max_value", "sum_value", "data_point_count", "has_gap_fill",
               "is_all_gap_fill"]


def _fill_flag(points: DataFrame, fill: str) -> Column:
    if fill in points.columns:
        return F.coalesce(F.col(fill), F.lit(False))
    return F.lit(False)


def tumbling_bars(points: DataFrame, keys: Sequence[str], width_s: float, ts: str = "ts",
                  value: str = "value", fill: str = "is_gap_fill", volume: str | None = None,
                  extra: Mapping[str, Column] | None = None, exact_ties: bool = True) -> DataFrame:
    """Aggregate points into bars of ``width_s`` seconds per series ``keys``.

    Output: the keys, ``bar`` (window index), ``window_start``, ``window_end``,
    first/last value and time, min, max, sum, ``data_point_count``,
    ``real_sum_value`` (sum over real points only), ``has_gap_fill``
    (some fill and at most one real point), ``is_all_gap_fill`` (no real
    point), plus ``price_vol`` / ``sum_vol`` when ``volume`` is given and any
    ``extra`` aggregates by name.

    Ties on time are broken by value (first takes the smallest, last the
    largest), which makes results deterministic but plans a sort-based
    aggregate.  Callers whose timestamps are unique per series can pass
    ``exact_ties=False`` for a hash aggregate.
    """
    keys = list(keys)
    is_fill = _fill_flag(points, fill)
    v, t = F.col(value), F.col(ts)
    # Internal copies keep the caller's columns readable by ``extra`` aggregates;
    # Catalyst prunes whatever no aggregate reads.
    d = points.withColumns({"_t": t, "_v": v, "_f": is_fill,
                            **({"_vol": F.col(volume)} if volume else {})})
    d = d.withColumn("bar", bar_index("_t", width_s))
    if exact_ties:
        first_v = F.min_by("_v", F.struct("_t", "_v"))
        last_v = F.max_by("_v", F.struct("_t", "_v"))
    else:
        first_v = F.min_by("_v", "_t")
        last_v = F.max_by("_v", "_t")
    real = ~F.col("_f")
    aggs = [
        first_v.alias("first_value"), F.min("_t").alias("first_ts"),
        last_v.alias("last_value"), F.max("_t").alias("last_ts"),
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"),
        F.sum("_v").alias("sum_value"),
        F.count_if(real).alias("data_point_count"),
        F.sum(F.when(real, F.col("_v"))).alias("real_sum_value"),
        F.bool_or("_f").alias("_any_fill"),
    ]
    if volume:
        vol = F.coalesce(F.col("_vol"), F.lit(0.0))
        aggs += [F.sum(F.col("_v") * vol).alias("price_vol"), F.sum(vol).alias("sum_vol")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = d.groupBy(*keys, "bar").agg(*aggs)
    return out.select(
        *keys, "bar",
        window_start("bar", width_s).alias("window_start"),
        window_end("bar", width_s).alias("window_end"),
        "first_value", "first_ts", "last_value", "last_ts", "min_value", "max_value",
        "sum_value", "data_point_count",
        F.coalesce(F.col("real_sum_value"), F.lit(0.0)).alias("real_sum_value"),
        (F.col("_any_fill") & (F.col("data_point_count") <= 1)).alias("has_gap_fill"),
        (F.col("data_point_count") == 0).alias("is_all_gap_fill"),
        *(["price_vol", "sum_vol"] if volume else []),
        *list((extra or {}).keys()),
    )


def latest_point_per_window(points: DataFrame, keys: Sequence[str], width_s: float,
                            ts: str = "ts", value: str = "value",
                            carry: Sequence[str] = ()) -> DataFrame:
    """The latest point of each series in each window (ties: largest value).

    Output: keys, ``bar``, ``window_start``, ``ts``, ``value`` and the
    ``carry`` columns of that point.  One row per occupied window, so it is
    the compact seed for gap filling.
    """
    keys = list(keys)
    order = F.struct(F.col(ts), F.col(value))
    payload = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"),
                       *[F.col(c).alias(c) for c in carry])
    out = (points.withColumn("bar", bar_index(ts, width_s))
           .groupBy(*keys, "bar").agg(F.max_by(payload, order).alias("_p")))
    return out.select(*keys, "bar", window_start("bar", width_s).alias("window_start"),
                      F.col("_p.ts").alias("ts"), F.col("_p.value").alias("value"),
                      *[F.col(f"_p.{c}").alias(c) for c in carry])
