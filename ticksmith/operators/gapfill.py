"""Gap filling: flagged points for empty windows after a series' real points.

For each series the occupied windows are reduced to one seed row each (the
latest point of the window), the next occupied window is found with a
chunked ordered scan, and every empty window in between, up to a limit, gets
one fill point stamped ``window end - 1 ms``.  The limit is ``b + ceil(ttl/w)``
for a time-to-live, or the last window ending at or before ``stop``.  Real
points pass unchanged, nothing is filled before a series' first point, and
fills never share a window with a real point.

Fills hold the seed's value (or zero, for excluded series or when holding is
off) and copy its other carried columns such as volume and metadata.

Bars have one row per window already.  For these a time-to-live needs no seeds:
:func:`fill_bars` turns each bar into itself and its fills in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.ranges import explode_range
from ticksmith.functions.time import bar_index, epoch_index, ts_literal, window_last_milli, window_start
from ticksmith.operators.bars import latest_point_per_window
from ticksmith.operators.ordered import with_neighbour


def exclusion_match(major: Column, minor: Column, exclusions: Sequence[tuple[str, str]]) -> Column:
    """True for series listed in ``exclusions``; an empty major matches every major."""
    cond = F.lit(False)
    for ex_major, ex_minor in exclusions:
        m = F.lit(True) if not ex_major else (major == F.lit(ex_major))
        cond = cond | (m & (minor == F.lit(ex_minor)))
    return cond


def fill_limit(width_s: float, ttl_s: float | None, stop) -> tuple[str, int]:
    """('ttl', windows after each real one) or ('stop', last window index)."""
    if stop is not None:
        # The last window that ends at or before ``stop``.
        return "stop", epoch_index(stop, width_s) - 1
    if ttl_s is None:
        raise ValueError("gap fill needs a ttl or a stop time")
    return "ttl", int(math.ceil(ttl_s / width_s - 1e-12))


def gap_fill(points: DataFrame, keys: Sequence[str], width_s: float, ttl_s: float | None = None,
             stop=None, hold: bool = False, exclusions: Sequence[tuple[str, str]] = (),
             start=None, ts: str = "ts", value: str = "value", fill: str = "is_gap_fill",
             carry: Sequence[str] = ("volume", "metadata"),
             chunk_s: float = 86_400.0, one_per_window: bool = False) -> DataFrame:
    """Real points plus fill points for empty windows (see module doc).

    ``stop`` (ISO text or datetime) overrides ``ttl_s``.  ``start`` keeps only
    rows strictly later than it, after filling, so values held from before
    ``start`` still appear.  Output columns: the input's columns, with
    ``fill`` set true on fills.  With ``one_per_window`` no series has two
    points in a window, so a ttl is filled in a single pass over ``points``.
    """
    keys = list(keys)
    mode, lim = fill_limit(width_s, ttl_s, stop)
    carry = [c for c in carry if c in points.columns]
    real = points.withColumn(fill, F.lit(False)) if fill not in points.columns else points
    chunk_bars = max(int(chunk_s // width_s), 1)
    zero = F.lit(0.0).cast(points.schema[value].dataType)
    if hold:
        fill_value = F.when(exclusion_match(F.col(keys[0]), F.col(keys[-1]), exclusions), zero) \
            .otherwise(F.col(value)) if exclusions else F.col(value)
    else:
        fill_value = zero
    fill_cols = {c: F.col(c) for c in keys}
    fill_cols[ts] = window_last_milli("_fb", width_s)
    fill_cols[value] = fill_value
    fill_cols[fill] = F.lit(True)
    for c in carry:
        fill_cols[c] = F.col(c)
    fill_cols = {c: fill_cols.get(c, F.lit(None).cast(real.schema[c].dataType)) for c in real.columns}
    if one_per_window and mode == "ttl":
        rows = _with_fill_windows(real, keys, bar_index(ts, width_s), lim, chunk_bars)
        out = rows.select(*[F.when(F.col("_fb").isNull(), F.col(c)).otherwise(x).alias(c) for c, x in fill_cols.items()])
    else:
        seeds = latest_point_per_window(real, keys, width_s, ts=ts, value=value, carry=carry)
        seeds = with_neighbour(seeds, keys, ["bar"], F.floor(F.col("bar") / chunk_bars),
                               ["bar"], direction="next", prefix="next_")
        limit = F.lit(lim).cast("long") if mode == "stop" else F.col("bar") + F.lit(lim)
        upper = F.least(F.coalesce(F.col("next_bar") - 1, limit), limit)
        seeds = seeds.withColumns({"_lo": F.col("bar") + 1, "_hi": upper}).where(F.col("_hi") >= F.col("_lo"))
        fills = explode_range(seeds, "_lo", "_hi", "_fb")
        out = real.unionByName(fills.select(*[x.alias(c) for c, x in fill_cols.items()]))
    if start is not None:
        out = out.where(F.col(ts) > ts_literal(start))
    return out


def _with_fill_windows(rows: DataFrame, keys: Sequence[str], bar: Column, lim: int, chunk_bars: int) -> DataFrame:
    """Each row once with a null ``_fb``, and once for each of up to ``lim`` empty windows after it, ``_fb``.

    Only the next ``lim`` windows matter, so the first ones of a chunk of time are
    also shown to the chunk before, and no task needs a whole series.
    """
    size = max(chunk_bars, lim)
    d = rows.withColumn("_bar", bar)
    shown = F.when(F.pmod("_bar", F.lit(size)) < lim, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    d = d.withColumn("_back", F.explode(shown)).withColumn("_chunk", F.floor(F.col("_bar") / size) - F.col("_back"))
    following = F.lead("_bar").over(Window.partitionBy(*keys, "_chunk").orderBy("_bar"))
    d = d.withColumn("_empty", following - F.col("_bar") - 1).where("_back = 0")
    d = d.withColumns({"_none": F.lit(0), "_count": F.when(F.col("_bar").isNull(), 0).otherwise(
        F.greatest(F.least(F.coalesce("_empty", F.lit(lim)), F.lit(lim)), F.lit(0)))})
    return explode_range(d, "_none", "_count", "_k").withColumn("_fb", F.when(F.col("_k") > 0, F.col("_bar") + F.col("_k")))


def fill_bars(bars: DataFrame, keys: Sequence[str], width_s: float, ttl_s: float) -> DataFrame:
    """Bars with price-volume totals, and bars that hold the last value for empty windows.

    The last values equal those of bars over gap-filled points, but only bars are
    filled, which are fewer than points.  Bars of fills have no totals.
    """
    points = bars.select(*keys, F.col("window_start").alias("ts"), F.col("last_value").alias("value"),
                         F.col("is_all_gap_fill").alias("is_gap_fill"), "price_vol", "sum_vol")
    filled = gap_fill(points, keys, width_s, ttl_s=ttl_s, hold=True, one_per_window=True)
    return filled.withColumn("bar", bar_index("ts", width_s)).select(
        *keys, "bar", window_start("bar", width_s).alias("window_start"), F.col("value").alias("last_value"),
        F.col("is_gap_fill").alias("is_all_gap_fill"), "price_vol", "sum_vol")
