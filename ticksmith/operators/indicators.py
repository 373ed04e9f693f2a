"""Trailing metrics over bars: moving averages, deviation, bands, RSI, returns, VWAP.

Every metric of a bar is a function of the bars of its series that exist in
the frame ``[bar - (n - 1), bar]`` with ``n = lookback / width``.  The frame
is a *range* over the bar index, so missing bars shrink it; one output row
is produced per existing bar, warm-up bars included.

All metrics share one window specification, so Spark evaluates them in one
``Window`` operator after one sort.  To keep a long or hot series from
landing in a single task, the series is cut into time chunks and each chunk
gets a copy of the ``n - 1`` bar slots before it as read-only context; the
context rows are dropped after the window.  Results do not depend on the
chunk width.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Metric names accepted by ``trailing_metrics`` and the columns each adds.
METRIC_COLUMNS = {
    "simple_moving_average": ["simple_moving_average"],
    "exponential_moving_average": ["exponential_moving_average"],
    "standard_deviation": ["standard_deviation"],
    "bollinger_bands_sma": ["bb_middle_band_sma", "bb_upper_band_sma", "bb_bottom_band_sma"],
    "bollinger_bands_ema": ["bb_middle_band_ema", "bb_upper_band_ema", "bb_bottom_band_ema"],
    "up_down_movement": ["sum_up_movement", "sum_down_movement"],
    "relative_strength_index": ["abs_moving_average_gain", "abs_moving_average_loss",
                                "relative_strength", "relative_strength_indicator",
                                "sum_up_movement", "sum_down_movement"],
    "log_return": ["log_rtn"],
    "vwap": ["vwap"],
}

_ALIASES = {
    "sma": "simple_moving_average", "ma": "simple_moving_average",
    "ema": "exponential_moving_average",
    "stddev": "standard_deviation", "std_dev": "standard_deviation",
    "bb": "bollinger_bands_sma", "bollinger_bands": "bollinger_bands_sma",
    "sum_up_down": "up_down_movement", "rsi": "relative_strength_index",
    "log_rtn": "log_return",
}

# A user metric: a function from the frame context to named columns.
TrailingFn = Callable[["FrameContext"], Mapping[str, Column]]


def resolve_metrics(names: Sequence[str]) -> list[str]:
    """Normalise metric names; an unknown name fails before any data is read."""
    out: list[str] = []
    for raw in names:
        key = raw.strip().lower()
        key = _ALIASES.get(key, key)
        if key not in METRIC_COLUMNS:
            raise ValueError(f"unknown trailing metric {raw!r}; known: {sorted(METRIC_COLUMNS)}")
        if key not in out:
            out.append(key)
    return out


class FrameContext:
    """What a trailing metric may use: the frame and the bar columns."""

    def __init__(self, frame: Window, ordered: Window, n: int):
        self.frame = frame          # range frame of the n latest bar slots
        self.ordered = ordered      # same partition, ordered by bar, no frame
        self.n = n

    def values(self, col: str = "last_value") -> Column:
        """The frame's values of ``col``, oldest first, as an array."""
        return F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("bar"), F.col(col).alias("x"))).over(self.frame)),
            lambda e: e["x"])


def _lookback_bars(width_s: float, lookback_s: float) -> int:
    n = lookback_s / width_s
    if n < 1 or abs(n - round(n)) > 1e-9:
        raise ValueError(f"lookback {lookback_s}s must be a whole multiple of the bar width {width_s}s")
    return int(round(n))


def trailing_metrics(bars: DataFrame, keys: Sequence[str], width_s: float, lookback_s: float,
                     metrics: Sequence[str], alpha: float = 0.0, k: int = 2,
                     chunk_s: float | None = 86_400.0,
                     custom: Mapping[str, TrailingFn] | None = None) -> DataFrame:
    """Add trailing metrics to bars (as produced by ``tumbling_bars``).

    ``metrics`` are names from ``METRIC_COLUMNS`` (an unknown name raises).
    ``alpha`` is the EMA decay by position (0 gives a plain mean), ``k`` the
    band width in standard deviations.  ``custom`` maps a name to a function
    of :class:`FrameContext` returning extra columns.  Every metric also
    sets ``sum_movement_count``, the number of bars in the frame.
    """
    wanted = resolve_metrics(metrics)
    n = _lookback_bars(width_s, lookback_s)
    keys = list(keys)
    base_cols = bars.columns
    part = list(keys)
    d = bars
    if chunk_s and n > 1:
        cb = max(int(chunk_s // width_s), n)
        # Each bar belongs to its own chunk; the last n - 1 slots of a chunk
        # are also copied, flagged as context, into the next chunk.  One
        # explode keeps this a single pass over the bars.
        near_end = F.pmod(F.col("bar"), F.lit(cb)) >= F.lit(cb - (n - 1))
        copies = F.when(near_end, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        d = d.withColumn("_ctx", F.explode(copies))
        d = d.withColumn("_tchunk", (F.floor(F.col("bar") / F.lit(cb)) +
                                     F.when(F.col("_ctx"), 1).otherwise(0)).cast("long"))
        part.append("_tchunk")
    ordered = Window.partitionBy(*part).orderBy("bar")
    frame = ordered.rangeBetween(-(n - 1), 0)
    x = F.col("last_value")

    need = set(wanted)
    step1 = {}
    if need & {"up_down_movement", "relative_strength_index", "log_return"}:
        step1["_prev_x"] = F.lag(x).over(ordered)
    if "log_return" in need:
        step1["_prev_bar"] = F.lag("bar").over(ordered)
    if step1:
        d = d.withColumns(step1)
    if need & {"up_down_movement", "relative_strength_index"}:
        diff = x - F.col("_prev_x")
        d = d.withColumns({"_up_d": F.coalesce(F.greatest(diff, F.lit(0.0)), F.lit(0.0)),
                           "_dn_d": F.coalesce(F.least(diff, F.lit(0.0)), F.lit(0.0))})

    m = F.count(F.lit(1)).over(frame)
    cols: dict[str, Column] = {"sum_movement_count": m}
    if need & {"simple_moving_average", "bollinger_bands_sma"}:
        cols["_sma_s"] = F.sum("real_sum_value").over(frame)
        cols["_sma_c"] = F.sum("data_point_count").over(frame)
    if need & {"standard_deviation", "bollinger_bands_sma", "bollinger_bands_ema"}:
        cols["_std"] = F.stddev_pop(x).over(frame)
    if need & {"exponential_moving_average", "bollinger_bands_ema"}:
        decay = 1.0 - alpha
        xs = F.array_sort(F.collect_list(F.struct(F.col("bar"), x.alias("x"))).over(frame))
        cols["_ema"] = F.aggregate(
            xs, F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
            lambda acc, e: F.struct((acc["num"] * decay + e["x"]).alias("num"),
                                    (acc["den"] * decay + 1.0).alias("den")),
            lambda acc: acc["num"] / acc["den"])
    if need & {"up_down_movement", "relative_strength_index"}:
        # The first bar of the frame carries the move from a bar outside it.
        cols["_up"] = F.sum("_up_d").over(frame) - F.first("_up_d").over(frame)
        cols["_dn"] = F.sum("_dn_d").over(frame) - F.first("_dn_d").over(frame)
    if "vwap" in need:
        real_bar = ~F.col("is_all_gap_fill")
        cols["_pv"] = F.sum(F.when(real_bar, F.col("price_vol"))).over(frame)
        cols["_sv"] = F.sum(F.when(real_bar, F.col("sum_vol"))).over(frame)
    ctx_obj = FrameContext(frame, ordered, n)
    for name, fn in (custom or {}).items():
        for cname, c in fn(ctx_obj).items():
            cols[cname] = c
    d = d.withColumns(cols)

    out: dict[str, Column] = {}
    std = F.col("_std")
    if "_sma_s" in cols:
        sma = F.when(F.coalesce(F.col("_sma_c"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
            F.col("_sma_s") / F.col("_sma_c"))
        if "simple_moving_average" in need:
            out["simple_moving_average"] = sma
        if "bollinger_bands_sma" in need:
            out["bb_middle_band_sma"] = sma
            out["bb_upper_band_sma"] = sma + F.lit(float(k)) * std
            out["bb_bottom_band_sma"] = sma - F.lit(float(k)) * std
    if "standard_deviation" in need:
        out["standard_deviation"] = std
    if "_ema" in cols:
        ema = F.col("_ema")
        if "exponential_moving_average" in need:
            out["exponential_moving_average"] = ema
        if "bollinger_bands_ema" in need:
            out["bb_middle_band_ema"] = ema
            out["bb_upper_band_ema"] = ema + F.lit(float(k)) * std
            out["bb_bottom_band_ema"] = ema - F.lit(float(k)) * std
    if "_up" in cols:
        up, dn = F.col("_up"), F.col("_dn")
        out["sum_up_movement"] = up
        out["sum_down_movement"] = dn
        if "relative_strength_index" in need:
            gain = up / m_col()
            loss = -dn / m_col()
            out["abs_moving_average_gain"] = gain
            out["abs_moving_average_loss"] = loss
            out["relative_strength"] = (
                F.when((gain == 0) & (loss == 0), F.lit(0.0))
                .when(loss == 0, F.lit(0.0))
                .when(gain == 0, F.lit(100.0))
                .otherwise(gain / loss))
            out["relative_strength_indicator"] = (
                F.when((gain == 0) & (loss == 0), F.lit(0.0))
                .when(loss == 0, F.lit(100.0))
                .when(gain == 0, F.lit(0.0))
                .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)))
    if "log_return" in need:
        prev = F.col("_prev_x")
        in_frame = F.col("_prev_bar") >= F.col("bar") - F.lit(n - 1)
        out["log_rtn"] = F.when(in_frame & (prev != 0) & (x != 0),
                                F.ln(F.abs(x / prev))).otherwise(F.lit(0.0))
    if "vwap" in need:
        pv, sv = F.col("_pv"), F.col("_sv")
        out["vwap"] = F.when(F.coalesce(pv, F.lit(0.0)) == 0, F.lit(0.0)).when(
            F.coalesce(sv, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(pv / sv)
    d = d.withColumns(out)
    if "_ctx" in d.columns:
        d = d.where(~F.col("_ctx"))
    extra_custom = [c for c in cols if not c.startswith("_") and c != "sum_movement_count"]
    keep = [c for c in base_cols] + ["sum_movement_count"] + \
        [c for c in out if c not in base_cols] + [c for c in extra_custom if c not in out]
    seen: list[str] = []
    for c in keep:
        if c not in seen:
            seen.append(c)
    return d.select(*seen)


def m_col() -> Column:
    return F.col("sum_movement_count")
