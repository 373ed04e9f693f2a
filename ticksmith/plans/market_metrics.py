"""Metric tables of the market feeds, with metrics, gap fill and a rule chosen by options."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.operators.align import clamped
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.gapfill import fill_limit, gap_fill
from ticksmith.operators.indicators import METRIC_COLUMNS, resolve_metrics, trailing_metrics
from ticksmith.plans.market import BAR_WIDTH_S, FILL_TTL_S, LOOKBACK_S, SERIES, numeric, quote_feed, trade_price_points
from ticksmith.session import run_folder
from ticksmith.sinks.commits import commit, read_commits

BAR_METRICS = ("sum_value", "min_value", "max_value")
TRADE_SERIES, LOWER_SERIES, UPPER_SERIES = "tradePrice", "bidPrice", "askPrice"
EMA_ALPHA = 0.5
# Metrics that need columns which the table doesn't show.
SHOWN = METRIC_COLUMNS | {"relative_strength_index": ["relative_strength_indicator"]}


@dataclass(frozen=True)
class GapFill:
    """Fill empty bars for ``ttl_s`` seconds or up to ``stop``, with the last value or zero."""

    ttl_s: float | None = None
    stop: str | None = None
    hold: bool = True


@dataclass(frozen=True)
class Rule:
    """A function applied to all rows after the metrics, and the metrics that it needs."""

    apply: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...] = ()


def bounded_price(rows: DataFrame) -> DataFrame:
    """Add ``bounded`` to trade rows: the VWAP, or on filled bars the last price inside bid and ask."""
    same = Window.partitionBy("major_key", "window_start")
    last, series = F.col("last_value"), F.col("minor_key")
    low, high = (F.max(F.when(series == name, last)).over(same) for name in (LOWER_SERIES, UPPER_SERIES))
    missing = F.size(F.collect_set(F.when(series.isin(LOWER_SERIES, UPPER_SERIES), series)).over(same)) < 2
    return rows.withColumn("bounded", F.when(series == TRADE_SERIES, clamped(
        last, F.col("vwap"), low, high, ~F.col("is_all_gap_fill") | missing)))


BOUNDED_PRICE = Rule(bounded_price, ("vwap",))


def metric_rows(points: DataFrame, metrics: Sequence[str], fill: GapFill | None = None, rule: Rule | None = None,
                width_s: float = BAR_WIDTH_S, lookback_s: float = LOOKBACK_S) -> DataFrame:
    """One row per series and bar with the listed metrics, each in its own columns.

    ``metrics`` are names of bar sums (``BAR_METRICS``) or trailing metrics;
    repeating one changes nothing.  Unknown names, a rule whose metrics aren't
    listed and a gap fill without an end fail before any data is read.
    """
    of_bars = [m for m in dict.fromkeys(metrics) if m in BAR_METRICS]
    trailing = resolve_metrics([m for m in metrics if m not in BAR_METRICS])
    if rule and set(rule.needs) - {*of_bars, *trailing}:
        raise ValueError(f"the rule needs {', '.join(rule.needs)} among the metrics")
    if fill:
        fill_limit(width_s, fill.ttl_s, fill.stop)
        points = gap_fill(points, SERIES, width_s, ttl_s=fill.ttl_s, stop=fill.stop, hold=fill.hold)
    base = ["last_value", *SERIES, "window_start", "is_all_gap_fill"]
    rows = trailing_metrics(tumbling_bars(points, SERIES, width_s, volume="volume"), SERIES, width_s, lookback_s, trailing, alpha=EMA_ALPHA)
    rows = rows.select(*base, *of_bars, *(c for m in trailing for c in SHOWN[m]))
    if "vwap" in trailing:
        rows = rows.withColumn("vwap", F.when(F.col("minor_key") == TRADE_SERIES, F.col("vwap")))
    return (rule.apply(rows) if rule else rows).drop("last_value")


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade, bid and ask prices of both feeds."""
    quotes = numeric(quote_feed(spark, data_dir)[0]).where(F.col("minor_key").isin(LOWER_SERIES, UPPER_SERIES))
    return trade_price_points(spark, data_dir).unionByName(quotes).select(*SERIES, "ts", "value", "volume")


ALL_METRICS = (*BAR_METRICS, "simple_moving_average", "exponential_moving_average", "standard_deviation",
               "relative_strength_index", "log_return", "vwap")


def market_metrics_job(spark: SparkSession, data_dir: str, table: str | None = None, batch: str = "all",
                       metrics: Sequence[str] = ALL_METRICS, fill: GapFill | None = GapFill(ttl_s=FILL_TTL_S),
                       rule: Rule | None = BOUNDED_PRICE) -> DataFrame:
    """Append the metrics of both feeds to a metric table as one batch, and return the table.

    A batch that the table has already isn't added again.  Without ``table`` a
    new one is made in the checkpoint folder.
    """
    table = table or run_folder(spark, "market-metrics")
    rows = metric_rows(price_points(spark, data_dir), metrics, fill, rule)
    commit(rows, table, batch)
    return read_commits(spark, table, rows.schema)
