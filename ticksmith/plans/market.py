"""Market feed jobs: feed ingest, trade and quote bars, VWAP, bounded price,
weighted indexes, series alignment and regrouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.time import parse_iso_local
from ticksmith.operators import align
from ticksmith.operators.asof import join_latest
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.gapfill import fill_bars, gap_fill
from ticksmith.operators.indicators import trailing_metrics
from ticksmith.operators.points import measurements_to_points
from ticksmith.session import use_utc
from ticksmith.sinks.dead_letters import set_aside
from ticksmith.sources.market import FEED_ZONE, quote_payloads, quote_points, trade_payloads, trade_points
from ticksmith.sources.tables import read_messages, read_table

BAR_WIDTH_S = 60
LOOKBACK_S = 600
FILL_TTL_S = 300
INDEX_WIDTH_S = 1
INDEX_TTL_S = 5
PLANT_WIDTH_S = 60
PLANT_TTL_S = 180
SERIES = ["major_key", "minor_key"]


# -------------------------------------------------------------- feeds

def quote_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return quote_points(read_messages(spark, data_dir, "quote_messages"))


def trade_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return trade_points(read_messages(spark, data_dir, "trade_messages"))


def quote_feed_job(spark: SparkSession, data_dir: str, dead_letters: str | None = None) -> DataFrame:
    """Eleven points per top-of-book payload; invalid messages go to the table ``dead_letters``."""
    points, bad = quote_feed(spark, data_dir)
    set_aside(bad, "quotes", dead_letters)
    return points.drop("volume")


def trade_feed_job(spark: SparkSession, data_dir: str, dead_letters: str | None = None) -> DataFrame:
    """Eight points per trade payload, quantity as the price's volume; invalid messages go to ``dead_letters``."""
    points, bad = trade_feed(spark, data_dir)
    set_aside(bad, "trades", dead_letters)
    return points


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid quote and trade messages with input, reason and time."""
    return quote_feed(spark, data_dir)[1].unionByName(trade_feed(spark, data_dir)[1])


def dead_letter_counts(dead_letters: DataFrame) -> DataFrame:
    """Number of dead letters per source."""
    return dead_letters.groupBy("source").agg(F.count(F.lit(1)).alias("dead_letters"))


def numeric(points: DataFrame) -> DataFrame:
    return points.where(F.col("value").isNotNull())


def trade_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade price points (the filter on the series is applied before bars)."""
    return trade_feed(spark, data_dir)[0].where(F.col("minor_key") == "tradePrice")


# --------------------------------------------------------------- bars

def price_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and minute: Σ price × volume and Σ volume (missing volume = 0)."""
    bars = tumbling_bars(numeric(trade_feed(spark, data_dir)[0]), SERIES, BAR_WIDTH_S, volume="volume")
    return bars.select(*SERIES, "window_start", "price_vol", "sum_vol")


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of the numeric top-of-book series."""
    bars = tumbling_bars(numeric(quote_feed(spark, data_dir)[0]), SERIES, BAR_WIDTH_S)
    return bars.select(*SERIES, "window_start", "first_value", "last_value", "min_value", "max_value",
                       "data_point_count")


def _trade_price_metrics(spark: SparkSession, data_dir: str, metrics, filled: bool = False) -> DataFrame:
    pts = trade_price_points(spark, data_dir)
    if filled:
        pts = gap_fill(pts, SERIES, BAR_WIDTH_S, ttl_s=FILL_TTL_S, hold=True)
    bars = tumbling_bars(pts, SERIES, BAR_WIDTH_S, volume="volume")
    return trailing_metrics(bars, SERIES, BAR_WIDTH_S, LOOKBACK_S, metrics)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return between the two newest bars inside each ten-minute frame."""
    return _trade_price_metrics(spark, data_dir, ["log_return"]).select(*SERIES, "window_start", "log_rtn")


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute volume-weighted average trade price per instrument and minute."""
    return _trade_price_metrics(spark, data_dir, ["vwap"]).select("major_key", "window_start", "vwap")


def vwap_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP over hold-filled trade price bars, ignoring bars made only of fills."""
    return _trade_price_metrics(spark, data_dir, ["vwap"], filled=True).select(
        "major_key", "window_start", "is_all_gap_fill", "vwap")


def market_bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade price bars with SMA, deviation, bands, log return and RSI."""
    m = _trade_price_metrics(spark, data_dir, ["simple_moving_average", "standard_deviation",
                                               "bollinger_bands_sma", "log_return",
                                               "relative_strength_index"])
    return m.select("major_key", "window_start", "simple_moving_average", "standard_deviation",
                    "bb_upper_band_sma", "bb_bottom_band_sma", "log_rtn", "relative_strength_indicator")


def value_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP per trade bar, or on filled bars the last price clamped to bid and ask."""
    trades = trade_price_points(spark, data_dir)
    quotes = quote_feed(spark, data_dir)[0].where(F.col("minor_key").isin("askPrice", "bidPrice"))
    pts = trades.unionByName(quotes.withColumn("volume", F.lit(None).cast("double")))
    bars = fill_bars(tumbling_bars(pts, SERIES, BAR_WIDTH_S, volume="volume"), SERIES, BAR_WIDTH_S, FILL_TTL_S)
    priced = trailing_metrics(bars, SERIES, BAR_WIDTH_S, LOOKBACK_S, ["vwap"])
    out = align.value_in_bounds(priced, "minor_key", "tradePrice", "bidPrice", "askPrice", "vwap", "bounded")
    return out.select("major_key", "window_start", "vwap", "bounded")


# ---------------------------------------------------- indexes and groups

def feed_numeric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    q = numeric(quote_feed(spark, data_dir)[0]).withColumn("volume", F.lit(None).cast("double"))
    t = numeric(trade_feed(spark, data_dir)[0])
    return q.unionByName(t).select(*SERIES, "ts", "value", "volume")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_weights")


def align_sparse_series(spark: SparkSession, data_dir: str, index_key: str = "IDX-WIDE") -> DataFrame:
    """Members of one index held onto a dense one-second grid, one row per window."""
    members = align.members_of(_weights(spark, data_dir), index_key)
    pts = align.keep_series(feed_numeric_points(spark, data_dir), members)
    filled = align.dense_points(pts.select(*SERIES, "ts", "value"), INDEX_WIDTH_S, ttl_s=INDEX_TTL_S)
    return align.align_windows(filled, INDEX_WIDTH_S)


def blended_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted instrument indexes per second, only when every member has a value."""
    weights = _weights(spark, data_dir)
    pts = align.keep_series(feed_numeric_points(spark, data_dir), align.members_of(weights))
    filled = align.dense_points(pts.select(*SERIES, "ts", "value"), INDEX_WIDTH_S, ttl_s=INDEX_TTL_S)
    return align.blended_index(filled, weights, INDEX_WIDTH_S)


def plant_flow_index(spark: SparkSession, data_dir: str, index_key: str = "IDX-PLANT") -> DataFrame:
    """Weighted flow index of shared meters per minute, from the measurement feed."""
    use_utc(spark)
    weights = _weights(spark, data_dir).where(F.col("index_key") == index_key)
    pts = measurements_to_points(read_table(spark, data_dir, "device_readings"))
    pts = align.keep_series(pts, align.members_of(weights))
    filled = align.dense_points(pts.select(*SERIES, "ts", "value"), PLANT_WIDTH_S, ttl_s=PLANT_TTL_S)
    return align.blended_index(filled, weights, PLANT_WIDTH_S)


def remap_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of listed series regrouped into named groups, many to many."""
    use_utc(spark)
    weights = _weights(spark, data_dir)
    members = align.members_of(weights)
    device = measurements_to_points(read_table(spark, data_dir, "device_readings")) \
        .select(*SERIES, "ts", "value")
    pts = feed_numeric_points(spark, data_dir).select(*SERIES, "ts", "value").unionByName(device)
    bars = tumbling_bars(align.keep_series(pts, members), SERIES, BAR_WIDTH_S)
    return align.remap_groups(bars, weights, ["last_value"])


def numeric_feed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric series of both feeds at the time of receipt, with the feeds' own times as metadata."""
    use_utc(spark)
    options = {"use_source_time": True, "categorical_series": False, "feed_times": True}
    quotes, _ = quote_points(read_messages(spark, data_dir, "quote_messages"), **options)
    trades, _ = trade_points(read_messages(spark, data_dir, "trade_messages"), **options)
    return quotes.unionByName(trades).where(F.col("major_key").isNotNull()).select(
        *SERIES, F.date_trunc("millisecond", "ts").alias("ts"), "value", "volume", "metadata")


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the quote in force at its time, and the spread that it paid.

    Trades before the first quote of their symbol stay, without a quote.
    """
    use_utc(spark)
    ask, bid = (F.try_element_at(F.col(f"_p.{side}Level"), F.lit(-1)) for side in ("ask", "bid"))
    symbol, trade = F.col("_p.instrument.symbol").alias("symbol"), F.col("_p.tradeSummary")
    quotes = quote_payloads(read_messages(spark, data_dir, "quote_messages"))[0].select(
        symbol, parse_iso_local(ask["lastUpdateTime"], FEED_ZONE).alias("quote_ts"),
        F.trim(ask["price"]).try_cast("double").alias("ask_price"), F.trim(bid["price"]).try_cast("double").alias("bid_price"))
    trades = trade_payloads(read_messages(spark, data_dir, "trade_messages"))[0].select(
        F.col("_id").alias("message_id"), symbol, parse_iso_local(F.col("_p.lastUpdateTime"), FEED_ZONE).alias("ts"),
        F.trim(trade["tradePrice"]).try_cast("double").alias("trade_price"), F.trim(trade["tradeQty"]).try_cast("bigint").alias("trade_qty"))
    matched = join_latest(trades, quotes, ["symbol"], "ts", "quote_ts", ["ask_price", "bid_price"])
    middle = (F.col("ask_price") + F.col("bid_price")) / 2
    return matched.withColumn("effective_spread", 2 * F.abs(F.col("trade_price") - middle))


# Reference SQL (DuckDB) for the plant flow index: each member's value in a
# minute is its latest reading there, or the value held for up to three empty
# minutes after it; the index needs every member.
PLANT_FLOW_INDEX_SQL = """
WITH w AS (SELECT * FROM index_weights WHERE index_key = 'IDX-PLANT'),
p AS (SELECT r.device_id AS major_key, r.property_measured AS minor_key, r."timestamp" AS ts, r.value,
             epoch_us(r."timestamp") // 60000000 AS b
      FROM device_readings r
      WHERE r.property_measured IS NOT NULL AND r.value IS NOT NULL
        AND (r.device_id, r.property_measured) IN (SELECT major_key, minor_key FROM w)),
seed AS (SELECT major_key, minor_key, b, value AS x FROM (
           SELECT *, row_number() OVER (PARTITION BY major_key, minor_key, b ORDER BY ts DESC, value DESC) AS rn
           FROM p) t WHERE rn = 1),
nx AS (SELECT *, lead(b) OVER (PARTITION BY major_key, minor_key ORDER BY b) AS nb FROM seed),
vals AS (SELECT major_key, minor_key, b AS win, x FROM seed
         UNION ALL
         SELECT major_key, minor_key, unnest(range(b + 1, least(coalesce(nb - 1, b + 3), b + 3) + 1)), x FROM nx),
j AS (SELECT w.index_key, win, sum(w.weight * vals.x) AS value, count(*) AS k
      FROM vals JOIN w ON vals.major_key = w.major_key AND vals.minor_key = w.minor_key
      GROUP BY w.index_key, win),
n AS (SELECT index_key, count(*) AS n FROM w GROUP BY index_key)
SELECT j.index_key, to_timestamp((win + 1) * 60) - INTERVAL 1 MILLISECOND AS ts, value
FROM j JOIN n ON j.index_key = n.index_key WHERE k = n
"""


def feed_dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of invalid messages per feed, for monitoring the ingest."""
    return dead_letter_counts(feed_dead_letters(spark, data_dir))
