"""Reports for those who run the feeds: lateness, lost contact, rules on trial and trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.functions.time import bar_index, parse_iso_local, to_micros, ts_literal, width_micros
from ticksmith.operators import events as ev
from ticksmith.operators.lateness import arrival_lag
from ticksmith.operators.ordered import sessionize, with_neighbour
from ticksmith.plans.device_metrics import BAR_WIDTH_S, DEVICE_KEYS
from ticksmith.plans.market import trade_price_points
from ticksmith.plans.sensor_events import DAY_START, FRAME_GAP_S, HORIZON, SILENCE_TIMEOUT_S, rule_load
from ticksmith.session import use_utc
from ticksmith.sources.market import FEED_ZONE, quote_payloads, trade_payloads
from ticksmith.sources.sensor import payload_readings
from ticksmith.sources.tables import read_messages, read_table

RETURN_WIDTH_S = 300
DELAYS_S = (60, 600, 3600, 14_400)


def _in_day(ts: str):
    return (F.col(ts) >= ts_literal(DAY_START)) & (F.col(ts) < ts_literal(HORIZON))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delay of a stream's watermark would have dropped from one day of readings."""
    use_utc(spark)
    points = read_table(spark, data_dir, "device_readings").where(
        _in_day("timestamp") & F.col("property_measured").isNotNull() & F.col("value").isNotNull())
    lags = arrival_lag(points.select(*DEVICE_KEYS, "timestamp", "ingest_time"), "timestamp", "ingest_time")
    bars = lags.groupBy(*DEVICE_KEYS, bar_index("timestamp", BAR_WIDTH_S).alias("bar")).agg(
        F.count("*").alias("n"), F.max("lag_us").alias("lag"),
        *[F.count_if(F.col("lag_us") > width_micros(d)).alias(f"late_{d}") for d in DELAYS_S])
    total = bars.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.max("lag") / 1e6, F.lit(0.0)).alias("lag"), *[
        F.struct(F.lit(d).cast("long").alias("delay_seconds"), F.coalesce(F.sum(f"late_{d}"), F.lit(0)).alias("late_count"),
                 F.count_if((F.col(f"late_{d}") > 0) & (F.col(f"late_{d}") < F.col("n"))).alias("changed_bars"),
                 F.count_if(F.col(f"late_{d}") == F.col("n")).alias("lost_bars")).alias(f"of_{d}") for d in DELAYS_S])
    rows = total.select("n", "lag", F.explode(F.array(*[f"of_{d}" for d in DELAYS_S])).alias("r"))
    return rows.select("r.delay_seconds", F.col("n").alias("point_count"), "r.late_count", "r.changed_bars", "r.lost_bars",
                       F.col("lag").alias("max_lag_seconds"))


def _silences(times: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct reading times per key, with the microseconds of silence after each (0 if contact was kept)."""
    d = with_neighbour(times.select(*keys, "timestamp").distinct(), keys, ["timestamp"], ev.time_chunk("timestamp"), ["timestamp"])
    length = F.coalesce(F.unix_micros("next_timestamp"), F.lit(to_micros(HORIZON))) - F.unix_micros("timestamp")
    return d.select(*keys, "timestamp", F.when(length > width_micros(SILENCE_TIMEOUT_S), length).otherwise(0).alias("silent"))


def connectivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each device was silent over one day, and for how much of that its whole gateway was.

    A gateway's silences since a device's first reading count for that device.
    """
    use_utc(spark)
    readings, _ = payload_readings(read_messages(spark, data_dir, "sensor_messages"), keep=("message_id", "gateway_id"))
    times = readings.where(_in_day("timestamp")).select("gateway_id", "device_id", "timestamp")
    devices = _silences(times, ["gateway_id", "device_id"]).groupBy("gateway_id", "device_id").agg(
        F.min("timestamp").alias("first"), F.count_if(F.col("silent") > 0).alias("outage_count"),
        (F.sum("silent") / 1e6).alias("silent_seconds"), (F.max("silent") / 1e6).alias("longest_seconds"))
    # A day has room for at most 2,880 silences of over 30 seconds, so one row holds all of a gateway.
    gateways = _silences(times, ["gateway_id"]).where("silent > 0").groupBy("gateway_id").agg(
        F.collect_list(F.struct("timestamp", "silent")).alias("all"))
    since = F.filter("all", lambda s: s["timestamp"] >= F.col("first"))
    seconds = F.aggregate(since, F.lit(0).cast("long"), lambda total, s: total + s["silent"]) / 1e6
    return devices.join(gateways, "gateway_id", "left").select(
        "gateway_id", "device_id", "outage_count", "silent_seconds", "longest_seconds",
        F.coalesce(seconds, F.lit(0.0)).alias("gateway_seconds"))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each threshold rule would have fired on past readings, and for how long.

    Rules that never match stay, with zeros; rules with an unknown operator are
    reported as when rules load.
    """
    rules = rule_load(spark, data_dir).distinct()
    columns = rules.columns
    # Text that tells rules apart even where a part of them is missing.
    rules = rules.withColumn("id", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
    readings = read_table(spark, data_dir, "device_readings").where("value is not null").select(
        "device_id", "property_measured", "timestamp", "value")
    counts = readings.groupBy("device_id", "property_measured").agg(F.count("*").alias("reading_count"))
    alerts = ev.rule_alerts(readings, rules).select(F.col("rule_id").alias("id"), "timestamp")
    frames = sessionize(alerts, ["id"], "timestamp", width_micros(FRAME_GAP_S), ev.time_chunk("timestamp")).groupBy("id", "frame_start").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("a"), F.max("timestamp").alias("b"))
    fired = frames.groupBy("id").agg(
        F.sum("n").alias("match_count"), F.count("*").alias("event_count"),
        (F.sum(F.unix_micros("b") - F.unix_micros("a")) / 1e6).alias("event_seconds"),
        F.min("a").alias("first_match"), F.max("b").alias("last_match"))
    return rules.join(counts, ["device_id", "property_measured"], "left").join(fired, "id", "left").select(
        *columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reading_count", "match_count", "event_count", "event_seconds")],
        "first_match", "last_match")


def instrument_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume, average price and mean quoted spread per instrument and day."""
    use_utc(spark)
    symbol, trade = F.col("_p.instrument.symbol").alias("symbol"), F.col("_p.tradeSummary")
    trades = trade_payloads(read_messages(spark, data_dir, "trade_messages"))[0].select(
        symbol, parse_iso_local(F.col("_p.lastUpdateTime"), FEED_ZONE).alias("ts"),
        F.trim(trade["tradePrice"]).try_cast("double").alias("price"), F.trim(trade["tradeQty"]).try_cast("bigint").alias("qty"))
    order, value = F.struct("ts", "price"), F.sum(F.col("price") * F.col("qty"))
    days = trades.where("symbol is not null").groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.min_by("price", order).alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"), F.count("*").alias("trade_count"), F.sum("qty").alias("volume"),
        F.when((F.sum("qty") != 0) & (value != 0), value / F.sum("qty")).otherwise(0.0).alias("vwap"))

    ask, bid = (F.try_element_at(F.col(f"_p.{side}Level"), F.lit(-1)) for side in ("ask", "bid"))
    quotes = quote_payloads(read_messages(spark, data_dir, "quote_messages"))[0].select(
        symbol, parse_iso_local(ask["lastUpdateTime"], FEED_ZONE).alias("ts"),
        F.struct(*[F.trim(side["price"]).try_cast("double").alias(name) for side, name in ((ask, "ask"), (bid, "bid"))]).alias("q"))
    quotes = quotes.where("symbol is not null").groupBy("symbol", "ts").agg(F.max("q").alias("q")).withColumn("trade_date", F.to_date("ts"))
    quotes = with_neighbour(quotes, ["symbol", "trade_date"], ["ts"], ev.time_chunk("ts"), ["ts"])
    shown = F.unix_micros("next_ts") - F.unix_micros("ts")
    spreads = quotes.where("next_ts is not null").groupBy("symbol", "trade_date").agg(
        (F.sum((F.col("q.ask") - F.col("q.bid")) * shown) / F.sum(shown)).alias("mean_spread"))
    return days.join(spreads, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "trade_count", "volume", "vwap", "mean_spread")


def price_returns(prices: DataFrame, width_s: float) -> DataFrame:
    """Log return of each symbol from one window's last price to that of the next window.

    Windows without a price give no return, and neither do prices of 0.
    """
    last = prices.where("symbol is not null").groupBy("symbol", bar_index("ts", width_s).alias("bar")).agg(
        F.max(F.struct("ts", "price"))["price"].alias("price"))
    # One row per symbol and window is left, so a symbol's rows follow the time covered, not its trades.
    order = Window.partitionBy("symbol").orderBy("bar")
    before = last.withColumns({"was": F.lag("price").over(order), "was_bar": F.lag("bar").over(order)})
    return before.where("was_bar = bar - 1 and price != 0 and was != 0").select(
        "symbol", "bar", F.ln(F.abs(F.col("price") / F.col("was"))).alias("r"))


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of each two symbols over the windows in which both have a return, if there are two or more.

    Pairs are added up within each task before they are shuffled, so what moves
    follows the number of pairs and not that of windows.
    """
    a, b = (returns.select("bar", F.col("symbol").alias(f"symbol_{x}"), F.col("r").alias(x)) for x in "ab")
    pairs = a.join(b, "bar").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("return_count"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("c"),
        ((F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))).alias("flat"))
    bounded = F.greatest(F.least(F.round("c", 9), F.lit(1.0)), F.lit(-1.0))
    return pairs.where("return_count >= 2").select("symbol_a", "symbol_b", "return_count", F.when(~F.col("flat"), bounded).alias("correlation"))


def instrument_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which instruments move together, by their returns over five minutes."""
    prices = trade_price_points(spark, data_dir).select(F.col("major_key").alias("symbol"), "ts", F.col("value").alias("price"))
    return return_correlations(price_returns(prices, RETURN_WIDTH_S))


# Reference SQL (DuckDB), in plain windows over a whole key.
DELAY_REPORT_SQL = """
WITH p AS (SELECT device_id, property_measured, epoch_us("timestamp") AS t, epoch_us(ingest_time) AS a FROM device_readings
           WHERE property_measured IS NOT NULL AND value IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
             AND "timestamp" < TIMESTAMPTZ '2026-03-03 00:00:00+00'),
l AS (SELECT *, greatest(coalesce(max(t) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS lag FROM p),
b AS (SELECT d, count(*) AS n, count(*) FILTER (lag > d::bigint * 1000000) AS late, max(lag) AS lag
      FROM l, unnest([60, 600, 3600, 14400]) u(d) GROUP BY d, device_id, property_measured, t // 60000000)
SELECT d::bigint AS delay_seconds, sum(n)::bigint AS point_count, sum(late)::bigint AS late_count,
       count(*) FILTER (late > 0 AND late < n) AS changed_bars, count(*) FILTER (late = n) AS lost_bars, max(lag) / 1e6 AS max_lag_seconds
FROM b GROUP BY d"""

RULE_BACKTEST_SQL = """
WITH rule AS (SELECT DISTINCT event_type, severity, unnest(device_id) AS device_id, property_measured, baseline_value, condition
              FROM event_rules WHERE condition IN ('<', '>', '==')),
numbered AS (SELECT *, row_number() OVER () AS id FROM rule),
reading AS (SELECT id, epoch_us("timestamp") AS t, CASE condition WHEN '<' THEN value < baseline_value WHEN '>' THEN value > baseline_value
                   ELSE value = baseline_value END AS hit
            FROM numbered JOIN device_readings USING (device_id, property_measured) WHERE value IS NOT NULL),
started AS (SELECT id, t, coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t) > 60000000, true)::int AS starts FROM reading WHERE hit),
framed AS (SELECT id, t, sum(starts) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS frame FROM started),
frame AS (SELECT id, frame, count(*) AS n, min(t) AS a, max(t) AS b FROM framed GROUP BY ALL),
fired AS (SELECT id, sum(n)::bigint AS n, count(*) AS frames, sum(b - a) / 1e6 AS seconds, min(a) AS a, max(b) AS b FROM frame GROUP BY id),
counted AS (SELECT id, count(*) AS n FROM reading GROUP BY id)
SELECT event_type, severity, device_id, property_measured, baseline_value, condition, coalesce(c.n, 0) AS reading_count,
       coalesce(f.n, 0) AS match_count, coalesce(frames, 0) AS event_count, coalesce(seconds, 0)::double AS event_seconds,
       make_timestamptz(a) AS first_match, make_timestamptz(b) AS last_match
FROM numbered LEFT JOIN counted c USING (id) LEFT JOIN fired f USING (id)"""
