"""Streaming jobs: the batch operators' stream forms.

Every job takes a streaming DataFrame (read by :func:`file_stream` or any
other source) and returns the streaming result; :func:`start_sink` writes it
with a checkpoint.  Lateness follows Spark's watermark: a row older than the
greatest event time seen in earlier micro-batches minus the delay is late.

Rows with a null key are heartbeats (see
:mod:`ticksmith.streaming.processors`): they move event time forward so that
windows close and timers fire at the end of the input, and the sinks drop
them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.functions.time import to_micros, ts_literal
from ticksmith.session import ship_package
from ticksmith.sinks.commits import commit, read_commits
from ticksmith.streaming import processors as P

READINGS_SCHEMA = ("device_id string, timestamp timestamp, property_measured string, value double, "
                   "units_of_measurement string, device_version string, ingest_time timestamp")
MESSAGE_SCHEMA = "message_id bigint, received_time timestamp, body string"
SENSOR_MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, gateway_id string, payload string"
ALERT_MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, body string"

HEARTBEAT_PROPERTY = "__heartbeat__"


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``path`` (oldest first)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def is_heartbeat(key: str) -> F.Column:
    return F.col(key).isNull()


def _day(ts: str, day_start: str | None, day_end: str | None) -> F.Column:
    cond = F.lit(True)
    if day_start:
        cond = cond & (F.col(ts) >= ts_literal(day_start))
    if day_end:
        cond = cond & (F.col(ts) < ts_literal(day_end))
    return cond


def _tws(df: DataFrame, keys: list[str], processor, schema: str, time_mode: str = "EventTime") -> DataFrame:
    ship_package(df.sparkSession)
    # The stateful Python runner does not see files added to the session, so
    # the processor classes travel with the pickled processor itself (the
    # module depends only on pandas and PySpark).
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(P)
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode=time_mode)


# ------------------------------------------------------------------ bars

def readings_points(readings: DataFrame, day_start: str | None, day_end: str | None) -> DataFrame:
    """Points of the measurement stream (plus heartbeats) inside the day range."""
    real = (F.col("property_measured").isNotNull() & F.col("value").isNotNull()
            & _day("timestamp", day_start, day_end))
    return readings.where(is_heartbeat("device_id") | real).select(
        "device_id", F.coalesce("property_measured", F.lit(HEARTBEAT_PROPERTY)).alias("property_measured"),
        "timestamp", F.coalesce("value", F.lit(0.0)).alias("value"))


def watermarked_bars(readings: DataFrame, width: str = "60 seconds", delay: str = "4 hours",
                     day_start: str | None = None, day_end: str | None = None) -> DataFrame:
    """One-minute bars emitted once, when the watermark passes the window."""
    pts = readings_points(readings, day_start, day_end).withWatermark("timestamp", delay)
    order = F.struct("timestamp", "value")
    bars = pts.groupBy("device_id", "property_measured", F.window("timestamp", width).alias("w")).agg(
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("data_point_count"))
    return bars.select("device_id", "property_measured", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "first_value", "last_value", "min_value",
                       "max_value", "sum_value", "data_point_count")


TRAILING_SCHEMA = ("device_id string, property_measured string, window_start timestamp, sum_value double, "
                   "min_value double, max_value double, simple_moving_average double, "
                   "standard_deviation double, relative_strength_indicator double")


def trailing_metrics_stream(readings: DataFrame, width_s: int = 60, lookback_s: int = 600,
                            delay: str = "4 hours", day_start: str | None = None,
                            day_end: str | None = None) -> DataFrame:
    """Closed bars, then SMA, deviation and RSI over the latest ``lookback`` of bar slots."""
    bars = watermarked_bars(readings, f"{width_s} seconds", delay, day_start, day_end)
    bars = bars.select("*", F.col("sum_value").alias("real_sum_value"),
                       F.floor(F.unix_seconds("window_start") / width_s).cast("long").alias("bar"))
    n = int(lookback_s // width_s)
    return _tws(bars, ["device_id", "property_measured"], P.TrailingMetricsProcessor(n),
                TRAILING_SCHEMA, time_mode="None")


GAP_FILL_SCHEMA = "major_key string, minor_key string, ts timestamp, value double, is_gap_fill boolean"


def gap_fill_stream(readings: DataFrame, width_s: float = 60, ttl_s: float = 120, hold: bool = False,
                    delay: str = "4 hours", day_start: str | None = None,
                    day_end: str | None = None) -> DataFrame:
    """Real points at once; flagged fills for empty windows once they close."""
    pts = readings_points(readings, day_start, day_end).select(
        F.col("device_id").alias("major_key"), F.col("property_measured").alias("minor_key"),
        F.col("timestamp").alias("ts"), "value").withWatermark("ts", delay)
    T = int(math.ceil(ttl_s / width_s - 1e-12))
    return _tws(pts, ["major_key", "minor_key"], P.GapFillProcessor(width_s, T, hold), GAP_FILL_SCHEMA)


# ---------------------------------------------------------------- alerts

def silence_stream(readings: DataFrame, timeout_s: float, horizon: str, delay: str = "4 hours",
                   day_start: str | None = None, day_end: str | None = None,
                   require_value: bool = True) -> DataFrame:
    """Silence alerts per device, every ``timeout_s`` until the next reading."""
    real = _day("timestamp", day_start, day_end)
    if require_value:
        real = real & F.col("property_measured").isNotNull() & F.col("value").isNotNull()
    d = readings.where(is_heartbeat("device_id") | real).select("device_id", "timestamp", "device_version")
    d = d.withWatermark("timestamp", delay)
    return _tws(d, ["device_id"], P.SilenceProcessor(timeout_s, to_micros(horizon)),
                "device_id string, timestamp timestamp, device_version string")


def version_stream(readings: DataFrame, delay: str = "4 hours", day_start: str | None = None,
                   day_end: str | None = None) -> DataFrame:
    """Firmware version changes per device, in event-time order."""
    real = _day("timestamp", day_start, day_end) & F.col("device_version").isNotNull()
    d = readings.where(is_heartbeat("device_id") | real).select("device_id", "timestamp", "device_version")
    d = d.withWatermark("timestamp", delay)
    return _tws(d, ["device_id"], P.VersionChangeProcessor(),
                "device_id string, timestamp timestamp, old_version string, new_version string")


EVENT_SCHEMA = ("device_id string, event_type string, event_id string, severity string, "
                "device_version string, comments string, timestamp timestamp, property_measured string, "
                "value double")


def event_frames_stream(alerts: DataFrame, gap_s: float = 60, delay: str | None = "4 hours") -> DataFrame:
    """Alert rows with the id of their frame (same ids as the batch framing).

    ``delay`` sets the event-time watermark; pass None when the input already
    carries one.
    """
    d = alerts.withWatermark("timestamp", delay) if delay else alerts
    out = _tws(d, ["device_id", "event_type"], P.EventFrameProcessor(gap_s), EVENT_SCHEMA)
    return out.select("device_id", "event_id", "event_type", "severity", "device_version", "comments",
                      "timestamp", "property_measured", "value")


def dedupe_messages(messages: DataFrame, id_col: str, time_col: str, delay: str = "1 hour") -> DataFrame:
    """Drop redelivered copies; the watermark bounds the dedupe state."""
    return messages.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([id_col])


# ----------------------------------------------------------------- sinks

def batch_part(batch_id: int) -> str:
    """The part of a table that a micro-batch writes."""
    return f"batch-{batch_id}"


def start_sink(df: DataFrame, path: str, checkpoint: str, keep: F.Column | None = None, available_now: bool = True,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append a stream to the table ``path``; :func:`read_sink` gives its rows.

    Each micro-batch (after ``transform`` and the ``keep`` filter, which drops
    heartbeats) is one commit.  A batch that stopped half-way is never seen, and
    one that is repeated after its commit adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        if keep is not None:
            out = out.where(keep)
        commit(out, path, batch_part(batch_id))

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that a sink holds."""
    return read_commits(spark, path, schema)


# ------------------------------------------------------- message streams

def event_framing_stream(messages: DataFrame, gap_s: float = 60,
                         delay: str = "4 hours") -> tuple[DataFrame, DataFrame]:
    """Alert messages to (event rows with frame ids, quarantined messages).

    Messages with a null body are heartbeats.  One event-time watermark (on
    the alert time, ``delay`` behind the latest) bounds both the dedupe of
    redelivered copies and the framing state, so a message published late
    still joins the frame its time places it in.
    """
    from ticksmith.sources.sensor import ALERT_FIELDS, decode_alerts

    good, bad = decode_alerts(messages.where(F.col("body").isNotNull()))
    beats = messages.where(F.col("body").isNull()).select(
        F.lit(None).cast("bigint").alias("message_id"),
        *[F.col("publish_time").alias(f) if f == "timestamp"
          else F.lit(None).cast("double" if f == "value" else "string").alias(f) for f in ALERT_FIELDS])
    alerts = (good.unionByName(beats).withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(["message_id"]).drop("message_id"))
    return event_frames_stream(alerts, gap_s, None), bad


def market_feed_batches(points_path: str, dead_path: str):
    """A ``foreachBatch`` writer: parse each batch of quote and trade messages
    (column ``source``) into a table of points and one of dead letters.
    """
    from ticksmith.sources.market import quote_points, trade_points

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs come from one micro-batch: compute it once.
        batch = batch.persist()
        msgs = batch.where(F.col("body").isNotNull())
        q_pts, q_bad = quote_points(msgs.where(F.col("source") == "quote"))
        t_pts, t_bad = trade_points(msgs.where(F.col("source") == "trade"))
        commit(q_pts.unionByName(t_pts), points_path, batch_part(batch_id))
        commit(q_bad.unionByName(t_bad), dead_path, batch_part(batch_id))
        batch.unpersist()

    return write


def market_feed_stream(quotes: DataFrame, trades: DataFrame, dedupe_delay: str = "1 hour") -> DataFrame:
    """Both feeds as one de-duplicated message stream tagged by ``source``."""
    both = quotes.select(F.lit("quote").alias("source"), "*").unionByName(
        trades.select(F.lit("trade").alias("source"), "*"))
    return both.withWatermark("received_time", dedupe_delay).dropDuplicatesWithinWatermark(
        ["source", "message_id"])


# ---------------------------------------------------------- table schemas

MEASUREMENT_SCHEMA = ("device_id string, timestamp timestamp, property_measured string, value double, "
                      "units_of_measurement string, device_version string")
ALERT_SCHEMA = ("device_id string, event_type string, severity string, device_version string, comments string, "
                "timestamp timestamp, property_measured string, value double")
POINT_SCHEMA = "major_key string, minor_key string, ts timestamp, value double, value_str string, volume double"

# ------------------------------------------------------- training examples

_EXAMPLE_FLOATS = {"FIRST": "first_value", "LAST": "last_value", "MIN": "min_value", "MAX": "max_value",
                   "SUM": "sum_value"}


def _entries_for(metrics: dict, elem_type: str):
    def build(x):
        return F.array(*[F.struct(F.concat(x["p"], F.lit(f"-{name}")).alias("key"),
                                  F.transform(x["bs"], _field(field, elem_type)).alias("value"))
                         for name, field in metrics.items()])
    return build


def _field(field: str, elem_type: str):
    return lambda b: b[field].cast(elem_type)


def examples_stream(readings: DataFrame, width_s: int = 60, span_s: int = 300, delay: str = "4 hours",
                    day_start: str | None = None, day_end: str | None = None) -> DataFrame:
    """Per-device training examples over fixed spans, each emitted once its span closes.

    Two chained event-time aggregations: bars per series and minute, then
    all bars of a device per span.  A series contributes only when it has a
    bar in every step of the span; examples follow the batch layout.
    """
    from ticksmith.operators.examples import CONFIG_PREFIX, MAJOR_KEY_KEY, SPAN_END_KEY, SPAN_START_KEY

    steps = span_s // width_s
    pts = readings_points(readings, day_start, day_end).withWatermark("timestamp", delay)
    order = F.struct("timestamp", "value")
    bars = pts.groupBy("device_id", "property_measured", F.window("timestamp", f"{width_s} seconds").alias("w")).agg(
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("data_point_count"))
    spans = bars.groupBy("device_id", F.window(F.window_time("w"), f"{span_s} seconds").alias("s")).agg(
        F.collect_list(F.struct("property_measured", F.col("w.start").alias("window_start"), "first_value",
                                "last_value", "min_value", "max_value", "sum_value",
                                "data_point_count")).alias("_bars"))
    props = F.array_distinct(F.transform("_bars", lambda b: b["property_measured"]))
    series = F.transform(props, lambda p: F.struct(
        p.alias("p"), F.array_sort(F.filter("_bars", lambda b: b["property_measured"] == p)).alias("bs")))
    complete = F.filter(series, lambda x: F.size(x["bs"]) == steps)
    d = spans.select("device_id", F.col("s.start").alias("span_start"), F.col("s.end").alias("span_end"),
                     complete.alias("_c")).where(F.size("_c") > 0)
    floats = F.flatten(F.transform("_c", _entries_for(_EXAMPLE_FLOATS, "float")))
    ints = F.flatten(F.transform("_c", _entries_for({"DATA_POINT_COUNT": "data_point_count"}, "bigint")))
    meta = F.array(
        F.struct(F.lit(SPAN_START_KEY).alias("key"), F.array(F.unix_millis("span_start")).alias("value")),
        F.struct(F.lit(SPAN_END_KEY).alias("key"), F.array(F.unix_millis("span_end")).alias("value")),
        F.struct(F.lit(f"{CONFIG_PREFIX}TIMESTEPS-{steps}").alias("key"),
                 F.array(F.lit(1).cast("bigint")).alias("value")))
    return d.select(
        "device_id", "span_start",
        F.map_from_entries(floats).alias("float_features"),
        F.map_from_entries(F.concat(ints, meta)).alias("int_features"),
        F.map_from_entries(F.array(F.struct(F.lit(MAJOR_KEY_KEY).alias("key"),
                                            F.array("device_id").alias("value")))).alias("bytes_features"))


# ------------------------------------------------------- weighted indexes

def feed_points_stream(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Numeric points of both feed streams; a message with a null body is a
    heartbeat and becomes a point with a null key at its receive time."""
    from ticksmith.sources.market import quote_points, trade_points

    q, _ = quote_points(quotes.where(F.col("body").isNotNull()))
    t, _ = trade_points(trades.where(F.col("body").isNotNull()))
    pts = q.unionByName(t).where(F.col("value").isNotNull()).select("major_key", "minor_key", "ts", "value")
    beats = quotes.unionByName(trades).where(F.col("body").isNull()).select(
        F.lit(None).cast("string").alias("major_key"), F.lit(None).cast("string").alias("minor_key"),
        F.col("received_time").alias("ts"), F.lit(None).cast("double").alias("value"))
    return pts.unionByName(beats)


def window_values_stream(points: DataFrame, members: DataFrame, width_s: float = 1, ttl_s: float = 5,
                         delay: str = "10 minutes") -> DataFrame:
    """Latest-or-held value per member series and window, emitted as windows close.

    ``members`` (series keys) is a static table.  Heartbeat points (null key) pass to move event time.
    """
    member_pts = points.join(members.select("major_key", "minor_key").distinct(),
                             ["major_key", "minor_key"], "left_semi")
    d = member_pts.unionByName(points.where(F.col("major_key").isNull())).withWatermark("ts", delay)
    T = int(math.ceil(ttl_s / width_s - 1e-12))
    return _tws(d, ["major_key", "minor_key"], P.WindowValueProcessor(width_s, T),
                "major_key string, minor_key string, ts timestamp, value double")


def index_values(values: DataFrame, weights: DataFrame) -> DataFrame:
    """Σ weight × value per index and window stamp, only where every member has a value.

    ``values`` holds one value per member series and window stamp (as the
    window-value stream emits them, all series of a window in one batch).
    """
    w = weights.select("index_key", "major_key", "minor_key", "weight")
    w = w.join(w.groupBy("index_key").agg(F.count(F.lit(1)).alias("_n")), "index_key")
    joined = values.join(w, ["major_key", "minor_key"], "inner")
    agg = joined.groupBy("index_key", "ts").agg(
        F.sum(F.col("weight") * F.col("value")).alias("value"), F.count(F.lit(1)).alias("_k"),
        F.first("_n").alias("_n"))
    return agg.where(F.col("_k") == F.col("_n")).select("index_key", "ts", "value")


def index_batches(weights: DataFrame, out_path: str):
    """A ``foreachBatch`` writer computing index values from each batch of
    window values, one commit each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit(index_values(batch.where(F.col("major_key").isNotNull()), weights), out_path, batch_part(batch_id))
    return write
