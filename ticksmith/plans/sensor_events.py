"""Sensor alerting and event jobs, in batch.

Covers threshold rules, silent devices, firmware version changes, event
frames and their summaries, over the flat measurement feed, the raw gateway
messages and the alert message stream.  The streaming forms live in
:mod:`ticksmith.streaming`; both share the operators used here.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.time import ts_literal
from ticksmith.operators import events as ev
from ticksmith.plans.device_metrics import DEPLOYED_METRICS, deployed_metrics
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.intervals import readings_in_frames
from ticksmith.operators.points import measurements_to_points
from ticksmith.session import run_folder, use_utc
from ticksmith.sinks.commits import commit, read_commits
from ticksmith.sinks.dead_letters import set_aside
from ticksmith.sources.sensor import (decode_alerts, explode_properties, parse_coordinate,
                                      payload_readings)
from ticksmith.sources.tables import read_messages, read_table

log = logging.getLogger(__name__)

DAY_START = "2026-03-02T00:00:00Z"
HORIZON = "2026-03-03T00:00:00Z"     # end of the silence horizon and the summary clock
SILENCE_TIMEOUT_S = 30
FRAME_GAP_S = 60

MEASUREMENT_COLUMNS = ["device_id", "timestamp", "property_measured", "value",
                       "units_of_measurement", "device_version"]
ALERT_COLUMNS = ["device_id", "event_type", "severity", "device_version", "comments", "timestamp",
                 "property_measured", "value"]


# ---------------------------------------------------------------- rules

def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rules, one row per rule and distinct listed device."""
    use_utc(spark)
    return ev.split_rules(read_table(spark, data_dir, "event_rules"))[0]


def rule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rules; all rejected ones go to a table of their own, named in the log."""
    path = run_folder(spark, "rejected-rules")
    rejected_rules(spark, data_dir).write.parquet(path)
    log.warning("rules with an unknown operator are in %s", path)
    return load_rules(spark, data_dir)


def rejected_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose operator is unknown, for reporting."""
    return ev.split_rules(read_table(spark, data_dir, "event_rules"))[1]


# ------------------------------------------------------- measurement feed

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "device_readings")


def reading_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per reading and matching threshold rule."""
    rules = load_rules(spark, data_dir)
    hits = ev.rule_alerts(_readings(spark, data_dir), rules)
    return hits.select("device_id", "timestamp", "property_measured", "value", "device_version",
                       F.col("rule_event_type").alias("event_type"),
                       F.col("rule_severity").alias("severity"),
                       F.col("rule_baseline_value").alias("baseline_value"))


def _day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.where(F.col("property_measured").isNotNull() & F.col("value").isNotNull()
                   & (F.col("timestamp") >= ts_literal(DAY_START)) & (F.col("timestamp") < ts_literal(HORIZON)))


def reading_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A silence alert every 30 s without a reading, up to the day's end."""
    times = ev.reading_times(_day_readings(spark, data_dir))
    return ev.silence_alerts(times, SILENCE_TIMEOUT_S, HORIZON)


def reading_version_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware version changes per device, never on first sight."""
    return ev.version_changes(_readings(spark, data_dir))


def reading_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule, silence and version alerts grouped into frames with start, end and size."""
    rule = reading_rule_alerts(spark, data_dir).select("device_id", "event_type", "timestamp")
    silence = reading_silence_alerts(spark, data_dir).select(
        "device_id", F.lit(ev.SILENCE_EVENT).alias("event_type"), "timestamp")
    version = reading_version_alerts(spark, data_dir).select(
        "device_id", F.lit(ev.VERSION_EVENT).alias("event_type"), "timestamp")
    alerts = rule.unionByName(silence).unionByName(version)
    framed = ev.frame_events(alerts, ["device_id", "event_type"], FRAME_GAP_S)
    out = ev.summarise_frames(framed, ["device_id", "event_type", "frame_start"], HORIZON,
                              FRAME_GAP_S, whole_seconds=False)
    return out.select("device_id", "event_type", "start_time", "end_time", "alert_count")


# --------------------------------------------------------------- dimensions

DIMENSION_SCHEMAS = {
    "devices": "device_id string, model_number string, meter_type string, manufacturer string",
    "device_connections": "device_id string, field_meter_tag string",
    "assets": "asset_id string, asset_type string, latitude double, longitude double",
    "meter_paths": "asset_id string, field_meter_tag string, designation string",
}


def load_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four sensor dimension tables with their declared schemas."""
    out = {}
    for name, schema in DIMENSION_SCHEMAS.items():
        df = read_table(spark, data_dir, name)
        cols = []
        for field in schema.split(","):
            cname, ctype = field.split()
            if name == "assets" and cname in ("latitude", "longitude"):
                cols.append(parse_coordinate(F.col(cname).cast("string")).alias(cname))
            else:
                cols.append(F.col(cname).cast(ctype).alias(cname))
        out[name] = df.select(*cols)
    return out


def write_dimensions(spark: SparkSession, data_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Load the dimensions into tables under ``target_dir`` and return these; a later load takes the place of an earlier one."""
    out = {}
    for name, df in load_dimensions(spark, data_dir).items():
        table = f"{target_dir.rstrip('/')}/{name}"
        commit(df, table, "all", replace=True)
        out[name] = read_commits(spark, table, df.schema)
    return out


def dimension_load_job(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all four dimension tables and return the assets, coordinates read as numbers.

    Without ``target_dir`` the tables go to a new folder in the checkpoint folder.
    """
    return write_dimensions(spark, data_dir, target_dir or run_folder(spark, "dimensions"))["assets"]


# --------------------------------------------------------- gateway messages

def gateway_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed readings of de-duplicated gateway messages, and dead letters."""
    use_utc(spark)
    return payload_readings(read_messages(spark, data_dir, "sensor_messages"))


def flatten_sensor_payloads(spark: SparkSession, data_dir: str, dead_letters: str | None = None) -> DataFrame:
    """One row per device reading and property, keeping the message id; what can't be read goes to ``dead_letters``."""
    readings, bad = gateway_readings(spark, data_dir)
    set_aside(bad, "payloads", dead_letters)
    return measurement_rows(readings)


def measurement_rows(readings: DataFrame) -> DataFrame:
    """One row per property of parsed readings."""
    return explode_properties(readings).select("message_id", "device_id", "timestamp",
                                               "property_measured", "value", "device_version")


def sensor_payload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute SMA and RSI per series and minute, straight from gateway messages."""
    rows = measurement_rows(gateway_readings(spark, data_dir)[0])
    points = measurements_to_points(rows)
    bars = tumbling_bars(points, ["major_key", "minor_key"], 60).withColumnsRenamed(
        {"major_key": "device_id", "minor_key": "property_measured"})
    return deployed_metrics(bars, DEPLOYED_METRICS)


def ingest_silence_rows(readings: DataFrame) -> DataFrame:
    """Silence times of the ingest job: every parsed reading counts as contact."""
    times = ev.reading_times(readings)
    return ev.silence_alerts(times, SILENCE_TIMEOUT_S, HORIZON)


def measurement_columns(measurements: DataFrame) -> DataFrame:
    """Flattened readings as rows of the measurement table."""
    return measurements.select("device_id", "timestamp", "property_measured", "value",
                               F.lit(None).cast("string").alias("units_of_measurement"), "device_version")


def silence_measurements(silence: DataFrame) -> DataFrame:
    """Silence times as rows of the measurement table."""
    return silence.select(
        "device_id", "timestamp", F.lit(ev.SILENCE_EVENT).alias("property_measured"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("units_of_measurement"),
        "device_version")


def ingest_tables(readings: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(measurement rows, alert rows) of the ingest job from parsed readings."""
    # Device ids are keys of the payload and never null.  Joins ask for that on one side only;
    # asked for here, both sides have the same rows, and Spark shuffles them once.
    readings = readings.where(F.col("device_id").isNotNull())
    measurements = measurement_columns(explode_properties(readings))
    silence = ingest_silence_rows(readings)
    alerts = threshold_alerts(measurements, rules).unionByName(order_alerts(silence, ev.version_changes(readings)))
    return measurements.unionByName(silence_measurements(silence)), alerts


def threshold_alerts(measurements: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of the alert table for measurements that match a rule."""
    return ev.rule_alerts(measurements, rules).select(
        "device_id", F.col("rule_event_type").alias("event_type"), F.col("rule_severity").alias("severity"),
        "device_version", F.lit(None).cast("string").alias("comments"), "timestamp",
        "property_measured", "value")


def order_alerts(silence: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of the alert table for silence times and version changes."""
    silence_alerts = silence.select(
        "device_id", F.lit(ev.SILENCE_EVENT).alias("event_type"),
        F.lit(ev.SILENCE_SEVERITY).alias("severity"), "device_version",
        F.lit(ev.SILENCE_COMMENT).alias("comments"), "timestamp",
        F.lit(ev.SILENCE_EVENT).alias("property_measured"), F.lit(None).cast("double").alias("value"))
    version_alerts = changes.select(
        "device_id", F.lit(ev.VERSION_EVENT).alias("event_type"),
        F.lit(ev.VERSION_SEVERITY).alias("severity"), F.col("new_version").alias("device_version"),
        F.format_string("Device version changed from %s to %s", "old_version", "new_version").alias("comments"),
        "timestamp", F.lit(ev.VERSION_EVENT).alias("property_measured"),
        F.lit(None).cast("double").alias("value"))
    return silence_alerts.unionByName(version_alerts)


def sensor_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement table of the ingest job computed over the whole message table."""
    readings, _ = gateway_readings(spark, data_dir)
    rules = load_rules(spark, data_dir)
    return ingest_tables(readings, rules)[0]


def sensor_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold, silence and version alerts from gateway messages.

    Each kind of alert scans the readings, so these are parsed once into an intermediate table.
    """
    readings, _ = gateway_readings(spark, data_dir)
    rules = load_rules(spark, data_dir)
    path, parsed = run_folder(spark, "parsed-readings"), readings.select("device_id", "timestamp", "device_version", "properties")
    parsed.write.parquet(path)
    return ingest_tables(spark.read.schema(parsed.schema).parquet(path), rules)[1]


def alert_messages_from(alerts: DataFrame) -> DataFrame:
    """Each alert as one JSON message (timestamps as ISO UTC text)."""
    from ticksmith.operators.export import iso_utc
    body = F.to_json(F.struct(*[iso_utc(F.col(c)).alias(c) if c == "timestamp" else F.col(c)
                                for c in ALERT_COLUMNS]), {"ignoreNullFields": "false"})
    return alerts.select(body.alias("message"))


def alert_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor alerts as JSON messages for the event framing job."""
    return alert_messages_from(sensor_alerts_job(spark, data_dir))


def event_rows(alerts: DataFrame) -> DataFrame:
    """Alert rows with the event id of their frame."""
    framed = ev.frame_events(alerts, ["device_id", "event_type"], FRAME_GAP_S)
    return framed.select("device_id", "event_id", "event_type", "severity", "device_version",
                         "comments", "timestamp", "property_measured", "value")


def summary_view(events: DataFrame, as_of: str = HORIZON) -> DataFrame:
    """One row per frame and alert description with start and (closed) end time."""
    group = ["device_id", "event_id", "event_type", "property_measured", "comments", "severity"]
    out = ev.summarise_frames(events, group, as_of, 60, whole_seconds=True)
    return out.select("device_id", "event_id", "event_type", "start_time", "end_time",
                      "property_measured", "comments", "severity")


def sensor_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway messages to event summaries: alerts, frames and one row per frame."""
    return summary_view(event_rows(sensor_alerts_job(spark, data_dir)))


# ----------------------------------------------------------- alert messages

def decoded_alerts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return decode_alerts(read_messages(spark, data_dir, "alert_messages"))


def decode_alert_messages(spark: SparkSession, data_dir: str, dead_letters: str | None = None) -> DataFrame:
    """Alert messages as typed rows with their message id; other messages go to the table ``dead_letters``."""
    alerts, bad = decoded_alerts(spark, data_dir)
    set_aside(bad, "alerts", dead_letters)
    return alerts


def event_framing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table: alert rows with the id of their frame."""
    return event_rows(decoded_alerts(spark, data_dir)[0].drop("message_id"))


def event_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the event table as of the end of the day."""
    return summary_view(event_framing_batch(spark, data_dir))


def event_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame of the event table: first and last alert time, and its alerts."""
    return event_framing_batch(spark, data_dir).groupBy("event_id", "device_id", "event_type").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.count("*").alias("alert_count"))


def event_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each event frame's device measured during the frame and in the ten minutes before it."""
    frames = event_frames(spark, data_dir)
    readings = _readings(spark, data_dir).where("property_measured is not null and value is not null")
    found = readings_in_frames(frames, readings, "event_id", "device_id", ["property_measured"])
    return frames.join(found, "event_id", "left").select(
        "device_id", "event_type", "start_time", "end_time", "alert_count", "property_measured",
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"), "min_value", "max_value", "mean_value", "mean_before")


# Reference SQL (DuckDB) for the measurement-feed alerts.  Each uses plain
# unpartitioned window functions over a device, the simple form of the
# chunked scans above.
RULE_ALERTS_SQL = """
WITH rules AS (SELECT event_type, severity, unnest(list_distinct(device_id)) AS device_id,
                      property_measured, baseline_value, condition
               FROM event_rules WHERE condition IN ('<', '>', '=='))
SELECT r.device_id, r."timestamp", r.property_measured, r.value, r.device_version,
       u.event_type, u.severity, u.baseline_value
FROM device_readings r JOIN rules u
  ON r.device_id = u.device_id AND r.property_measured = u.property_measured
WHERE r.value IS NOT NULL AND ((u.condition = '<' AND r.value < u.baseline_value)
   OR (u.condition = '>' AND r.value > u.baseline_value)
   OR (u.condition = '==' AND r.value = u.baseline_value))
"""

SILENCE_ALERTS_SQL = """
WITH r AS (SELECT device_id, "timestamp" AS ts, max(device_version) AS v FROM device_readings
           WHERE property_measured IS NOT NULL AND value IS NOT NULL
             AND "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
             AND "timestamp" < TIMESTAMPTZ '2026-03-03 00:00:00+00'
           GROUP BY device_id, "timestamp"),
o AS (SELECT device_id, epoch_us(ts) AS t,
             lead(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts) AS nt,
             last_value(v IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
      FROM r),
k AS (SELECT device_id, t, ver,
             least(coalesce((nt - t - 1) // 30000000, 9999999999),
                   (epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00') - t) // 30000000) AS kn FROM o),
g AS (SELECT device_id, t, ver, unnest(range(1, kn + 1)) AS kk FROM k WHERE kn >= 1)
SELECT device_id, to_timestamp(0) + to_microseconds(t + kk * 30000000) AS "timestamp",
       ver AS device_version
FROM g
"""

VERSION_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT device_id, "timestamp" AS ts, device_version AS v
           FROM device_readings WHERE device_version IS NOT NULL),
o AS (SELECT *, lag(v) OVER (PARTITION BY device_id ORDER BY ts, v) AS pv FROM p)
SELECT device_id, ts AS "timestamp", pv AS old_version, v AS new_version
FROM o WHERE pv IS NOT NULL AND pv <> v
"""

READING_EVENT_SUMMARY_SQL = f"""
WITH alerts AS (
  SELECT device_id, event_type, "timestamp" AS ts FROM ({RULE_ALERTS_SQL}) a
  UNION ALL SELECT device_id, 'Device Error', "timestamp" FROM ({SILENCE_ALERTS_SQL}) b
  UNION ALL SELECT device_id, 'Device Version Change', "timestamp" FROM ({VERSION_ALERTS_SQL}) c),
o AS (SELECT *, lag(ts) OVER (PARTITION BY device_id, event_type ORDER BY ts) AS pts FROM alerts),
f AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch_us(ts) - epoch_us(pts) > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_id, event_type ORDER BY ts ROWS UNBOUNDED PRECEDING) AS fno
      FROM o)
SELECT device_id, event_type, min(ts) AS start_time,
       CASE WHEN epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00') - epoch_us(max(ts)) > 60000000
            THEN max(ts) END AS end_time,
       count(*) AS alert_count
FROM f GROUP BY device_id, event_type, fno
"""


def day_version_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version changes over the readings of one day (the stream's day range)."""
    r = _readings(spark, data_dir)
    day = r.where((F.col("timestamp") >= ts_literal(DAY_START)) & (F.col("timestamp") < ts_literal(HORIZON)))
    return ev.version_changes(day)

RULE_LOAD_SQL = """
SELECT event_type, severity, unnest(list_distinct(device_id)) AS device_id, property_measured,
       baseline_value, condition
FROM event_rules WHERE condition IN ('<', '>', '==')
"""

ASSETS_SQL = """
SELECT asset_id, asset_type,
       TRY_CAST(NULLIF(trim(latitude), '') AS DECIMAL(38, 18))::DOUBLE AS latitude,
       TRY_CAST(NULLIF(trim(longitude), '') AS DECIMAL(38, 18))::DOUBLE AS longitude
FROM assets
"""

# Reference SQL (DuckDB) for the flattened gateway payloads: repair the
# missing commas, then one row per device, reading and property key.
FLATTENED_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) message_id,
                  regexp_replace(payload, '\\}\\]\\s*"', '}],"', 'g') AS body
           FROM sensor_messages),
j AS (SELECT message_id, CASE WHEN json_valid(body) THEN body::JSON END AS js FROM m),
d AS (SELECT message_id, js, unnest(json_keys(js)) AS device_id
      FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
r AS (SELECT message_id, device_id,
             unnest(from_json(json_extract(js, '$."' || device_id || '"'), '["JSON"]')) AS reading FROM d),
t AS (SELECT message_id, device_id, reading,
             TRY_CAST(trim(json_extract_string(reading, '$.ts')) AS TIMESTAMPTZ) AS ts,
             json_extract_string(reading, '$.device_version') AS device_version FROM r),
k AS (SELECT message_id, device_id, reading, ts, device_version, unnest(json_keys(reading)) AS property_measured
      FROM t WHERE ts IS NOT NULL)
SELECT message_id, device_id, ts AS "timestamp", property_measured,
       TRY_CAST(trim(json_extract_string(reading, '$."' || property_measured || '"')) AS DOUBLE) AS value,
       device_version
FROM k WHERE property_measured NOT IN ('ts', 'device_version')
"""


def _with_readings(readings_sql: str, query_sql: str) -> str:
    """Run a measurement-feed query over rows given by ``readings_sql``."""
    body = query_sql.strip()
    if not body.upper().startswith("WITH "):
        raise ValueError("expected a query starting with WITH")
    return f"WITH device_readings AS ({readings_sql}), " + body[len("WITH "):]


def _payload_metrics_sql() -> str:
    from ticksmith.plans.device_metrics import DEVICE_SMA_RSI_SQL

    return _with_readings(FLATTENED_PAYLOADS_SQL, DEVICE_SMA_RSI_SQL)


# The deployed metric set over flattened gateway payloads.
SENSOR_PAYLOAD_METRICS_SQL = _payload_metrics_sql()

# Reference SQL (DuckDB) for decoded alert messages: one row per distinct
# message whose body is JSON with a device, a type and a readable time.
DECODED_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) message_id, body FROM alert_messages),
j AS (SELECT message_id, CASE WHEN json_valid(body) THEN body::JSON END AS js FROM m),
f AS (SELECT message_id,
             json_extract_string(js, '$.device_id') AS device_id,
             json_extract_string(js, '$.event_type') AS event_type,
             json_extract_string(js, '$.severity') AS severity,
             json_extract_string(js, '$.device_version') AS device_version,
             json_extract_string(js, '$.comments') AS comments,
             TRY_CAST(trim(json_extract_string(js, '$.timestamp')) AS TIMESTAMPTZ) AS "timestamp",
             json_extract_string(js, '$.property_measured') AS property_measured,
             TRY_CAST(json_extract_string(js, '$.value') AS DOUBLE) AS value
      FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT')
SELECT * FROM f WHERE device_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
"""
