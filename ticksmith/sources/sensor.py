"""Sensor gateway messages, alert messages and dimension tables.

Gateway payloads are JSON objects mapping a device id to a list of
readings; each reading has ``ts``, ``device_version`` and any number of
property keys.  Parsing is one ``from_json`` to a map of arrays of maps,
so every payload is decoded by the JVM in the scan stage; nothing runs in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import parse_iso_utc

PAYLOAD_SCHEMA = "map<string, array<map<string, string>>>"
READING_META_KEYS = ("ts", "device_version")

ALERT_FIELDS = ["device_id", "event_type", "severity", "device_version", "comments", "timestamp",
                "property_measured", "value"]
ALERT_BODY_SCHEMA = ("device_id string, event_type string, severity string, device_version string, "
                     "comments string, timestamp string, property_measured string, value double, "
                     "_corrupt string")

DEAD_LETTER_COLUMNS = ["input_data", "error_message", "ts"]


def repair_payload(payload: Column) -> Column:
    """Restore the comma some gateways drop between device entries (``}]"``)."""
    return F.regexp_replace(payload, r'\}\]\s*"', '}],"')


def parse_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_parsed``: the repaired payload as a map, null when unparseable."""
    return messages.withColumn("_parsed", F.from_json(repair_payload(F.col(payload)), PAYLOAD_SCHEMA))


def payload_readings(messages: DataFrame, payload: str = "payload", time_col: str = "publish_time",
                     keep: tuple[str, ...] = ("message_id",)) -> tuple[DataFrame, DataFrame]:
    """Readings of gateway messages, and dead letters.

    Returns ``(readings, dead_letters)``.  A reading row has the ``keep``
    columns, ``device_id``, ``reading_pos`` (position in the device's list),
    ``timestamp``, ``device_version`` and
    ``properties`` (map from property key as written to raw text).  Payloads
    that do not parse, and readings without a parseable ``ts``, go to the
    dead letters with the input, a reason and the message time.
    """
    # Outer explodes, filtered afterwards: a filter on the parsed payload would have Spark parse it once more.
    parsed = parse_payloads(messages, payload).select(*keep, time_col, "_parsed", F.col("_parsed").isNull().alias("_failed"),
                                                      F.when(F.col("_parsed").isNull(), F.col(payload)).alias("_text"))
    devices = parsed.select(*keep, time_col, "_failed", "_text", F.explode_outer("_parsed").alias("device_id", "_readings"))
    readings = devices.select(*keep, time_col, "_failed", "_text", "device_id",
                              F.posexplode_outer("_readings").alias("reading_pos", "_r"))
    readings = readings.withColumn("timestamp", parse_iso_utc(F.col("_r")["ts"]))
    bad = readings.where((F.col("_failed") | F.col("_r").isNotNull()) & F.col("timestamp").isNull()).select(
        F.when(F.col("_failed"), F.col("_text")).otherwise(F.to_json(F.create_map(F.col("device_id"), F.col("_r")))).alias("input_data"),
        F.when(F.col("_failed"), "unparseable payload").otherwise("reading without a parseable ts").alias("error_message"),
        F.col(time_col).alias("ts"))
    good = readings.where(F.col("timestamp").isNotNull()).select(
        *keep, "device_id", "reading_pos", "timestamp", F.col("_r")["device_version"].alias("device_version"),
        F.map_filter("_r", lambda k, v: ~k.isin(*READING_META_KEYS)).alias("properties"))
    return good, bad


def explode_properties(readings: DataFrame) -> DataFrame:
    """One row per reading and property; the value is the number or quoted
    number, else null."""
    cols = [c for c in readings.columns if c != "properties"]
    out = readings.select(*cols, F.explode("properties").alias("property_measured", "_raw"))
    return out.withColumn("value", F.trim(F.col("_raw")).try_cast("double")).drop("_raw")


def decode_alerts(messages: DataFrame, body: str = "body", time_col: str = "publish_time",
                  keep: tuple[str, ...] = ("message_id",)) -> tuple[DataFrame, DataFrame]:
    """Alert messages to typed alert rows, and dead letters.

    A body must parse and have ``device_id``, ``event_type`` and a parseable
    ISO-8601 ``timestamp`` (no zone means UTC); others are dead letters.
    """
    a = messages.withColumn("_a", F.from_json(F.col(body), ALERT_BODY_SCHEMA,
                                              {"columnNameOfCorruptRecord": "_corrupt"}))
    a = a.withColumn("_ts", parse_iso_utc(F.col("_a.timestamp")))
    reason = (F.when(F.col("_a").isNull() | F.col("_a._corrupt").isNotNull(), F.lit("body is not valid JSON"))
              .when(F.col("_a.device_id").isNull(), F.lit("missing device_id"))
              .when(F.col("_a.event_type").isNull(), F.lit("missing event_type"))
              .when(F.col("_ts").isNull(), F.lit("missing or unparseable timestamp")))
    a = a.withColumn("_reason", reason)
    good = a.where(F.col("_reason").isNull()).select(
        *keep, *[F.col("_ts").alias("timestamp") if f == "timestamp" else F.col(f"_a.{f}").alias(f)
                 for f in ALERT_FIELDS])
    bad = a.where(F.col("_reason").isNotNull()).select(
        F.col(body).alias("input_data"), F.col("_reason").alias("error_message"),
        F.col(time_col).alias("ts"))
    return good, bad


def parse_coordinate(text: Column) -> Column:
    """Quoted decimal text to a double; blank, null or unreadable gives null."""
    t = F.trim(text)
    return F.when(t == "", F.lit(None).cast("double")).otherwise(t.try_cast("decimal(38,18)").cast("double"))
