"""Alerts and event frames: threshold rules, silence, version changes, sessions.

Per-device ordered logic (silence gaps, version changes, frames) uses the
chunked scans of :mod:`ticksmith.operators.ordered`, so a device holding a
large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.ranges import explode_range
from ticksmith.functions.time import to_micros, width_micros
from ticksmith.operators.ordered import ordered_scan, sessionize, with_neighbour

# Comparison operators a threshold rule may use.
RULE_OPERATORS = ("<", ">", "==")

# Alert descriptions for the two built-in detectors.
SILENCE_EVENT = "Device Error"
SILENCE_SEVERITY = "High"
SILENCE_COMMENT = "Connectivity Lost"
VERSION_EVENT = "Device Version Change"
VERSION_SEVERITY = "Low"

DEFAULT_CHUNK_S = 3_600.0


def time_chunk(ts: str, chunk_s: float = DEFAULT_CHUNK_S) -> Column:
    """Coarse time bucket used to split a key's ordered scan across tasks."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros(chunk_s))).cast("long")


def split_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rules, one row per listed device), rejected rules.

    A rule is accepted when its condition is exactly one of ``<``, ``>`` or
    ``==``; a null or empty device list gives no rows, and a device listed
    twice gives one row.
    """
    ok = F.col("condition").isin(*RULE_OPERATORS)
    accepted = (rules.where(ok)
                .select("event_type", "severity", F.explode(F.array_distinct("device_id")).alias("device_id"),
                        "property_measured", "baseline_value", "condition"))
    rejected = rules.where(~ok | F.col("condition").isNull())
    return accepted, rejected


def rule_matches(value: Column, condition: Column, baseline: Column) -> Column:
    """Numeric comparison of a reading with a rule's baseline (null never matches)."""
    return (F.when(condition == "<", value < baseline)
            .when(condition == ">", value > baseline)
            .when(condition == "==", value == baseline)
            .otherwise(F.lit(False)))


def rule_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per reading and matching rule, with the rule's columns prefixed ``rule_``.

    Rules are joined on (device, property); the comparison is part of the
    join condition.
    """
    r = rules.select(*[F.col(c).alias(f"rule_{c}") for c in rules.columns])
    cond = ((F.col("device_id") == F.col("rule_device_id"))
            & (F.col("property_measured") == F.col("rule_property_measured"))
            & rule_matches(F.col("value"), F.col("rule_condition"), F.col("rule_baseline_value")))
    return readings.where(F.col("value").isNotNull()).join(r, cond, "inner")


def reading_times(readings: DataFrame, device: str = "device_id", ts: str = "timestamp",
                  version: str = "device_version") -> DataFrame:
    """Distinct reading times per device with the greatest non-null version at each."""
    return readings.groupBy(device, ts).agg(F.max(version).alias(version))


def silence_alerts(times: DataFrame, timeout_s: float, horizon, device: str = "device_id",
                   ts: str = "timestamp", version: str = "device_version",
                   chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """An alert every ``timeout_s`` after a reading until the next one.

    ``times`` has one row per device and reading time.  For reading time t
    with next reading t', alerts fall at t + k*timeout for k >= 1 while
    strictly before t' and not after ``horizon``.  Each alert carries the
    latest non-null version at or before t.  Output: device, ts, version.
    """
    d = ordered_scan(times, [device], [ts], time_chunk(ts, chunk_s), next_cols=[ts], carry_cols=[version])
    d = d.withColumnsRenamed({f"next_{ts}": f"_next_{ts}", f"carry_{version}": "_ver"})
    p = width_micros(timeout_s)
    t_us = F.unix_micros(F.col(ts))
    to_next = F.floor((F.unix_micros(F.col(f"_next_{ts}")) - t_us - 1) / F.lit(p)).cast("long")
    to_horizon = F.floor((F.lit(to_micros(horizon)) - t_us) / F.lit(p)).cast("long")
    d = d.withColumns({"_k1": F.lit(1).cast("long"),
                       "_kn": F.least(F.coalesce(to_next, to_horizon), to_horizon)})
    d = explode_range(d.where(F.col("_kn") >= 1), "_k1", "_kn", "_k")
    return d.select(F.col(device), F.timestamp_micros(t_us + F.col("_k") * F.lit(p)).alias(ts),
                    F.col("_ver").alias(version))


def version_changes(readings: DataFrame, device: str = "device_id", ts: str = "timestamp",
                    version: str = "device_version", chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """Rows where a device's version differs from its previous one.

    Distinct (time, version) pairs with a non-null version are ordered by
    time then version text; the first pair of a device never alerts.
    Output: device, ts, ``old_version``, ``new_version``.
    """
    pairs = readings.where(F.col(version).isNotNull()).select(device, ts, version).distinct()
    d = with_neighbour(pairs, [device], [ts, version], time_chunk(ts, chunk_s), [version], "prev",
                       prefix="_prev_")
    prev = F.col(f"_prev_{version}")
    return d.where(prev.isNotNull() & (prev != F.col(version))).select(
        device, ts, prev.alias("old_version"), F.col(version).alias("new_version"))


def frame_events(alerts: DataFrame, keys: Sequence[str], gap_s: float, ts: str = "timestamp",
                 order: Sequence[str] = (), chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """Add ``frame_start`` and ``event_id``: alerts of a key share a frame until
    a pause longer than ``gap_s``.

    The id is a hash of (keys, frame start), so reruns give the same ids.
    """
    keys = list(keys)
    d = sessionize(alerts, keys, ts, width_micros(gap_s), time_chunk(ts, chunk_s), order=order)
    # Same formula as the streaming frame processor: sha256 of the keys and
    # the frame start in epoch microseconds, joined by the unit separator.
    ident = F.sha2(F.concat_ws("\x1f", *[F.col(k).cast("string") for k in keys],
                               F.unix_micros("frame_start").cast("string")), 256)
    return d.withColumn("event_id", F.substring(ident, 1, 32))


def close_time(last: Column, as_of, min_age_s: float, whole_seconds: bool) -> Column:
    """``last`` if it lies more than ``min_age_s`` before ``as_of``, else null.

    ``whole_seconds`` compares the age rounded down to whole seconds.
    """
    age_us = F.lit(to_micros(as_of)) - F.unix_micros(last)
    if whole_seconds:
        old = F.floor(age_us / F.lit(1_000_000)) > F.lit(min_age_s)
    else:
        old = age_us > F.lit(width_micros(min_age_s))
    return F.when(old, last)


def summarise_frames(events: DataFrame, group: Sequence[str], as_of, min_age_s: float = 60,
                     ts: str = "timestamp", whole_seconds: bool = True) -> DataFrame:
    """One row per group: start time, end time once the frame is old enough, size."""
    out = events.groupBy(*group).agg(F.min(ts).alias("start_time"), F.max(ts).alias("_last"),
                                     F.count(F.lit(1)).alias("alert_count"))
    return out.withColumn("end_time", close_time(F.col("_last"), as_of, min_age_s, whole_seconds)) \
        .drop("_last")
