"""Keyed time-series points: conversion, validation and typed split.

A point is ``(major_key, minor_key, ts, value, is_gap_fill)`` with optional
``volume``, ``value_str`` (categorical text) and ``metadata``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ["major_key", "minor_key", "ts", "value", "is_gap_fill"]


def measurements_to_points(measurements: DataFrame, device: str = "device_id",
                           prop: str = "property_measured", ts: str = "timestamp",
                           value: str = "value") -> DataFrame:
    """Measurement rows to points keyed by (device, property).

    Rows without a property or a value carry no point and are dropped; the
    property text is kept exactly as written.  The filter sits directly on
    the scan, so it is pushed into the Parquet reader.
    """
    return (measurements
            .where(F.col(prop).isNotNull() & F.col(value).isNotNull())
            .select(F.col(device).alias("major_key"), F.col(prop).alias("minor_key"),
                    F.col(ts).alias("ts"), F.col(value).cast("double").alias("value"),
                    F.lit(False).alias("is_gap_fill")))


def rejection_reason(key_major: Column, key_minor: Column, has_value: Column,
                     is_categorical: Column, ts: Column,
                     source_ts: Column | None = None, allow_time_mismatch: bool = True,
                     min_ts: Column | None = None, max_ts: Column | None = None) -> Column:
    """The first failed check of a point, or null when the point is valid.

    Checks in order: a value, a numeric (not categorical) value, a key, a
    time, the time range, and (unless relaxed) point time equal to the time
    the message carried.
    """
    reason = (F.when(~has_value, F.lit("no_value"))
              .when(is_categorical, F.lit("categorical"))
              .when(key_major.isNull() | key_minor.isNull() | (key_major == "") & (key_minor == ""),
                    F.lit("no_key"))
              .when(ts.isNull(), F.lit("no_timestamp")))
    if min_ts is not None:
        reason = reason.when(ts < min_ts, F.lit("time_out_of_range"))
    if max_ts is not None:
        reason = reason.when(ts > max_ts, F.lit("time_out_of_range"))
    if source_ts is not None and not allow_time_mismatch:
        reason = reason.when(ts != source_ts, F.lit("time_mismatch"))
    return reason


def split_by_type(points: DataFrame, type_col: str = "value_type") -> dict[str, DataFrame]:
    """One DataFrame per value type ('float', 'double', 'int', 'long', 'categorical').

    The branches are filters over one plan; writing them together (or
    caching the input) scans the source once per action.
    """
    kinds = ["float", "double", "int", "long", "categorical"]
    return {k: points.where(F.col(type_col) == k) for k in kinds}
