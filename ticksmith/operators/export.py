"""Output shapes for bars and points: wide and nested metric rows, JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One element of a nested metric row: the metric name and one typed slot.
METRIC_SLOT_TYPE = ("struct<metric:string,str_data:string,dbl_data:double,int_data:int,"
                    "flt_data:float,lng_data:bigint>")

_SLOT = {"str": "str_data", "double": "dbl_data", "int": "int_data", "float": "flt_data",
         "long": "lng_data"}
_SLOT_TYPE = {"str_data": "string", "dbl_data": "double", "int_data": "int", "flt_data": "float",
              "lng_data": "bigint"}


def iso_utc(ts: Column) -> Column:
    """Timestamp to ISO-8601 UTC text with microseconds and a ``Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def metric_slot(name: str, value: Column, kind: str) -> Column:
    slot = _SLOT[kind]
    return F.when(value.isNotNull(), F.struct(
        F.lit(name).alias("metric"),
        *[(value.cast(t) if s == slot else F.lit(None).cast(t)).alias(s) for s, t in _SLOT_TYPE.items()]))


def nested_metric_rows(bars: DataFrame, major: str, minor: str,
                       metrics: Mapping[str, tuple[str, str]], start: str = "window_start",
                       end: str = "window_end", fill: str = "has_gap_fill") -> DataFrame:
    """Keys, window bounds, fill flag and ``data``: one typed slot per metric.

    ``metrics`` maps the output metric name to ``(column, kind)`` with kind in
    str/double/int/float/long.  Null metrics are left out; elements are
    sorted by metric name.
    """
    slots = F.array(*[metric_slot(name, F.col(c), kind) for name, (c, kind) in metrics.items()])
    data = F.array_sort(F.filter(slots, lambda e: e.isNotNull()))
    return bars.select(F.col(major).alias("timeseries_key"), F.col(minor).alias("timeseries_minor_key"),
                       F.col(start).alias("lower_window_boundary"),
                       F.col(end).alias("upper_window_boundary"),
                       F.col(fill).alias("is_gap_fill_value"), data.alias("data"))


def bar_documents(bars: DataFrame, major: str, minor: str, metrics: Mapping[str, str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Each bar as one JSON document: key, ISO window bounds, flags and metrics."""
    doc = F.to_json(F.struct(
        F.struct(F.col(major).alias("major_key"), F.col(minor).alias("minor_key")).alias("key"),
        iso_utc(F.col("window_start")).alias("lower_window_boundary"),
        iso_utc(F.col("window_end")).alias("upper_window_boundary"),
        F.col("has_gap_fill"), F.col("is_all_gap_fill"),
        F.struct(*[F.col(c).alias(name) for name, c in metrics.items()]).alias("metrics")))
    return bars.select(*keep, doc.alias("document"))


def nested_point_rows(points: DataFrame) -> DataFrame:
    """Points as rows mirroring the point message: key, typed data, time, metadata, flag.

    Expects ``major_key``, ``minor_key``, ``ts``, ``value``, ``value_long`` (the
    exact value of long points), ``value_type`` ('double', 'int', 'long',
    'float'), ``metadata`` and ``is_gap_fill``.
    """
    vt = F.col("value_type")
    data = F.struct(
        F.when(vt == "double", F.col("value")).alias("double_val"),
        F.when(vt == "int", F.col("value").cast("int")).alias("int_val"),
        F.when(vt == "long", F.col("value_long")).alias("long_val"),
        F.when(vt == "float", F.col("value").cast("float")).alias("float_val"))
    return points.select(
        F.struct(F.col("major_key").alias("major_key"),
                 F.col("minor_key").alias("minor_key_string")).alias("key"),
        data.alias("data"), F.col("ts").alias("timestamp"),
        F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>")).alias("metadata"),
        F.col("is_gap_fill").alias("is_a_gap_fill_message"))
