"""Jobs that reshape device bars: merged metric sets, nested rows, JSON,
sequences, snapshots, composite series and training examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators.examples import combine_examples, feature_catalogue, sequences_to_examples
from ticksmith.operators.export import bar_documents, nested_metric_rows
from ticksmith.operators.indicators import trailing_metrics
from ticksmith.operators.merge import merge_metric_sets
from ticksmith.operators.sequences import bar_sequences, window_snapshot
from ticksmith.plans.device_metrics import (BAR_FRAME_CTES, BAR_WIDTH_S, DEVICE_KEYS, LOOKBACK_S,
                                            device_bars)

SPAN_S = 300
BAR_FIELDS = ["window_start", "first_value", "last_value", "min_value", "max_value", "sum_value",
              "data_point_count"]
COMPOSITE_MEMBERS = ["flowrate", "temperature"]
COMPOSITE_METRICS = {"FIRST": "first_value", "LAST": "last_value", "MIN": "min_value",
                     "MAX": "max_value", "SUM": "sum_value"}


def merged_device_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars merged with separately computed SMA and standard-deviation sets."""
    bars = device_bars(spark, data_dir)
    base = bars.select(*DEVICE_KEYS, "window_start", "window_end", "first_value", "first_ts",
                       "last_value", "last_ts", "min_value", "max_value", "sum_value",
                       "data_point_count", "has_gap_fill", "is_all_gap_fill")
    sma = trailing_metrics(bars, DEVICE_KEYS, BAR_WIDTH_S, LOOKBACK_S, ["simple_moving_average"]) \
        .select(*DEVICE_KEYS, "window_start", "window_end", "simple_moving_average", "sum_movement_count")
    std = trailing_metrics(bars, DEVICE_KEYS, BAR_WIDTH_S, LOOKBACK_S, ["standard_deviation"]) \
        .select(*DEVICE_KEYS, "window_start", "window_end", "standard_deviation", "sum_movement_count")
    return merge_metric_sets(base, [sma, std], DEVICE_KEYS, exclude=["first_ts", "last_ts"])


def merge_metric_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bar with the base, SMA and deviation sets merged."""
    return merged_device_bars(spark, data_dir).select(
        *DEVICE_KEYS, "window_start", "window_end", "first_value", "last_value", "min_value",
        "max_value", "sum_value", "data_point_count", "has_gap_fill", "is_all_gap_fill",
        "simple_moving_average", "standard_deviation", "sum_movement_count")


NESTED_METRICS = {
    "FIRST": ("first_value", "double"), "LAST": ("last_value", "double"),
    "MIN": ("min_value", "double"), "MAX": ("max_value", "double"), "SUM": ("sum_value", "double"),
    "SIMPLE_MOVING_AVERAGE": ("simple_moving_average", "double"),
    "STANDARD_DEVIATION": ("standard_deviation", "double"),
    "DATA_POINT_COUNT": ("data_point_count", "long"),
    "SUM_MOVEMENT_COUNT": ("sum_movement_count", "long"),
}


def nested_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars as nested rows with one typed slot per metric."""
    return nested_metric_rows(merged_device_bars(spark, data_dir), "device_id", "property_measured",
                              NESTED_METRICS)


def bar_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar as a JSON document."""
    metrics = {"FIRST": "first_value", "LAST": "last_value", "MIN": "min_value", "MAX": "max_value",
               "SUM": "sum_value", "DATA_POINT_COUNT": "data_point_count"}
    return bar_documents(device_bars(spark, data_dir), "device_id", "property_measured", metrics,
                         keep=[*DEVICE_KEYS, "window_start"])


def bar_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute spans sliding by a minute, partial spans included."""
    return bar_sequences(device_bars(spark, data_dir), DEVICE_KEYS, SPAN_S, BAR_WIDTH_S, BAR_FIELDS)


def window_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series bar of each minute in one row."""
    return window_snapshot(device_bars(spark, data_dir), [],
                           ["device_id", "property_measured", "last_value", "data_point_count"])


def entity_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All series bars of one device and minute in one row."""
    return window_snapshot(device_bars(spark, data_dir), ["device_id"],
                           ["property_measured", "last_value", "sum_value", "data_point_count"]) \
        .select("device_id", "window_start", "bars")


def composite_bars(bars: DataFrame, major: str, minor: str, members: Sequence[str],
                   metrics=COMPOSITE_METRICS) -> DataFrame:
    """Listed series of a major key as one composite row per window.

    Minor key = member names sorted and joined by '-'; metrics are a map
    from ``<member>-<METRIC>`` (and ``<member>-hb``, 1 for an all-fill bar)
    to value.  Absent members add no keys.
    """
    names = sorted(members)
    entries = F.array(
        *[F.struct(F.concat(F.col(minor), F.lit(f"-{m}")).alias("key"),
                   F.col(c).cast("double").alias("value")) for m, c in metrics.items()],
        F.struct(F.concat(F.col(minor), F.lit("-hb")).alias("key"),
                 F.when(F.col("is_all_gap_fill"), 1.0).otherwise(0.0).alias("value")))
    picked = bars.where(F.col(minor).isin(names)).select(major, "window_start", entries.alias("_e"))
    return picked.groupBy(major, "window_start").agg(
        F.map_from_entries(F.array_sort(F.flatten(F.collect_list("_e")))).alias("metrics")
    ).select(major, F.lit("-".join(names)).alias("minor_key"), "window_start", "metrics")


def composite_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rate and temperature of each device as one composite series."""
    return composite_bars(device_bars(spark, data_dir), "device_id", "property_measured",
                          COMPOSITE_MEMBERS)


def device_examples(spark: SparkSession, data_dir: str, span_s: float = SPAN_S) -> DataFrame:
    """Per-device examples over fixed spans; only complete series contribute."""
    steps = int(span_s // BAR_WIDTH_S)
    seqs = bar_sequences(device_bars(spark, data_dir), DEVICE_KEYS, span_s, span_s, BAR_FIELDS,
                         exact_count=steps)
    return sequences_to_examples(seqs, "device_id", "property_measured", steps)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per device and five-minute span."""
    return device_examples(spark, data_dir)


def combined_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per span combining every device's example."""
    return combine_examples(device_examples(spark, data_dir), "device_id")


def feature_catalogue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names and types of the per-device examples, per span."""
    return feature_catalogue(device_examples(spark, data_dir))


def record_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-device examples as record files (per span, five shards) and
    read them back: one row per stored record."""
    from ticksmith.session import run_folder
    from ticksmith.sinks.records import read_record_files, write_record_files

    path = run_folder(spark, "example-records")
    write_record_files(device_examples(spark, data_dir), path, shard_key="device_id")
    return read_record_files(spark, path)


def example_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device examples as compact JSON messages."""
    from ticksmith.sinks.records import example_messages

    return example_messages(device_examples(spark, data_dir), keep=("device_id", "span_start"))


def training_example_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars, sliding five-minute sequences and per-device snapshots written as
    record files; returns the stored records as read back."""
    from ticksmith.session import run_folder
    from ticksmith.sinks.records import read_record_files, write_record_files

    steps = int(SPAN_S // BAR_WIDTH_S)
    seqs = bar_sequences(device_bars(spark, data_dir), DEVICE_KEYS, SPAN_S, BAR_WIDTH_S, BAR_FIELDS,
                         exact_count=steps)
    examples = sequences_to_examples(seqs, "device_id", "property_measured", steps)
    path = run_folder(spark, "training-examples")
    write_record_files(examples, path, shard_key="device_id")
    return read_record_files(spark, path)


# Reference SQL (DuckDB) for merged bars, snapshots and sequences, built on
# the bar and frame definitions of the device metric SQL.
MERGED_BARS_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT b.device_id, b.property_measured, to_timestamp(b.b * 60) AS window_start,
       to_timestamp((b.b + 1) * 60) AS window_end, first_value, last_value, min_value, max_value,
       sum_value, data_point_count, false AS has_gap_fill, data_point_count = 0 AS is_all_gap_fill,
       CASE WHEN fc = 0 THEN 0.0 ELSE fs / fc END AS simple_moving_average,
       sd AS standard_deviation, m AS sum_movement_count
FROM bars b JOIN fr ON b.device_id = fr.device_id AND b.property_measured = fr.property_measured
     AND b.b = fr.b"""

WINDOW_SNAPSHOT_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT to_timestamp(b * 60) AS window_start,
       list({'device_id': device_id, 'property_measured': property_measured, 'last_value': last_value,
             'data_point_count': data_point_count}
            ORDER BY device_id, property_measured, last_value, data_point_count) AS bars
FROM bars GROUP BY b"""

ENTITY_SNAPSHOT_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, to_timestamp(b * 60) AS window_start,
       list({'property_measured': property_measured, 'last_value': last_value, 'sum_value': sum_value,
             'data_point_count': data_point_count}
            ORDER BY property_measured, last_value, sum_value, data_point_count) AS bars
FROM bars GROUP BY device_id, b"""

BAR_SEQUENCES_SQL = "WITH " + BAR_FRAME_CTES + """,
spans AS (SELECT *, unnest(range(b - 4, b + 1)) AS s FROM bars)
SELECT device_id, property_measured, to_timestamp(s * 60) AS span_start,
       to_timestamp((s + 5) * 60) AS span_end, count(*) AS bar_count,
       list({'window_start': to_timestamp(b * 60), 'first_value': first_value, 'last_value': last_value,
             'min_value': min_value, 'max_value': max_value, 'sum_value': sum_value,
             'data_point_count': data_point_count} ORDER BY b) AS bars
FROM spans GROUP BY device_id, property_measured, s"""


def day_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device examples over the five-minute spans of one day of points."""
    from ticksmith.plans.device_metrics import day_bars

    steps = int(SPAN_S // BAR_WIDTH_S)
    seqs = bar_sequences(day_bars(spark, data_dir), DEVICE_KEYS, SPAN_S, SPAN_S, BAR_FIELDS, exact_count=steps)
    return sequences_to_examples(seqs, "device_id", "property_measured", steps)
