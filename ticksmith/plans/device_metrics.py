"""Metric jobs over the device measurement feed.

The deployed metrics job computes, per device, property and one-minute bar,
the ten-minute simple moving average and relative strength index.  The
other functions here expose each stage (bars, single indicators, merged
metric sets) as a query of its own over the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators.bars import latest_point_per_window, tumbling_bars
from ticksmith.operators.indicators import resolve_metrics, trailing_metrics
from ticksmith.operators.points import measurements_to_points
from ticksmith.session import run_folder, use_utc
from ticksmith.sinks.commits import commit, read_commits
from ticksmith.sources.tables import read_table

BAR_WIDTH_S = 60
LOOKBACK_S = 600
DEVICE_KEYS = ["device_id", "property_measured"]
POINT_KEYS = ["major_key", "minor_key"]

# The metric set of the deployed job and the columns of its table.
DEPLOYED_METRICS = ["simple_moving_average", "relative_strength_index"]


def device_points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return measurements_to_points(read_table(spark, data_dir, "device_readings"))


def device_bars(spark: SparkSession, data_dir: str, width_s: float = BAR_WIDTH_S) -> DataFrame:
    """Bars per (device, property); keys renamed back to the feed's names."""
    bars = tumbling_bars(device_points(spark, data_dir), POINT_KEYS, width_s)
    return bars.withColumnsRenamed({"major_key": "device_id", "minor_key": "property_measured"})


def metric_table(bars: DataFrame, keys: Sequence[str], metric_names: Sequence[str],
                 width_s: float = BAR_WIDTH_S, lookback_s: float = LOOKBACK_S,
                 alpha: float = 0.0, k: int = 2) -> DataFrame:
    """Bars plus the named trailing metrics (names are checked first)."""
    return trailing_metrics(bars, keys, width_s, lookback_s, resolve_metrics(metric_names),
                            alpha=alpha, k=k)


def deployed_metrics(bars: DataFrame, metric_names: Sequence[str] = DEPLOYED_METRICS) -> DataFrame:
    """The wide metric table: keys, ``timestamp`` = bar end, RSI and SMA."""
    m = metric_table(bars, DEVICE_KEYS, metric_names)
    return m.select("device_id", "property_measured", F.col("window_end").alias("timestamp"),
                    "relative_strength_indicator", "simple_moving_average")


def device_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, property and minute: ten-minute SMA and RSI, stamped at bar end."""
    return deployed_metrics(device_bars(spark, data_dir))


def tumbling_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of every device series."""
    return device_bars(spark, data_dir).select(
        *DEVICE_KEYS, "window_start", "window_end", "first_value", "first_ts", "last_value",
        "last_ts", "min_value", "max_value", "sum_value", "data_point_count", "has_gap_fill",
        "is_all_gap_fill")


def _single(spark: SparkSession, data_dir: str, metric: str, cols: Sequence[str],
            alpha: float = 0.0) -> DataFrame:
    m = metric_table(device_bars(spark, data_dir), DEVICE_KEYS, [metric], alpha=alpha)
    return m.select(*DEVICE_KEYS, "window_start", *cols)


def simple_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute point-weighted moving average with the frame's bar count."""
    return _single(spark, data_dir, "simple_moving_average",
                   ["simple_moving_average", "sum_movement_count"])


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute EMA of bar last values, decaying by position with alpha 0.5."""
    return _single(spark, data_dir, "exponential_moving_average",
                   ["exponential_moving_average"], alpha=0.5)


def standard_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute population standard deviation of bar last values."""
    return _single(spark, data_dir, "standard_deviation",
                   ["standard_deviation", "sum_movement_count"])


def bollinger_bands_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands two deviations around the ten-minute SMA."""
    return _single(spark, data_dir, "bollinger_bands_sma",
                   ["bb_middle_band_sma", "bb_upper_band_sma", "bb_bottom_band_sma"])


def bollinger_bands_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands two deviations around the ten-minute EMA (alpha 0.5)."""
    return _single(spark, data_dir, "bollinger_bands_ema",
                   ["bb_middle_band_ema", "bb_upper_band_ema", "bb_bottom_band_ema"], alpha=0.5)


def up_down_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of upward and downward moves between bars inside each frame."""
    return _single(spark, data_dir, "up_down_movement",
                   ["sum_up_movement", "sum_down_movement", "sum_movement_count"])


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI with plain averages, with its gain, loss and strength parts."""
    return _single(spark, data_dir, "relative_strength_index",
                   ["abs_moving_average_gain", "abs_moving_average_loss", "relative_strength",
                    "relative_strength_indicator", "sum_up_movement", "sum_down_movement",
                    "sum_movement_count"])


def measurements_to_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows as keyed points; rows without property or value dropped."""
    return device_points(spark, data_dir)


def latest_point_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest point of each device series per minute: the gap-fill seed."""
    seed = latest_point_per_window(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S)
    return seed.select(F.col("major_key").alias("device_id"),
                       F.col("minor_key").alias("property_measured"),
                       "window_start", "ts", "value")


# Reference SQL (DuckDB dialect) for the deployed metric set: the frame of a
# bar is a self-join on the 9 preceding bar slots; in-frame moves are the
# differences whose previous bar also lies in the frame.
DEVICE_SMA_RSI_SQL = """
WITH p AS (
  SELECT device_id, property_measured, "timestamp" AS ts, value,
         epoch_us("timestamp") // 60000000 AS b
  FROM device_readings WHERE property_measured IS NOT NULL AND value IS NOT NULL),
agg AS (SELECT device_id, property_measured, b, sum(value) AS s, count(*) AS c
        FROM p GROUP BY device_id, property_measured, b),
lst AS (SELECT device_id, property_measured, b, value AS x FROM (
          SELECT device_id, property_measured, b, value,
                 row_number() OVER (PARTITION BY device_id, property_measured, b
                                    ORDER BY ts DESC, value DESC) AS rn FROM p) t WHERE rn = 1),
bars AS (SELECT a.device_id, a.property_measured, a.b, a.s, a.c, l.x,
                l.x - lag(l.x) OVER w AS d, lag(a.b) OVER w AS pb
         FROM agg a JOIN lst l ON a.device_id = l.device_id
              AND a.property_measured = l.property_measured AND a.b = l.b
         WINDOW w AS (PARTITION BY a.device_id, a.property_measured ORDER BY a.b)),
fr AS (SELECT j.device_id, j.property_measured, j.b,
              sum(i.s) AS fs, sum(i.c) AS fc, count(*) AS m,
              sum(CASE WHEN i.pb >= j.b - 9 AND i.d > 0 THEN i.d ELSE 0 END) AS up,
              sum(CASE WHEN i.pb >= j.b - 9 AND i.d < 0 THEN i.d ELSE 0 END) AS dn
       FROM bars j JOIN bars i ON i.device_id = j.device_id
            AND i.property_measured = j.property_measured AND i.b BETWEEN j.b - 9 AND j.b
       GROUP BY j.device_id, j.property_measured, j.b)
SELECT device_id, property_measured, to_timestamp((b + 1) * 60) AS "timestamp",
       CASE WHEN up = 0 AND dn = 0 THEN 0.0 WHEN dn = 0 THEN 100.0 WHEN up = 0 THEN 0.0
            ELSE 100.0 - 100.0 / (1.0 + (up / m) / (-dn / m)) END AS relative_strength_indicator,
       CASE WHEN fc = 0 THEN 0.0 ELSE fs / fc END AS simple_moving_average
FROM fr
"""


METRIC_ROWS = ("device_id string, property_measured string, timestamp timestamp, "
               "relative_strength_indicator double, simple_moving_average double")


def backfill_day(spark: SparkSession, data_dir: str, table_path: str, day: str) -> None:
    """Recompute the deployed metrics for one day (UTC) and replace that day in the table.

    Rows are those of bars starting on the day.  Only its readings and those of
    the frames' lookback are computed.  The new day takes the old one's place in
    one step, so a run that fails changes nothing, reruns give the same table,
    and a day without rows becomes empty.
    """
    use_utc(spark)
    start = F.lit(day).cast("timestamp")
    lookback, end = F.expr(f"INTERVAL {9 * BAR_WIDTH_S} SECONDS"), start + F.expr("INTERVAL 1 DAY")
    points = device_points(spark, data_dir).where((F.col("ts") >= start - lookback) & (F.col("ts") < end))
    bars = tumbling_bars(points, POINT_KEYS, BAR_WIDTH_S).withColumnsRenamed(
        {"major_key": "device_id", "minor_key": "property_measured"})
    rows = deployed_metrics(bars).where(F.col("timestamp") > start)
    commit(rows, table_path, day, replace=True)


def device_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2026-03-02 into a new metric table and return that day's rows as stored."""
    table = run_folder(spark, "device-metrics")
    backfill_day(spark, data_dir, table, "2026-03-02")
    return read_commits(spark, table, METRIC_ROWS, ["2026-03-02"])


def day_tumbling_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of 2026-03-02, as the watermarked bar stream gives them if no point is late."""
    return day_bars(spark, data_dir).select(
        *DEVICE_KEYS, "window_start", "window_end", "first_value", "last_value", "min_value", "max_value", "sum_value",
        "data_point_count")


def day_bars(spark: SparkSession, data_dir: str, day_start: str = "2026-03-02T00:00:00Z",
             day_end: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """One-minute device bars over one day of points."""
    from ticksmith.functions.time import ts_literal

    pts = device_points(spark, data_dir)
    pts = pts.where((F.col("ts") >= ts_literal(day_start)) & (F.col("ts") < ts_literal(day_end)))
    return tumbling_bars(pts, POINT_KEYS, BAR_WIDTH_S).withColumnsRenamed(
        {"major_key": "device_id", "minor_key": "property_measured"})


def day_trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed metric set (sum, min, max, SMA, deviation, RSI) over one day, in batch."""
    m = metric_table(day_bars(spark, data_dir), DEVICE_KEYS,
                     ["simple_moving_average", "standard_deviation", "relative_strength_index"])
    return m.select(*DEVICE_KEYS, "window_start", "sum_value", "min_value", "max_value",
                    "simple_moving_average", "standard_deviation", "relative_strength_indicator")


# Reference SQL (DuckDB) for bars and single trailing metrics.  ``_BARS``
# builds one row per series and minute with first/last by time (ties by
# value); ``_FRAME`` pairs every bar j with the bars i of its ten-minute frame.
POINT_CTE = """p AS (
  SELECT device_id, property_measured, "timestamp" AS ts, value,
         epoch_us("timestamp") // 60000000 AS b
  FROM device_readings WHERE property_measured IS NOT NULL AND value IS NOT NULL)"""

BAR_FRAME_CTES = POINT_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY device_id, property_measured, b
                                        ORDER BY ts, value) AS rf,
                     row_number() OVER (PARTITION BY device_id, property_measured, b
                                        ORDER BY ts DESC, value DESC) AS rl FROM p),
bars AS (SELECT device_id, property_measured, b,
                max(CASE WHEN rf = 1 THEN value END) AS first_value, min(ts) AS first_ts,
                max(CASE WHEN rl = 1 THEN value END) AS last_value, max(ts) AS last_ts,
                min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value,
                count(*) AS data_point_count
         FROM ranked GROUP BY device_id, property_measured, b),
seq AS (SELECT *, row_number() OVER (PARTITION BY device_id, property_measured ORDER BY b) AS r,
               last_value - lag(last_value) OVER (PARTITION BY device_id, property_measured ORDER BY b) AS d,
               lag(b) OVER (PARTITION BY device_id, property_measured ORDER BY b) AS pb
        FROM bars),
fr AS (SELECT j.device_id, j.property_measured, j.b, count(*) AS m,
              sum(i.sum_value) AS fs, sum(i.data_point_count) AS fc,
              stddev_pop(i.last_value) AS sd,
              sum(CASE WHEN i.pb >= j.b - 9 AND i.d > 0 THEN i.d ELSE 0 END) AS up,
              sum(CASE WHEN i.pb >= j.b - 9 AND i.d < 0 THEN i.d ELSE 0 END) AS dn,
              sum(pow(0.5, j.r - i.r) * i.last_value) / sum(pow(0.5, j.r - i.r)) AS ema
       FROM seq j JOIN seq i ON i.device_id = j.device_id AND i.property_measured = j.property_measured
            AND i.b BETWEEN j.b - 9 AND j.b
       GROUP BY j.device_id, j.property_measured, j.b)"""

TUMBLING_BARS_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       to_timestamp((b + 1) * 60) AS window_end, first_value, first_ts, last_value, last_ts,
       min_value, max_value, sum_value, data_point_count, false AS has_gap_fill, false AS is_all_gap_fill
FROM bars"""

DAY_BARS_SQL = f"""
SELECT device_id, property_measured, window_start, window_end, first_value, last_value, min_value, max_value, sum_value,
       data_point_count
FROM ({TUMBLING_BARS_SQL}) WHERE window_start >= '2026-03-02 00:00:00+00' AND window_start < '2026-03-03 00:00:00+00'"""

SMA_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       CASE WHEN fc = 0 THEN 0.0 ELSE fs / fc END AS simple_moving_average, m AS sum_movement_count
FROM fr"""

EMA_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       ema AS exponential_moving_average FROM fr"""

STDDEV_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       sd AS standard_deviation, m AS sum_movement_count FROM fr"""

BANDS_SMA_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       fs / fc AS bb_middle_band_sma, fs / fc + 2 * sd AS bb_upper_band_sma,
       fs / fc - 2 * sd AS bb_bottom_band_sma FROM fr"""

BANDS_EMA_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       ema AS bb_middle_band_ema, ema + 2 * sd AS bb_upper_band_ema, ema - 2 * sd AS bb_bottom_band_ema
FROM fr"""

UP_DOWN_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       up AS sum_up_movement, dn AS sum_down_movement, m AS sum_movement_count FROM fr"""

RSI_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start,
       up / m AS abs_moving_average_gain, -dn / m AS abs_moving_average_loss,
       CASE WHEN up = 0 AND dn = 0 THEN 0.0 WHEN dn = 0 THEN 0.0 WHEN up = 0 THEN 100.0
            ELSE (up / m) / (-dn / m) END AS relative_strength,
       CASE WHEN up = 0 AND dn = 0 THEN 0.0 WHEN dn = 0 THEN 100.0 WHEN up = 0 THEN 0.0
            ELSE 100.0 - 100.0 / (1.0 + (up / m) / (-dn / m)) END AS relative_strength_indicator,
       up AS sum_up_movement, dn AS sum_down_movement, m AS sum_movement_count
FROM fr"""

MEASUREMENT_POINTS_SQL = """
SELECT device_id AS major_key, property_measured AS minor_key, "timestamp" AS ts, value,
       false AS is_gap_fill
FROM device_readings WHERE property_measured IS NOT NULL AND value IS NOT NULL"""

LATEST_POINT_SQL = "WITH " + POINT_CTE + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, property_measured, b
                               ORDER BY ts DESC, value DESC) AS rn FROM p) t
WHERE rn = 1"""
