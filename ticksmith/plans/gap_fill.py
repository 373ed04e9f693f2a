"""Gap-fill jobs over the device measurement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.time import ts_literal
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.gapfill import gap_fill
from ticksmith.operators.indicators import trailing_metrics
from ticksmith.plans.device_metrics import BAR_WIDTH_S, LOOKBACK_S, POINT_KEYS, device_points

DAY_START = "2026-03-02T00:00:00Z"
DAY_END = "2026-03-03T00:00:00Z"
WARM_UP_END = "2026-03-02T06:00:00Z"
# Series whose fills are zero instead of the held value: an empty device id
# matches every device.
DEFAULT_EXCLUSIONS = [("", "temperature"), ("FT-900-0001", "density")]


def _as_device(df: DataFrame) -> DataFrame:
    return df.select(F.col("major_key").alias("device_id"), F.col("minor_key").alias("property_measured"),
                     "ts", "value", "is_gap_fill")


def day_points(spark: SparkSession, data_dir: str, day_start: str = DAY_START,
               day_end: str = DAY_END) -> DataFrame:
    """Device points of one day, ``[day_start, day_end)``; pushed to the scan."""
    p = device_points(spark, data_dir)
    return p.where((F.col("ts") >= ts_literal(day_start)) & (F.col("ts") < ts_literal(day_end)))


def gap_fill_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero fills for up to two empty minutes after each real point."""
    return _as_device(gap_fill(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S, ttl_s=120))


def gap_fill_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day backfill: hold the last value in every empty minute up to the day's end."""
    return _as_device(gap_fill(day_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S,
                               stop=DAY_END, hold=True))


def gap_fill_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold fills for two minutes; excluded series get zero fills."""
    return _as_device(gap_fill(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S, ttl_s=120,
                               hold=True, exclusions=DEFAULT_EXCLUSIONS))


def gap_fill_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-day hold backfill, keeping only rows after the warm-up period."""
    return _as_device(gap_fill(day_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S,
                               stop=DAY_END, hold=True, start=WARM_UP_END))


def gap_filled_device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars over hold-filled points: SMA on real points, deviation on held last values."""
    filled = gap_fill(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S, ttl_s=120, hold=True)
    bars = tumbling_bars(filled, POINT_KEYS, BAR_WIDTH_S)
    m = trailing_metrics(bars, POINT_KEYS, BAR_WIDTH_S, LOOKBACK_S,
                         ["simple_moving_average", "standard_deviation"])
    return m.select(F.col("major_key").alias("device_id"), F.col("minor_key").alias("property_measured"),
                    "window_start", "is_all_gap_fill", "sum_value", "simple_moving_average",
                    "standard_deviation")


# Reference SQL (DuckDB) for the two-minute zero fill: each occupied minute
# fills up to two following empty minutes before the next occupied one.
GAP_FILL_TTL_SQL = """
WITH p AS (SELECT device_id, property_measured, "timestamp" AS ts, value
           FROM device_readings WHERE property_measured IS NOT NULL AND value IS NOT NULL),
occ AS (SELECT DISTINCT device_id, property_measured, epoch_us(ts) // 60000000 AS b FROM p),
nx AS (SELECT *, lead(b) OVER (PARTITION BY device_id, property_measured ORDER BY b) AS nb FROM occ),
f AS (SELECT device_id, property_measured, b + k AS fb
      FROM nx, range(1, 3) r(k) WHERE b + k < coalesce(nb, b + 3))
SELECT device_id, property_measured, ts, value, false AS is_gap_fill FROM p
UNION ALL
SELECT device_id, property_measured, to_timestamp((fb + 1) * 60) - INTERVAL 1 MILLISECOND, 0.0, true FROM f
"""


def gap_fill_ttl_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-minute zero fills over the one-day range of the feed."""
    return _as_device(gap_fill(day_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S, ttl_s=120))


def _fill_sql(day_only: bool, limit: str, value: str, after: str | None = None) -> str:
    """DuckDB SQL for real points plus fills: ``limit`` is the last fill
    window in terms of ``b`` (the occupied window), ``value`` the fill value
    in terms of ``x`` (the seed value) and the series columns."""
    day = ("AND \"timestamp\" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' "
           "AND \"timestamp\" < TIMESTAMPTZ '2026-03-03 00:00:00+00'") if day_only else ""
    where = f"WHERE ts > TIMESTAMPTZ '{after}'" if after else ""
    return f"""
WITH p AS (SELECT device_id, property_measured, "timestamp" AS ts, value,
                  epoch_us("timestamp") // 60000000 AS b
           FROM device_readings WHERE property_measured IS NOT NULL AND value IS NOT NULL {day}),
seed AS (SELECT device_id, property_measured, b, value AS x FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id, property_measured, b
                                        ORDER BY ts DESC, value DESC) AS rn FROM p) t WHERE rn = 1),
nx AS (SELECT *, lead(b) OVER (PARTITION BY device_id, property_measured ORDER BY b) AS nb FROM seed),
f AS (SELECT device_id, property_measured, x,
             unnest(range(b + 1, least(coalesce(nb - 1, {limit}), {limit}) + 1)) AS fb FROM nx),
u AS (SELECT device_id, property_measured, ts, value, false AS is_gap_fill FROM p
      UNION ALL
      SELECT device_id, property_measured, to_timestamp((fb + 1) * 60) - INTERVAL 1 MILLISECOND,
             {value}, true FROM f)
SELECT * FROM u {where}
"""


# Reference SQL (DuckDB) for the fill variants.
GAP_FILL_STOP_SQL = _fill_sql(True, "29541599", "x")
GAP_FILL_EXCLUSIONS_SQL = _fill_sql(
    False, "b + 2",
    "CASE WHEN property_measured = 'temperature' OR (device_id = 'FT-900-0001' "
    "AND property_measured = 'density') THEN 0.0 ELSE x END")
GAP_FILL_AFTER_START_SQL = _fill_sql(True, "29541599", "x", after="2026-03-02 06:00:00+00")

GAP_FILLED_METRICS_SQL = "WITH filled AS (" + _fill_sql(False, "b + 2", "x") + """),
fp AS (SELECT *, epoch_us(ts) // 60000000 AS b FROM filled),
ranked AS (SELECT *, row_number() OVER (PARTITION BY device_id, property_measured, b
                                        ORDER BY ts DESC, value DESC) AS rl FROM fp),
bars AS (SELECT device_id, property_measured, b, sum(value) AS sum_value,
                sum(CASE WHEN NOT is_gap_fill THEN value ELSE 0 END) AS real_sum,
                count(*) FILTER (WHERE NOT is_gap_fill) AS cnt,
                max(CASE WHEN rl = 1 THEN value END) AS last_value
         FROM ranked GROUP BY device_id, property_measured, b),
fr AS (SELECT j.device_id, j.property_measured, j.b, any_value(j.cnt) AS own_cnt,
              any_value(j.sum_value) AS sum_value, sum(i.real_sum) AS fs, sum(i.cnt) AS fc,
              stddev_pop(i.last_value) AS sd
       FROM bars j JOIN bars i ON i.device_id = j.device_id AND i.property_measured = j.property_measured
            AND i.b BETWEEN j.b - 9 AND j.b
       GROUP BY j.device_id, j.property_measured, j.b)
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start, own_cnt = 0 AS is_all_gap_fill,
       sum_value, CASE WHEN fc = 0 THEN 0.0 ELSE fs / fc END AS simple_moving_average,
       sd AS standard_deviation
FROM fr"""
