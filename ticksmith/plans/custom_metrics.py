"""Jobs showing the extension points on the device measurement feed.

Each job plugs a user-defined piece into the standard pipeline: a mergeable
bar aggregate, a trailing metric over the lookback frame, a multi-stage
metric with hidden helper columns, and a rule applied after merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.custom import MultiStageMetric, apply_rules, bars_with_metric
from ticksmith.operators.indicators import FrameContext, trailing_metrics
from ticksmith.plans.bar_outputs import merged_device_bars
from ticksmith.plans.device_metrics import (BAR_FRAME_CTES, BAR_WIDTH_S, DEVICE_KEYS, LOOKBACK_S, POINT_CTE, POINT_KEYS,
                                            device_bars, device_points)

_RENAME = {"major_key": "device_id", "minor_key": "property_measured"}


def custom_bar_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with two user aggregates: the sum of squared values and the
    number of negative readings."""
    extra = {"sum_of_squares": F.sum(F.col("value") * F.col("value")),
             "negative_count": F.count_if(F.col("value") < 0)}
    bars = tumbling_bars(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S, extra=extra)
    return bars.withColumnsRenamed(_RENAME).select(
        *DEVICE_KEYS, "window_start", "sum_value", "data_point_count", "sum_of_squares", "negative_count")


def frame_range(ctx: FrameContext) -> dict[str, Column]:
    """A user trailing metric: spread and mean of last values in the frame."""
    x = F.col("last_value")
    return {"frame_range": F.max(x).over(ctx.frame) - F.min(x).over(ctx.frame),
            "frame_mean_last": F.avg(x).over(ctx.frame)}


def custom_trailing_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute spread and mean of bar last values, beside the built-in SMA."""
    m = trailing_metrics(device_bars(spark, data_dir), DEVICE_KEYS, BAR_WIDTH_S, LOOKBACK_S,
                         ["simple_moving_average"], custom={"frame_range": frame_range})
    return m.select(*DEVICE_KEYS, "window_start", "simple_moving_average", "sum_movement_count",
                    "frame_range", "frame_mean_last")


def _bar_deviation(bars: DataFrame) -> DataFrame:
    n = F.col("data_point_count")
    mean = F.col("sum_value") / n
    return (bars.where(n >= 2)
            .withColumn("bar_std_dev", F.sqrt("_variance"))
            .withColumn("coefficient_of_variation",
                        F.when(mean != 0, F.col("bar_std_dev") / F.abs(mean))))


def bar_deviation_metric() -> MultiStageMetric:
    """Within-bar deviation: needs the variance, which it then hides."""
    return MultiStageMetric(
        name="coefficient_of_variation",
        bar_aggregates={"_variance": F.var_pop("value")},
        compute=_bar_deviation,
        hidden=["_variance"],
    )


def custom_multistage_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-bar deviation and coefficient of variation for bars of two or
    more points; the variance they come from is hidden."""
    out = bars_with_metric(device_points(spark, data_dir), POINT_KEYS, BAR_WIDTH_S,
                           bar_deviation_metric())
    return out.withColumnsRenamed(_RENAME).select(
        *DEVICE_KEYS, "window_start", "data_point_count", "bar_std_dev", "coefficient_of_variation")


def band_breach(bars: DataFrame) -> DataFrame:
    """A post rule: flag bars whose last value leaves the SMA ± 2σ band."""
    upper = F.col("simple_moving_average") + 2 * F.col("standard_deviation")
    lower = F.col("simple_moving_average") - 2 * F.col("standard_deviation")
    return bars.withColumn("band_breach", (F.col("last_value") > upper) | (F.col("last_value") < lower))


def custom_post_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars after a user rule that flags band breaches."""
    out = apply_rules(merged_device_bars(spark, data_dir), [band_breach])
    return out.select(*DEVICE_KEYS, "window_start", "last_value", "simple_moving_average",
                      "standard_deviation", "band_breach")


# Reference SQL (DuckDB), on the bar and frame definitions of the device metric SQL.
CUSTOM_BARS_SQL = "WITH " + POINT_CTE + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start, sum(value) AS sum_value, count(*) AS data_point_count,
       sum(value * value) AS sum_of_squares, count(*) FILTER (value < 0) AS negative_count
FROM p GROUP BY device_id, property_measured, b"""

FRAME_RANGE_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT j.device_id, j.property_measured, to_timestamp(j.b * 60) AS window_start,
       sum(i.sum_value) / sum(i.data_point_count) AS simple_moving_average, count(*) AS sum_movement_count,
       max(i.last_value) - min(i.last_value) AS frame_range, avg(i.last_value) AS frame_mean_last
FROM bars j JOIN bars i ON i.device_id = j.device_id AND i.property_measured = j.property_measured AND i.b BETWEEN j.b - 9 AND j.b
GROUP BY j.device_id, j.property_measured, j.b"""

BAR_DEVIATION_SQL = "WITH " + POINT_CTE + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start, count(*) AS data_point_count,
       stddev_pop(value) AS bar_std_dev, CASE WHEN avg(value) <> 0 THEN stddev_pop(value) / abs(avg(value)) END AS coefficient_of_variation
FROM p GROUP BY device_id, property_measured, b HAVING count(*) >= 2"""

BAND_BREACH_SQL = "WITH " + BAR_FRAME_CTES + """
SELECT device_id, property_measured, to_timestamp(b * 60) AS window_start, last_value, fs / fc AS simple_moving_average,
       sd AS standard_deviation, abs(last_value - fs / fc) > 2 * sd AS band_breach
FROM bars JOIN fr USING (device_id, property_measured, b)"""
