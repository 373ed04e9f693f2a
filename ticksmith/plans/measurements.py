"""The measurement feed as a clean table, and forecasts of its series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.time import bar_index, to_micros, width_micros
from ticksmith.operators.indicators import FrameContext, trailing_metrics
from ticksmith.operators.ordered import with_neighbour
from ticksmith.plans.device_metrics import BAR_WIDTH_S, DEVICE_KEYS, day_bars
from ticksmith.session import run_folder, use_utc
from ticksmith.sinks.commits import read_commits, replace_parts
from ticksmith.sinks.dead_letters import set_aside
from ticksmith.sources.tables import read_table

KEY = ["device_id", "property_measured", "timestamp"]
MEASUREMENTS = ("device_id string, property_measured string, timestamp timestamp, value double, units_of_measurement string, "
                "device_version string, ingest_time timestamp")
DAY_S = 86_400
LEARN_UNTIL = "2026-03-02T18:00:00Z"
FRAMES = (10, 60)
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def checked_measurements(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings with their property in lower case and without outer white space, and dead letters."""
    cleaned = F.lower(F.regexp_replace("property_measured", r"(?U)^\s+|\s+$", ""))
    reason = (F.when(F.coalesce(cleaned, F.lit("")) == "", "missing property")
              .when(F.col("value").isNull() | F.isnan("value"), "missing value")
              .when(F.col("timestamp") > F.col("ingest_time"), "measured after it arrived"))
    dead = readings.withColumn("error_message", reason).where("error_message is not null").select(
        F.to_json(F.struct(*readings.columns)).alias("input_data"), "error_message", F.col("ingest_time").alias("ts"))
    return readings.where(reason.isNull()).withColumn("property_measured", cleaned), dead


def newest_measurements(measurements: DataFrame) -> DataFrame:
    """One row per measurement: the one that arrived last, then the greatest value, unit and version."""
    rest = ["ingest_time", "value", "units_of_measurement", "device_version"]
    newest = measurements.groupBy(*KEY).agg(F.max(F.struct(*rest)).alias("m")).select(*KEY, "m.*")
    return newest.select("device_id", "property_measured", "timestamp", *rest[1:], "ingest_time")


def merge_measurements(readings: DataFrame, table: str, dead_letters: str | None = None) -> int:
    """Merge a portion of the feed into a measurement table, and return how many readings were set aside.

    The table is stored by day.  Only days that the portion touches are written
    again, and all of them change at once.  Any order of portions gives the same
    table, and so does a portion that comes twice.
    """
    spark = readings.sparkSession
    good, dead = checked_measurements(readings)
    rejected = set_aside(dead, "measurements", dead_letters)
    days = sorted(r[0] for r in good.select(bar_index("timestamp", DAY_S)).distinct().collect())
    if days:
        stored = read_commits(spark, table, MEASUREMENTS, [str(d) for d in days])
        merged = newest_measurements(stored.unionByName(good.select(*stored.columns)))
        replace_parts(merged.withColumn("day", bar_index("timestamp", DAY_S)), table, "day", days)
    return rejected


def measurement_merge_job(spark: SparkSession, data_dir: str, table: str | None = None, dead_letters: str | None = None) -> DataFrame:
    """Merge the measurement feed into ``table`` (a new one if not given) and return what it then holds."""
    use_utc(spark)
    table = table or run_folder(spark, "measurements")
    merge_measurements(read_table(spark, data_dir, "device_readings"), table, dead_letters)
    return read_commits(spark, table, MEASUREMENTS)


def forecast_bars(bars: DataFrame, learn_until: str) -> DataFrame:
    """Forecast each bar's last value from the bars before it.

    A forecast lies between the mean of a series' recent bars and its newest value.
    How many bars count as recent, and how far to go, is learned for each series:
    the pair with the least absolute error before ``learn_until``.  A series without
    bars to learn from repeats its newest value.  Rows are the bars from then on
    that have an earlier one.
    """
    known = F.when(~F.isnan("last_value"), F.col("last_value"))

    def means(frame: FrameContext) -> dict[str, Column]:
        return {f"mean_{n}": F.avg(known).over(frame.ordered.rangeBetween(1 - n, 0)) for n in FRAMES}

    seen = trailing_metrics(bars.select(*DEVICE_KEYS, "bar", "window_start", "last_value"), DEVICE_KEYS, BAR_WIDTH_S,
                            max(FRAMES) * BAR_WIDTH_S, [], custom={"means": means})
    used = ["last_value", *[f"mean_{n}" for n in FRAMES]]
    rows = with_neighbour(seen, DEVICE_KEYS, ["bar"], F.floor(F.col("bar") / (DAY_S // BAR_WIDTH_S)), used, "prev").where(
        "prev_last_value is not null")
    guesses = F.array(*[F.coalesce(F.col(f"prev_mean_{n}") * (1 - w) + F.col("prev_last_value") * w, "prev_last_value")
                        for n in FRAMES for w in WEIGHTS])
    rows = rows.select(*DEVICE_KEYS, "bar", "window_start", F.col("last_value").alias("actual"), guesses.alias("guesses"))

    start = to_micros(learn_until) // width_micros(BAR_WIDTH_S)
    errors = [F.sum(F.abs(F.col("guesses")[i] - F.col("actual"))) for i in range(len(FRAMES) * len(WEIGHTS))]
    learned = rows.where((F.col("bar") < start) & ~F.isnan("actual")).groupBy(*DEVICE_KEYS).agg(F.array(*errors).alias("errors")).select(
        *DEVICE_KEYS, F.array_position("errors", F.array_min("errors")).cast("int").alias("best"))
    best = F.coalesce("best", F.lit(len(FRAMES) * len(WEIGHTS)))
    return rows.where(F.col("bar") >= start).join(learned, DEVICE_KEYS, "left").select(
        *DEVICE_KEYS, "window_start", "actual", F.element_at("guesses", best).alias("forecast"))


def reading_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-minute forecasts for the evening of a day, learned from the hours before."""
    use_utc(spark)
    return forecast_bars(day_bars(spark, data_dir), LEARN_UNTIL)


# Reference SQL (DuckDB).
MEASUREMENTS_SQL = r"""
SELECT device_id, lower(regexp_replace(property_measured, '^\s+|\s+$', '', 'g')) AS property_measured, "timestamp", value,
       units_of_measurement, device_version, ingest_time
FROM device_readings WHERE trim(property_measured) <> '' AND NOT isnan(value) AND "timestamp" <= ingest_time
QUALIFY row_number() OVER (PARTITION BY device_id, lower(regexp_replace(property_measured, '^\s+|\s+$', '', 'g')), "timestamp"
                           ORDER BY ingest_time DESC, value DESC, units_of_measurement DESC NULLS LAST, device_version DESC NULLS LAST) = 1"""
