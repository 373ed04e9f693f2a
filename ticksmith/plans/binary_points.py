"""Jobs over binary point frames: decode, validate, split by type, present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators.export import nested_point_rows
from ticksmith.session import use_utc
from ticksmith.sinks.dead_letters import set_aside
from ticksmith.sources.binary_points import POINT_COLUMNS, decode_frames, valid_points, with_rejection
from ticksmith.sources.tables import read_messages


def checked_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated frames, decoded, with the first failed check (or null)."""
    use_utc(spark)
    return with_rejection(decode_frames(read_messages(spark, data_dir, "point_frames", id_col="frame_id")))


def binary_point_job(spark: SparkSession, data_dir: str, dead_letters: str | None = None) -> DataFrame:
    """Validated points of well-formed frames; rejected frames go to the table ``dead_letters``."""
    checked = checked_frames(spark, data_dir)
    set_aside(point_dead_letters(checked), "points", dead_letters)
    pts = valid_points(checked)
    return pts.select(*POINT_COLUMNS).withColumn(
        "metadata", F.coalesce("metadata", F.create_map().cast("map<string,string>")))


def point_dead_letters(checked: DataFrame) -> DataFrame:
    """Rejected frames with their bytes, reason and receive time."""
    return checked.where(F.col("reason").isNotNull()).select(
        "frame_id", F.col("data").alias("input_data"), F.col("reason").alias("error_message"),
        F.col("received_time").alias("ts"))


def point_validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames dropped by validation with the first failing reason."""
    return checked_frames(spark, data_dir).where(F.col("reason").isNotNull()).select("frame_id", "reason")


def split_points_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value type of each well-formed frame that carries a value."""
    d = checked_frames(spark, data_dir)
    return d.where(F.col("well_formed") & F.col("has_data")).select("frame_id", "value_type")


def nested_point_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated points as rows mirroring the point message layout."""
    pts = valid_points(checked_frames(spark, data_dir))
    return nested_point_rows(pts)
