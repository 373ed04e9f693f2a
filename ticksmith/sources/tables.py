"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str, name: str,
                  id_col: str = "message_id") -> DataFrame:
    """A message table with redelivered copies removed.

    Redelivery repeats a whole row, so one row per message id is kept.  This
    is a shuffle on the message id, which is evenly spread by construction.
    """
    return read_table(spark, data_dir, name).dropDuplicates([id_col])
