"""Rows that a job can't use, kept with their input and the reason."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ticksmith.session import run_folder

log = logging.getLogger(__name__)


def set_aside(dead_letters: DataFrame, name: str, table: str | None = None) -> int:
    """Append dead letters to a Parquet table, log how many there are, and return that number.

    They are counted while they are written.  Without ``table`` they go to a new
    folder in the checkpoint folder, named after the job.
    """
    table = table or run_folder(dead_letters.sparkSession, f"dead-letters-{name}")
    counted = Observation()
    dead_letters.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(table)
    n = counted.get.get("n", 0)
    log.warning("%s: %d dead letters in %s", name, n, table)
    return n
