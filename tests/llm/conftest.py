"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import pytest
from ticksmith.session import run_folder


@pytest.fixture
def folder(spark):
    """Writes rows as a table of a new data folder and returns the folder."""
    def write(name: str, rows: list[tuple], schema: str, path: str | None = None) -> str:
        path = path or run_folder(spark, "corpus")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
        return path

    return write
