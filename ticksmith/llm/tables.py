"""Tables that corpus operators write on their way, and text defaults."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read the finished columns instead of computing them
    again, and a lost executor costs only the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_arrays(df: DataFrame, *kinds: type) -> list[np.ndarray]:
    """Columns of numbers of a table whose size is bounded, as arrays of the given types.

    They travel as bytes, which takes the driver far less memory than rows.
    """
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch[c].to_numpy().astype(kind).tobytes()], pa.binary())
                                              for c, kind in zip(names, kinds)], names)

    rows = df.mapInArrow(run, ", ".join(f"`{c}` binary" for c in names)).collect()
    return [np.frombuffer(b"".join(bytes(r[i]) for r in rows), kind) for i, kind in enumerate(kinds)]


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The document table of a data folder, with the given columns only."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))
