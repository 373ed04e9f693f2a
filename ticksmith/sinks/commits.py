"""Tables that grow or change by whole commits.

Every write goes to a folder of its own.  It becomes part of the table when one
small file names that folder in the commit log, so a write that stops half-way is
never seen, and repeating it leaves each row once.  Nothing is deleted: a later
commit of the same part hides the earlier one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "part string, at bigint, folder string"


def commit_log(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds each part of a table now; none for a table without commits."""
    try:
        log = spark.read.schema(LOG).parquet(f"{table.rstrip('/')}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.part: r.folder for r in log.groupBy("part").agg(F.max_by("folder", F.struct("at", "folder")).alias("folder")).collect()}


def commit(df: DataFrame, table: str, part: str, replace: bool = False, fmt: str = "parquet") -> None:
    """Write ``df`` as one part of a table, such as a batch or a day.

    A part that is there already stays as it is, unless it is to be replaced.
    ``fmt`` can be text, for messages that another system picks up.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    if not replace and part in commit_log(spark, table):
        return
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{table}/{folder}")
    spark.createDataFrame([(part, time.time_ns(), folder)], LOG).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def replace_parts(df: DataFrame, table: str, column: str, parts: Sequence[int]) -> None:
    """Write several parts at once, each in place of the one before; ``column`` holds the part of each row.

    All parts change together.  One without rows becomes empty.
    """
    spark, table, folder = df.sparkSession, table.rstrip("/"), f"rows-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(f"{table}/{folder}")
    written = {r[0] for r in spark.read.schema(df.schema).parquet(f"{table}/{folder}").select(column).distinct().collect()}
    log = [(str(p), time.time_ns(), f"{folder}/{column}={p}" if p in written else "") for p in parts]
    spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def read_commits(spark: SparkSession, table: str, schema: StructType | str, parts: Sequence[str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """The rows of a table, or of some of its parts."""
    folders = [folder for part, folder in commit_log(spark, table).items() if folder and (parts is None or part in parts)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load([f"{table.rstrip('/')}/{f}" for f in folders])
