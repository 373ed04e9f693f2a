"""Generating integer ranges as rows without building one huge array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _blocks(lo: Column, hi: Column, block: int) -> Column:
    """Block numbers ``0..(hi - lo) // block`` (empty when hi < lo)."""
    n_blocks = F.floor((hi - lo) / F.lit(block)).cast("long")
    return F.when(hi >= lo, F.sequence(F.lit(0).cast("long"), n_blocks)).otherwise(
        F.array().cast("array<bigint>"))


def explode_range(df, lo: str, hi: str, out: str, block: int = 4096):
    """Rows of ``df`` repeated once per integer in ``[lo, hi]`` (column ``out``).

    A first explode yields block numbers and a second the values of each
    block, so a very long gap never materialises as one giant array in a row.
    """
    b = F.lit(block)
    blocks = df.withColumn("_blk", F.explode(_blocks(F.col(lo), F.col(hi), block)))
    start = F.col(lo) + F.col("_blk") * b
    end = F.least(F.col(hi), start + b - 1)
    return blocks.withColumn(out, F.explode(F.sequence(start, end))).drop("_blk")
