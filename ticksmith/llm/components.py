"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); the component is its smallest node.

    Each round links all neighbours of a node to the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing changes.  The
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Done when every node has one link, and none of their ends has a link of its own.
        ends = new.select(F.col("b").alias("a")).distinct()
        open_rows = new.groupBy("a").count().where("count > 1").select("a").unionByName(new.join(ends, "a", "left_semi").select("a"))
        if open_rows.isEmpty():
            break
        links = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
