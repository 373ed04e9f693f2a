"""Gap fill: hand-computed windows and reference SQL."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from ticksmith.functions.time import bar_index
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.gapfill import fill_bars, gap_fill
from ticksmith.plans import gap_fill as gf

T0 = datetime(2000, 1, 1, tzinfo=timezone.utc)
KEYS = ["major_key", "minor_key"]


def pts(spark, seconds, minor="m"):
    return spark.createDataFrame([("Key-A", minor, T0 + timedelta(seconds=s), 5.0) for s in seconds],
                                 "major_key string, minor_key string, ts timestamp, value double")


def fills(df):
    rows = df.where("is_gap_fill").orderBy("ts").collect()
    return [(round((r.ts.replace(tzinfo=timezone.utc) - T0).total_seconds(), 3), r.value) for r in rows]


@pytest.mark.parametrize("seconds,opts,expected", [
    ([0, 1, 2, 3], {"ttl_s": 0, "hold": True}, []),
    ([0, 1, 3, 4], {"ttl_s": 1, "hold": True}, [(2.999, 5), (5.999, 5)]),
    ([0, 1, 4, 6], {"ttl_s": 1, "hold": True}, [(2.999, 5), (5.999, 5), (7.999, 5)]),
    ([0, 1, 4, 6], {"stop": T0 + timedelta(seconds=8), "hold": True},
     [(2.999, 5), (3.999, 5), (5.999, 5), (7.999, 5)]),
    ([0], {"ttl_s": 2, "hold": False}, [(1.999, 0), (2.999, 0)]),
    ([0], {"stop": T0 + timedelta(seconds=3), "hold": True}, [(1.999, 5), (2.999, 5)]),
])
def test_fill_windows(spark, seconds, opts, expected):
    assert fills(gap_fill(pts(spark, seconds), KEYS, 1, **opts)) == expected


def test_exclusion_by_minor_key_gives_zero(spark):
    out = gap_fill(pts(spark, [0, 1, 3, 4]), KEYS, 1, ttl_s=1, hold=True, exclusions=[("", "m")])
    assert fills(out)[0] == (2.999, 0)


def test_warm_up_suppression(spark):
    out = gap_fill(pts(spark, [0, 1, 4, 6]), KEYS, 1, stop=T0 + timedelta(seconds=8), hold=True,
                   start=T0 + timedelta(seconds=5))
    assert fills(out) == [(5.999, 5), (7.999, 5)]
    assert out.where(~F.col("is_gap_fill")).count() == 1


def test_long_gap_is_generated_in_blocks(spark):
    out = gap_fill(pts(spark, [0]), KEYS, 1, stop=T0 + timedelta(seconds=10_001), hold=True)
    assert out.where("is_gap_fill").count() == 10_000


def test_ttl_fill_matches_sql_and_never_shares_a_window(spark, sf_small):
    out = gf.gap_fill_ttl(spark, sf_small)
    assert_same(out, duck(sf_small), gf.GAP_FILL_TTL_SQL)
    w = out.withColumn("b", bar_index("ts", 60)).groupBy("device_id", "property_measured", "b") \
        .agg(F.bool_or("is_gap_fill").alias("f"), F.bool_or(~F.col("is_gap_fill")).alias("r"))
    assert w.where("f and r").count() == 0


def test_filled_bars_equal_bars_of_filled_points(spark):
    day = 86_400
    seconds = [0, 1, 1, 59, 60, 400, day - 61, day - 1, day + 130, day + 3_000, 2 * day - 1, 2 * day]
    rows = [(key, minor, T0 + timedelta(seconds=s + shift), value, 2.0)
            for key, minor, shift in (("A", "m", 0), ("A", "n", 30), (None, "m", 7_200), ("B", None, 7_200))
            for s, value in zip(seconds, [1.0, None, 3.0, 3.0, None, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0])]
    points = spark.createDataFrame(rows * 2, "major_key string, minor_key string, ts timestamp, value double, volume double")
    expected = tumbling_bars(gap_fill(points, KEYS, 60, ttl_s=300, hold=True), KEYS, 60, volume="volume")
    found = fill_bars(tumbling_bars(points, KEYS, 60, volume="volume"), KEYS, 60, 300)
    totals = [F.when(~F.col("is_all_gap_fill"), F.col(c)).alias(c) for c in ("price_vol", "sum_vol")]
    columns = [*KEYS, "bar", "window_start", "last_value", "is_all_gap_fill", *totals]
    assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, expected.select(*columns).collect()))
    assert fill_bars(tumbling_bars(points.limit(0), KEYS, 60, volume="volume"), KEYS, 60, 300).isEmpty()
