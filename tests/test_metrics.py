"""Bars and trailing metrics: hand-computed cases and reference SQL."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.indicators import resolve_metrics, trailing_metrics
from ticksmith.plans import device_metrics as dm
from ticksmith.session import run_folder
from ticksmith.sinks.commits import commit, read_commits

T0 = datetime(2000, 1, 1, tzinfo=timezone.utc)
KEYS = ["major_key", "minor_key"]


def points(spark, rows):
    """rows: (minor, value, seconds after T0, is_gap_fill)."""
    data = [("Key-A", m, T0 + timedelta(seconds=s), float(v), f) for m, v, s, f in rows]
    return spark.createDataFrame(data, "major_key string, minor_key string, ts timestamp, value double, "
                                       "is_gap_fill boolean")


def metrics_at(spark, rows, names, width=5, lookback=15, bar_start=10, **kw):
    bars = tumbling_bars(points(spark, rows), KEYS, width)
    out = trailing_metrics(bars, KEYS, width, lookback, names, **kw)
    got = out.where(F.col("window_start") == F.lit(T0 + timedelta(seconds=bar_start))).collect()
    return {r["minor_key"]: r for r in got}


def test_one_bar(spark):
    bars = tumbling_bars(points(spark, [("m", 1, 0, False), ("m", 2, 5, False), ("m", 3, 10, False)]),
                         KEYS, 30).collect()
    (b,) = bars
    assert (b.first_value, b.last_value, b.min_value, b.max_value, b.sum_value, b.data_point_count) == \
        (1, 3, 1, 3, 6, 3)
    assert b.first_ts == T0.replace(tzinfo=None) and not b.has_gap_fill and not b.is_all_gap_fill


def test_all_fill_bar_and_ties(spark):
    (b,) = tumbling_bars(points(spark, [("m", 1, 0, True), ("m", 2, 10, True)]), KEYS, 30).collect()
    assert (b.first_value, b.last_value, b.data_point_count, b.has_gap_fill, b.is_all_gap_fill) == \
        (1, 2, 0, True, True)
    # Tied times: first takes the smallest value, last the largest.
    (t,) = tumbling_bars(points(spark, [("m", 5, 3, False), ("m", 2, 3, False), ("m", 9, 3, False)]),
                         KEYS, 30).collect()
    assert (t.first_value, t.last_value) == (2, 9)


GOLDEN_ROWS = [("MKey-a", 1, 1, False), ("MKey-a", 1, 2, False), ("MKey-a", 3, 5, False),
               ("MKey-a", 3, 5, False), ("MKey-a", 8, 11, False), ("MKey-a", 8, 12, False),
               ("MKey-b", 16, 3, False), ("MKey-b", 12, 7, False), ("MKey-b", 8, 10, False),
               ("MKey-c", 12, 4, False), ("MKey-c", 12, 9, False), ("MKey-c", 12, 14, False)]


def test_moving_average_deviation_bands(spark):
    got = metrics_at(spark, GOLDEN_ROWS, ["sma", "ema", "stddev", "bollinger_bands_sma"], alpha=0.5)
    assert got["MKey-a"].simple_moving_average == pytest.approx(4)
    assert got["MKey-b"].simple_moving_average == pytest.approx(12)
    assert got["MKey-a"].exponential_moving_average == pytest.approx(5.571, abs=1e-3)
    assert got["MKey-b"].exponential_moving_average == pytest.approx(10.2857, abs=1e-4)
    assert got["MKey-c"].exponential_moving_average == pytest.approx(12)
    assert got["MKey-a"].standard_deviation == pytest.approx(2.9439202888, abs=1e-9)
    assert got["MKey-b"].standard_deviation == pytest.approx(3.2659863237, abs=1e-9)
    assert got["MKey-c"].standard_deviation == 0
    assert got["MKey-a"].bb_upper_band_sma == pytest.approx(9.8878405776, abs=1e-9)
    assert got["MKey-b"].bb_bottom_band_sma == pytest.approx(5.4680273526, abs=1e-9)


@pytest.mark.parametrize("values,up,down,rs,rsi", [
    ((1, 4, 7), 6, 0, 0, 100), ((0, 12, 6), 12, -6, 2, 66.6667), ((7, 4, 1), 0, -6, 100, 0)])
def test_rsi_cases(spark, values, up, down, rs, rsi):
    rows = [("m", v, 5 * i, False) for i, v in enumerate(values)]
    r = metrics_at(spark, rows, ["rsi"])["m"]
    assert (r.sum_up_movement, r.sum_down_movement) == (up, down)
    assert r.relative_strength == pytest.approx(rs)
    assert r.relative_strength_indicator == pytest.approx(rsi, abs=1e-4)
    assert 0 <= r.relative_strength_indicator <= 100


@pytest.mark.parametrize("values,expected", [
    ((1, 3, 8), (0, 1.0986, 0.9808)), ((16, 12, 8), (0, -0.2877, -0.4055)),
    ((12, 12, 12), (0, 0, 0)), ((0, 12, 0), (0, 0, 0))])
def test_log_return(spark, values, expected):
    rows = [("m", v, 5 * i, False) for i, v in enumerate(values)]
    bars = tumbling_bars(points(spark, rows), KEYS, 5)
    got = [r.log_rtn for r in trailing_metrics(bars, KEYS, 5, 15, ["log_return"]).orderBy("bar").collect()]
    assert got == pytest.approx(list(expected), abs=1e-4)


def test_frame_ignores_bars_outside_and_missing_bars_shrink_it(spark):
    # Bars at 0, 5 and 25: the frame of 25 (lookback 15) holds only itself.
    rows = [("m", 1, 0, False), ("m", 10, 5, False), ("m", 4, 25, False)]
    bars = tumbling_bars(points(spark, rows), KEYS, 5)
    out = {r.bar: r for r in trailing_metrics(bars, KEYS, 5, 15, ["rsi", "log_return"]).collect()}
    last = out[max(out)]
    assert last.sum_movement_count == 1 and last.sum_up_movement == 0 and last.log_rtn == 0


def test_unknown_metric_fails_before_reading():
    with pytest.raises(ValueError):
        resolve_metrics(["simple_moving_average", "no_such_metric"])


def test_chunking_does_not_change_results(spark, sf_tiny):
    bars = dm.device_bars(spark, sf_tiny)
    names = ["sma", "ema", "stddev", "rsi", "log_return"]
    a = trailing_metrics(bars, dm.DEVICE_KEYS, 60, 600, names, alpha=0.5, chunk_s=600)
    b = trailing_metrics(bars, dm.DEVICE_KEYS, 60, 600, names, alpha=0.5, chunk_s=None)
    cols = ["device_id", "property_measured", "bar", "simple_moving_average", "exponential_moving_average",
            "standard_deviation", "relative_strength_indicator", "log_rtn", "sum_movement_count"]
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)


def test_device_metrics_job_matches_sql(spark, sf_small):
    n = assert_same(dm.device_metrics_job(spark, sf_small), duck(sf_small), dm.DEVICE_SMA_RSI_SQL)
    assert n > 0


def test_batch_metrics_stay_in_the_jvm(spark, sf_tiny):
    plan = dm.device_metrics_job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(property_measured), IsNotNull(value)]" in plan


def test_backfill_replaces_only_its_day(spark, sf_tiny):
    table = run_folder(spark, "metric-table")
    # Made-up rows already in the table: one from the day before and a stale
    # one for the day being backfilled.
    for day in (1, 2):
        commit(spark.createDataFrame([("D", "p", datetime(2026, 3, day, 12, 1), 50.0, 1.0)], dm.METRIC_ROWS), table, f"2026-03-0{day}")

    def rows(*days: str) -> list[tuple]:
        return sorted(tuple(r) for r in read_commits(spark, table, dm.METRIC_ROWS, days or None).collect())

    dm.backfill_day(spark, sf_tiny, table, "2026-03-02")
    first = rows()
    dm.backfill_day(spark, sf_tiny, table, "2026-03-02")
    assert rows() == first
    assert len(rows("2026-03-01")) == 1 and not [r for r in rows("2026-03-02") if r[0] == "D"]
    expected = dm.device_metrics_job(spark, sf_tiny).where(
        "timestamp > '2026-03-02 00:00:00' and timestamp <= '2026-03-03 00:00:00'").count()
    assert len(rows("2026-03-02")) == expected
    # A day without readings becomes empty, whatever it held.
    dm.backfill_day(spark, sf_tiny, table, "2026-03-01")
    assert rows("2026-03-01") == []
