"""Merging metric sets, sequences, snapshots, examples and record files."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ticksmith.operators.bars import tumbling_bars
from ticksmith.operators.merge import merge_metric_sets
from ticksmith.operators.sequences import bar_sequences
from ticksmith.sinks.records import frame_record, read_records

T0 = datetime(2000, 1, 1, tzinfo=timezone.utc)
KEYS = ["major_key", "minor_key"]


def bars_df(spark, rows, width):
    data = [(maj, mi, T0 + timedelta(seconds=s), float(v)) for maj, mi, s, v in rows]
    pts = spark.createDataFrame(data, "major_key string, minor_key string, ts timestamp, value double")
    return tumbling_bars(pts, KEYS, width)


def test_merge_collapses_equal_and_fails_on_conflict(spark):
    base = spark.createDataFrame([("k", "m", T0, 1.0, 1.0, 1, True, False)],
                                 "major_key string, minor_key string, window_start timestamp, A double, "
                                 "B double, data_point_count bigint, has_gap_fill boolean, "
                                 "is_all_gap_fill boolean")
    other = spark.createDataFrame([("k", "m", T0, 1.0, 1.0, False)],
                                  "major_key string, minor_key string, window_start timestamp, B double, "
                                  "C double, has_gap_fill boolean")
    (r,) = merge_metric_sets(base, [other], KEYS).collect()
    assert (r.A, r.B, r.C, r.has_gap_fill) == (1.0, 1.0, 1.0, True)
    bad = spark.createDataFrame([("k", "m", T0, 2.0)],
                                "major_key string, minor_key string, window_start timestamp, B double")
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_metric_sets(base, [bad], KEYS).collect()


def test_partial_spans(spark):
    bars = bars_df(spark, [("k", "m", s, s) for s in (0, 1, 2)], 1)
    seqs = bar_sequences(bars, KEYS, 3, 1, ["window_start", "last_value"]).collect()
    starts = sorted(int((r.span_start.replace(tzinfo=timezone.utc) - T0).total_seconds()) for r in seqs)
    assert starts == [-2, -1, 0, 1, 2]
    full = [r for r in seqs if r.bar_count == 3][0]
    assert [b.last_value for b in full.bars] == [0, 1, 2]


def test_record_framing():
    blobs = [b"", b"abc", bytes(range(256))]
    data = b"".join(frame_record(b) for b in blobs)
    assert [(p, ok) for p, ok in read_records(data)] == [(b, True) for b in blobs]
    corrupt = bytearray(data)
    corrupt[14] ^= 1
    assert not all(ok for _, ok in read_records(bytes(corrupt)))
