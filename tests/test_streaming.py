"""Streams equal batch: several micro-batches, out-of-order rows and a restart."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ticksmith.operators import events as ev
from ticksmith.operators.gapfill import gap_fill
from ticksmith.sinks import commits
from ticksmith.streaming import jobs

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
END = "2026-03-02T02:00:00Z"


def readings(spark):
    """Made-up readings of two devices over two hours, shuffled within 20 minutes."""
    rnd = random.Random(7)
    rows = []
    for dev, step in (("d1", 47), ("d2", 130)):
        t, version = 0, 1
        while t < 7000:
            if rnd.random() < 0.05:
                version += 1
            gap = step * (8 if rnd.random() < 0.1 else 1)
            rows.append((dev, T0 + timedelta(seconds=t), "p", float(rnd.randint(0, 9)), None, f"v{version}",
                         T0 + timedelta(seconds=t + rnd.randint(0, 1200))))
            t += gap
    return spark.createDataFrame(rows, jobs.READINGS_SCHEMA)


def run(spark, df, job, out_schema, key):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{base}/in"
    order = sorted(df.collect(), key=lambda r: r.ingest_time)
    size = len(order) // 4 + 1
    parts = [order[j:j + size] for j in range(0, len(order), size)]
    beat = (None, T0 + timedelta(hours=7), None, None, None, None, T0 + timedelta(hours=7))
    for phase, chunk in ((0, parts[:2]), (1, parts[2:] + [[beat]])):
        for rows in chunk:
            spark.createDataFrame(rows, jobs.READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        q = jobs.start_sink(job(jobs.file_stream(spark, landing, jobs.READINGS_SCHEMA)), f"{base}/out",
                            f"{base}/ck", keep=F.col(key).isNotNull())
        q.awaitTermination()
    return jobs.read_sink(spark, f"{base}/out", out_schema)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_version_stream_equals_batch(spark):
    df = readings(spark)
    got = run(spark, df, lambda s: jobs.version_stream(s), "device_id string, timestamp timestamp, "
              "old_version string, new_version string", "device_id")
    want = ev.version_changes(df)
    cols = ["device_id", "timestamp", "old_version", "new_version"]
    assert rows_of(got, cols) == rows_of(want, cols) and got.count() > 0


def test_silence_stream_equals_batch_and_fires_after_last_reading(spark):
    df = readings(spark)
    got = run(spark, df, lambda s: jobs.silence_stream(s, 30, END),
              "device_id string, timestamp timestamp, device_version string", "device_id")
    want = ev.silence_alerts(ev.reading_times(df.where("value is not null")), 30, END)
    cols = ["device_id", "timestamp", "device_version"]
    assert rows_of(got, cols) == rows_of(want, cols)
    assert got.agg(F.max("timestamp")).first()[0] == datetime(2026, 3, 2, 2, 0)


def test_gap_fill_stream_equals_batch(spark):
    df = readings(spark)
    got = run(spark, df, lambda s: jobs.gap_fill_stream(s, 60, 120), jobs.GAP_FILL_SCHEMA, "major_key")
    pts = df.select(F.col("device_id").alias("major_key"), F.col("property_measured").alias("minor_key"),
                    F.col("timestamp").alias("ts"), "value")
    want = gap_fill(pts, ["major_key", "minor_key"], 60, ttl_s=120)
    cols = ["major_key", "minor_key", "ts", "value", "is_gap_fill"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_a_batch_that_stopped_half_way_is_written_once(spark, tmp_path, monkeypatch):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    spark.range(5).coalesce(1).write.parquet(landing)

    def attempt():
        jobs.start_sink(jobs.file_stream(spark, landing, "id bigint"), table, checkpoint).awaitTermination()

    # The rows are written, but the log isn't: what a lost job leaves behind.
    with monkeypatch.context() as m:
        m.setattr(commits.time, "time_ns", lambda: 1 / 0)
        with pytest.raises(StreamingQueryException):
            attempt()
    assert list(tmp_path.glob("table/rows-*/*.parquet")) and jobs.read_sink(spark, table, "id bigint").count() == 0
    attempt()
    assert sorted(r.id for r in jobs.read_sink(spark, table, "id bigint").collect()) == [0, 1, 2, 3, 4]
