"""Tables that a stream extends by closed windows, against the batch operators over all rows that are in time."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.gapfill import gap_fill
from ticksmith.operators.lateness import arrival_lag
from ticksmith.plans.market import SERIES
from ticksmith.plans.market_metrics import metric_rows
from ticksmith.session import run_folder
from ticksmith.streaming import windows

DAY = datetime(2026, 3, 2)
READINGS = "device_id string, property_measured string, timestamp timestamp, value double, ingest_time timestamp"


def arrivals(seed: int, n: int, late_s: int) -> list[tuple[datetime, datetime]]:
    """(own time, time of arrival), in order of arrival; some arrive late, and some together."""
    dice = random.Random(seed)
    out = []
    for i in range(n):
        arrival = DAY + timedelta(seconds=dice.randrange(0, 40_000, 20))
        out.append((max(DAY, arrival - timedelta(seconds=dice.choice([1, 1, 1, 30, late_s // 2, late_s]))), arrival))
    return sorted(out, key=lambda x: x[1])


def lags(times) -> list[timedelta]:
    return [max([timedelta(0), *(t - ts for t, a in times if a < arrival)]) for ts, arrival in times]


def test_lag_equals_a_plain_search(spark):
    times = arrivals(1, 300, 9000)
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(times)], "id int, ts timestamp, at timestamp")
    found = {r.id: r.lag_us for r in arrival_lag(rows, "ts", "at", chunk_s=600).collect()}
    assert found == {i: lag // timedelta(microseconds=1) for i, lag in enumerate(lags(times))}


def run(spark, table, batches, until=None):
    for i, batch in enumerate(batches):
        table.add(batch, i)
        table.add(batch, i)     # repeated after a failure
    table.close(spark, until)


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_gap_fill_equals_the_batch_form(spark):
    dice = random.Random(3)
    times = arrivals(2, 250, 12_000)
    rows = [(dice.choice(["hot", "hot", "b"]), dice.choice("pq"), ts, float(dice.randrange(9)), at) for ts, at in times]
    rows += rows[:3]
    in_time = [r for r, lag in zip(rows, lags(times) + lags(times)[:3]) if lag <= timedelta(hours=2)]
    assert len(in_time) < len(rows)
    stop, options = "2026-03-02T14:00:00Z", {"hold": True, "exclusions": [("", "q")], "start": "2026-03-02T01:00:00Z"}
    table = windows.gap_fill_table(run_folder(spark, "fill"), "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z", stop=stop, delay_s=7200, **options)
    everything = spark.createDataFrame(rows, READINGS)
    cuts = [DAY, DAY + timedelta(hours=3), DAY + timedelta(hours=3, minutes=1), DAY + timedelta(hours=8), DAY + timedelta(days=1)]
    run(spark, table, [everything.where((F.col("ingest_time") >= a) & (F.col("ingest_time") < b)) for a, b in zip(cuts, cuts[1:])], stop)
    points = spark.createDataFrame([r[:4] for r in in_time], "major_key string, minor_key string, ts timestamp, value double")
    expected = gap_fill(points, SERIES, 60, stop=stop, **options)
    found = table.rows(spark, windows.FILLED_SCHEMA)
    assert rounded(found) == rounded(expected.select(found.columns))


def trade(i: int, symbol: str, ts: datetime, price: float, quantity: int) -> str:
    """A trade message made up for the test."""
    return json.dumps({"header": {"messageType": "T", "sentTime": "null", "version": "1"}, "payload": [{
        "lastUpdateTime": ts.isoformat() + "Z", "instrument": {"symbol": symbol},
        "tradeSummary": {"tradePrice": str(price), "tradeQty": str(quantity), "tradeOrderCount": "1"}}]})


def test_market_metrics_equal_the_batch_form(spark):
    dice = random.Random(5)
    times = arrivals(4, 300, 5000)
    rows = [(dice.choice(["hot", "hot", "b"]), ts, float(dice.randrange(1, 9)), dice.randrange(5)) for ts, _ in times]
    messages = [(i, at, trade(i, *row)) for i, (row, (_, at)) in enumerate(zip(rows, times))]
    in_time = [(s, "tradePrice", ts, p, float(q)) for (s, ts, p, q), lag in zip(rows, lags(times)) if lag <= timedelta(hours=1)]
    assert len(in_time) < len(rows)
    table = windows.market_metric_table(run_folder(spark, "metrics"))
    # The last message of a batch comes again in the next one.
    parts = [messages[:100], messages[99:180], [], messages[179:]]
    run(spark, table, [spark.createDataFrame(p, "message_id bigint, received_time timestamp, body string") for p in parts])
    points = spark.createDataFrame(in_time, "major_key string, minor_key string, ts timestamp, value double, volume double")
    found = table.rows(spark, windows.MARKET_SCHEMA)
    assert rounded(found) == rounded(metric_rows(points, windows.MARKET_METRICS).select(found.columns))


def test_options_fail_at_start(tmp_path):
    with pytest.raises(ValueError, match="ttl"):
        windows.gap_fill_table(str(tmp_path), "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    with pytest.raises(ValueError, match="no_such"):
        windows.market_metric_table(str(tmp_path), ["no_such"])
