"""The clean measurement table, forecasts, device status and correlations, over rows made up for the tests."""

from __future__ import annotations

import json
import math
import random
import statistics
from datetime import datetime, timedelta

import pytest

from oracle import assert_same, duck
from ticksmith.plans.measurements import MEASUREMENTS, MEASUREMENTS_SQL, forecast_bars, measurement_merge_job, merge_measurements
from ticksmith.plans.reports import price_returns, return_correlations
from ticksmith.session import run_folder
from ticksmith.sinks.commits import read_commits
from ticksmith.streaming.jobs import ALERT_MESSAGE_SCHEMA, READINGS_SCHEMA
from ticksmith.streaming.status import DeviceStatusTable, status_updates

DAY = datetime(2026, 3, 2)


def readings(n: int = 300) -> list[tuple]:
    dice, rows = random.Random(5), []
    for _ in range(n):
        at = DAY + timedelta(minutes=dice.randrange(12) * 300)
        rows.append((dice.choice(["hot", "hot", "b"]), at, dice.choice(["flow", " Flow", "LEVEL\t", " ", None]),
                     dice.choice([1.0, 2.0, 3.0, math.nan, None]), dice.choice(["l", None]), dice.choice(["1", "2", None]),
                     at + timedelta(minutes=dice.randrange(-1, 4))))
    return rows


def test_merged_table_matches_reference_sql(spark, data_root):
    assert_same(measurement_merge_job(spark, f"{data_root}/odd"), duck(f"{data_root}/odd"), MEASUREMENTS_SQL)


def test_portions_merge_in_any_order(spark):
    rows = readings()
    parts, tables = [rows[:120], rows[100:200], rows[200:]], []
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        table, dead = run_folder(spark, "measurements"), run_folder(spark, "dead")
        n = sum(merge_measurements(spark.createDataFrame(parts[i], READINGS_SCHEMA), table, dead) for i in order)
        assert n == spark.read.parquet(dead).count() > 0
        tables.append(sorted(map(repr, read_commits(spark, table, MEASUREMENTS).collect())))
    assert tables[0] == tables[1]
    best = {}
    for device, at, name, value, unit, version, arrived in rows:
        if name and name.strip() and value is not None and not math.isnan(value) and at <= arrived:
            key = device, name.strip().lower(), at
            best[key] = max(best.get(key, (datetime.min,)), (arrived, value, unit or "", version or ""))
    found = {(r.device_id, r.property_measured, r.timestamp): (r.ingest_time, r.value, r.units_of_measurement or "", r.device_version or "")
             for r in read_commits(spark, table, MEASUREMENTS).collect()}
    assert found == best


def test_forecasts_use_earlier_bars_only(spark):
    dice = random.Random(2)
    values = [10 + dice.random() for _ in range(200)]

    def forecasts(values):
        bars = [("a", "x", i, DAY + timedelta(minutes=i), v) for i, v in enumerate(values)] + [
            ("new", "x", i, DAY + timedelta(minutes=i), float(i)) for i in (150, 170)]
        df = spark.createDataFrame(bars, "device_id string, property_measured string, bar bigint, window_start timestamp, last_value double")
        df = df.withColumn("bar", df.bar + int((DAY - datetime(1970, 1, 1)).total_seconds() // 60))
        return {(r.device_id, (r.window_start - DAY).seconds // 60): r.forecast for r in forecast_bars(df, "2026-03-02T01:40:00Z").collect()}

    found = forecasts(values)
    assert found.keys() == {("a", i) for i in range(100, 200)} | {("new", 170)}
    assert found["new", 170] == 150
    # Noise around a level: the learned forecast is near the mean and beats the last value.
    assert sum(abs(found["a", i] - values[i]) for i in range(100, 200)) < sum(abs(values[i - 1] - values[i]) for i in range(100, 200))
    changed = forecasts(values[:150] + [99.0] * 50)
    assert all(changed["a", i] == found["a", i] for i in range(100, 151)) and changed["a", 151] != found["a", 151]


def test_device_status_in_any_batches(spark):
    dice, rows = random.Random(7), [r for r in readings() if r[0]]
    alerts = [(i, DAY, json.dumps({"device_id": dice.choice(["hot", "quiet"]), "event_type": dice.choice("AB"),
                                   "timestamp": (DAY + timedelta(hours=dice.randrange(5))).isoformat()})) for i in range(40)]
    alerts.append((99, DAY, "{broken"))
    updates = status_updates(spark.createDataFrame(rows, READINGS_SCHEMA), spark.createDataFrame(alerts, ALERT_MESSAGE_SCHEMA),
                             "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    table = DeviceStatusTable(run_folder(spark, "status"), buckets=4)
    for i, part in enumerate((updates.where("hash(timestamp, text) % 2 = 0"), updates.where("hash(timestamp, text) % 2 != 0"), updates)):
        table.add(part, i)
    found = {r.device_id: r for r in table.rows(spark).collect()}
    assert found.keys() == {"hot", "b", "quiet"}
    for device, row in found.items():
        own = [r for r in rows if r[0] == device and r[2] is not None and r[3] is not None and r[1] < DAY + timedelta(days=1)]
        latest = {}
        for _, at, name, value, *_ in own:
            # Not a number counts as the largest value.
            latest[name] = max(latest.get(name, (datetime.min, 0)), (at, math.inf if math.isnan(value) else value))
        assert [(x.property_measured, x.timestamp, math.inf if math.isnan(x.value) else x.value) for x in row.latest] == [
            (name, *latest[name]) for name in sorted(latest)]
        assert row.device_version == max(((r[1], r[5]) for r in own if r[5]), default=(None, None))[1]
        said = [json.loads(a[2]) for a in alerts[:-1]]
        mine = [(a["timestamp"], a["event_type"]) for a in said if a["device_id"] == device]
        newest = max(mine, default=(None, None))[0]
        assert row.last_alert_type == min((t for at, t in mine if at == newest), default=None)
        assert (row.last_alert_time and row.last_alert_time.isoformat()) == newest


def test_correlations_match_plain_python(spark):
    dice = random.Random(4)
    trades = [(dice.choice(["A", "A", "A", "B", "C", "é", None]), DAY + timedelta(seconds=dice.randrange(12_000)), float(dice.randrange(-1, 9)))
              for _ in range(500)]
    trades += [("flat", DAY + timedelta(minutes=5 * i), 2.0 ** i) for i in range(6)]
    last: dict = {}
    for symbol, at, price in trades:
        key = symbol, (at - DAY).seconds // 300
        last[key] = max(last.get(key, (at, price)), (at, price))
    returns: dict = {}
    for (symbol, bar), (_, price) in last.items():
        was = last.get((symbol, bar - 1), (0, 0))[1]
        if symbol and price and was:
            returns.setdefault(symbol, {})[bar] = math.log(abs(price / was))
    expected = {}
    for a in returns:
        for b in returns:
            both = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(both) >= 2:
                x, y = ([returns[s][i] for i in both] for s in (a, b))
                expected[a, b] = len(both), statistics.correlation(x, y) if len(set(x)) > 1 < len(set(y)) else None
    df = spark.createDataFrame(trades, "symbol string, ts timestamp, price double")
    found = {(r.symbol_a, r.symbol_b): (r.return_count, r.correlation) for r in return_correlations(price_returns(df, 300)).collect()}
    assert found.keys() == expected.keys() and any(c is None for _, c in found.values())
    for pair, (n, c) in expected.items():
        assert found[pair] == (n, c if c is None else pytest.approx(c, abs=1e-8))
