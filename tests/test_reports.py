"""Reports over messages made up for the tests, against plain Python."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest

from ticksmith.plans.reports import connectivity_report, instrument_day_report

DAY = datetime(2026, 3, 2)
END = DAY + timedelta(days=1)


def test_connectivity_counts_silence_of_devices_and_gateways(spark, tmp_path):
    dice, seen, rows = random.Random(1), {}, []
    for i in range(300):
        at = DAY + timedelta(seconds=dice.randrange(3000), milliseconds=dice.randrange(1000))
        gateway, device = dice.choice([("g", "hot"), ("g", "hot"), ("g", "b"), ("h", "hot")])
        seen.setdefault((gateway, device), set()).add(at)
        rows.append((i, at, gateway, json.dumps({device: [{"ts": at.isoformat() + "Z"}]})))
    rows.append((1000, DAY, "g", json.dumps({"other day": [{"ts": "2026-03-01T00:00:00Z"}]})))
    spark.createDataFrame(rows + rows[:9], "message_id bigint, publish_time timestamp, gateway_id string, payload string") \
        .write.parquet(f"{tmp_path}/sensor_messages.parquet")

    def silences(times):
        times = sorted(times)
        return [(a, (b - a).total_seconds()) for a, b in zip(times, [*times[1:], END]) if b - a > timedelta(seconds=30)]

    expected = {}
    for (gateway, device), times in seen.items():
        own = [s for _, s in silences(times)]
        shared = silences(set().union(*(t for (g, _), t in seen.items() if g == gateway)))
        expected[gateway, device] = (len(own), sum(own), max(own), sum(s for a, s in shared if a >= min(times)))
    found = {(r.gateway_id, r.device_id): tuple(r)[2:] for r in connectivity_report(spark, str(tmp_path)).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row)


def test_instrument_day(spark, tmp_path):
    def message(i, payload):
        return i, DAY, json.dumps({"header": {"messageType": "M", "sentTime": "null", "version": "1"}, "payload": [payload]})

    def trade(i, symbol, ts, price, quantity):
        return message(i, {"lastUpdateTime": ts, "instrument": {"symbol": symbol}, "tradeSummary": {
            "tradePrice": str(price), "tradeQty": str(quantity), "tradeOrderCount": "1"}})

    def quote(i, symbol, ts, ask, bid):
        level = {"lastUpdateTime": ts, "orderCnt": 1, "qty": 1}
        return message(i, {"instrument": {"symbol": symbol}, "askLevel": [level | {"price": str(ask)}], "bidLevel": [level | {"price": str(bid)}]})

    trades = [trade(1, "A", "2026-03-02T10:00:00Z", 5, 2), trade(2, "A", "2026-03-02T10:00:00Z", 4, 1), trade(3, "A", "2026-03-02T11:00:00Z", 9, 1),
              trade(4, "A", "2026-03-02T12:00:00Z", 6, 1), trade(5, "A", "2026-03-02T12:00:00Z", 7, 0), trade(6, "A", "2026-03-03T00:00:00Z", 1, 0),
              trade(7, None, "2026-03-02T10:00:00Z", 1, 1)]
    quotes = [quote(1, "A", "2026-03-02T10:00:00Z", 8, 6), quote(2, "A", "2026-03-02T10:00:00Z", 7, 6), quote(3, "A", "2026-03-02T10:00:30Z", 6, 5),
              quote(4, "A", "2026-03-02T10:02:00Z", 90, 5), quote(5, "A", "2026-03-03T10:00:00Z", 6, 5)]
    for name, rows in (("trade", trades), ("quote", quotes)):
        spark.createDataFrame(rows + rows[:1], "message_id bigint, received_time timestamp, body string").write.parquet(f"{tmp_path}/{name}_messages.parquet")
    first, second = sorted(tuple(r) for r in instrument_day_report(spark, str(tmp_path)).collect())
    # A spread of 2 for half a minute, then of 1 for one and a half.
    assert first == ("A", DAY.date(), 4.0, 9.0, 4.0, 7.0, 5, 5, (10 + 4 + 9 + 6) / 5, pytest.approx(1.25))
    assert second == ("A", END.date(), 1.0, 1.0, 1.0, 1.0, 1, 0, 0.0, None)
