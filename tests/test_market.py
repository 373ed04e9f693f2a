"""Market queries against plain Python, over messages made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest

from ticksmith.plans.market import align_sparse_series, price_volume_totals, remap_series_groups, value_in_bounds, vwap, vwap_gap_filled

DAY = datetime(2026, 3, 2)
MESSAGES = "message_id bigint, received_time timestamp, body string"
HOLD = 5        # minutes that a value is held for


def at(minute: int) -> datetime:
    return DAY + timedelta(minutes=minute)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A folder with trades and quotes, most of one symbol, and the same as (series, minute) -> [(time, value, volume)]."""
    dice, points, tables = random.Random(12), {}, {"trade": [], "quote": []}

    def add(kind, payload, symbol, ts, values):
        payload["instrument"] = {"symbol": symbol}
        body = {"header": {"messageType": "M", "sentTime": "null", "version": "1"}, "payload": [payload]}
        tables[kind].append((len(tables[kind]), DAY, json.dumps(body)))
        for name, value, volume in values:
            points.setdefault((symbol, name), {}).setdefault((ts - DAY).seconds // 60, []).append((ts, float(value), volume))

    for _ in range(70):
        symbol, ts = dice.choice(["A", "A", "A", "B"]), DAY + timedelta(seconds=dice.randrange(120) * 60 + dice.randrange(60))
        price, quantity = dice.randrange(1, 30), dice.randrange(4)
        add("trade", {"lastUpdateTime": ts.isoformat() + "Z", "tradeSummary": {
            "tradePrice": str(price), "tradeQty": str(quantity), "tradeOrderCount": "1"}}, symbol, ts,
            [("tradePrice", price, quantity), ("tradeQty", quantity, 0), ("tradeOrderCount", 1, 0)])
    for _ in range(60):
        symbol, ts = dice.choice(["A", "A", "A", "C"]), DAY + timedelta(seconds=dice.randrange(7200))
        bid = dice.randrange(5, 20)
        level = {"lastUpdateTime": ts.isoformat() + "Z", "orderCnt": 1, "qty": 1}
        add("quote", {"askLevel": [level | {"price": str(bid + 3)}], "bidLevel": [level | {"price": str(bid)}]}, symbol, ts,
            [("askPrice", bid + 3, 0), ("bidPrice", bid, 0)])
    folder = tmp_path_factory.mktemp("market")
    for name, rows in tables.items():
        # Some messages are delivered twice.
        spark.createDataFrame(rows + rows[:9], MESSAGES).write.parquet(f"{folder}/{name}_messages.parquet")
    return str(folder), points


def filled_bars(minutes: dict) -> dict:
    """Last value and whether a minute is filled only, for real minutes and those that hold a value."""
    bars = {m: (max(p[:2] for p in found)[1], False) for m, found in minutes.items()}
    for m in sorted(minutes):
        for held in range(m + 1, m + 1 + HOLD):
            if held in minutes:
                break
            bars[held] = bars[m][0], True
    return bars


def plain_vwap(minutes: dict, minute: int) -> float:
    inside = [p for m in range(minute - 9, minute + 1) for p in minutes.get(m, [])]
    worth, volume = sum(v * q for _, v, q in inside), sum(q for _, _, q in inside)
    return worth / volume if worth and volume else 0.0


def test_average_prices(spark, market):
    folder, points = market
    trades = {s: minutes for (s, name), minutes in points.items() if name == "tradePrice"}
    found = {(r.major_key, r.window_start): r.vwap for r in vwap(spark, folder).collect()}
    assert found == pytest.approx({(s, at(m)): plain_vwap(own, m) for s, own in trades.items() for m in own})
    filled = {(r.major_key, r.window_start): (r.is_all_gap_fill, r.vwap) for r in vwap_gap_filled(spark, folder).collect()}
    expected = {(s, at(m)): (fill, plain_vwap(own, m)) for s, own in trades.items() for m, (_, fill) in filled_bars(own).items()}
    assert filled.keys() == expected.keys() and any(fill for fill, _ in filled.values())
    assert all(filled[k] == pytest.approx(v) for k, v in expected.items())


def test_price_volume(spark, market):
    folder, points = market
    found = {(r.major_key, r.minor_key, r.window_start): (r.price_vol, r.sum_vol) for r in price_volume_totals(spark, folder).collect()}
    assert found == {(s, name, at(m)): (sum(v * q for _, v, q in own), sum(q for _, _, q in own))
                     for (s, name), minutes in points.items() if name.startswith("trade") for m, own in minutes.items()}


def test_filled_prices_stay_between_bid_and_ask(spark, market):
    folder, points = market
    expected, moved = {}, 0
    for symbol in "AB":
        bids, asks = (filled_bars(points.get((symbol, f"{side}Price"), {})) for side in ("bid", "ask"))
        trades = points[symbol, "tradePrice"]
        for m, (last, fill) in filled_bars(trades).items():
            value = average = plain_vwap(trades, m)
            if fill and m in bids and m in asks:
                value = min(max(last, bids[m][0]), asks[m][0])
                moved += value != last
            expected[symbol, at(m)] = pytest.approx((average, value))
    assert moved
    assert {(r.major_key, r.window_start): (r.vwap, r.bounded) for r in value_in_bounds(spark, folder).collect()} == expected


def test_bounded_prices_read_each_feed_once(spark, market):
    plan = value_in_bounds(spark, market[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_groups_and_dense_alignment(spark, market):
    folder, points = market
    series = [("one", "A", "askPrice"), ("one", "B", "tradePrice"), ("IDX", "A", "askPrice"), ("IDX", "A", "tradePrice"), ("IDX", "none", "x")]
    spark.createDataFrame([(*s, 1.0) for s in series], "index_key string, major_key string, minor_key string, weight double") \
        .write.parquet(f"{folder}/index_weights.parquet")
    spark.createDataFrame([], "device_id string, property_measured string, timestamp timestamp, value double") \
        .write.parquet(f"{folder}/device_readings.parquet")
    expected: dict = {}
    for group, *key in series:
        for m, own in points.get(tuple(key), {}).items():
            expected.setdefault((group, at(m)), []).append((*key, max(p[:2] for p in own)[1]))
    found = {(r.index_key, r.window_start): [tuple(x) for x in r.members] for r in remap_series_groups(spark, folder).collect()}
    assert found == {k: sorted(v) for k, v in expected.items()}

    # Every point stays; each second without one gets the last value for up to five seconds, at its last millisecond.
    dense: dict = {}
    for group, *key in series:
        times = [p for own in points.get(tuple(key), {}).values() for p in own] if group == "IDX" else []
        seconds = {p[0] for p in times}
        for ts, value, _ in times:
            dense.setdefault(ts, []).append((*key, ts, value, False))
        for second in seconds:
            value = max(p[1] for p in times if p[0] == second)
            for held in (second + timedelta(seconds=k) for k in range(1, 6)):
                if held in seconds:
                    break
                dense.setdefault(held, []).append((*key, held + timedelta(milliseconds=999), value, True))
    aligned = {r.window_start: [tuple(p) for p in r.points] for r in align_sparse_series(spark, folder, "IDX").collect()}
    assert aligned == {k: sorted(v) for k, v in dense.items()}
