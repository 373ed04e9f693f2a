"""As-of and interval joins against plain Python, metric tables chosen by options, and commits."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.asof import join_latest
from ticksmith.operators.intervals import readings_in_frames
from ticksmith.plans import market_metrics as mm
from ticksmith.plans import sensor_events as se
from ticksmith.plans.market import numeric_feed_points, trade_quote_match, value_in_bounds, vwap_gap_filled
from ticksmith.session import run_folder
from ticksmith.sinks import commits

DAY = datetime(2026, 3, 2)


def moments(dice: random.Random, n: int, seconds: int) -> list[datetime]:
    return [DAY + timedelta(seconds=dice.randrange(seconds)) for _ in range(n)]


def test_latest_event_equals_a_plain_search(spark):
    dice = random.Random(2)
    # Most rows have one key; times repeat, and some keys and values are missing.
    keys = ["hot"] * 8 + ["b", "only rows", None]
    rows = [(i, dice.choice(keys), t) for i, t in enumerate(moments(dice, 400, 20_000))]
    events = [(dice.choice(["hot"] * 5 + ["b", None]), t, dice.choice([None, 1.0, 2.0]), dice.choice([3.0, 4.0]))
              for t in moments(dice, 300, 18_000)]
    found = join_latest(spark.createDataFrame(rows, "id int, key string, ts timestamp"),
                        spark.createDataFrame(events, "key string, at timestamp, ask double, bid double"),
                        ["key"], "ts", "at", ["ask", "bid"], chunk_s=900)
    assert found.columns == ["id", "key", "ts", "at", "ask", "bid"]
    expected = {}
    for i, key, ts in rows:
        earlier = [(at, ask is not None, ask, bid) for k, at, ask, bid in events if key is not None and k == key and at <= ts]
        best = max(earlier, key=lambda e: (e[0], e[1], e[2] or 0, e[3]), default=None)
        expected[i] = (best[0], best[2], best[3]) if best else (None, None, None)
    assert {r.id: (r["at"], r.ask, r.bid) for r in found.collect()} == expected


def test_readings_in_frames_equal_a_plain_search(spark):
    dice = random.Random(7)
    frames = [(f"f{i}", dice.choice(["hot", "hot", "b", "silent"]), t, t + timedelta(seconds=dice.choice([0, 5, 600, 1200, 9000])))
              for i, t in enumerate(moments(dice, 60, 40_000))]
    # One frame starts and ends on the edges of buckets.
    frames.append(("edge", "hot", DAY + timedelta(hours=1), DAY + timedelta(hours=2)))
    readings = [(dice.choice(["hot"] * 6 + ["b"]), dice.choice("pq"), t, float(dice.randrange(100))) for t in moments(dice, 3000, 50_000)]
    readings += [("hot", "p", DAY + timedelta(hours=h), 7.0) for h in (1, 2)]
    found = readings_in_frames(
        spark.createDataFrame(frames, "frame string, device string, start_time timestamp, end_time timestamp"),
        spark.createDataFrame(readings, "device string, prop string, timestamp timestamp, value double"), "frame", "device", ["prop"])
    expected = {}
    for frame, device, start, end in frames:
        for prop in "pq":
            own = [(t, v) for d, p, t, v in readings if (d, p) == (device, prop)]
            inside = [v for t, v in own if start <= t <= end]
            before = [v for t, v in own if start - timedelta(seconds=600) <= t < start]
            if inside or before:
                expected[frame, prop] = (len(inside), min(inside, default=None), max(inside, default=None),
                                         sum(inside) / len(inside) if inside else None, sum(before) / len(before) if before else None)
    assert {(r.frame, r.prop): tuple(r[2:]) for r in found.collect()} == expected


def feed_folder(spark, quotes: list[tuple], trades: list[tuple]) -> str:
    """A data folder with made-up feed messages: (message_id, body)."""
    path = run_folder(spark, "feeds")
    for name, rows in (("quote", quotes), ("trade", trades)):
        spark.createDataFrame([(i, DAY + timedelta(hours=1, microseconds=123_456), json.dumps(b)) for i, b in rows],
                              "message_id long, received_time timestamp, body string").write.parquet(f"{path}/{name}_messages.parquet")
    return path


def quote(time: str, ask: str, bid: str, sent: str | None = "2026-03-02T00:00:00.000000001Z") -> dict:
    def level(price):
        return [{"lastUpdateTime": "2026-03-02T00:00:00Z", "price": "1", "orderCnt": 1, "qty": 1},
                {"lastUpdateTime": time, "price": price, "orderCnt": 2, "qty": 3}]

    return {"header": {"messageType": "q", "sentTime": sent, "version": "1"}, "payload": [
        {"tradingStatus": "open", "instrument": {"symbol": "S"}, "askLevel": level(ask), "bidLevel": level(bid)}]}


def trade(time: str, price: str) -> dict:
    return {"header": {"messageType": "t", "sentTime": "null", "version": "1"}, "payload": [
        {"lastUpdateTime": time, "instrument": {"symbol": "S"}, "tradeSummary": {
            "aggressorSide": "1", "mdTradeEntryId": "1", "tradePrice": price, "tradeQty": "5", "tradeOrderCount": "1",
            "tradeUpdateAction": "n", "orderQty": {"orderId": "1", "lastOrdQty": "1"}}}]}


def test_trades_and_their_quotes(spark):
    # A time without a zone is Chicago's, six hours behind; two quotes share one time.
    path = feed_folder(spark, [(1, quote("2026-03-02T01:00:00.5Z", "11", "9")), (2, quote("2026-03-01T19:00:00.500000000", "12", "8")),
                               (2, quote("2026-03-01T19:00:00.500000000", "12", "8"))],
                       [(3, trade("2026-03-02T01:00:00.5Z", "10.5")), (4, trade("2026-03-02T01:00:00.4Z", "10"))])
    found = {r.message_id: (r.ask_price, r.bid_price, r.effective_spread) for r in trade_quote_match(spark, path).collect()}
    assert found == {3: (12.0, 8.0, 1.0), 4: (None, None, None)}


def test_numeric_points_keep_nine_decimals(spark):
    path = feed_folder(spark, [(1, quote("2026-03-01T19:00:00.123456789", "11", "9", None))], [(2, trade("2026-03-02T01:00:00.000000001Z", "10"))])
    rows = {r.minor_key: r for r in numeric_feed_points(spark, path).collect()}
    hour = int(datetime(2026, 3, 2, 1, tzinfo=timezone.utc).timestamp())
    assert sorted(rows) == ["askOrderCnt", "askPrice", "askQty", "bidOrderCnt", "bidPrice", "bidQty", "tradeOrderCount", "tradePrice", "tradeQty"]
    assert rows["askPrice"].metadata == {"sentTime": "null", "askLevelLastUpdateTime": f"{hour}123456789", "bidLevelLastUpdateTime": f"{hour}123456789"}
    assert rows["tradePrice"].metadata == {"lastUpdateTime": f"{hour}000000001", "sentTime": "null"}
    assert {r.ts for r in rows.values()} == {DAY + timedelta(hours=1, milliseconds=123)}


def keyed(df, *columns: str) -> dict:
    return {tuple(r[:3]): tuple(r[3:]) for r in df.select("major_key", "minor_key", "window_start", *columns).collect()}


def test_metric_options(spark, sf_tiny):
    points = mm.price_points(spark, sf_tiny)
    fill = mm.GapFill(ttl_s=300)
    every = mm.metric_rows(points, mm.ALL_METRICS, fill, mm.BOUNDED_PRICE).cache()
    fewer = mm.metric_rows(points, ["vwap", "max_value", "vwap"], fill, mm.BOUNDED_PRICE)
    assert fewer.columns == ["major_key", "minor_key", "window_start", "is_all_gap_fill", "max_value", "vwap", "bounded"]
    assert keyed(fewer, *fewer.columns[3:]) == keyed(every, *fewer.columns[3:])
    unfilled = keyed(mm.metric_rows(points, ["sum_value"]), "is_all_gap_fill")
    assert set(unfilled) == set(keyed(every.where("not is_all_gap_fill"))) and set(unfilled.values()) == {(False,)}
    trades = every.where("minor_key = 'tradePrice'")
    assert every.where("minor_key <> 'tradePrice' and (vwap is not null or bounded is not null)").isEmpty()
    series = F.lit("tradePrice").alias("minor_key")
    assert keyed(trades, "vwap", "is_all_gap_fill") == keyed(vwap_gap_filled(spark, sf_tiny).withColumn("minor_key", series), "vwap", "is_all_gap_fill")
    assert keyed(trades, "bounded") == keyed(value_in_bounds(spark, sf_tiny).withColumn("minor_key", series), "bounded")


def test_wrong_options_fail_at_once():
    for options in ({"metrics": ["no such metric"]}, {"metrics": ["vwap"], "fill": mm.GapFill()},
                    {"metrics": ["sum_value"], "rule": mm.BOUNDED_PRICE}):
        with pytest.raises(ValueError):
            mm.metric_rows(None, **options)


def test_all_dimensions_are_written(spark, sf_tiny):
    target = run_folder(spark, "dimensions")
    for _ in range(2):
        assets = se.dimension_load_job(spark, sf_tiny, target)
    for name, df in se.load_dimensions(spark, sf_tiny).items():
        stored = commits.read_commits(spark, f"{target}/{name}", df.schema)
        assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect())) != []
    assert dict(assets.dtypes)["latitude"] == "double"


def test_stopped_write_is_never_seen(spark, monkeypatch):
    table, rows = run_folder(spark, "committed"), spark.range(10)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        # The write ends after its rows and before its commit.
        m.setattr(commits.time, "time_ns", lambda: (_ for _ in ()).throw(KeyboardInterrupt))
        commits.commit(rows, table, "batch 1")
    assert commits.read_commits(spark, table, rows.schema).count() == 0
    for _ in range(2):
        commits.commit(rows, table, "batch 1")
    commits.commit(rows, table, "batch 2")
    assert commits.read_commits(spark, table, rows.schema).count() == 20
    commits.commit(rows.limit(3), table, "batch 2", replace=True)
    assert commits.read_commits(spark, table, rows.schema).count() == 13
