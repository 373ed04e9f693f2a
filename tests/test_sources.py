"""Parsing of gateway payloads, alert bodies, market feeds and binary points."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from ticksmith.sources.binary_points import _point_class, decode_frames, with_rejection
from ticksmith.sources.market import quote_points, trade_points
from ticksmith.sources.sensor import decode_alerts, explode_properties, payload_readings

NOW = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_payload_repair_and_flatten(spark):
    # Made-up gateway payloads for the test: a missing comma between devices,
    # an integer, a quoted number, an "ERR" value, a reading with no
    # property, one with no ts, a truncated payload and an empty one.
    payloads = [
        '{"d1":[{"ts":"2026-03-02T00:00:00Z","device_version":"1","flowrate":8.0}]'
        '"d2":[{"ts":"2026-03-02 00:00:01","device_version":"1","Temperature ":31}]}',
        '{"d3":[{"ts":"2026-03-02T00:00:02+00:00","device_version":"2","level":"12.5","density":"ERR"},'
        '{"ts":"2026-03-02T00:00:03Z","device_version":"2"},{"device_version":"2","level":1}]}',
        '{"d4":[{"ts":"2026-03-02T00:00:0',
        '',
        '{}',
    ]
    msgs = spark.createDataFrame([(i, NOW, p) for i, p in enumerate(payloads)],
                                 "message_id bigint, publish_time timestamp, payload string")
    readings, dead = payload_readings(msgs)
    rows = sorted((r.device_id, r.property_measured, r.value)
                  for r in explode_properties(readings).collect())
    assert rows == [("d1", "flowrate", 8.0), ("d2", "Temperature ", 31.0), ("d3", "density", None),
                    ("d3", "level", 12.5)]
    # The reading without a property still counts as contact.
    assert readings.count() == 4
    reasons = sorted(r.error_message for r in dead.collect())
    assert reasons == ["reading without a parseable ts", "unparseable payload", "unparseable payload"]


def test_alert_bodies(spark):
    bodies = ['{"device_id":"d","event_type":"E","severity":null,"device_version":"1","comments":null,'
              '"timestamp":"2026-03-02T00:00:00Z","property_measured":"p","value":1.5}',
              '{"device_id":"d","event_type":"E","timestamp":"not a time"}',
              '{"device_id":"d","event_ty']
    msgs = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)],
                                 "message_id bigint, publish_time timestamp, body string")
    good, bad = decode_alerts(msgs)
    (g,) = good.collect()
    assert (g.device_id, g.severity, g.value) == ("d", None, 1.5)
    assert bad.count() == 2


def _level(t, price, cnt=3, qty=4):
    return {"lastUpdateTime": t, "price": price, "orderCnt": cnt, "qty": qty}


def _instrument(symbol="AAH6"):
    return {"definitionSource": "E", "exchangeMic": "X", "id": "1", "marketSegmentId": "6",
            "periodCode": "202603", "productCode": "AA", "productGroup": "G", "productType": "FUT",
            "symbol": symbol}


def test_quote_validation_and_points(spark):
    # Made-up top-of-book messages: two valid, one with levels as an object,
    # one with a null ask price.
    def msg(ask, bid):
        return json.dumps({"header": {"messageType": "TOB", "sentTime": "x", "version": "1"},
                           "payload": [{"tradingStatus": "Open", "instrument": _instrument(),
                                        "askLevel": ask, "bidLevel": bid}]})
    t = "2026-03-01T18:00:00.123456789"
    bodies = [msg([_level(t, "1.5"), _level(t, "2.5")], [_level(t, "1.0")]),
              msg([_level("2026-03-02T00:00:00.000000001Z", "3")], [_level(t, "1")]),
              msg(_level(t, "1"), [_level(t, "1")]),
              msg([_level(t, None)], [_level(t, "1")])]
    msgs = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)],
                                 "message_id bigint, received_time timestamp, body string")
    pts, dead = quote_points(msgs)
    rows = pts.collect()
    assert len(rows) == 22 and len([r for r in rows if r.value is not None]) == 12
    assert dead.count() == 2
    ask = [r for r in rows if r.minor_key == "askPrice"]
    assert sorted(r.value for r in ask) == [2.5, 3.0]
    # Zone-less exchange time is Chicago local time (UTC-6 in March).
    assert datetime(2026, 3, 2, 0, 0, 0, 123456) in [r.ts for r in ask]


def test_trade_validation_and_points(spark):
    def msg(instrument, qty="5"):
        return json.dumps({"header": {"messageType": "TRD", "sentTime": "null", "version": "1"},
                           "payload": [{"lastUpdateTime": "2026-03-02T00:00:00Z",
                                        "tradeSummary": {"aggressorSide": "BUY", "mdTradeEntryId": "1",
                                                         "tradePrice": "10.25", "tradeQty": qty,
                                                         "tradeOrderCount": "2", "tradeUpdateAction": "NEW",
                                                         "orderQty": {"orderId": "1", "lastOrdQty": "1"}},
                                        "instrument": instrument}]})
    bodies = [msg(_instrument()), msg(_instrument("B")), msg([_instrument()]), msg(_instrument(), None)]
    msgs = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)],
                                 "message_id bigint, received_time timestamp, body string")
    pts, dead = trade_points(msgs)
    rows = pts.collect()
    assert len(rows) == 16 and len([r for r in rows if r.value is not None]) == 6
    price = [r for r in rows if r.minor_key == "tradePrice"]
    assert {(r.value, r.volume) for r in price} == {(10.25, 5.0)}
    assert {r.value_str for r in rows if r.minor_key == "productGroup"} == {"G"}
    assert dead.count() == 2


def test_binary_points_round_trip(spark):
    cls = _point_class()
    ok = cls()
    ok.key.major_key, ok.key.minor_key_string = "D", "p"
    ok.data.double_val = 2.5
    ok.timestamp.seconds, ok.timestamp.nanos = 1_772_409_600, 123_456_789
    ok.metadata["source"] = "gw"
    ok.extended["Data::VOL"].double_val = 7.0
    cat = cls()
    cat.key.major_key = "D"
    cat.data.categorical_val = "x"
    cat.timestamp.seconds = 1
    no_ts = cls()
    no_ts.key.major_key = "D"
    no_ts.data.long_val = 3
    frames = [ok.SerializeToString(), cat.SerializeToString(), no_ts.SerializeToString(),
              ok.SerializeToString()[:-3], cls().SerializeToString()]
    df = spark.createDataFrame([(i, NOW, f) for i, f in enumerate(frames)],
                               "frame_id bigint, received_time timestamp, data binary")
    out = {r.frame_id: r for r in with_rejection(decode_frames(df)).collect()}
    assert out[0].reason is None and out[0].value == 2.5 and out[0].volume == 7.0
    assert out[0].ts == datetime(2026, 3, 2, 0, 0, 0, 123456) and out[0].metadata == {"source": "gw"}
    assert [out[i].reason for i in (1, 2, 3, 4)] == ["categorical", "no_timestamp", "malformed", "no_value"]
    assert out[2].value_type == "long"


def test_times_outside_the_calendar_count_as_missing():
    from ticksmith.sources.binary_points import _point_class, decode_frame

    for seconds, known in ((10 ** 15, False), (-10 ** 15, False), (1_772_000_000, True)):
        point = _point_class()()
        point.key.major_key = "d1"
        point.timestamp.seconds = seconds
        frame = decode_frame(point.SerializeToString())
        assert frame["has_timestamp"] is known and ("ts_us" in frame and frame["ts_us"] is not None) is known
