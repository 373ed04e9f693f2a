"""Rules, silence, version changes and event frames."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oracle import assert_same, duck
from ticksmith.operators import events as ev
from ticksmith.operators.ordered import with_carry_forward, with_neighbour
from ticksmith.session import run_folder
from ticksmith.plans import sensor_events as se

T0 = datetime(2000, 1, 1, tzinfo=timezone.utc)


def at(s):
    return T0 + timedelta(seconds=s)


def secs(ts):
    return (ts.replace(tzinfo=timezone.utc) - T0).total_seconds()


def worked_case(spark):
    """A device reporting flowrate 8@0, 9@20, 12@40 on version 1, then 7@110 on version 2."""
    rows = [("d1", at(0), "flowrate", 8.0, "1"), ("d1", at(20), "flowrate", 9.0, "1"),
            ("d1", at(40), "flowrate", 12.0, "1"), ("d1", at(110), "flowrate", 7.0, "2")]
    return spark.createDataFrame(rows, "device_id string, timestamp timestamp, property_measured string, "
                                       "value double, device_version string")


def test_worked_case(spark):
    readings = worked_case(spark)
    rules = spark.createDataFrame([("Low Flowrate", "Medium", ["d1"], "flowrate", 10.0, "<")],
                                  "event_type string, severity string, device_id array<string>, "
                                  "property_measured string, baseline_value double, condition string")
    accepted, rejected = ev.split_rules(rules)
    hits = ev.rule_alerts(readings, accepted).collect()
    assert sorted(secs(r.timestamp) for r in hits) == [0, 20, 110]
    silence = ev.silence_alerts(ev.reading_times(readings), 30, at(120)).collect()
    assert sorted((secs(r.timestamp), r.device_version) for r in silence) == [(70, "1"), (100, "1")]
    (change,) = ev.version_changes(readings).collect()
    assert (secs(change.timestamp), change.old_version, change.new_version) == (110, "1", "2")


def test_unknown_operators_are_rejected(spark):
    rules = spark.createDataFrame([("a", "x", ["d"], "p", 1.0, ">="), ("b", "x", ["d", "d"], "p", 1.0, "=="),
                                   ("c", "x", None, "p", 1.0, "<"), ("e", "x", [], "p", 1.0, "<")],
                                  "event_type string, severity string, device_id array<string>, "
                                  "property_measured string, baseline_value double, condition string")
    accepted, rejected = ev.split_rules(rules)
    assert [r.event_type for r in accepted.collect()] == ["b"]
    assert [r.event_type for r in rejected.collect()] == ["a"]


def test_frames_split_on_pauses_longer_than_gap(spark):
    rows = [("d", "E", at(s)) for s in (0, 60, 121, 500, 500)]
    df = spark.createDataFrame(rows, "device_id string, event_type string, timestamp timestamp")
    framed = ev.frame_events(df, ["device_id", "event_type"], 60, chunk_s=100).collect()
    starts = sorted((secs(r.timestamp), secs(r.frame_start)) for r in framed)
    assert starts == [(0, 0), (60, 0), (121, 121), (500, 500), (500, 500)]
    assert len({r.event_id for r in framed}) == 3


def test_chunked_scans_equal_plain_scans(spark):
    rows = [("k", at(s), float(s) if s % 3 else None) for s in range(0, 1000, 7)] + \
           [("j", at(s), float(s)) for s in range(0, 1000, 101)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    for chunk in (F.lit(0), F.floor(F.unix_seconds("ts") / 50)):
        nxt = with_neighbour(df, ["k"], ["ts"], chunk, ["ts"], "next", prefix="n_")
        prv = with_neighbour(df, ["k"], ["ts"], chunk, ["v"], "prev", prefix="p_")
        cf = with_carry_forward(df, ["k"], ["ts"], chunk, "v", "cf")
        got = {(r.k, secs(r.ts)): r.n_ts for r in nxt.collect()}
        for key in ("k", "j"):
            times = sorted(s for (k, s) in got if k == key)
            for a, b in zip(times, times[1:]):
                assert secs(got[(key, a)]) == b
            assert got[(key, times[-1])] is None
        value = {(r.k, secs(r.ts)): r.v for r in df.collect()}
        pv = sorted((r.k, secs(r.ts), r.p_v) for r in prv.collect())
        for (k1, s1, _), (k2, s2, p) in zip(pv, pv[1:]):
            if k1 == k2:
                assert p == value[(k1, s1)]
        for r in cf.collect():
            s = int(secs(r.ts))
            if r.k == "k":
                seen = [x for x in range(0, s + 1, 7) if x % 3]
                assert r.cf == (float(max(seen)) if seen else None)


def test_measurement_alerts_match_sql(spark, sf_small):
    con = duck(sf_small)
    assert_same(se.reading_rule_alerts(spark, sf_small), con, se.RULE_ALERTS_SQL)
    assert_same(se.reading_silence_alerts(spark, sf_small), con, se.SILENCE_ALERTS_SQL)
    assert_same(se.reading_version_alerts(spark, sf_small), con, se.VERSION_ALERTS_SQL)
    assert_same(se.reading_event_summary(spark, sf_small), con, se.READING_EVENT_SUMMARY_SQL)


def test_every_rejected_rule_is_reported(spark):
    # Made-up rules: more of them rejected than fit on a page.
    path = run_folder(spark, "rules")
    rows = [(f"rule {i}", "high", ["d1"], "flow", 1.0, ">=" if i else "<") for i in range(1501)]
    spark.createDataFrame(rows, "event_type string, severity string, device_id array<string>, property_measured string, "
                          "baseline_value double, condition string").write.parquet(f"{path}/event_rules.parquet")
    assert se.rule_load(spark, path).count() == 1
    assert se.rejected_rules(spark, path).count() == 1500


def test_sessions_do_not_depend_on_chunks(spark):
    import random

    from ticksmith.operators.ordered import sessionize

    rnd = random.Random(3)
    t, rows = 0, []
    for _ in range(400):
        t += rnd.choice([5, 30, 60, 61, 200, 0])
        rows.append((rnd.choice("ab"), at(t)))
    df = spark.createDataFrame(rows, "k string, timestamp timestamp")
    whole = sessionize(df, ["k"], "timestamp", 60_000_000, F.lit(0))
    fine = sessionize(df, ["k"], "timestamp", 60_000_000, F.floor(F.unix_seconds("timestamp") / 90))
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in fine.collect())
    assert a == b
    # Brute force: a new session wherever the pause exceeds the gap.
    for key in "ab":
        times = sorted(secs(r.timestamp) for r in whole.collect() if r.k == key)
        start, starts = None, {}
        for i, s in enumerate(times):
            if i == 0 or s - times[i - 1] > 60:
                start = s
            starts.setdefault(s, start)
        for r in whole.collect():
            if r.k == key:
                assert secs(r.frame_start) == starts[secs(r.timestamp)]
