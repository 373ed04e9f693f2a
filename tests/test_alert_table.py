"""The alert table of a message stream against the batch job over all messages."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from ticksmith.plans.sensor_events import HORIZON, ingest_tables, load_rules, sensor_alerts_job
from ticksmith.session import run_folder
from ticksmith.sinks.commits import read_commits
from ticksmith.sources.sensor import payload_readings
from ticksmith.streaming.alerts import AlertTable, IngestTables
from ticksmith.streaming.jobs import ALERT_SCHEMA

DAY = datetime(2026, 3, 2)
MESSAGES = "message_id bigint, publish_time timestamp, gateway_id string, payload string"
RULES = "event_type string, severity string, device_id string, property_measured string, baseline_value double, condition string"
STORED_RULES = RULES.replace("device_id string", "device_id array<string>")


def gateway_messages() -> list[tuple]:
    """Messages made up for the test: late ones, silent devices, missing versions and unreadable payloads."""
    dice, rows = random.Random(11), []
    for i in range(220):
        sent = DAY + timedelta(seconds=dice.randrange(12 * 3600))
        at = max(DAY, sent - timedelta(seconds=dice.choice([0, 0, 0, 20, 7000, 20_000])))
        reading = {"ts": at.isoformat() + "Z", "flow": dice.randrange(10)}
        version = dice.choice(["1", "1", "1", "2", None])
        if version:
            reading["device_version"] = version
        rows.append((i, sent, "g", json.dumps({dice.choice(["hot", "hot", "hot", "b", "c"]): [reading]})))
    rows.append((900, DAY + timedelta(hours=5), "g", "{broken"))
    return sorted(rows, key=lambda r: r[1])


def test_table_equals_the_batch_job(spark):
    rules = spark.createDataFrame([("Low", "High", "hot", "flow", 3.0, "<"), ("Nine", None, "b", "flow", 9.0, "==")], RULES)
    rows = gateway_messages()
    table = AlertTable(run_folder(spark, "alerts"), rules, HORIZON)
    # One message comes again in a later batch, and one batch is repeated after a failure.
    parts = [rows[:90], rows[89:100], rows[100:]]
    for i, part in enumerate(parts):
        batch = spark.createDataFrame(part, MESSAGES)
        table.add(batch, i)
        if i == 1:
            table.add(batch, i)
            assert all(r.timestamp <= part[-1][1] for r in table.rows(spark).collect())
    table.close(spark)
    expected = ingest_tables(payload_readings(spark.createDataFrame(rows, MESSAGES))[0], rules)[1]
    found = table.rows(spark)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.select(found.columns).collect()))
    assert {r.event_type for r in found.select("event_type").distinct().collect()} == {"Low", "Nine", "Device Error", "Device Version Change"}
    assert [r.input_data for r in table.dead_letters(spark).collect()] == ["{broken"]


def test_ingest_tables_equal_the_batch_job(spark):
    rules = spark.createDataFrame([("Low", "High", "hot", "flow", 3.0, "<")], RULES)
    # Made up for the test: one reading comes ten hours late, and a message comes again in a later batch.
    late = (901, DAY + timedelta(hours=11), "g", json.dumps({"hot": [{"ts": "2026-03-02T01:00:07Z", "flow": 1, "device_version": "9"}]}))
    rows = sorted([*gateway_messages(), late], key=lambda r: r[1])
    tables = IngestTables(run_folder(spark, "ingest"), rules, HORIZON)
    for i, part in enumerate([rows[:100], rows[99:]]):
        tables.add(spark.createDataFrame(part, MESSAGES), i)
        tables.add(spark.createDataFrame(part, MESSAGES), i)
        published = tables.messages(spark).collect()
    tables.close(spark)
    measurements, alerts = ingest_tables(payload_readings(spark.createDataFrame(rows, MESSAGES))[0], rules)
    for found, expected in ((tables.measurements(spark), measurements), (tables.rows(spark), alerts)):
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.select(found.columns).collect()))
    # Each threshold alert is published with its batch, silence only once its hour is final.
    messages = [json.loads(r.message) for r in tables.messages(spark).collect()]
    low = [r for r in alerts.collect() if r.event_type == "Low"]
    assert len([m for m in messages if m["event_type"] == "Low"]) == len(low) == sum('"event_type":"Low"' in r.message for r in published)
    assert {m["timestamp"][:13] for m in messages if m["event_type"] == "Device Error"} >= {"2026-03-02T00", "2026-03-02T23"}
    assert max(m["timestamp"] for m in map(json.loads, (r.message for r in published)) if m["event_type"] == "Device Error") < "2026-03-02T08"


def test_threshold_alerts_are_not_worked_out_again(spark):
    """A late reading replaces the silence and version alerts of its hour only."""
    rules = spark.createDataFrame([("Low", "High", "hot", "flow", 3.0, "<")], RULES)
    table = AlertTable(run_folder(spark, "alerts"), rules, HORIZON)
    for i, second in enumerate((40, 5)):
        text = json.dumps({"hot": [{"ts": f"2026-03-02T01:00:{second:02}Z", "flow": 1}]})
        table.add(spark.createDataFrame([(i, DAY + timedelta(hours=1, minutes=1), "g", text)], MESSAGES), i)
    low = read_commits(spark, f"{table.path}/alerts", ALERT_SCHEMA, ["batch-0"])
    assert [r.timestamp.second for r in low.collect()] == [40]
    assert table.rows(spark).where("event_type = 'Low'").count() == 2


def test_stored_messages_are_parsed_once(spark):
    folder = run_folder(spark, "gateway")
    # Made up for the test: copies, readings without a property, with null values or without a time, and a device without readings.
    odd = json.dumps({"b": [{"ts": "2026-03-02T03:00:00Z"}, {"flow": 9}, {"ts": "2026-03-02T03:00:00Z", "flow": None, "device_version": "2"},
                            {"ts": "2026-03-02T03:00:10Z", "flow": "9"}], "": [{"ts": "2026-03-02T04:00:00Z", "flow": 9}], "none": []})
    rows = [*gateway_messages(), (950, DAY + timedelta(hours=3), "g", odd)]
    spark.createDataFrame(rows + rows[:50], MESSAGES).write.parquet(f"{folder}/sensor_messages.parquet")
    rules = [("Low", "High", ["hot", "hot", None, ""], "flow", 3.0, "<"), ("Nine", None, ["b", ""], "flow", 9.0, "=="), ("None", "Low", None, "flow", 0.0, ">")]
    spark.createDataFrame(rules, STORED_RULES).write.parquet(f"{folder}/event_rules.parquet")
    found = sensor_alerts_job(spark, folder)
    expected = ingest_tables(payload_readings(spark.createDataFrame(rows, MESSAGES))[0], load_rules(spark, folder))[1]
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    plan = found._jdf.queryExecution()
    assert "from_json" not in plan.optimizedPlan().toString()
    # Silence and version changes each shuffle a device's readings once for both their scans.
    assert plan.executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") == 2
