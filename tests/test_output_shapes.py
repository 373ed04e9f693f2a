"""Bars, examples and alerts in the shapes that other systems read, over readings made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from google.protobuf import json_format

from ticksmith.plans.bar_outputs import bar_json_documents, composite_series, nested_metric_table
from ticksmith.plans.sensor_events import ALERT_COLUMNS, alert_messages_from
from ticksmith.sinks.records import encode_example, example_class, example_messages
from ticksmith.streaming.jobs import ALERT_SCHEMA, READINGS_SCHEMA

DAY = datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [("a", second, name, value) for second, name, value in (
        (5, "flowrate", 4.0), (50, "flowrate", -2.0), (20, "flowrate", 7.0), (9, "temperature", 1.5), (70, "temperature", 3.0), (70, "level", 8.0))]
    path = tmp_path_factory.mktemp("shapes")
    spark.createDataFrame([(d, DAY + timedelta(seconds=s), name, v, None, "1", DAY + timedelta(hours=1)) for d, s, name, v in rows],
                          READINGS_SCHEMA).write.parquet(f"{path}/device_readings.parquet")
    return str(path)


def test_composite_series_name_their_members(spark, folder):
    first, second = sorted(composite_series(spark, folder).collect(), key=lambda r: r.window_start)
    assert first.minor_key == second.minor_key == "flowrate-temperature"
    metrics = ("FIRST", "LAST", "MIN", "MAX", "SUM", "hb")

    def of(name, *values):
        return {f"{name}-{m}": v for m, v in zip(metrics, values)}

    assert first.metrics == of("flowrate", 4, -2, -2, 7, 9, 0) | of("temperature", 1.5, 1.5, 1.5, 1.5, 1.5, 0)
    assert second.metrics == of("temperature", 3, 3, 3, 3, 3, 0)


def test_bar_documents(spark, folder):
    found = {(r.property_measured, r.window_start): json.loads(r.document) for r in bar_json_documents(spark, folder).collect()}
    assert len(found) == 4
    document = found["flowrate", DAY]
    assert document["key"] == {"major_key": "a", "minor_key": "flowrate"}
    assert [datetime.fromisoformat(document[f"{side}_window_boundary"]).isoformat() for side in ("lower", "upper")] == [
        "2026-03-02T00:00:00+00:00", "2026-03-02T00:01:00+00:00"]
    assert document["has_gap_fill"] is document["is_all_gap_fill"] is False
    assert document["metrics"] == {"FIRST": 4, "LAST": -2, "MIN": -2, "MAX": 7, "SUM": 9, "DATA_POINT_COUNT": 3}


def test_nested_metrics_fill_one_slot_each(spark, folder):
    rows = nested_metric_table(spark, folder).collect()
    assert {(r.timeseries_minor_key, r.lower_window_boundary) for r in rows} == {
        ("flowrate", DAY), ("temperature", DAY), ("temperature", DAY + timedelta(minutes=1)), ("level", DAY + timedelta(minutes=1))}
    (row,) = (r for r in rows if r.timeseries_minor_key == "flowrate")
    slots = [{k: v for k, v in d.asDict().items() if k != "metric" and v is not None} for d in row.data]
    assert all(len(s) == 1 for s in slots) and [d.metric for d in row.data] == sorted(d.metric for d in row.data)
    values = {d.metric: next(iter(s.values())) for d, s in zip(row.data, slots)}
    assert values == {"FIRST": 4, "LAST": -2, "MIN": -2, "MAX": 7, "SUM": 9, "DATA_POINT_COUNT": 3, "SIMPLE_MOVING_AVERAGE": 3,
                      "STANDARD_DEVIATION": 0, "SUM_MOVEMENT_COUNT": 1}


def test_examples_as_messages(spark):
    rows = [({"x": [1.5, -2.0]}, {"n": [2**53 + 1]}, {"b": ["é"]})]
    (found,) = example_messages(spark.createDataFrame(
        rows, "float_features map<string,array<float>>, int_features map<string,array<bigint>>, bytes_features map<string,array<string>>")).collect()
    # A consumer reads the text back into the message that record files hold.
    assert json_format.Parse(found.message, example_class()()) == example_class().FromString(encode_example(*rows[0]))


def test_alerts_as_messages(spark):
    known = {"device_id": "a", "event_type": "Low", "timestamp": DAY + timedelta(milliseconds=5), "value": 2.5}
    alerts = spark.createDataFrame([known], ALERT_SCHEMA)
    (found,) = (json.loads(r.message) for r in alert_messages_from(alerts).collect())
    assert list(found) == list(ALERT_COLUMNS)
    assert found == dict.fromkeys(ALERT_COLUMNS) | known | {"timestamp": "2026-03-02T00:00:00.005000Z"}
