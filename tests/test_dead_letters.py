"""Jobs write what they can't use to a table, with its number in the log."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest

from ticksmith.plans import binary_points, market, sensor_events

AT = datetime(2026, 3, 2)
JOBS = [
    (market.quote_feed_job, "quote_messages", "message_id bigint, received_time timestamp, body string", "{cut off"),
    (market.trade_feed_job, "trade_messages", "message_id bigint, received_time timestamp, body string", "{cut off"),
    (sensor_events.decode_alert_messages, "alert_messages", "message_id bigint, publish_time timestamp, body string", "{cut off"),
    (sensor_events.flatten_sensor_payloads, "sensor_messages", "message_id bigint, publish_time timestamp, payload string", "{cut off"),
    (binary_points.binary_point_job, "point_frames", "frame_id bigint, received_time timestamp, data binary", bytearray(b"\xff\xff")),
]


@pytest.mark.parametrize("job,table,schema,broken", JOBS, ids=[j[1] for j in JOBS])
def test_dead_letters_are_written_and_counted(spark, tmp_path, caplog, job, table, schema, broken):
    # Both messages are broken on purpose; one is delivered twice.
    rows = [(1, AT, broken), (1, AT, broken), (2, AT, broken)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    with caplog.at_level(logging.WARNING):
        assert job(spark, str(tmp_path), dead_letters=f"{tmp_path}/dead").count() == 0
    letters = spark.read.parquet(f"{tmp_path}/dead").collect()
    assert [(r.input_data, r.ts) for r in letters] == [(broken, AT)] * 2 and all(r.error_message for r in letters)
    assert "2 dead letters" in caplog.text
