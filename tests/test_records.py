"""Record files: checksums, damage and leftovers; binary points with large whole numbers."""

from __future__ import annotations

import random
from datetime import datetime

from ticksmith.plans.binary_points import nested_point_rows_query
from ticksmith.session import run_folder
from ticksmith.sinks.records import crc32c, frame_records, read_record_files, read_records, write_record_files
from ticksmith.sources.binary_points import _point_class

EXAMPLES = ("name string, span_start timestamp, float_features map<string,array<float>>, int_features map<string,array<bigint>>, "
            "bytes_features map<string,array<string>>")


def bitwise_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0x82F63B78 if crc & 1 else crc >> 1
    return crc ^ 0xFFFFFFFF


def test_checksums_of_many_records():
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    dice = random.Random(3)
    records = [dice.randbytes(n) for n in (0, 1, 3, 4, 4095, 4096, 4097, 4099, 0, 9000, 7)]
    assert crc32c(records).tolist() == [bitwise_crc(r) for r in records]


def test_damaged_length_ends_a_file():
    data = bytearray(frame_records([b"first", b"second", b"third"]))
    data[16 + 5] ^= 1
    assert list(read_records(bytes(data))) == [(b"first", True), (b"", False)]


def test_files_outside_the_manifest_are_not_read(spark):
    rows = [(f"n{i % 40}", datetime(2026, 3, 2, i % 3), {"x": [float(i)]}, {"METADATA_SPAN_START_TS": [i]}, {"b": ["é"]})
            for i in range(700)]
    examples, path = spark.createDataFrame(rows, EXAMPLES), run_folder(spark, "records")
    assert read_record_files(spark, path).collect() == []
    write_record_files(examples, path, "name", shards=2)
    once = read_record_files(spark, path).collect()
    assert sorted(r.span_start_ms for r in once) == list(range(700))
    assert {(r.feature_count, r.checksums_ok) for r in once} == {(3, True)}
    assert len({r.path for r in once}) == 6
    # A file as a lost task leaves it, cut off in the middle.
    with open(f"{path}/{once[0].path}", "rb") as done, open(f"{path}/data/{once[0].group}/part-00000-lost.records", "wb") as lost:
        lost.write(done.read()[:50])
    assert read_record_files(spark, path).count() == 700
    write_record_files(examples.limit(5), path, "name")
    assert read_record_files(spark, path).count() == 705


def test_long_points_stay_exact(spark, tmp_path):
    values, frames = [2**53 + 1, -2**63, 2**63 - 1, 0], []
    for i, value in enumerate(values):
        point = _point_class()()
        point.key.major_key, point.key.minor_key_string, point.data.long_val, point.timestamp.seconds = "a", str(i), value, 1
        frames.append((i, datetime(2026, 3, 2), point.SerializeToString()))
    spark.createDataFrame(frames, "frame_id bigint, received_time timestamp, data binary").write.parquet(f"{tmp_path}/point_frames.parquet")
    found = {int(r.key.minor_key_string): r.data for r in nested_point_rows_query(spark, str(tmp_path)).collect()}
    assert [found[i].long_val for i in range(len(values))] == values
    assert all(d.double_val is None and d.int_val is None and d.float_val is None for d in found.values())
