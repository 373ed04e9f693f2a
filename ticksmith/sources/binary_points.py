"""Binary point frames: protobuf-encoded time-series points.

Each frame holds one point message:

    key       (1)  message { major_key (1) string, minor_key_string (2) string }
    data      (2)  message, one of { float (3), double (4), int32 (5),
                                     categorical string (6), int64 (7) }
    timestamp (3)  message { seconds (1) int64, nanos (2) int32 }
    metadata  (4)  map<string, string>
    gap fill  (5)  bool
    extended  (6)  map<string, data>; key ``Data::VOL`` is the volume

Decoding runs on the executors through ``mapInArrow``: each Arrow batch of
frames is parsed with the protobuf runtime against a message class built
from the layout above, and the decoded fields come back as typed columns.
Everything after decoding (validation, dedupe, routing) is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.operators.points import rejection_reason
from ticksmith.session import ship_package

VOLUME_KEY = "Data::VOL"

DECODED_SCHEMA = (
    "frame_id bigint, received_time timestamp, data binary, well_formed boolean, "
    "has_key boolean, major_key string, minor_key string, has_data boolean, value_type string, "
    "value double, value_long bigint, value_str string, has_timestamp boolean, ts timestamp, is_gap_fill boolean, "
    "volume double, metadata map<string,string>")

_POINT_CLASS = None


def _point_class():
    """The point message class, built once per Python worker from descriptors."""
    global _POINT_CLASS
    if _POINT_CLASS is not None:
        return _POINT_CLASS
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="ticksmith_point.proto", package="ticksmith",
                                            syntax="proto3")
    T = descriptor_pb2.FieldDescriptorProto

    def add(msg, name, number, ftype, type_name=None, repeated=False, oneof=None):
        f = msg.field.add(name=name, number=number, type=ftype,
                          label=T.LABEL_REPEATED if repeated else T.LABEL_OPTIONAL)
        if type_name:
            f.type_name = type_name
        if oneof is not None:
            f.oneof_index = oneof
        return f

    key = fd.message_type.add(name="SeriesKey")
    add(key, "major_key", 1, T.TYPE_STRING)
    add(key, "minor_key_string", 2, T.TYPE_STRING)

    val = fd.message_type.add(name="Value")
    val.oneof_decl.add(name="kind")
    add(val, "float_val", 3, T.TYPE_FLOAT, oneof=0)
    add(val, "double_val", 4, T.TYPE_DOUBLE, oneof=0)
    add(val, "int_val", 5, T.TYPE_INT32, oneof=0)
    add(val, "categorical_val", 6, T.TYPE_STRING, oneof=0)
    add(val, "long_val", 7, T.TYPE_INT64, oneof=0)

    inst = fd.message_type.add(name="Instant")
    add(inst, "seconds", 1, T.TYPE_INT64)
    add(inst, "nanos", 2, T.TYPE_INT32)

    point = fd.message_type.add(name="Point")
    add(point, "key", 1, T.TYPE_MESSAGE, ".ticksmith.SeriesKey")
    add(point, "data", 2, T.TYPE_MESSAGE, ".ticksmith.Value")
    add(point, "timestamp", 3, T.TYPE_MESSAGE, ".ticksmith.Instant")
    meta = point.nested_type.add(name="MetadataEntry")
    meta.options.map_entry = True
    add(meta, "key", 1, T.TYPE_STRING)
    add(meta, "value", 2, T.TYPE_STRING)
    add(point, "metadata", 4, T.TYPE_MESSAGE, ".ticksmith.Point.MetadataEntry", repeated=True)
    add(point, "is_gap_fill", 5, T.TYPE_BOOL)
    ext = point.nested_type.add(name="ExtendedEntry")
    ext.options.map_entry = True
    add(ext, "key", 1, T.TYPE_STRING)
    add(ext, "value", 2, T.TYPE_MESSAGE, ".ticksmith.Value")
    add(point, "extended", 6, T.TYPE_MESSAGE, ".ticksmith.Point.ExtendedEntry", repeated=True)

    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    _POINT_CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName("ticksmith.Point"))
    return _POINT_CLASS


_NUMERIC = {"float_val": "float", "double_val": "double", "int_val": "int", "long_val": "long"}


FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def decode_frame(data: bytes | None) -> dict:
    """Decode one frame into the decoded columns (``well_formed`` false on failure)."""
    from google.protobuf.message import DecodeError

    out = {"well_formed": False}
    if data is None:
        return out
    msg = _point_class()()
    try:
        msg.ParseFromString(bytes(data))
    except (DecodeError, ValueError, RuntimeError):
        return out
    out["well_formed"] = True
    out["has_key"] = msg.HasField("key")
    out["major_key"] = msg.key.major_key if msg.HasField("key") else None
    out["minor_key"] = msg.key.minor_key_string if msg.HasField("key") else None
    kind = msg.data.WhichOneof("kind") if msg.HasField("data") else None
    out["has_data"] = kind is not None
    if kind == "categorical_val":
        out["value_type"], out["value_str"] = "categorical", msg.data.categorical_val
    elif kind is not None:
        out["value_type"], out["value"] = _NUMERIC[kind], float(getattr(msg.data, kind))
        if kind == "long_val":
            # Doubles hold whole numbers up to 2**53 only.
            out["value_long"] = msg.data.long_val
    # A time outside the years 1 to 9999 fits no timestamp column and counts as missing.
    out["has_timestamp"] = msg.HasField("timestamp") and FIRST_SECOND <= msg.timestamp.seconds <= LAST_SECOND
    if out["has_timestamp"]:
        out["ts_us"] = msg.timestamp.seconds * 1_000_000 + msg.timestamp.nanos // 1_000
    out["is_gap_fill"] = bool(msg.is_gap_fill)
    if VOLUME_KEY in msg.extended and msg.extended[VOLUME_KEY].WhichOneof("kind") == "double_val":
        out["volume"] = msg.extended[VOLUME_KEY].double_val
    out["metadata"] = list(msg.metadata.items())
    return out


def _decode_batches(batches):
    import pyarrow as pa

    fields = ["well_formed", "has_key", "major_key", "minor_key", "has_data", "value_type", "value",
              "value_long", "value_str", "has_timestamp", "ts_us", "is_gap_fill", "volume", "metadata"]
    for batch in batches:
        cols = {f: [] for f in fields}
        for raw in batch.column("data").to_pylist():
            d = decode_frame(raw)
            for f in fields:
                cols[f].append(d.get(f))
        arrays = {
            "frame_id": batch.column("frame_id"),
            "received_time": batch.column("received_time"),
            "data": batch.column("data"),
            "well_formed": pa.array(cols["well_formed"], pa.bool_()),
            "has_key": pa.array(cols["has_key"], pa.bool_()),
            "major_key": pa.array(cols["major_key"], pa.string()),
            "minor_key": pa.array(cols["minor_key"], pa.string()),
            "has_data": pa.array(cols["has_data"], pa.bool_()),
            "value_type": pa.array(cols["value_type"], pa.string()),
            "value": pa.array(cols["value"], pa.float64()),
            "value_long": pa.array(cols["value_long"], pa.int64()),
            "value_str": pa.array(cols["value_str"], pa.string()),
            "has_timestamp": pa.array(cols["has_timestamp"], pa.bool_()),
            "ts": pa.array(cols["ts_us"], pa.timestamp("us", tz="UTC")),
            "is_gap_fill": pa.array(cols["is_gap_fill"], pa.bool_()),
            "volume": pa.array(cols["volume"], pa.float64()),
            "metadata": pa.array(cols["metadata"], pa.map_(pa.string(), pa.string())),
        }
        yield pa.RecordBatch.from_pydict(arrays)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode the ``data`` column of frames (``frame_id``, ``received_time``, ``data``)."""
    ship_package(frames.sparkSession)
    return frames.select("frame_id", "received_time", "data").mapInArrow(_decode_batches, DECODED_SCHEMA)


def with_rejection(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: 'malformed', 'no_value', 'categorical', 'no_key',
    'no_timestamp' (first that applies) or null for a valid point.  A point
    time differing from the receive time is allowed."""
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).otherwise(rejection_reason(
        key_major=F.when(F.col("has_key"), F.lit("k")), key_minor=F.when(F.col("has_key"), F.lit("k")),
        has_value=F.col("has_data"), is_categorical=F.col("value_type") == "categorical",
        ts=F.when(F.col("has_timestamp"), F.col("ts")),
        source_ts=F.col("received_time"), allow_time_mismatch=True))
    return decoded.withColumn("reason", reason)


POINT_COLUMNS = ["major_key", "minor_key", "ts", "value", "is_gap_fill", "volume", "metadata"]


def valid_points(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())
