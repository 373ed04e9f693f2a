"""Training examples as record files, and as compact JSON messages.

Record files use the common length-prefixed record framing: for each record
an 8-byte little-endian length, a masked CRC-32C of the length, the payload
and a masked CRC-32C of the payload.  The payload is an example message
(features map of bytes, float or int64 lists).

Executors write the files in place, one after another, and each task returns
a row for every file that it finished.  These rows become the folder's manifest
in one commit.  Files that a lost or repeated task leaves behind are in no
manifest, so :func:`read_record_files` never sees them.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.session import ship_package
from ticksmith.sinks.commits import commit, read_commits

DEFAULT_SHARDS = 5
FILES = "path string, group string, records bigint"

_POLY = 0x82F63B78          # CRC-32C (Castagnoli), reflected
_MASK_DELTA = 0xA282EAD8
_BLOCK = 4096               # bytes of a record that are looked up together
_TOGETHER = 256             # records that are checked together


@cache
def _byte_effects() -> np.ndarray:
    """Row ``d``: what each byte value adds to a checksum when ``d`` more bytes follow."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(_POLY), last >> 1)
    rows = np.empty((_BLOCK, 256), np.uint32)
    rows[0] = last
    for d in range(1, _BLOCK):
        rows[d] = (rows[d - 1] >> 8) ^ last[rows[d - 1] & 0xFF]
    return rows


def crc32c(records: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of many byte strings at once.

    Each byte adds to a checksum independently of the others, so a block of
    every record is looked up in one step.
    """
    effects, data = _byte_effects(), np.frombuffer(b"".join(records), np.uint8)
    lengths = np.array([len(r) for r in records], np.int64)
    ends = np.cumsum(lengths)
    at, crc = ends - lengths, np.full(len(records), 0xFFFFFFFF, np.uint32)
    while len(left := np.flatnonzero(at < ends)):
        size, before = np.minimum(ends[left] - at[left], _BLOCK), crc[left]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        added = effects[np.repeat(size, size) - 1 - place, data[np.repeat(at[left], size) + place]]
        now = np.bitwise_xor.reduceat(added, first)
        # The checksum so far acts like four more bytes, laid over the start of the block.
        for k in range(4):
            byte = (before >> np.uint32(8 * k)) & np.uint32(0xFF)
            now ^= np.where(k < size, effects[np.maximum(size - 1 - k, 0), byte], byte << (8 * np.maximum(k - size, 0)).astype(np.uint32))
        crc[left], at[left] = now, at[left] + size
    return crc ^ np.uint32(0xFFFFFFFF)


def masked_crcs(records: Sequence[bytes]) -> list[bytes]:
    """Checksums as they stand in record files."""
    c = crc32c(records)
    return [x.tobytes() for x in (((c >> np.uint32(15)) | (c << np.uint32(17))) + np.uint32(_MASK_DELTA)).astype("<u4")]


def frame_records(payloads: Sequence[bytes]) -> bytes:
    heads = [len(p).to_bytes(8, "little") for p in payloads]
    return b"".join(part for parts in zip(heads, masked_crcs(heads), payloads, masked_crcs(payloads)) for part in parts)


def frame_record(payload: bytes) -> bytes:
    return frame_records([payload])


def _framed(file: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes, bytes]]:
    """Length, its checksum, payload and its checksum of each record; the payload of an unreadable length is empty."""
    while head := file.read(12):
        length, check = head[:8], head[8:]
        if masked_crcs([length]) != [check]:
            yield length, check, b"", b""
            return
        yield length, check, file.read(int.from_bytes(length, "little")), file.read(4)


def read_records(source: bytes | BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Payloads of framed records, each with whether it is as written.

    Reading stops at a length that is damaged, as nothing tells where the next record starts.
    """
    for some in batched(_framed(io.BytesIO(source) if isinstance(source, bytes) else source), _TOGETHER):
        for (_, _, payload, check), right in zip(some, masked_crcs([r[2] for r in some])):
            yield payload, check == right


_EXAMPLE = None


def example_class():
    """The example message class (features map of typed lists), built from descriptors."""
    global _EXAMPLE
    if _EXAMPLE is not None:
        return _EXAMPLE
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="ticksmith_example.proto", package="ticksmith.ex",
                                            syntax="proto3")
    T = descriptor_pb2.FieldDescriptorProto

    def msg(name, fields, oneof=None):
        m = fd.message_type.add(name=name)
        if oneof:
            m.oneof_decl.add(name=oneof)
        for fname, num, ftype, tname, rep, in_oneof in fields:
            f = m.field.add(name=fname, number=num, type=ftype,
                            label=T.LABEL_REPEATED if rep else T.LABEL_OPTIONAL)
            if tname:
                f.type_name = tname
            if in_oneof:
                f.oneof_index = 0
        return m

    msg("BytesList", [("value", 1, T.TYPE_BYTES, None, True, False)])
    msg("FloatList", [("value", 1, T.TYPE_FLOAT, None, True, False)])
    msg("Int64List", [("value", 1, T.TYPE_INT64, None, True, False)])
    msg("Feature", [("bytes_list", 1, T.TYPE_MESSAGE, ".ticksmith.ex.BytesList", False, True),
                    ("float_list", 2, T.TYPE_MESSAGE, ".ticksmith.ex.FloatList", False, True),
                    ("int64_list", 3, T.TYPE_MESSAGE, ".ticksmith.ex.Int64List", False, True)],
        oneof="kind")
    feats = msg("Features", [("feature", 1, T.TYPE_MESSAGE, ".ticksmith.ex.Features.FeatureEntry", True, False)])
    entry = feats.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=T.TYPE_STRING, label=T.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=T.TYPE_MESSAGE, label=T.LABEL_OPTIONAL,
                    type_name=".ticksmith.ex.Feature")
    msg("Example", [("features", 1, T.TYPE_MESSAGE, ".ticksmith.ex.Features", False, False)])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    _EXAMPLE = message_factory.GetMessageClass(pool.FindMessageTypeByName("ticksmith.ex.Example"))
    return _EXAMPLE


def encode_example(float_features, int_features, bytes_features) -> bytes:
    ex = example_class()()
    feat = ex.features.feature
    for k, vals in (float_features or {}).items():
        feat[k].float_list.value.extend(vals or [])
    for k, vals in (int_features or {}).items():
        feat[k].int64_list.value.extend(vals or [])
    for k, vals in (bytes_features or {}).items():
        feat[k].bytes_list.value.extend([(v or "").encode() for v in (vals or [])])
    return ex.SerializeToString()


def _fs(path: str):
    import pyarrow.fs as pafs

    path = path.rstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _file_writer(path: str):
    """Writes rows that are sorted by group and shard, with one file open at a time."""
    import pyarrow as pa

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                yield from batch.slice(at, _TOGETHER).to_pylist()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _fs(path)
        for (group, shard), own in groupby(rows(batches), lambda r: (r["_group"], r["_shard"])):
            name, records = f"data/{group}/part-{shard:05d}-{uuid.uuid4().hex[:12]}.records", 0
            fs.create_dir(f"{base}/data/{group}", recursive=True)
            with fs.open_output_stream(f"{base}/{name}") as out:
                for some in batched(own, _TOGETHER):
                    out.write(frame_records([encode_example(
                        *[dict(r[kind] or ()) for kind in ("float_features", "int_features", "bytes_features")]) for r in some]))
                    records += len(some)
            yield pa.RecordBatch.from_pydict({"path": [name], "group": [group], "records": [records]})

    return write


def write_record_files(examples: DataFrame, path: str, shard_key: str, shards: int = DEFAULT_SHARDS,
                       group_by: str = "span") -> None:
    """Add examples under ``<path>/data/<group>/``, in ``shards`` files per group.

    ``group_by`` is 'span' (one folder per span start) or 'hour'.  All files of a
    call become readable together.
    """
    ship_package(examples.sparkSession)
    fmt = "yyyyMMdd'T'HHmmss" if group_by == "span" else "yyyyMMdd'T'HH"
    d = examples.select(
        F.date_format("span_start", fmt).alias("_group"),
        F.pmod(F.xxhash64(F.col(shard_key)), F.lit(shards)).cast("int").alias("_shard"),
        "float_features", "int_features",
        (F.col("bytes_features") if "bytes_features" in examples.columns
         else F.create_map().cast("map<string,array<string>>")).alias("bytes_features"))
    d = d.repartition("_group", "_shard").sortWithinPartitions("_group", "_shard")
    commit(d.mapInArrow(_file_writer(path), FILES), f"{path.rstrip('/')}/manifest", uuid.uuid4().hex)


def _file_reader(path: str):
    import pyarrow as pa

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _fs(path)
        for name, group in ((r["path"], r["group"]) for batch in batches for r in batch.to_pylist()):
            with fs.open_input_stream(f"{base}/{name}") as file:
                for some in batched(read_records(file), _TOGETHER):
                    starts, counts = [], []
                    for payload, good in some:
                        features = example_class().FromString(payload if good else b"").features.feature
                        counts.append(len(features))
                        start = "METADATA_SPAN_START_TS"
                        starts.append(features[start].int64_list.value[0] if start in features else None)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(some)), pa.array([group] * len(some)), pa.array(starts, pa.int64()),
                         pa.array(counts, pa.int32()), pa.array([good for _, good in some])],
                        ["path", "group", "span_start_ms", "feature_count", "checksums_ok"])

    return read


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: its file, group, span start, feature
    count and whether its checksums hold.  A damaged record has no features."""
    ship_package(spark)
    files = read_commits(spark, f"{path.rstrip('/')}/manifest", FILES).select("path", "group")
    return files.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(
        _file_reader(path), "path string, group string, span_start_ms bigint, feature_count int, checksums_ok boolean")


def example_messages(examples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each example as one compact JSON message in the protobuf JSON mapping.

    Lists become ``{"floatList": {"value": [...]}}``, ``{"int64List": ...}``
    (int64 as text) or ``{"bytesList": ...}`` (base64), under
    ``{"features": {"feature": {name: ...}}}``.
    """
    unified = ("struct<bytesList:struct<value:array<string>>,floatList:struct<value:array<float>>,"
               "int64List:struct<value:array<string>>>")

    def as_feature(kind: str, values) -> F.Column:
        null = F.lit(None)
        parts = {
            "bytesList": F.struct(F.transform(values, lambda v: F.base64(F.encode(v, "UTF-8"))).alias("value"))
            if kind == "bytes" else null,
            "floatList": F.struct(values.alias("value")) if kind == "float" else null,
            "int64List": F.struct(F.transform(values, lambda v: v.cast("string")).alias("value"))
            if kind == "int" else null,
        }
        return F.struct(*[c.alias(n) for n, c in parts.items()]).cast(unified)

    maps = [F.transform_values("float_features", lambda k, v: as_feature("float", v)),
            F.transform_values("int_features", lambda k, v: as_feature("int", v))]
    if "bytes_features" in examples.columns:
        maps.append(F.transform_values("bytes_features", lambda k, v: as_feature("bytes", v)))
    body = F.to_json(F.struct(F.struct(F.map_concat(*maps).alias("feature")).alias("features")))
    return examples.select(*keep, body.alias("message"))
