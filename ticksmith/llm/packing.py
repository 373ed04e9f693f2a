"""Packing of documents into training sequences of a fixed token length.

Only the number of pieces of each length decides how sequences are filled, and
there are at most as many lengths as a sequence has tokens.  So the plan is made
from that small histogram, whatever the size of the corpus, and pieces find
their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticksmith.llm.byte_bpe import ByteBpe, _udf, tokenizer_file
from ticksmith.llm.tables import read_documents, stored, whole_text

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PLACE_COLUMNS = ("length bigint, rank_from bigint, rank_to bigint, per_sequence bigint, "
                 "first_sequence bigint, first_offset bigint")


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """How to fill sequences with ``counts[length]`` pieces of each length.

    Pieces above a third of the capacity go first, longest first, at most two
    to a sequence: each is matched with the longest other one that still fits.
    The smaller ones then take, longest first, the tightest gap that holds
    them.  Both steps treat equal pieces together.

    Returns (length, first rank, rank after the last, pieces in each sequence,
    first sequence, offset there) for each run of equally placed pieces.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    used = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def place(length: int, count: int, first: int, offset: int, per_sequence: int = 1) -> None:
        plan.append((length, used[length], used[length] + count, per_sequence, first, offset))
        used[length] += count
        left[length] -= count

    def open_gap(size: int, first: int, count: int) -> None:
        if size and count:
            gaps.setdefault(size, []).append((first, count))

    large = [length for length in left if 3 * length > capacity]
    for length in large:
        while left[length]:
            other = next((x for x in large if x <= min(length, capacity - length)
                          and left[x] > (x == length)), 0)
            n = left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length]
            place(length, n, sequences, 0)
            if other:
                place(other, n, sequences, length)
            open_gap(capacity - length - other, sequences, n)
            sequences += n
    for length in (x for x in left if 3 * x <= capacity):
        while left[length]:
            size = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            each = size // length
            if size == capacity:
                first, n = sequences, -(-left[length] // each)
                sequences += n
            else:
                first, n = gaps[size].pop()
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, first, capacity - size, each)
                open_gap(size - each * length, first, full)
            if full < n and left[length]:
                some = left[length]
                place(length, some, first + full, capacity - size, some)
                open_gap(size - some * length, first + full, 1)
                full += 1
            open_gap(size, first + full, n - full)
    return plan


def cut_into_pieces(bpe: ByteBpe, texts: list[str | None], capacity: int, end_id: int) -> pa.ListArray:
    """Each text's ids and ``end_id``, cut into pieces; only the first may be short."""
    lists = bpe.encode_texts(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    ids = np.insert(lists.values.to_numpy(), bounds[1:], end_id).astype("<u4")
    starts = bounds + np.arange(len(bounds))
    lengths = np.diff(starts)
    pieces = -(-lengths // capacity)
    before = np.append(0, np.cumsum(pieces))
    number = np.arange(before[-1]) - np.repeat(before[:-1], pieces)
    first = np.repeat(lengths - (pieces - 1) * capacity, pieces)
    begin = np.where(number == 0, 0, first + (number - 1) * capacity)
    size = np.where(number == 0, first, capacity)
    places = np.append(np.repeat(starts[:-1], pieces) + begin, starts[-1]) * 4
    data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(places.astype(np.int32)),
                                                          pa.py_buffer(ids)])
    rows = pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(begin), pa.array(size), data],
                                      ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), rows)


def document_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length and ids.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers.  An empty or missing text is one piece that holds the end id only.
    """
    cut = _udf(docs.sparkSession, path, "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>",
               lambda bpe, batch: cut_into_pieces(bpe, batch.to_pylist(), capacity, end_id))
    return docs.select("doc_id", F.inline(cut(whole_text())))


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, slices: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and must be a
    table, as it is read more than once; other columns are kept.  Sequences have
    no gap between pieces.  Pieces of one length are ranked in ``slices`` parts,
    so that a length with most of the rows is many tasks.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices))
    rows = pieces.select(F.struct("*").alias("row"), "doc_id", "piece", "length", part.alias("part"))
    sizes = stored(rows.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(counts, capacity), PLACE_COLUMNS)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(sizes, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has a few rows for each of at most ``capacity`` lengths.
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= rank_from and rank < rank_to")
    nth = F.col("rank") - F.col("rank_from")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = document_pieces(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stored(pieces, "pieces"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packed(read_documents(spark, data_dir, "doc_id", "text"), tokenizer_dir)
