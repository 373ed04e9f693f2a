"""Token counts of whole documents without encoding most of their words.

A text is cut where no token can reach across: before each run of blanks and
around line ends.  The token counts of frequent pieces come from a compact hash
table that is sent to every worker once; other pieces are encoded by the
library and remembered in a cache of the worker.  Pieces are never shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, whole_text
from ticksmith.llm.textblocks import HashCache, TextBlock, blocks, stretch_hashes
from ticksmith.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
BLANK, META_BLANK, LINE_END = 32, 0x2581, 10


def piece_starts(block: TextBlock) -> np.ndarray:
    """Where pieces start that are encoded apart from each other."""
    points, n = block.points, len(block.points)
    blank = (points == BLANK) | (points == META_BLANK)
    line = points == LINE_END
    starts = np.zeros(n + 1, bool)
    starts[block.starts] = True
    starts[1:n] |= (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    return np.flatnonzero(starts[:n])


class PieceCounter:
    """Counts tokens as the sentencepiece library does, without begin and end tokens."""

    def __init__(self, model: bytes, bits: int = 20):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.common, self.seen = HashCache(1), HashCache(bits)
        # What the library encodes for a line end alone: the blank it adds in front, and the line end.
        self.frame = len(self.library.encode("\n"))

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece inside a text, where no blank is added in front."""
        return np.fromiter((len(x) - self.frame for x in self.library.encode(["\n" + p for p in pieces])),
                           np.int64, len(pieces))

    def use_common(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take the frequent pieces' hashes and token counts as the first table to look in."""
        self.common = HashCache(max(1, int(2 * len(keys)).bit_length()))
        self.common.put(keys, counts.astype(np.int64))

    def count_texts(self, texts: list[str | None]) -> np.ndarray:
        out = []
        # The library puts one blank in front of every text that isn't empty.
        for block in blocks([" " + t if t else "" for t in texts]):
            starts = piece_starts(block)
            ends = np.append(starts[1:], len(block.points))
            hashes = stretch_hashes(block.sums(), starts, ends)
            counts, found = self.common.get(hashes)
            rest = np.flatnonzero(~found)
            counts[rest], found = self.seen.get(hashes[rest])
            missing = rest[~found]
            if len(missing):
                new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
                own = self.count_pieces([block.joined[a:b] for a, b in zip(starts[missing[first]].tolist(),
                                                                           ends[missing[first]].tolist())])
                self.seen.put(new, own)
                counts[missing] = own[which]
            before = np.append(0, np.cumsum(counts))
            out.append(np.diff(before[np.searchsorted(starts, block.starts)]))
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def common_pieces(docs: DataFrame, text: str, model: Broadcast, most: int, sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the most frequent pieces in about ``sample_rows`` rows from all over a table."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for block in blocks([" " + t for t in batch["text"].to_pylist() if t]):
                starts = piece_starts(block)
                bounds = [*starts.tolist(), len(block.points)]
                seen.update(block.joined[a:b] for a, b in zip(bounds, bounds[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             ["piece", "n"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model.value)
        for batch in batches:
            own = batch["piece"].to_pylist()
            block = TextBlock(own)
            keys = stretch_hashes(block.sums(), block.starts[:-1], block.starts[1:])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counter.count_pieces(own))],
                                             ["key", "n_tokens"])

    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    found = sample.mapInArrow(pieces, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "piece").limit(most).mapInArrow(encoded, "key bigint, n_tokens bigint").where("n_tokens < 256").toPandas()
    return found["key"].to_numpy(np.int64).view(np.uint64), found["n_tokens"].to_numpy().astype(np.uint8)


_counters: dict[str, PieceCounter] = {}


def token_count(docs: DataFrame, text: str = "text", path: str | None = None, common: int = 1 << 16,
                sample_rows: int = 4096) -> Column:
    """The number of tokens of a text column (``bigint``); 0 for empty and missing texts.

    ``path`` is a sentencepiece model, by default that of ``$TOKENIZER_DIR``.
    The frequent pieces, at most ``common``, are those of about ``sample_rows``
    rows from all over the table, so that every source and language has its
    part.  They change the speed only: any other piece is encoded where it
    occurs.
    """
    spark = docs.sparkSession
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    ship_package(spark)
    pieces = common_pieces(docs, text, spark.sparkContext.broadcast(model), common, sample_rows)
    shared = spark.sparkContext.broadcast((model, *pieces))
    key = hashlib.sha256(model).hexdigest()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _counters:
            _counters[key] = PieceCounter(shared.value[0])
        counter = _counters[key]
        counter.use_common(*shared.value[1:])
        for batch in batches:
            yield pa.array(counter.count_texts(batch.to_pylist()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "bigint")(F.col(text))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    path = os.path.join(tokenizer_dir, MODEL_FILE) if tokenizer_dir else None
    return docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                       token_count(docs, path=path).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
