"""Byte-level BPE encoding and decoding of whole documents.

Words are looked up in a per-worker cache, many at a time.  A long run without
a split (a word, number or symbol run of any length) is cut in halves again and
again, the leaves are encoded in parallel, and neighbours are joined from the
bottom up: a window of tokens around each join is encoded anew and grows until
its outermost tokens equal those of both sides.  Every adjacent token pair is
then one that BPE makes itself, so the joined tokens are those of the whole run.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, whole_text
from ticksmith.llm.textblocks import HashCache, TextBlock, blocks, ragged_take, row_ranges, stretch_hashes
from ticksmith.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
# English endings that the split pattern keeps together with their apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

DIGESTS = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def point_classes() -> np.ndarray:
    """Letter, number, space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    out[[c for c in (*range(9, 14), 32, 133, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                     0x3000)]] = SPACE
    return out


def split_starts(block: TextBlock) -> np.ndarray:
    """Where the split pattern starts a new piece, for all texts of a block."""
    points, n = block.points, len(block.points)
    kind = point_classes()[points]
    starts = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:n])
    first = np.zeros(n + 1, bool)
    first[block.starts] = True
    space = kind == SPACE
    # The last space of a run before a word stands apart from the run, and a plain blank joins the word.
    last = space[:-1] & ~space[1:] & ~first[1:n]
    starts[: n - 1] |= last
    joins = last & (points[:-1] == 32)
    starts[1:n] &= ~joins
    starts |= first
    for i in np.flatnonzero((points == 39) & starts[:n]):
        end = int(block.starts[np.searchsorted(block.starts, i, "right")])
        after = block.joined[i + 1: min(end, i + 3)]
        for ending in ENDINGS:
            if after.startswith(ending):
                starts[i + 1: i + 1 + len(ending)] = False
                starts[i + 1 + len(ending)] = True
                break
    return np.flatnonzero(starts[:n])


class ByteBpe:
    """Encoder and decoder for one byte-level BPE file of the tokenizers library.

    The file's merges must be numbered in the order of their ids, and it must
    split texts by the common English pattern, as files of this kind do.
    """

    def __init__(self, spec: str, leaf_chars: int = 4096, threads: int = 2):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        model = json.loads(spec)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in self.special}
        self.core = tiktoken.Encoding("runs", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        size = max([*ranks.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.token_bytes[i] = token
        self.byte_lengths = np.fromiter(map(len, self.token_bytes), np.int64, size)
        self.byte_starts = np.cumsum(self.byte_lengths) - self.byte_lengths
        self.bytes_flat = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.leaf_chars, self.threads = leaf_chars, threads
        self.reset()

    def reset(self) -> None:
        self.cache, self.flat, self.used = HashCache(), np.zeros(1 << 20, np.uint32), 0

    def encode_run(self, run: str) -> list[int]:
        """Tokens of one run that the split pattern leaves whole."""
        if len(run) <= self.leaf_chars:
            return self.core.encode_ordinary(run)
        count = 1 << (-(-len(run) // self.leaf_chars) - 1).bit_length()
        cuts = [len(run) * i // count for i in range(count + 1)]
        with ThreadPoolExecutor(self.threads) as pool:
            parts = list(pool.map(self.core.encode_ordinary, (run[a:b] for a, b in zip(cuts, cuts[1:]))))
        while len(parts) > 1:
            parts = [self.join(parts[i], parts[i + 1]) for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int], window: int = 4) -> list[int]:
        """Tokens of the text of ``left`` followed by that of ``right``."""
        def mid_character(token: int) -> bool:
            return self.token_bytes[token][0] & 0xC0 == 0x80

        while True:
            i, j = max(0, len(left) - window), min(len(right), window)
            while i and mid_character(left[i]):
                i -= 1
            while j < len(right) and mid_character(right[j]):
                j += 1
            text = b"".join(self.token_bytes[t] for t in (*left[i:], *right[:j])).decode()
            middle = self.core.encode_ordinary(text)
            if (i == 0 or middle[0] == left[i]) and (j == len(right) or middle[-1] == right[j - 1]):
                return left[:i] + middle + right[j:]
            window *= 2

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, and where each text's ids start."""
        if not len(block.points):
            return np.zeros(0, np.uint32), np.zeros(len(block.starts), np.int64)
        starts = split_starts(block)
        ends = np.append(starts[1:], len(block.points))
        hashes = stretch_hashes(block.sums(), starts, ends)
        places, found = self.cache.get(hashes)
        missing = np.flatnonzero(~found)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            runs = [self.encode_run(block.joined[a:b]) for a, b in zip(starts[missing[first]].tolist(),
                                                                       ends[missing[first]].tolist())]
            lengths = np.fromiter(map(len, runs), np.int64, len(runs))
            total = int(lengths.sum())
            if self.used + total > len(self.flat):
                if self.used > 1 << 21:
                    self.reset()
                    return self.encode_block(block)
                self.flat = np.concatenate([self.flat, np.zeros(max(len(self.flat), total), np.uint32)])
            self.flat[self.used: self.used + total] = np.fromiter((t for r in runs for t in r), np.uint32, total)
            # A place is the offset in the flat ids and the number of ids, in one number.
            put = (self.used + np.cumsum(lengths) - lengths) << 31 | lengths
            self.used += total
            self.cache.put(new, put)
            places[missing] = put[which]
        lengths = places & 0x7FFFFFFF
        ids = ragged_take(self.flat, places >> 31, lengths)
        before = np.append(0, np.cumsum(lengths))
        return ids, before[np.searchsorted(starts, block.starts)]

    def encode_texts(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text as the tokenizers library gives them; none for an empty text."""
        ids, counts = [], []
        for block in blocks(texts):
            found, bounds = self.encode_block(block)
            # A text that spells out a special token takes the library's own way.
            for k, text in enumerate(block.texts):
                if any(s in text for s in self.special):
                    own = np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
                    found = np.concatenate([found[: bounds[k]], own, found[bounds[k + 1]:]])
                    bounds[k + 1:] += len(own) - (bounds[k + 1] - bounds[k])
            ids.append(found)
            counts.append(np.diff(bounds))
        offsets = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1, np.int64)
        values = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int32)))

    def decode_lists(self, lists: pa.ListArray, most_ids: int = 1 << 18) -> pa.Array:
        """Texts of lists of ids; bytes that are no text become replacement characters."""
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        texts: list[str] = []
        # Lists are decoded some at a time, as the places of single bytes take much memory.
        while len(texts) < len(lists):
            first = len(texts)
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_ids, "right")) - 1)
            some = ids[offsets[first]: offsets[last]]
            lengths = self.byte_lengths[some]
            data = ragged_take(self.bytes_flat, self.byte_starts[some], lengths).tobytes()
            bounds = np.append(0, np.cumsum(lengths))[offsets[first: last + 1] - offsets[first]].tolist()
            texts += [data[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]
        return pa.array(texts, pa.string())


_encoders: dict[str, ByteBpe] = {}


def encoder(spec: str) -> ByteBpe:
    """This worker's encoder for a tokenizer file, given the file's text."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = ByteBpe(spec)
    return _encoders[key]


def _udf(spark: SparkSession, path: str, kind: str, work: Callable[[ByteBpe, pa.Array], pa.Array]):
    ship_package(spark)
    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(spec.value)
        for batch in batches:
            yield work(bpe, batch)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def token_ids(spark: SparkSession, text: Column, path: str) -> Column:
    """Token ids (``array<int>``) of a text column; empty for empty and missing texts."""
    return _udf(spark, path, "array<int>", lambda bpe, batch: bpe.encode_texts(batch.to_pylist()))(text)


def decoded_text(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of a column of token ids."""
    return _udf(spark, path, "string", lambda bpe, batch: bpe.decode_lists(batch))(ids)


def round_trips(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    """Encode and decode texts, some at a time, and keep only ``DIGESTS`` of each."""
    counts, digests = [np.zeros(0, np.int64)], ([], [])
    for a, b in row_ranges(texts, 1 << 20):
        lists = bpe.encode_texts(texts.slice(a, b - a).to_pylist())
        counts.append(np.diff(lists.offsets.to_numpy()).astype(np.int64))
        digests[0].extend(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in lists.to_pylist())
        digests[1].extend(hashlib.sha256(text.encode()).hexdigest() for text in bpe.decode_lists(lists).to_pylist())
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), *(pa.array(d, pa.string()) for d in digests)],
                                      ["n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; one row each with digests of ids and decoded text.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text")
    digests = _udf(spark, tokenizer_file(tokenizer_dir), DIGESTS, round_trips)
    return docs.select("doc_id", digests(F.col("text")).alias("digests")).select("doc_id", "digests.*")
