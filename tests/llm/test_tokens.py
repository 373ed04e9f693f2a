"""Token counts, ids, round trips and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ticksmith.llm.byte_bpe import ByteBpe, encoding_digests, tokenizer_file
from ticksmith.llm.packing import packed_documents, packing_plan
from ticksmith.llm.textblocks import TextBlock, stretch_hashes
from ticksmith.llm.token_counts import MODEL_FILE, document_token_counts, token_count

PIECES = ["a", "'s", "'", "'ll", " ", "  ", "\n", "\t", "é", "1", "!", "　", "word", " the", "日本", "😀", "\xa0",
          "<|endoftext|>", "\r\n", "_", "▁", "\x00", "<s>", "<unk>", ";\r", "'S"]


def odd_texts(n: int) -> list[str]:
    dice = random.Random(3)
    return ["".join(dice.choices(PIECES, k=dice.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def bpe():
    with open(tokenizer_file(), encoding="utf-8") as f:
        return ByteBpe(f.read(), leaf_chars=64)


def test_ids_equal_the_library(bpe):
    texts = odd_texts(5000)
    assert bpe.encode_texts(texts).to_pylist() == [e.ids for e in bpe.library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("alphabet", ["a", "abcdethnéß", "=", " ", "日本語", "1234567890", "thenadio"])
def test_long_runs_join_exactly(bpe, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=5001))
    ids = bpe.library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_texts([text]).to_pylist() == [ids]
    assert bpe.decode_lists(bpe.encode_texts([text, None])).to_pylist() == [text, ""]


def test_counts_and_digests_of_a_table(spark, folder, bpe):
    import sentencepiece

    texts = dict(enumerate([None, "", *odd_texts(300), "x" * 70_000]))
    path = folder("documents", list(texts.items()), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in document_token_counts(spark, path).collect()}
    assert counts == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts.items()}
    for r in encoding_digests(spark, path).collect():
        ids = bpe.library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(bpe.library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_frequent_pieces_come_from_the_whole_table(spark, monkeypatch):
    sent, send = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value) or send(self, value))
    # The second half of the table is in another language, and its texts are long.
    docs = spark.range(0, 8000, 1, 8).select(F.when(F.col("id") < 4000, "the cat sat").otherwise(
        F.repeat(F.lit("der Hund schläft "), F.when(F.col("id") % 100 == 0, 5000).otherwise(1))).alias("text"))
    token_count(docs)
    words = TextBlock([" cat", " Hund"])
    assert np.isin(stretch_hashes(words.sums(), words.starts[:-1], words.starts[1:]), sent[-1][1]).all()


def test_plan_places_every_piece_once():
    dice = random.Random(2)
    for _ in range(100):
        capacity = dice.choice([10, 64, 1024])
        counts = {dice.randint(1, capacity): dice.choice([1, 2, 5, 300]) for _ in range(dice.randint(1, 40))}
        filled: dict[int, set] = {}
        for length, start, stop, each, first, offset in packing_plan(counts, capacity):
            for k in range(stop - start):
                place = range(offset + k % each * length, offset + (k % each + 1) * length)
                taken = filled.setdefault(first + k // each, set())
                assert not taken & set(place) and place[-1] < capacity
                taken |= set(place)
        assert all(taken == set(range(len(taken))) for taken in filled.values())
        assert sum(map(len, filled.values())) == sum(k * n for k, n in counts.items())


def test_packing_is_whole_gapless_and_tight(spark, folder):
    texts = [None, "", "word " * 3000, *(" the word" * n for n in range(1, 400, 3))]
    rows = packed_documents(spark, folder("documents", list(enumerate(texts)), "doc_id long, text string")).toPandas()
    assert set(rows.doc_id) == set(range(len(texts)))
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 1024
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 1024) + 2


def test_empty_table(spark, folder):
    path = folder("documents", [], "doc_id long, text string")
    assert packed_documents(spark, path).count() == document_token_counts(spark, path).count() == 0
