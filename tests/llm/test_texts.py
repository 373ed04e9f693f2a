"""Quality, secrets, languages, toxicity and chats."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F
from ticksmith.llm.chat import participant_views
from ticksmith.llm.language import document_languages
from ticksmith.llm.quality import quality_verdicts
from ticksmith.llm.secrets import document_secrets, redacted
from ticksmith.llm.textblocks import TextBlock
from ticksmith.llm.toxicity import ToxicityModel, document_toxicity, feature_hits, text_grams

# Made up for the test: no real credential.
KEY = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
SECRET_TEXTS = [None, "", "token=secret: abcdefghijk", "AKIA" + "A" * 20 + ' x 日本 password: "abcdefgh123"  token=ab',
                "token = " + "0123456789abcdef" * 3, f"user=bob key {KEY} https://s3.example.com/x", f"lonely {KEY}",
                KEY + " x" * 400 + " user=bob", "AKIAABC token=token=abcdefghi AKIAAKIAAKIAAKIA "]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i: i + 8]), []).append(i)
    repeated = {k for places in seen.values() if len(places) > 1 for i in places for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark, folder):
    texts = [None, "", " \n\t", "one", "a b\n" * 9, "x|y $ é " * 30, " ".join(map(str, range(50))), "\n\na\n \na\n", "a b c d e f g h " * 3]
    rows = [(i, t, None if i % 2 else "en", "s") for i, t in enumerate(texts)] * 2
    found = quality_verdicts(spark, folder("documents", rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows)
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) and not (r.base_failed and r.kept)


def test_quality_keeps_good_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = quality_verdicts(spark, sf_small).where("not base_failed").join(labels, "doc_id").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.97
    assert rows[rows.quality == 0].kept.mean() < 0.2


def test_secrets(spark, folder):
    rows = [*enumerate(SECRET_TEXTS), (0, None)]
    path = folder("documents", rows, "doc_id long, text string")
    spans = {r.doc_id: r for r in document_secrets(spark, path).collect()}
    assert {i: r.spans for i, r in spans.items()} == {
        0: "", 1: "", 2: "", 3: "access:0:24,assign:30:52", 4: "assign:0:56,hex:8:56", 5: "login:0:8,key:13:53,endpoint:54:78",
        6: "", 7: "", 8: "assign:8:29,access:30:46"}
    assert spans[5].base_sha256 == hashlib.sha256(b"").hexdigest() and spans[4].n_hex == 1
    docs = spark.read.parquet(f"{path}/documents.parquet").withColumn("spans", F.lit(1))
    clean = {r.doc_id: r.text for r in redacted(docs).collect()}
    assert clean[0] is None and clean[5] == "[SECRET] key [SECRET] [SECRET]" and clean[6] == SECRET_TEXTS[6]


def test_languages_held_out(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_small).join(docs, "doc_id").where("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97 and rows.score.between(0, 1).all()


def test_language_of_odd_texts(spark, folder):
    rows = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(["der und die nicht", "the and of with"] * 20)] + [
        (90, None, None), (91, "12 !", "en"), (92, "", None)]
    found = {r.doc_id: r.lang_pred for r in document_languages(spark, folder("documents", rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(40)) and {found[i] for i in (90, 91, 92)} == {"und"}


def test_toxicity_held_out(spark, folder):
    # Made-up texts: toxic ones have one insult.
    filler = [f"word{i % 97} plain{i % 31} text{i % 13}" for i in range(600)]
    rows = [(i, t + (" you idiot" if i % 4 == 0 else " my friend")) for i, t in enumerate(filler)] + [(900, None), (901, "")]
    path = folder("documents", rows, "doc_id long, text string")
    folder("labels", [(i, int(i % 4 == 0)) for i in range(600)] + [(900, None)], "doc_id long, toxic int", path)
    found = {r.doc_id: r for r in document_toxicity(spark, path).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(600) if found[i].held_out)
    assert not found[900].predicted and not found[901].predicted


def test_toxicity_from_six_toxic_rows(spark, folder):
    # Made-up texts as above; only a few are toxic.
    rows = [(i, f"word{i % 97} plain{i % 31} text{i % 13}" + (" you idiot" if i % 7 == 0 else " my friend")) for i in range(63)]
    path = folder("documents", rows, "doc_id long, text string")
    folder("labels", [(i, int(i % 7 == 0)) for i, _ in rows], "doc_id long, toxic int", path)
    found = document_toxicity(spark, path).collect()
    toxic, clean = ([r.score for r in found if (r.doc_id % 7 == 0) == kind] for kind in (True, False))
    assert min(toxic) > max(clean)


def test_every_feature_is_found():
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(1000))
    grams = text_grams(text)
    model = ToxicityModel(grams, np.ones(len(grams)), 0.0)
    assert feature_hits(TextBlock(["", text]), model.features()).tolist() == [[1, i] for i in range(len(grams))]


def test_chat_views(spark):
    # Made-up dialogue with three speakers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello é"), (1, 3, None, None), (1, 40, "ann", "Bye")]
    views = participant_views(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {(v.participant, v.part) for v in views} == {(p, k) for p in ("ann", "bob", "unknown") for k in (0, 1)}
    bob = next(v for v in views if v.participant == "bob" and v.part == 0)
    assert bob.rendered == "<|system|>\nBe kind.\n<|user name=ann|>\nHi\n<|assistant|>\nHello é\n<|user name=unknown|>\n\n"
    assert [bob.rendered[s.start: s.stop] for s in bob.learn] == ["Hello é\n"]
