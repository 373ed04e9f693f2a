"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bit for each language (it is bit-sliced), so a
few reads tell for an n-gram which languages have it.  A text's n-grams then
vote: the count for each language, less what the filter's false positives add,
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticksmith.llm.byte_bpe import LETTER, point_classes
from ticksmith.llm.tables import read_documents
from ticksmith.llm.textblocks import TextBlock, blocks, gram_hashes, mixed
from ticksmith.session import ship_package

GRAM_CHARS = 4
UNKNOWN = "und"


@dataclass
class LanguageFilter:
    """The languages, the slots (64 languages to a row of numbers) and each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    probes: int = 3

    def of_grams(self, hashes: np.ndarray) -> np.ndarray:
        """Languages that have each n-gram, as bits; one row for each 64 languages."""
        size = np.uint64(self.slots.shape[1] - 1)
        found = self.slots[:, (hashes & size).astype(np.int64)]
        for i in range(1, self.probes):
            found = found & self.slots[:, ((hashes >> np.uint64(20 * i)) & size).astype(np.int64)]
        return found


def build_filter(grams: dict[str, np.ndarray], bits: int = 18, probes: int = 3) -> LanguageFilter:
    """A filter from the n-gram hashes of each language."""
    languages = sorted(grams)
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
    fill = np.zeros(len(languages))
    for k, language in enumerate(languages):
        own = np.zeros(1 << bits, bool)
        for i in range(probes):
            own[((grams[language] >> np.uint64(20 * i)) & np.uint64((1 << bits) - 1)).astype(np.int64)] = True
        slots[k // 64] |= own.astype(np.uint64) << np.uint64(k % 64)
        fill[k] = own.mean()
    return LanguageFilter(languages, slots, fill ** probes, probes)


def document_grams(block: TextBlock, n: int = GRAM_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams inside the texts of a block, and each one's text."""
    hashes = gram_hashes(block.sums(), n)
    text = np.repeat(np.arange(len(block.texts)), np.diff(block.starts))
    inside = text[: len(hashes)] == text[n - 1: n - 1 + len(hashes)]
    return hashes[inside], text[: len(hashes)][inside]


def votes(block: TextBlock, model: LanguageFilter) -> np.ndarray:
    """For each text and language the share of n-grams that the language has, without false positives."""
    hashes, text = document_grams(block)
    found = model.of_grams(hashes)
    total = np.maximum(np.bincount(text, minlength=len(block.texts)), 1)
    shares = np.zeros((len(block.texts), len(model.languages)))
    for k in range(len(model.languages)):
        hits = np.flatnonzero(found[k // 64] & np.uint64(1 << k % 64))
        shares[:, k] = np.bincount(text[hits], minlength=len(block.texts)) / total
    return np.clip((shares - model.false_positives) / (1 - model.false_positives), 0, 1)


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id",
                    rows_per_language: int = 2000, grams_per_language: int = 6000) -> LanguageFilter:
    """Learn from about ``rows_per_language`` documents of each language, chosen by the hash of their id.

    A language is known by the n-grams that most of its documents have.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id).cast("string")).alias("h"))
    counts = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return build_filter({})
    per_million = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1_000_000, -(-rows_per_language * 1_000_000 // n)))])
    sample = docs.where(F.pmod("h", F.lit(1_000_000)) < per_million[F.col("lang")]).select("lang", "text")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["lang"].to_pylist())
            for language in np.unique(names).tolist():
                texts = [t.lower() for t, own in zip(batch["text"].to_pylist(), names == language) if own]
                for block in blocks(texts):
                    hashes, text_of = document_grams(block)
                    once = np.unique(mixed(hashes) ^ text_of.astype(np.uint64), return_index=True)[1]
                    grams, n = np.unique(hashes[once], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams.view(np.int64)),
                                                      pa.array(n)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("place", F.row_number().over(best)).where(F.col("place") <= grams_per_language).select("lang", "gram")
    known: dict[str, list[int]] = {}
    for row in top.collect():
        known.setdefault(row.lang, []).append(row.gram)
    return build_filter({k: np.array(v, np.int64).view(np.uint64) for k, v in known.items()})


def language_of(spark: SparkSession, text: Column, model: LanguageFilter) -> Column:
    """Language and score (0 to 1) of a text column.

    The language is ``und`` for missing texts and texts without a letter.
    Texts that no language speaks for get the first language and score 0.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        for batch in batches:
            names, scores = [], []
            for block in blocks([(t or "").lower() for t in batch.to_pylist()]):
                letters = np.append(0, np.cumsum(point_classes()[block.points] == LETTER))
                known = np.diff(letters[block.starts]) > 0
                if not learned.languages:
                    names += [UNKNOWN] * len(known)
                    scores.append(np.zeros(len(known)))
                    continue
                shares = votes(block, learned)
                best = shares.argmax(axis=1)
                names += [learned.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known.tolist())]
                top = shares[np.arange(len(best)), best]
                scores.append(np.where(known, top / np.maximum(shares.sum(axis=1), 1e-9), 0))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(
                np.concatenate(scores) if scores else np.zeros(0))], ["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "struct<lang:string,score:double>")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out, language_of(spark, F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
