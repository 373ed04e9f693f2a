"""Toxicity scores from a linear classifier over character n-grams.

A feature says whether a text has an n-gram, and it is scaled by the naive Bayes
log-count ratio of that n-gram between toxic and other texts, so n-grams that
tell the classes apart start with more weight.  Logistic regression over the
scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, stored
from ticksmith.llm.textblocks import U64, TextBlock, blocks, gram_hashes
from ticksmith.session import ship_package

GRAM_SIZES = (4, 5, 6)
TOXIC_AT = 0.7


class GramIndex:
    """Finds each of some distinct n-grams by its hash, however many there are."""

    def __init__(self, grams: np.ndarray, bits: int = 20):
        self.order = np.argsort(grams)
        self.sorted = grams[self.order]
        # Most n-grams of a text aren't in the index; their first bits rule them out without a search.
        self.shift = U64(64 - bits)
        self.begun = np.zeros(1 << bits, bool)
        self.begun[(grams >> self.shift).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of n-grams that are in the index, and their numbers."""
        at = np.flatnonzero(self.begun[(hashes >> self.shift).astype(np.int64)])
        if not len(at):
            return at, at
        place = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
        hit = self.sorted[place] == hashes[at]
        return at[hit], self.order[place[hit]]


def feature_hits(block: TextBlock, features: GramIndex, sizes: tuple[int, ...] = GRAM_SIZES) -> np.ndarray:
    """Which features each text of a block has: rows of (text, feature), each once."""
    sums, found = block.sums(), []
    text = np.repeat(np.arange(len(block.texts)), np.diff(block.starts))
    for n in sizes:
        at, places = features.find(gram_hashes(sums, n))
        inside = text[at] == text[at + n - 1]
        found.append(text[at[inside]] << 32 | places[inside])
    pairs = np.unique(np.concatenate(found))
    return np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)


def text_grams(text: str, sizes: tuple[int, ...] = GRAM_SIZES) -> np.ndarray:
    """Hashes of a text's distinct n-grams."""
    sums = TextBlock([text.lower()]).sums()
    return np.unique(np.concatenate([gram_hashes(sums, n) for n in sizes]))


@dataclass
class ToxicityModel:
    """Feature n-grams, their weights with the log-count ratio included, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self) -> GramIndex:
        return GramIndex(self.grams)

    def scores(self, texts: list[str | None], features: GramIndex) -> np.ndarray:
        out = []
        for block in blocks([(t or "").lower() for t in texts]):
            hits = feature_hits(block, features)
            total = np.bincount(hits[:, 0], self.weights[hits[:, 1]], len(block.texts)) + self.intercept
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_logistic(x: np.ndarray, labels: np.ndarray, scale: np.ndarray, l2: float = 1.0,
                 steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of logistic regression over sparse features.

    ``x`` has a (row, feature) pair for each feature that a row has, worth
    ``scale[feature]``.  The loss is convex; steps shrink to nothing.
    """
    value, rows = scale[x[:, 1]], len(labels)
    w = np.zeros(len(scale) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        total = np.bincount(x[:, 0], value * w[x[:, 1]], rows) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.append(np.bincount(x[:, 1], value * error[x[:, 0]], len(scale)) + l2 * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.05 * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_rows: int = 12_000, max_candidates: int = 200_000, max_features: int = 2048,
                   min_toxic: int = 8) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled documents, chosen by the hash of their id.

    Features are the ``max_features`` n-grams that speak most for toxicity, out
    of those that at least ``min_toxic`` toxic documents have, or a third of
    them where they are few.  Rows without a label are not used.  Without any label every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("of"), F.col(label).cast("int").alias("y"))
    share = min(1_000_000, -(-max_rows * 1_000_000 // max(1, labels.count())))
    chosen = labels.where(F.pmod(F.xxhash64(F.col("of").cast("string")), F.lit(1_000_000)) < share)
    # Bounded by max_rows.
    rows = stored(docs.select(F.col(doc_id).alias("of"), F.lower(F.coalesce(text, F.lit(""))).alias("text")).join(
        F.broadcast(chosen), "of").select("text", "y").repartition(16), "labelled")

    def toxic_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [text_grams(t) for t in batch["text"].to_pylist()]
            found, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    classes = {r.y: r.n for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, clean = classes.get(1, 0), sum(n for y, n in classes.items() if y != 1)
    least = min(min_toxic, -(-toxic // 3))
    candidates = rows.where("y = 1").mapInArrow(toxic_grams, "gram bigint, n bigint").groupBy("gram").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).orderBy(F.desc("n"), "gram").limit(max_candidates).toPandas()
    if not len(candidates) or not clean:
        prior = np.log((toxic + 1) / (clean + 1)) if toxic + clean else 0.0
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(prior))
    grams = candidates["gram"].to_numpy().view(np.uint64)
    found = _hits(rows.where("y <> 1"), grams).select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n")).toPandas()
    in_clean = np.zeros(len(grams))
    in_clean[found["feature"]] = found["n"]
    p = (candidates["n"].to_numpy() + 1) / (toxic + 2)
    q = (in_clean + 1) / (clean + 2)
    ratio = np.log(p / q)
    best = np.sort(np.argsort((q - p) * np.abs(ratio), kind="stable")[: min(max_features, int((p > q).sum()))])
    grams, ratio = grams[best], ratio[best]
    found = _hits(rows, grams).toPandas()
    row = np.repeat(np.arange(len(found)), found["features"].map(len).to_numpy(np.int64))
    x = np.stack([row, np.concatenate([*found["features"], np.zeros(0, np.int32)]).astype(np.int64)], axis=1)
    weights, intercept = fit_logistic(x, (found["y"] == 1).to_numpy(float), ratio)
    return ToxicityModel(grams, weights * ratio, intercept)


def _hits(rows: DataFrame, grams: np.ndarray) -> DataFrame:
    """(y, features): for each row the n-grams of ``grams`` that its text has."""
    shared = rows.sparkSession.sparkContext.broadcast(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GramIndex(shared.value)
        for batch in batches:
            before = 0
            for block in blocks(batch["text"].to_pylist()):
                hits, n = feature_hits(block, index), len(block.texts)
                offsets = np.searchsorted(hits[:, 0], np.arange(n + 1)).astype(np.int32)
                features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hits[:, 1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["y"].slice(before, n), features], ["y", "features"])
                before += n

    return rows.select("y", "text").mapInArrow(run, "y int, features array<int>")


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, 0 to 1; empty and missing texts get that of a text without features."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        features = learned.features()
        for batch in batches:
            yield pa.array(learned.scores(batch.to_pylist(), features))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_AT).cast("int"))
