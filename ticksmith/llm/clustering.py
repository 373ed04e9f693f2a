"""Exact k-means over whole-number vectors, with most distances ruled out early.

Principal axes of all vectors are found once.  Each vector is stored with its
first coordinates on them and the norm of the rest.  For any centroid, the
distance of these coordinates plus the squared difference of the two norms is
never more than the real distance, so only centroids whose bound isn't above the
distance of the likeliest one are compared in full, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.tables import stored
from ticksmith.session import ship_package

SCALE = 256
# With components inside these limits, squared distances fit in 64 bits.
LARGEST = 1 << 27
VECTORS = "vec_id bigint, vector array<int>"
ROTATED = f"{VECTORS}, leading array<double>, rest double"


def whole_vectors(vectors: DataFrame, width: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, vector) with each component times 256, rounded down.

    Vectors of another width and those with a missing or non-finite component
    are left out.  Components beyond 2**27 count as 2**27.
    """
    x = F.col(embedding)
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(x, lambda v: F.greatest(
        F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(v.cast("double") * SCALE).cast("double"))).cast("int")).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column whose lists all have ``width`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(parts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts and sums of ``parts`` (key, n, sums), added up by key; the driver gets one row for each key."""
    rows = parts.groupBy("key").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias(
        "sums")).orderBy("key").collect()
    return (np.array([r.key for r in rows], np.int64), np.array([r.n for r in rows], np.int64),
            np.array([r.sums for r in rows]).reshape(-1, width))


def principal_axes(vectors: DataFrame, width: int, leading: int) -> np.ndarray:
    """The ``leading`` orthonormal axes (as columns) on which all vectors spread most."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width + 1, width)), 0
        for batch in batches:
            x = matrix(batch["vector"], width).astype(np.float64)
            total += np.vstack([x.T @ x, x.sum(axis=0)])
            n += len(x)
        yield pa.RecordBatch.from_pydict({"key": np.arange(width + 1), "n": np.full(width + 1, n), "sums": list(total)})

    _, n, sums = _sums(vectors.mapInArrow(products, "key bigint, n bigint, sums array<double>"), width)
    if not len(n) or not n[0]:
        return np.eye(width, leading)
    mean = sums[-1] / n[0]
    return np.linalg.eigh(sums[:-1] / n[0] - np.outer(mean, mean))[1][:, ::-1][:, :leading].copy()


def outline(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First coordinates of each vector on the axes, and the norm of what they leave out."""
    x = x.astype(np.float64)
    leading = x @ axes
    return leading, np.sqrt(np.maximum((x * x).sum(axis=1) - (leading * leading).sum(axis=1), 0))


def rotated(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """``vectors`` with their coordinates on the axes (``leading``) and the norm of the ``rest``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = outline(matrix(batch["vector"], len(axes)), axes)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(list(leading), pa.list_(pa.float64())),
                                              pa.array(rest)], ["vec_id", "vector", "leading", "rest"])

    return vectors.mapInArrow(run, ROTATED)


def nearest(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones, the first."""
    c_leading, c_rest = outline(centroids, axes)
    size, c_size = (leading * leading).sum(axis=1), (c_leading * c_leading).sum(axis=1)
    bound = size[:, None] + c_size - 2 * leading @ c_leading.T + (rest[:, None] - c_rest) ** 2
    # Far more than rounding can add to a bound.
    bound -= 1e-6 * ((size + rest * rest)[:, None] + c_size + c_rest * c_rest + 1)
    x, centroids = x.astype(np.int64), centroids.astype(np.int64)

    def distances(rows: np.ndarray | slice, to: np.ndarray) -> np.ndarray:
        apart = x[rows] - to
        return np.einsum("ij,ij->i", apart, apart)

    cluster = bound.argmin(axis=1)
    distance = distances(slice(None), centroids[cluster])
    for k in range(len(centroids)):
        rows = np.flatnonzero((bound[:, k] <= distance) & (cluster != k))
        own = distances(rows, centroids[k])
        better = (own < distance[rows]) | ((own == distance[rows]) & (k < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = k, own[better]
    return cluster, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch["vector"], len(axes))
            yield batch, x, *nearest(x, matrix(batch["leading"], axes.shape[1]), batch["rest"].to_numpy(), centroids, axes)


def moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centroids after one round; each task sends one row of sums for each cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x, cluster, _ in _assigned(batches, centroids, axes):
            np.add.at(sums, cluster, x)
            n += np.bincount(cluster, minlength=len(n))
        yield pa.RecordBatch.from_pydict({"key": np.arange(len(n)), "n": n, "sums": list(sums)})

    keys, n, sums = _sums(vectors.mapInArrow(run, "key bigint, n bigint, sums array<bigint>"), centroids.shape[1])
    new, filled = centroids.copy(), n > 0
    new[keys[filled]] = sums[filled] // n[filled, None]
    return new


def k_means(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, leading: int = 16,
            seed: str = "2") -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, vector): a table (vec_id, cluster, distance) and the final centroids.

    The first centroids are the ``k`` vectors whose seeded id has the smallest
    SHA-256.  A cluster without vectors keeps its centroid.
    """
    ship_package(vectors.sparkSession)
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    axes = principal_axes(vectors, width, leading)
    vectors = stored(rotated(vectors, axes), "rotated-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    return stored(vectors.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of the cluster and of all, and a digest of its centroid."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), 64)
    found, centroids = k_means(stored(vectors, "whole-vectors"))
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, centroid_sha256 string")
    # One row for each centroid.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(digests, "cluster")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
