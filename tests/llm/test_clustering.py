"""Clusters against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ticksmith.llm.clustering import embedding_clusters, nearest, outline

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain_clusters(vectors: dict[int, list[int]], k: int = 40, rounds: int = 5) -> dict:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        of = assign()
        for n in range(len(centroids)):
            own = [vectors[i] for i in vectors if of[i][1] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    of = assign()
    total = {n: sum(d for d, m in of.values() if m == n) for n in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, total[n], sum(total.values()), digest[n]) for i, (d, n) in of.items()}


@pytest.mark.parametrize("count", [300, 7, 0])
def test_equals_plain_k_means(spark, folder, count):
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(12, 64))
    vectors = (centres[dice.integers(0, 12, count)] + dice.normal(scale=0.2, size=(count, 64))).astype(np.float32)
    # Every third vector is the same, so some distances tie and some clusters stay empty.
    vectors[::3] = centres[0]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [0.5] * 63 + [-math.inf]]
    path = folder("embeddings", rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in embedding_clusters(spark, path).collect()}
    assert found == plain_clusters({i: [math.floor(256 * x) for x in v] for i, v, *_ in rows})


def test_huge_components(spark, folder):
    path = folder("embeddings", [(i, [x] * 64, "", 0) for i, x in enumerate([3e38, -3e38, 0.0])], SCHEMA)
    assert {r.distance for r in embedding_clusters(spark, path).collect()} == {0}


def test_bounds_rule_nothing_out_wrongly():
    dice = np.random.default_rng(1)
    axes = np.linalg.qr(dice.normal(size=(64, 64)))[0][:, :3].copy()
    for scale in (1, 300, 1 << 27):
        x, centroids = (dice.integers(-scale, scale + 1, (n, 64)) for n in (500, 40))
        x[:50] = centroids[0]
        cluster, distance = nearest(x, *outline(x, axes), centroids, axes)
        plain = ((x[:, None, :] - centroids) ** 2).sum(axis=2)
        assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
