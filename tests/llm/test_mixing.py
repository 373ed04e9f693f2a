"""Targets against sharing step by step, and mixes against their targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ticksmith.llm.mixing import document_mix

SCHEMA = "doc_id long, source string, text string, rank int, copies int"


def shared_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_ones, rest = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while rest > 1e-9 and open_ones:
        total, given = sum(weight[s] for s in open_ones), rest
        for s in sorted(open_ones, key=str):
            target[s] += given * weight[s] / total
        rest = 0.0
        for s in list(open_ones):
            if target[s] >= 2 * sizes[s]:
                rest += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_ones.remove(s)
    return target


def documents(dice: random.Random) -> list[tuple]:
    rows = [(None, None), (None, ""), ("tiny", "one"), ("empty", " \n"), ("empty", None), ("ß", "a\u00a0b c"), ("", "x y")]
    for source, n in [("hot", 2000), ("b", 300), ("A", 250), ("c", 200), (None, 150), ("z", 40)]:
        rows += [(source, "w " * dice.choice([1, 5, 30, 80, 400])) for _ in range(n)]
    rows.append(("c", "word " * 100_000))
    return [(i, source, text, 0, 0) for i, (source, text) in enumerate(rows)]


def test_mix_keeps_to_targets(spark, folder):
    rows = documents(random.Random(3))
    path = folder("documents", rows, SCHEMA)
    found = document_mix(spark, path).collect()
    assert sorted(r.doc_id for r in found) == [i for i, *_ in rows]
    sizes, taken, longest, given = defaultdict(int), defaultdict(int), defaultdict(int), {}
    of = {i: (source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, source, text, *_ in rows}
    for r in found:
        source, size = of[r.doc_id]
        assert r.size == size and 0 <= r.taken <= 2 * size and (not size or r.taken % size == 0)
        sizes[source] += size
        taken[source] += r.taken
        longest[source] = max(longest[source], size)
        given[source] = (r.source_size, r.target)
    targets = shared_targets(sizes)
    for source, (size, target) in given.items():
        assert size == sizes[source] and target == pytest.approx(targets[source])
        # No more than half a document from the target, and a few words where there are many documents.
        assert abs(taken[source] - target) <= longest[source] / 2 + 1
    assert abs(taken["hot"] - targets["hot"]) <= 5
    again = {r.doc_id: r.taken for r in document_mix(spark, path).collect()}
    assert again == {r.doc_id: r.taken for r in found}


def test_no_documents(spark, folder):
    assert document_mix(spark, folder("documents", [], SCHEMA)).count() == 0
    assert [r.taken for r in document_mix(spark, folder("documents", [(1, None, None, 0, 0)], SCHEMA)).collect()] == [0]
