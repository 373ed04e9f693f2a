"""Exact and near copies against brute force."""

from __future__ import annotations

import random
import re

from ticksmith.llm.exact_copies import document_copies, without_copies
from ticksmith.llm.near_copies import document_near_copies, without_near_copies


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def edited_copies() -> list[tuple]:
    dice, vocabulary = random.Random(5), [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "A b", "a B", "a b c d e", "ÄB", "äb"]
    for _ in range(40):
        base = dice.choices(vocabulary, k=dice.choice([5, 7, 8, 10, 14, 20, 40, 300]))
        for _ in range(10):
            copy = list(base)
            for _ in range(dice.randint(0, max(1, len(base) // 25))):
                copy[dice.randrange(len(copy))] = dice.choice(vocabulary)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_exact_groups(spark, folder):
    rows = edited_copies()
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(lower(text), []).append(i)
    path = folder("documents", rows, "doc_id long, text string")
    for r in document_copies(spark, path).collect():
        group = groups[lower(rows[r.doc_id][1])]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    docs = spark.read.parquet(f"{path}/documents.parquet").selectExpr("*", "1 as key", "2 as maybe_copied", "3 as `row`")
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_near_groups(spark, folder):
    rows = edited_copies()
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    path = folder("documents", rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_copies(spark, path).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    docs = spark.read.parquet(f"{path}/documents.parquet").selectExpr("*", "1 as node", "2 as gone_id", "3 as component_id")
    assert {r.doc_id for r in without_near_copies(docs).collect()} == set(group.values())


def test_empty_table(spark, folder):
    path = folder("documents", [], "doc_id long, text string")
    assert document_copies(spark, path).count() == document_near_copies(spark, path).count() == 0
