"""Filter steps against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from ticksmith.llm.filter_audit import filter_interactions

DOCS = "doc_id long, lang string, text string"
LABELS = "doc_id long, quality int, toxic int"


def failed(rows: list[tuple]) -> list[set]:
    out = []
    for i, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(j < i and (other or "") == text for j, _, other in rows)}
        out.append({name for name, fails in tests.items() if fails})
    return out


def steps(rows: list[tuple], labels: dict) -> dict:
    fails, out, shapley = failed(rows), {}, {}
    for part in {lang or "" for _, lang, _ in rows}:
        own = [(f, *labels.get(i, (0, 0))) for f, (i, lang, _) in zip(fails, rows) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            kept = own
            for n, name in enumerate(order, 1):
                gone = [d for d in kept if name in d[0]]
                kept = [d for d in kept if name not in d[0]]
                all_failing = sum(name in d[0] for d in own)
                out[part, order, n] = [len(kept), len(gone), all_failing - len(gone), sum(d[0] == {name} for d in own),
                                       sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_steps_equal_filters_in_turn(spark, folder):
    # Made-up texts that fail every kind of combination; "É" is no capital here and a no-break space is no space.
    long, loud = " ".join(f"w{i}" for i in range(120)), " ".join(f"WORD{i}" for i in range(120))
    texts = [long, long, loud, loud + " #", "a " * 150, "A " * 150, "A| " * 150, "É" * 9, None, "", "", "x\u00a0y", long + " *",
             " ".join(f"v{i}" for i in range(100_000)), long.upper()]
    rows = [(i, ["de", "en", None, ""][i % 4], text) for i, text in enumerate(texts)]
    rows += [(20, "en", "same row"), (20, "en", "same row"), (21, "de", "same row"), (22, "fr", long)]
    labels = {0: (1, 0), 1: (1, None), 3: (0, 1), 5: (None, 1), 8: (1, 1), 99: (1, 1)}
    path = folder("documents", rows, DOCS)
    folder("labels", [(i, *v) for i, v in labels.items()], LABELS, path)
    found = filter_interactions(spark, path).collect()
    expected = steps(rows, labels)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_no_documents(spark, folder):
    path = folder("documents", [], DOCS)
    folder("labels", [], LABELS, path)
    assert filter_interactions(spark, path).count() == 0
