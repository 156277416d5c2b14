"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from entitywatch.llm import near_duplicates as near
from entitywatch.llm import queries

UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size):
    words = (text or "").translate(UPPER).encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: dict, size, percent):
    sets = {d: shingles(t, size) for d, t in texts.items()}
    group = {d: d for d in texts}
    for a, b in combinations(sorted(texts), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= percent * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return sorted((d, len(sets[d]), group[d], group[d] == d) for d in texts)


def test_groups_of_all_documents(spark, tables_dir, document_texts):
    want = expected(document_texts, 3, 85)
    assert sum(not kept for *_, kept in want) > 20
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, tables_dir).collect())) == want


def near_copies(n):
    """A chain of texts: each differs from the next in a few words, the ends differ in many."""
    words = [f"w{i}" for i in range(200)]
    out = {}
    for i in range(n):
        words = [*words]
        words[(7 * i) % 200] = f"new{i}"
        out[i] = " ".join(words)
    return out


def test_chains_in_blocks_give_the_same_groups(docs_of, monkeypatch):
    texts = near_copies(60) | {100 + i: f"unlike text number {i}" for i in range(20)} | {200: None, 201: "", 202: "a b", 203: "A  b"}
    want = expected(texts, 5, 80)
    assert sorted(map(tuple, near.near_duplicates(docs_of(texts.items())).collect())) == want
    monkeypatch.setattr(near, "SIGNATURE_BLOCK", 7)
    monkeypatch.setattr(near, "TEXT_BLOCK", 5)
    assert sorted(map(tuple, near.near_duplicates(docs_of(texts.items())).collect())) == want


def test_odd_rows(odd_docs):
    rows = near.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {(r["doc_id"], r["component_id"]) for r in rows}
    assert groups == {(1, 1), (2, 2), (3, 3), (None, None), (4, 4), (5, 4), (6, 6), (7, 7)}
    assert near.near_duplicates(odd_docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    common = np.arange(1, 3001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = (near.signature(s, 400) for s in (common[:2500], common[500:]))
    assert abs((a == b).mean() - 2000 / 3000) < 0.1
