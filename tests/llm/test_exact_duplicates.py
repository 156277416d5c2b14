"""Duplicate groups against a dictionary of normalised texts, and the trie on its own."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from entitywatch.llm import exact_duplicates as exact
from entitywatch.llm import queries


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return sorted(
        (str(doc_id), str(min(members)[2]), len(members), hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for _, _, doc_id in members
    )


def found(df):
    return sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in df.collect())


def test_groups_of_all_documents(spark, tables_dir, document_texts):
    assert found(queries.exact_duplicate_groups(spark, tables_dir)) == expected(document_texts.items())


def test_odd_rows_and_copies_over_many_tasks(odd_docs, docs_of, monkeypatch):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(exact.exact_duplicates(odd_docs.repartition(3))) == expected(rows)
    copies = [(i, "one text " + " " * (i % 3)) for i in range(300)] + [(i, f"text {i}") for i in range(300, 400)]
    assert found(exact.exact_duplicates(docs_of(copies).repartition(7))) == expected(copies)
    assert exact.exact_duplicates(odd_docs.limit(0)).count() == 0


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_keeps_texts_apart(texts):
    root = exact.Node(b"")
    for i, text in enumerate(texts):
        exact.insert(root, text).add((i,), 1, i)
    for i, text in enumerate(texts):
        node = exact.insert(root, text)
        assert node.best == (texts.index(text),) and node.rows == texts.count(text)
