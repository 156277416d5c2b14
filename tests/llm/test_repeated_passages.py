"""Shared passages: planted ones are found wherever they stand, other documents are left alone."""

from __future__ import annotations

import random

import numpy as np

from entitywatch.llm import queries, repeated_passages


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(words))


def test_chunks_cover_the_text_and_survive_insertions():
    text = prose(1, 3000).encode()
    for part in (text, b"", b"a", b"a" * 100_000, text * 8):
        ends = repeated_passages.chunk_ends(np.frombuffer(part, np.uint8))
        sizes = np.diff([0, *ends])
        assert (ends[-1] if ends else 0) == len(part) and (sizes > 0).all() and (sizes <= repeated_passages.LARGEST).all()

    def cut(t):
        ends = repeated_passages.chunk_ends(np.frombuffer(t, np.uint8))
        return {t[a:b] for a, b in zip([0, *ends], ends)}

    changed = b"inserted " + text[:9000] + b" more " + text[9000:]
    assert len(cut(text) - cut(changed)) < 10


def test_planted_passages(docs_of):
    passages = [prose(900 + i, 51) for i in range(20)]
    docs = [(i, prose(i, 150)) for i in range(60)]
    docs += [(100 + i, f"{prose(2000 + i, i % 17)} {passages[i % 20]} {prose(3000 + i, 80)}") for i in range(60)]
    docs += [(300 + i, f"{prose(4000 + i, 60)}\nAll rights reserved by their owners.\n{prose(5000 + i, 9)}") for i in range(30)]
    found = repeated_passages.repeated_passages(docs_of(docs)).collect()
    assert {r["doc_id"] for r in found} == set(range(100, 160))
    assert all(r["first_doc_id"] % 20 == r["doc_id"] % 20 and r["first_doc_id"] < 120 for r in found)
    texts = dict(docs)
    for r in found:
        span = texts[r["doc_id"]].encode()[r["start"] : r["end"]].decode()
        assert len(set(span.split()) & set(passages[r["doc_id"] % 20].split())) > 20


def test_passages_of_one_repeated_word(docs_of):
    docs = [(i, f"{prose(i, 40 + i)} {'again ' * 80}{prose(50 + i, 40)}") for i in range(8)]
    found = repeated_passages.repeated_passages(docs_of(docs)).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(i, 0) for i in range(8)}


def test_odd_rows(odd_docs):
    rows = repeated_passages.repeated_passages(odd_docs).collect()
    assert rows == []  # the long text only repeats itself
    assert repeated_passages.repeated_passages(odd_docs.limit(0)).count() == 0


def test_copies_of_documents_are_reported(spark, tables_dir, document_texts):
    by_text = {}
    for doc_id, text in document_texts.items():
        if len(text.split()) > 50:
            by_text.setdefault(text, []).append(doc_id)
    copies = {d for ids in by_text.values() if len(ids) > 1 for d in ids}
    rows = queries.shared_passages(spark, tables_dir).collect()
    assert copies and copies <= {r["doc_id"] for r in rows}
    assert len(rows) == len({r["doc_id"] for r in rows})
