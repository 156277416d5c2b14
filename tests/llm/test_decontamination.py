"""Benchmark passages against a word-by-word search."""

from __future__ import annotations

import re

from entitywatch.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for start in range(max(1, len(w) - window + 1) if w and item is not None else 0):
            windows.setdefault(tuple(w[start : start + window]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = set()
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for start in range(len(w) - n + 1):
                if tuple(w[start : start + n]) in windows:
                    hit |= set(range(start, start + n))
                    found |= windows[tuple(w[start : start + n])]
        out.add((str(doc_id), len(w), len(hit), ",".join(sorted(found))))
    return out


def found(df):
    return {(str(r["doc_id"]), r["n_words"], r["n_hit"], ",".join(r["items"])) for r in df.collect()}


def test_all_documents(spark, tables_dir, documents, document_texts):
    benchmark = queries.read_table(spark, tables_dir, "benchmark")
    want = expected(document_texts.items(), [(r["item_id"], r["text"]) for r in benchmark.collect()])
    assert any(n_hit for _, _, n_hit, _ in want)
    assert found(decontamination.find_contamination(documents, benchmark)) == want
    rows = queries.benchmark_contamination(spark, tables_dir).collect()
    assert {(str(r["doc_id"]), r["n_hit"] > 0) for r in rows} == {(d, n > 0) for d, _, n, _ in want}


def test_short_items_overlaps_and_odd_rows(spark, odd_docs, docs_of, monkeypatch):
    items = [(1, "One"), (2, "two, words"), (3, "a b c d e f g h i j k l"), (4, None), (5, "..."), (6, "b c d e f g h i j k"),
             (7, "b c d e f g h i j k"), (8, "É é X x É é X x É é X x"), (None, "one")]
    docs = [(1, "one ONE two words words two"), (2, "a b c d e f g h i j k l m a b c d e f g h i j"), (3, "é é x x"),
            (4, "É é x X É é x x É é x x É é x x"), (5, None), (6, ""), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert found(decontamination.find_contamination(docs_of(docs), benchmark)) == expected(docs, items)
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 2)  # several passes give the same
    assert found(decontamination.find_contamination(docs_of(docs), benchmark)) == expected(docs, items)
    odd = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(decontamination.find_contamination(odd_docs, benchmark)) == expected(odd, items)
    assert found(decontamination.find_contamination(odd_docs, benchmark.limit(0))) == expected(odd, [])
    assert found(decontamination.find_contamination(odd_docs.limit(0), benchmark)) == set()


def test_documents_are_searched_without_python_or_a_shuffle_of_texts(spark, tables_dir, documents, capsys):
    benchmark = queries.read_table(spark, tables_dir, "benchmark")
    decontamination.find_contamination(documents, benchmark).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "SortMergeJoin" not in plan
