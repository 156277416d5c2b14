"""Held-out accuracy, code lengths against a direct calculation, and texts without a language."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from entitywatch.llm import language_id, queries


def test_held_out_accuracy(spark, tables_dir, documents):
    truth = {r["doc_id"]: r["lang"] for r in documents.select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, tables_dir).collect()
    held_out = [r for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert len(rows) == len(truth) and len(held_out) > 100
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) / len(held_out) > 0.98


def direct_bits(training: bytes, text: bytes) -> float:
    """Code length by walking the contexts of each byte from the longest to none."""
    followers = defaultdict(Counter)
    for i, byte in enumerate(training):
        for order in range(min(i, language_id.ORDER) + 1):
            followers[training[i - order : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        for order in range(min(i, language_id.ORDER), -1, -1):
            seen = followers.get(text[i - order : i])
            if not seen:
                continue
            if byte in seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / seen[byte])
                break
            bits += math.log2((sum(seen.values()) + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths():
    training = {"a": b"the cat and the hat and the bat", "b": b"le chat et la souris \xc3\xa9t\xc3\xa9"}
    trees = language_id.learn(list(training.items()))
    for text in (b"the rat", b"le chat", b"", b"z", b"\xff\x00the", b"et the souris and" * 9000):
        got = trees.code_lengths(np.frombuffer(text, np.uint8))
        assert np.allclose(got, [direct_bits(training[k], text) for k in trees.languages], rtol=1e-4)


def test_odd_rows(spark, odd_docs):
    labelled = spark.createDataFrame(
        [(1, "same text in english", "en"), (2, "le meme texte", "fr"), (3, None, "en"), (4, "x", None)],
        "doc_id bigint, text string, lang string",
    )
    rows = language_id.identify_languages(odd_docs, labelled).collect()
    assert len(rows) == odd_docs.count()
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert {r["lang_pred"] for r in rows if r["doc_id"] == 5} == {"en"}
    assert all(0 <= r["score"] <= 1 for r in rows)
    unlearned = language_id.identify_languages(odd_docs, labelled.limit(0)).collect()
    assert {r["lang_pred"] for r in unlearned} == {"und"} and len(unlearned) == len(rows)
    assert language_id.identify_languages(odd_docs.limit(0), labelled).count() == 0


def test_languages_of_long_texts_are_learned(spark, docs_of):
    long_french, long_english = "le chat et la souris dans la maison " * 3000, "the cat and the mouse in the house " * 3000
    labelled = spark.createDataFrame(
        [(1, long_french, "fr"), (2, long_english, "en"), (3, "die Katze und die Maus", "de")], "doc_id bigint, text string, lang string"
    )
    assert all(len(text) <= language_id.TRAINING_BYTES for _, text in language_id.training_texts(labelled))
    found = language_id.identify_languages(docs_of([(4, "la souris et le chat"), (5, "the mouse and the cat")]), labelled)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {4: "fr", 5: "en"}
