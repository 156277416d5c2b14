"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece

from entitywatch.llm import queries, sentencepiece_bpe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.TOKENIZER_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no vocabulary")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_all_documents(spark, tables_dir, document_texts, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = queries.document_encodings(spark, tables_dir).collect()
    assert len(rows) == len(document_texts)
    for r in rows:
        ids = library.encode(document_texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert r["decoded_sha256"] == sha(library.decode(ids))


def test_odd_rows(odd_docs, docs_of, library):
    more = docs_of([(10, "  two  spaces  "), (11, " "), (12, "a▁b ▁"), (13, "=" * 3000), (14, "\ttab\r\n x"), (15, "<s></s> <0x0A>")])
    docs = odd_docs.unionByName(more)
    want = sorted((str(r["doc_id"]), library.encode(r["text"] or "")) for r in docs.collect())
    got = sentencepiece_bpe.encode_documents(docs, MODEL).collect()
    assert sorted((str(r["doc_id"]), [int(i) for i in r["ids"].split(",") if i]) for r in got) == want
    assert sorted(r["decoded"] for r in got) == sorted(library.decode(ids) for _, ids in want)
    assert sentencepiece_bpe.encode_documents(docs.limit(0), MODEL).count() == 0


def test_a_wrong_id_is_noticed():
    encoder = sentencepiece_bpe.MergeEncoder(open(MODEL, "rb").read())
    encoder.ranks = {}  # without merges the ids must differ from the library's
    encoder.encode_text("some words")
    with pytest.raises(ValueError, match="library"):
        encoder.check()


def test_new_words_are_merged_together(library, monkeypatch):
    texts = ["", "some words, some words", "é日本𝔘 \x00\U0010ffff\n.\tEnd", "  two  spaces  ", "a▁b ▁", "=" * 62, "ab" * 31, "<s></s> <0x0A>", "long" * 16]
    encoder = sentencepiece_bpe.MergeEncoder(open(MODEL, "rb").read())
    alone = []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda word: alone.append(word) or merge(word))
    encoder.learn(texts)
    for text in texts:
        ids = library.encode(text)
        assert encoder.encode_text(text) == (",".join(map(str, ids)), library.decode(ids))
    encoder.check()
    assert alone == ["▁" + "long" * 16]  # one word at a time is slow, and left to long words


def test_a_wrong_id_of_words_merged_together_is_noticed():
    encoder = sentencepiece_bpe.MergeEncoder(open(MODEL, "rb").read())
    encoder.table.pairs[:-1] = -1  # without merges the ids must differ from the library's
    encoder.learn(["some words"])
    with pytest.raises(ValueError, match="library"):
        encoder.check()
