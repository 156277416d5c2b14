"""Alignments against a plain intersection of token ends, with both tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from entitywatch.llm.token_alignment import Aligner, link_statistics, shared_ends, words_of

ODD = [
    None, "", "  ", "a  b", " a", "a ", "\na\n\n  b", "a\n b\t c", "▁x", "a ▁ b", "<s> </s> <unk> <|endoftext|>", "日本語 テキスト é ﬁ ①",
    "\x00 a\x85 b\xa0 c　 d", "x" * 5000 + " y", "don't  we'll", "a​ b", "﻿x y", "\r\n a\r\n", "tab\tone  two\n\n\n three", "\x1c x \x1d y",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    """Groups of a whole text as (A ids, B ids) pairs, found without words and without halving."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as byte_model, open(files[1], "rb") as piece_model:
        known = Aligner(byte_model.read(), piece_model.read())

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = [[table[i] for i in own] for table, own in zip((known.a_bytes, known.b_bytes), ids)]
        if any(b"".join(own) != (" " + text).encode() for own in tokens):
            return []
        ends = [list(accumulate(map(len, own))) for own in tokens]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        places = [[0, *(bisect_right(own, cut) for cut in cuts)] for own in ends]
        return [tuple(own[p[i] : p[i + 1]] for own, p in zip(ids, places)) for i in range(len(cuts))]

    return groups


@given(st.sets(st.integers(1, 60), max_size=40), st.sets(st.integers(1, 60), max_size=40))
def test_shared_ends(a, b):
    a, b = (np.array(sorted(ends | {61})) for ends in (a, b))
    assert shared_ends(a, b).tolist() == np.intersect1d(a, b).tolist()


@given(st.text(" ab\n\t\xa0é"))
def test_words_spell_the_text(text):
    assert " ".join(words_of(text)) == text


def test_equals_plain_alignment(spark, files, plain, document_texts):
    texts = dict(enumerate([*ODD, ODD[3], *list(document_texts.values())[:150]]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, links string")
    found = {r["doc_id"]: tuple(r)[1:] for r in link_statistics(rows, *files).collect()}

    groups = {i: plain(text) for i, text in texts.items()}
    counts = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, own in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert found[i] == (
            sum(len(a) for a, _ in own),
            sum(len(b) for _, b in own),
            len(own),
            len(own),
            sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        ), texts[i]


def test_no_rows(spark, files):
    assert link_statistics(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []


def test_a_word_is_aligned_once_whatever_follows_it(files, plain):
    with open(files[0], encoding="utf-8") as byte_model, open(files[1], "rb") as piece_model:
        aligner = Aligner(byte_model.read(), piece_model.read())
    text = "stone stone, stone. stone! river river, river. river! größe größe, größe. größe!"
    texts = [text, "it's (so) well-known, x², “a”. b…, é! é, <s>, a|b x@y.zz", "a,\n b. \x00c, ﬁ. d", "\x00, a,", text]
    list(aligner.align(texts[:1]))
    assert len(aligner) == 6
    for text, (n_a, n_b, n_groups, written, _) in zip(texts, aligner.align(texts), strict=True):
        own = plain(text)
        assert (n_a, n_b, n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert (written or "") == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)


def test_words_met_before_are_kept_when_memory_is_cleared(files, monkeypatch):
    with open(files[0], encoding="utf-8") as byte_model, open(files[1], "rb") as piece_model:
        aligner = Aligner(byte_model.read(), piece_model.read())
    first = list(aligner.align(["some words,"]))
    monkeypatch.setattr("entitywatch.llm.token_alignment.REMEMBERED_BYTES", 0)
    monkeypatch.setattr(aligner, "learn", lambda words: pytest.fail(f"learned again: {words}"))
    assert list(aligner.align(["some words,"])) == first
