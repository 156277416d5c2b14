"""Secrets: fixed patterns against plain regular expressions, and the tagger on unseen texts. All secrets are made up."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from entitywatch.llm import queries, secret_scan


def plain_spans(text):
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", m.start(), m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    out += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


ODD = ["", "password=", "PassWord : 'abcdefgh'", "token=short token=long-enough", "api-key=abcdefgh api_key=abcdefgh apikey:\"abcdefgh\"", "AKIA" * 5,
       "AKIA12345", "xAKIA1234567890AB", "a" * 31, "a" * 32 + "G" + "f" * 40, "ſecret=abcdefgh toKen=abcdefgh", "token " * 5000, "secret=secret=secret=abcdefgh"]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_fixed_patterns_on_odd_texts(text):
    assert secret_scan.fixed_spans(text) == plain_spans(text)


def test_all_documents(spark, tables_dir, document_texts):
    rows = queries.secret_spans(spark, tables_dir).collect()
    assert len(rows) == len(document_texts)
    for r in rows:
        spans = plain_spans(document_texts[r["doc_id"]])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s[0] == k for s in spans) for k in secret_scan.KINDS[:3])
        assert set(filter(None, listed.split(","))) <= set(r["spans"].split(","))


def test_other_secrets_are_tagged_and_plain_numbers_left(spark, tables_dir):
    tagger = secret_scan.train(queries.read_table(spark, tables_dir, "documents"))
    find = lambda text: [text[s:e] for _, s, e in secret_scan.tagged_spans(text, tagger)]
    assert find("we set pwd = 9f3ab27cd05e81b46a then left") == ["9f3ab27cd05e81b46a"]
    assert find("with credentials 7c1de0934ab85f26d1 for all") == ["7c1de0934ab85f26d1"]
    assert find("we set pwd = CorrectHorseBattery then left") == ["CorrectHorseBattery"]
    for text in ("note: the rest follows", "Remember: Nothing is lost", "the key point is this", "in 2019 about 1,234 of them", "mail jo.42@mail8.example.com today", "call +1 (415) 555-0134 now", "no digits here", "at 10.1.2.3 since 4111111111111111"):
        assert find(text) == []


def test_decoding_and_slopes_against_all_taggings():
    draw = np.random.default_rng(3)
    tagger = secret_scan.SecretTagger()
    tagger.weights, tagger.steps = draw.normal(size=tagger.weights.shape), draw.normal(size=(3, 3))
    features = draw.integers(0, 2, (4, len(secret_scan.FEATURES))).astype(float)
    steps = tagger.steps + tagger.allowed

    def score(tags):
        path = [0, *tags, 0]
        return sum(steps[a, b] for a, b in zip(path, path[1:])) + sum((features @ tagger.weights)[i, t] for i, t in enumerate(tags))

    every = {tags: score(tags) for tags in product(range(3), repeat=4)}
    assert tuple(tagger.decode(features)) == max(every, key=every.get)
    total = np.logaddexp.reduce(list(every.values()))
    expected = sum(np.exp(s - total) * (features.T @ np.eye(3)[list(tags)]) for tags, s in every.items())
    slope, _ = tagger.gradient(features, [0, 1, 2, 0])
    assert np.allclose(slope, features.T @ np.eye(3)[[0, 1, 2, 0]] - expected)


def test_every_token_is_in_the_chain():
    """Tags of whole texts against one Viterbi path over all tokens, with made-up weights."""
    draw = np.random.default_rng(4)
    texts = ["so the word is open sesame then", "a - b", "x", "", "pwd : opensesame now , Key= Abc12 " * 20]
    tagged = 0
    for _ in range(50):
        tagger = secret_scan.SecretTagger()
        tagger.weights, tagger.steps = draw.normal(size=tagger.weights.shape), draw.normal(size=(3, 3))
        tagger.prepare()
        for text in filter(None, texts):
            features = secret_scan.token_features(text, secret_scan.Words())
            assert len(features) == len(text.split())
            assert tagger.tag(features).tolist() == tagger.decode(secret_scan.as_matrix(features))
            tagged += tagger.tag(features).any()
    assert tagged > 20


def test_a_secret_like_a_word_of_prose(spark, tables_dir):
    tagger = secret_scan.train(queries.read_table(spark, tables_dir, "documents"))
    text = "we set pwd = opensesame then left"  # made up for the test
    assert [text[s:e] for _, s, e in secret_scan.tagged_spans(text, tagger)] == ["opensesame"]


def test_plain_words_are_described_like_all_others():
    """Plain words take a short way; their letters are told apart as in all other words."""
    for word in ("the", "Thound", "éaiquement", "beef", "Face", "aaaaaa", "incomprehensible"):
        plain, number = secret_scan.describe(word), secret_scan.describe(word + "1")
        assert plain & 1 and plain >> secret_scan.NO_DIGIT & 1 and not number >> secret_scan.NO_DIGIT & 1
        assert plain >> 5 & 1 == word.islower() and plain >> 7 & 1 == (not word.islower())


def test_odd_rows(odd_docs):
    rows = secret_scan.find_secrets(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["spans"] == [] for r in rows)
    assert secret_scan.find_secrets(odd_docs.limit(0)).count() == 0
