"""Personal data: fixed patterns against plain regular expressions, other spellings on unseen texts. All data is made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from entitywatch.llm import personal_data as pii
from entitywatch.llm import queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(number) <= 19 and luhn(number), "phone": 9 <= len(number) <= 15}
            if fits[kind]:
                out.append((kind, m.start(), m.end()))
    return out


ODD = ["", "a@b", "a@b.c@d.e", "@x.y", "x@y.z.", "..@a.b@c.d", "1.2.3.4.5.6.7.8", "1.2.3.456 001.002.003.004", "+1 (2) 3-4 5.6789012",
       "4111 1111 1111 1111", "4111-1111--1111-1111", "0" * 16, "é a@b.c ü", "+4111111111111111", "1" * 50_000, "a" * 50_000 + "@b.c",
       "a@b.c" * 5000, "1.2.3.4" * 3000, "١٢٣.1.2.3.4"]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_fixed_patterns_on_odd_texts(text):
    assert pii.fixed_spans(text) == plain_spans(text)


def test_all_documents(spark, tables_dir, document_texts):
    rows = queries.personal_data_spans(spark, tables_dir).collect()
    assert len(rows) == len(document_texts)
    for r in rows:
        spans = plain_spans(document_texts[r["doc_id"]])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(s[0] == k for s in spans) for k in pii.KINDS]
        assert set(filter(None, listed.split(","))) <= set(r["spans"].split(","))


def test_other_spellings_are_found_and_plain_numbers_left(spark, small_dir, tables_dir):
    scorer = pii.train(queries.read_table(spark, tables_dir, "documents"))
    find = lambda text: [text[s:e] for _, s, e in pii.all_spans(text, pii.fixed_spans(text), scorer)]
    personal = ["call (415) 555-0134 now", "it is 212-555-0187 there", "write to jane.roe at mail dot example dot org please", "ask joe[at]host[dot]test today"]
    others = ["from 2019-11-23 on", "about 1234567 units", "in 1999-2004 they", "she was at home.Then it", "item 20230415 of 9"]
    assert sum(bool(find(t)) for t in personal) >= 3
    assert sum(bool(find(t)) for t in others) == 0


def test_odd_rows(odd_docs):
    rows = pii.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["spans"] == [] for r in rows)
    assert pii.find_personal_data(odd_docs.limit(0)).count() == 0


def test_common_other_spellings_are_found(docs_of):
    """Made-up numbers, half of them without a plus: these must not count as errors of the trees."""
    number = lambda i: (200 + i * 7 % 700, 200 + i * 13 % 700, 1000 + i * 37 % 9000)
    plain = {i: "You can call me at (%d) %d-%d after lunch" % number(i) for i in range(0, 400, 2)}
    marked = {i: "You can call me at +1 %d %d %d after lunch, order 20240%d" % (*number(i), 100 + i) for i in range(1, 400, 2)}
    rows = pii.find_personal_data(docs_of([*plain.items(), *marked.items()])).collect()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows}
    assert all(found[i] == [("phone", 19, 33)] for i in plain)


def test_all_documents_are_learned_from(docs_of, monkeypatch):
    """Made-up numbers: the examples of every document reach the trees or the calibration, each counted once."""
    texts = [f"{'word ' * (i % 7)}call +1 {200 + i % 700} {200 + i * 13 % 700} {1000 + i} or 12345{i % 10}7 " for i in range(5_000)]
    calibrated, learned = [], []
    monkeypatch.setattr(pii.Scorer, "calibrate", lambda self, unseen: calibrated.extend(unseen))
    fit = pii.GBTClassifier.fit
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda self, rows: learned.append(rows.groupBy().sum("n").first()[0]) or fit(self, rows))
    pii.train(docs_of(enumerate(texts)))
    assert sum(learned) + sum(count for *_, count in calibrated) == sum(len(list(pii.examples(text))) for text in texts)
