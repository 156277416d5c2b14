"""Removed strings against a dictionary of all strings; texts are invented for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from entitywatch.llm.repeated_strings import _dealt, string_buckets, without_repeated_strings


def plain(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """Spans and bytes left, with the smallest document of every string looked up."""
    first: dict[bytes, int] = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: r[0]):
        own = text.encode()
        for k in range(len(own) - length + 1):
            first.setdefault(own[k : k + length], doc_id)
    out = []
    for doc_id, text in rows:
        own, spans = (text or "").encode(), []
        for k in range(len(own) - length + 1) if doc_id is not None else ():
            if first[own[k : k + length]] < doc_id:
                if spans and k <= spans[-1][1]:
                    spans[-1] = spans[-1][0], k + length
                else:
                    spans.append((k, k + length))
        edges = [0, *(edge for span in spans for edge in span), len(own)]
        out.append((doc_id, len(own), spans, b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    return sorted(out, key=str)


def found(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, tag string").repartition(5)
    result = without_repeated_strings(docs, **options).collect()
    return sorted([(r["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in result], key=str)


@pytest.fixture(scope="module")
def odd_rows():
    """NULLs, repeated rows, texts that share an id, periodic texts, and many texts pasted from few."""
    chance = random.Random(2)
    words = ["".join(chance.choice("abcdé") for _ in range(chance.randint(1, 7))) for _ in range(300)]
    sources = [" ".join(chance.choices(words, k=60)) for _ in range(40)]
    rows = [(None, sources[0]), (1, None), (2, ""), (3, sources[0]), (3, sources[0]), (3, sources[1]), (4, "a" * 30_000), (5, "a" * 500 + "b"), (6, "ab" * 400)]
    for doc_id in range(7, 300):
        one, other = chance.choices(sources, k=2)
        rows.append((doc_id, one[chance.randrange(len(one)) :] + chance.choice(words) + other[: chance.randrange(len(other))]))
    return rows


@pytest.mark.parametrize("options", [{}, {"length": 17}, {"common": 20}])
def test_equals_plain_search(spark, odd_rows, options):
    assert found(spark, odd_rows, **options) == plain(odd_rows, options.get("length", 50))


def test_documents(spark, document_texts):
    rows = list(document_texts.items())[:200]
    assert found(spark, rows) == plain(rows, 50)


def test_no_rows(spark):
    assert found(spark, []) == []


@given(st.lists(st.sampled_from(b"ab"), min_size=20, max_size=200), st.integers(8, 19))
def test_buckets_hold_equal_strings(text, length):
    buckets = string_buckets(np.array(text, np.uint8), length).tolist()
    strings = [bytes(text[i : i + length]) for i in range(len(text) - length + 1)]
    assert len(set(zip(buckets, strings))) == len(set(strings)) == len(set(buckets[: len(strings)]))


def test_many_buckets_cost_little_more():
    """A part of made-up text is dealt to 6000 buckets in not much more time than to 600, rows apart."""
    text = np.random.default_rng(5).integers(97, 123, 4_000_000, np.uint8).tobytes().decode()
    batch = pa.record_batch([pa.array([1]), pa.array([0], pa.int32()), pa.array([text])], ["doc_id", "tag", "text"])
    packed = [(name, pa.binary()) for name in ("tags", "sizes", "starts", "ready", "texts")]
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.list_(pa.int64())), *packed])

    def seconds(buckets: int) -> float:
        begun = time.process_time()
        assert sum(out.num_rows for out in _dealt(50, buckets, np.zeros(0, np.uint64))([batch], schema)) == buckets
        return time.process_time() - begun

    few, many = (min(seconds(buckets) for _ in range(2)) for buckets in (600, 6000))
    assert many < 2.2 * few
