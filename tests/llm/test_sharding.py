"""Shards against the rule itself: shares, gapless slots, and moves only into an added shard."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from entitywatch.llm import queries, sharding


def test_every_document_has_a_shard_and_gapless_slots(spark, tables_dir, document_texts):
    rows = queries.document_shards(spark, tables_dir).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(list(document_texts))
    for shard in range(queries.SHARDS):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for r in rows:
        text = document_texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], queries.SHARDS)
    moved = sum(r["grown_shard"] == queries.SHARDS for r in rows)
    assert 0 < moved < 2 * len(rows) / (queries.SHARDS + 1)


def test_shares_follow_the_weights(spark):
    keys = spark.range(20_000)
    shares = dict(keys.groupBy(sharding.rendezvous_shard(keys["id"], [1.0, 3.0]).alias("s")).count().collect())
    assert abs(shares[1] / 20_000 - 0.75) < 0.02


def test_odd_rows(odd_docs):
    rows = sharding.shard_documents(odd_docs, [1.0, 1.0]).collect()
    assert len(rows) == odd_docs.count()
    assert {r["size"] for r in rows if r["doc_id"] in (1, 2)} == {1}
    assert sharding.shard_documents(odd_docs.limit(0), [1.0]).count() == 0


def test_weights_must_be_positive(odd_docs):
    with pytest.raises(ValueError):
        sharding.shard_documents(odd_docs, [1.0, 0.0])
