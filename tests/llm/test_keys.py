"""Rows split by whether they may have one of many keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from entitywatch.llm.keys import split_by_keys


def test_no_key_is_lost_and_most_others_are_told(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") > 0, F.concat(F.lit("key "), "id")).alias("name"), "id")
    candidates, others = split_by_keys(rows, "name", rows.where("id % 10 = 3").select("name"))
    told = {r["id"] for r in others.collect()}
    assert not [i for i in told if i % 10 == 3]
    assert len(told) > 33_000
    assert told | {r["id"] for r in candidates.collect()} == set(range(40_000))
    assert candidates.columns == others.columns == rows.columns


def test_without_keys_every_row_stays(spark):
    rows = spark.range(10)
    candidates, others = split_by_keys(rows, "id", rows.limit(0))
    assert (candidates.count(), others.count()) == (0, 10)
