"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair has a hash; a record goes to the shard with the best
weighted hash ("highest random weight"). Adding a shard therefore only takes
records into the new shard, and removing one only spreads its own records.

NULL keys hash like any other value, so they share one shard. A NULL text
counts as empty. Repeated rows are all kept, each with a slot of its own.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Upper bound on the rows of the broadcast table of slot offsets.
SLOT_GROUPS = 65_536


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of ``key`` among ``len(weights)`` shards, with shares proportional to the weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12) + 0.5) / F.lit(float(2**52))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within_shards(rows: DataFrame, shard: str, order: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... without gaps inside each shard.

    A shard may hold a large part of all rows, so it is never sorted as one
    group: its rows are dealt into hash groups, the group sizes (at most
    ``SLOT_GROUPS`` rows in all) give each group its first slot, and rows are
    numbered inside their group.
    """
    groups = max(1, SLOT_GROUPS // shards)
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy(shard, "_group")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*order))
    return (
        dealt.join(F.broadcast(first), [shard, "_group"])
        .withColumn("slot", (F.col("_first") + inside - 1).cast("bigint"))
        .drop("_group", "_first")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Place documents in shards by id, and show where one more shard would take them.

    Reads ``doc_id`` and ``text``; returns ``doc_id, size`` (UTF-8 bytes plus
    one), ``text_crc32, shard, slot, grown_shard``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"),
    )
    return number_within_shards(placed, "shard", ["doc_id", "size", "text_crc32"], len(weights)).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
