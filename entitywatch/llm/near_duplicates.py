"""Near duplicates by circulant MinHash, confirmed on full shingle sets.

A document is the set of its ``size``-word shingles; two documents are linked
when the Jaccard similarity of their sets reaches ``threshold``, and groups
are the connected components of all links.

1. A first permutation scatters the shingles over 2^32 places, a second one,
   shifted by one place per coordinate, gives the whole signature.
2. Documents with equal sets are one class from here on, so copies cost
   nothing more. Classes whose signatures agree in a whole band meet.
3. Classes that meet are compared by signature, with a bound so low that no
   true link is lost, which gives clusters; inside a cluster, links are
   confirmed on the full sets, read again from the texts.

Comparing never lists the pairs of a group: it walks the group, comparing
each newly reached member only with those not reached yet, and ties all
members to the smallest one. A group too large for one task is cut into
blocks, and every two blocks are compared by a task of their own, so no link
is lost.

Words are split at ASCII white space, A-Z in lower case. A text with fewer
words than ``size`` is one shingle; one without words is linked with nothing.
Rows that share a doc_id count as one document. NULL ids can only join the
group of an equal set.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.llm.keys import split_by_keys
from entitywatch.operators.origins import connected_components
from entitywatch.session import run_dir

#: Coordinates that must agree for two documents to meet.
BAND_ROWS = 5
#: Chance to miss a link at the threshold.
MISS = 1e-6
#: Members of a signature group, and documents of a cluster and bytes of their texts, that one task compares at a time.
SIGNATURE_BLOCK, TEXT_BLOCK, TEXT_BYTES = 20_000, 2_000, 16 << 20
#: Bytes of words that a task remembers with their hashes, and the bytes that each entry has besides.
REMEMBERED_BYTES, ENTRY_BYTES = 50_000_000, 150


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    held = 0

    def __missing__(self, word: bytes) -> int:
        self.held += len(word) + ENTRY_BYTES
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    words = text.lower().split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return each
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out += each[i : len(each) - size + 1 + i]
    return np.unique(out)


def bands_for(threshold: float) -> int:
    """Bands with which a pair at the threshold is missed with chance ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least of permutation((place + k) mod 2^32)."""
    places = ((shingles * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 512):
        grid = places[None, start : start + 512] + shifts
        grid ^= grid >> np.uint32(16)
        grid *= np.uint32(0x7FEB352D)
        grid ^= grid >> np.uint32(15)
        grid *= np.uint32(0x846CA68B)
        np.minimum(least, grid.min(axis=1), out=least)
    return least


def spanning_links(members: list, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple]:
    """Pairs of the smallest member of every connected group with each of the others.

    ``alike(i, others)`` tells which of the positions ``others`` are linked to
    position ``i``. Each member is compared only with members not reached yet.
    """
    links, left = [], np.arange(len(members))
    while len(left):
        group, reached, left = [int(left[0])], [int(left[0])], left[1:]
        while reached and len(left):
            linked = alike(reached.pop(), left)
            group.extend(left[linked].tolist())
            reached.extend(left[linked].tolist())
            left = left[~linked]
        least = min(members[i] for i in group)
        links.extend((least, members[i]) for i in group if members[i] != least)
    return links


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of sorted batches, grouped by their first three columns and without these."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:3] != key:
                if len(rows) > 1:
                    yield rows
                key, rows = row[:3], []
            rows.append(row[3:])
    if len(rows) > 1:
        yield rows


def _in_blocks(members: DataFrame, group: Column, blocks: Column, node: str, value: str) -> DataFrame:
    """Members dealt into ``blocks`` of their group, so that every two blocks meet in some task."""
    blocks = F.ceil(blocks).cast("int")
    own = F.pmod(F.xxhash64(node), blocks).cast("int")
    dealt = members.select(
        group.alias("group"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"), node, value
    )
    keys = ["group", "low", "high"]
    return (
        dealt.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), node, value)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )


def find_signatures(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set, ``bands`` (one hash each) and the ``signature``'s low halves."""
    bands = bands_for(threshold)

    def signed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        weights = np.array([0x9E3779B97F4A7C15 ** (i + 1) % 2**64 for i in range(BAND_ROWS)], np.uint64)
        salts = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                shingles = shingle_set(text or b"", size, hashes)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                least = signature(shingles, bands * BAND_ROWS)
                keys = ((least.reshape(bands, BAND_ROWS) + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)
                keys = ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) ^ salts
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(shingles), digest, keys.view(np.int64), least.astype(np.uint16).tobytes()))
            yield record_batch(rows, schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, digest binary, bands array<bigint>, signature binary"
    return map_rows(docs.select("doc_id", "text"), signed, schema)


def _alike_signatures(least_agreement: float) -> Callable:
    def links(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for rows in _groups(batches):
            table = np.frombuffer(b"".join(r[1] for r in rows), np.uint16).reshape(len(rows), -1)
            alike = lambda i, others: (table[others] == table[i]).mean(axis=1) >= least_agreement
            found += spanning_links([r[0] for r in rows], alike)
            if len(found) > 10_000:
                yield record_batch(found, schema)
                found = []
        yield record_batch(found, schema)

    return links


def _alike_sets(size: int, percent: int) -> Callable:
    def links(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in _groups(batches):
            sets = [shingle_set(r[1].encode(), size, hashes) for r in rows]
            sizes = np.array([len(s) for s in sets])

            def alike(i: int, others: np.ndarray) -> np.ndarray:
                out = np.zeros(len(others), bool)
                near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
                for part in np.array_split(near, len(near) // 256 + 1):
                    if len(part):
                        members = np.concatenate([sets[j] for j in others[part]])
                        at = np.minimum(np.searchsorted(sets[i], members), len(sets[i]) - 1)
                        starts = np.concatenate([[0], np.cumsum(sizes[others[part]])[:-1]])
                        both = np.add.reduceat((sets[i][at] == members).astype(np.int64), starts)
                        out[part] = 100 * both >= percent * (sizes[i] + sizes[others[part]] - both)
                return out

            yield record_batch(spanning_links([r[0] for r in rows], alike), schema)

    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` percent alike.

    Reads ``doc_id, text``; returns ``doc_id, n_shingles, component_id`` (the
    smallest id of the group) and ``kept`` (whether it is this document).
    """
    spark, threshold = docs.sparkSession, percent / 100
    folder = run_dir(spark, "near-duplicates")
    find_signatures(docs, size, threshold).write.parquet(folder)
    signed = spark.read.parquet(folder)
    edge = f"src {docs.schema['doc_id'].dataType.simpleString()}, dst {docs.schema['doc_id'].dataType.simpleString()}"

    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    chosen = signed.join(classes, (signed["digest"] == classes["digest"]) & (F.col("doc_id") == F.col("node")))
    chosen = chosen.select("node", "bands", "signature").dropDuplicates(["node"])
    placed = chosen.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meeting = placed.join(shared, "band").join(chosen.select("node", "signature"), "node")
    deviation = math.sqrt(threshold * (1 - threshold) / (bands_for(threshold) * BAND_ROWS))
    likely = map_rows(
        _in_blocks(meeting, F.col("band"), F.col("members") / SIGNATURE_BLOCK, "node", "signature"),
        _alike_signatures(threshold - 6 * deviation),
        edge,
    )

    clusters = connected_components(likely)
    # most texts are in no cluster and stay where they are
    clustered, _ = split_by_keys(docs.select(F.col("doc_id").alias("node"), "text"), "node", clusters)
    sizes = clustered.select("node", F.octet_length("text").alias("bytes")).join(clusters, "node")
    blocks = F.greatest(F.count(F.lit(1)) / TEXT_BLOCK, F.sum("bytes") / TEXT_BYTES)
    # few clusters need more than one block, so their numbers go to all tasks and no cluster is gathered in one
    large = F.broadcast(sizes.groupBy("component").agg(blocks.alias("blocks")).where("blocks > 1"))
    texts = clustered.where("text is not null").join(clusters, "node").join(large, "component", "left")
    confirmed = map_rows(
        _in_blocks(texts, F.col("component"), F.coalesce("blocks", F.lit(1)), "node", "text"), _alike_sets(size, percent), edge
    )
    groups = connected_components(confirmed)

    named = classes.join(groups, "node", "left").select(
        F.col("digest").alias("class"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, signed["digest"] == named["class"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
