"""Passages that several documents share, found by content-defined chunking.

Texts are cut where a gear rolling hash of the last few bytes has a given
form. The cuts follow the content, so text inserted in front of a passage
moves its chunks but does not change them. Where a chunk grows too long, as
in text that repeats one word, it is cut at its least hash, which follows the
content too. Chunks are compared by digest; chunks in a row that other
documents also hold make up a passage.

A passage of more than ``2 * min_words`` words is found although the chunks at
its ends may reach over them. NULL and empty texts have no chunks; text that
repeats only inside one document is not reported. Rows that share a doc_id
count as one document; rows without one are ignored.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.session import run_dir

#: Least and largest chunk in bytes; between them, one place in 32 is a cut.
LEAST, LARGEST = 16, 128
CUT_BITS = np.uint32(0b11111 << 11)
#: A chunk is common when it makes up more than one in so many of all chunks; no more than that can be.
COMMON = 1000
#: Words of a chunk are counted by the white space in it.
WHITE_SPACE = b" \t\n\r\v\f"
#: Bytes hashed at a time.
BLOCK = 1 << 16
#: One random number for each byte value, derived from the byte.
GEAR = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:4], "little") for b in range(256)], np.uint32)


def gear_hashes(text: np.ndarray, start: int, end: int) -> np.ndarray:
    """The rolling hash at every byte from ``start`` to ``end``; it depends on the last 16 bytes."""
    lead = min(start, 15)
    rolling = GEAR[text[start - lead : end]]
    for step in (1, 2, 4, 8):  # sums of 2, 4, 8 and 16 shifted terms
        rolling[step:] += rolling[:-step] << np.uint32(step)
    return rolling[lead:]


def cut_places(text: np.ndarray) -> np.ndarray:
    """Where the gear hash asks for a cut."""
    blocks = range(0, len(text), BLOCK)
    found = [np.flatnonzero(gear_hashes(text, start, start + BLOCK) & CUT_BITS == 0) + start + 1 for start in blocks]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_ends(text: np.ndarray) -> list[int]:
    """Ends of the chunks of a text."""
    ends, last = [], 0
    for place in [*cut_places(text).tolist(), len(text)]:
        while place - last > LARGEST:
            hashes = gear_hashes(text, last + LEAST - 1, last + LARGEST)
            last += LARGEST - int(hashes[::-1].argmin())  # the last of equal ones, so that chunks stay long
            ends.append(last)
        if place - last >= LEAST or place == len(text) > last:
            last = place
            ends.append(last)
    return ends


def _chunked(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            start = 0
            for number, end in enumerate(chunk_ends(np.frombuffer(text, np.uint8))):
                chunk = text[start:end]
                rows.append((hashlib.md5(chunk, usedforsecurity=False).digest(), doc_id, number, start, end, len(chunk) - len(chunk.translate(None, WHITE_SPACE))))
                start = end
            if len(rows) > 20_000:
                yield record_batch(rows, schema)
                rows = []
        yield record_batch(rows, schema)


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """One row per passage: ``doc_id, start, end`` (UTF-8 bytes), ``n_words, first_doc_id``.

    ``first_doc_id`` is the smallest id of a document that holds a chunk of the
    passage; that document keeps it when repeats are to be removed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.length("text") > 0))
    schema = f"digest binary, doc_id {id_type}, number int, start int, end int, n_words int"
    folder = run_dir(docs.sparkSession, "passages")
    map_rows(texts, _chunked, schema).write.parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)
    holders = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.count(F.lit(1)).alias("copies")
    )
    holders = holders.where("first_doc_id < last_doc_id").drop("last_doc_id")
    # the many rows of a common chunk find their first document where they are, the others meet by digest
    is_common = F.col("copies") > F.lit(chunks.count() / COMMON)
    common = F.broadcast(holders.where(is_common).drop("copies"))
    others = chunks.join(common, "digest", "left_anti").join(holders.where(~is_common).drop("copies"), "digest")
    repeated = chunks.join(common, "digest").unionByName(others)
    # chunks in a row keep the difference of their number and their rank
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("number", "start"))
    runs = repeated.withColumn("run", F.col("number") - rank).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
    )
    return runs.where(F.col("n_words") >= min_words).drop("run")
