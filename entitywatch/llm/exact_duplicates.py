"""Exact duplicates of whole texts, found in compressed radix (Patricia) tries.

Each task first inserts the texts it reads into a trie of its own, so that a
text with very many copies leaves the task once, with a count and its best
row. These texts are then partitioned by length and content hash, and a
second trie per partition joins the copies of different tasks. Texts are
compared in full, byte by byte; the hash only decides where they meet.

Memory is bounded: a trie that has grown past ``TRIE_BYTES`` gives its
subtrees away and starts anew. In the first step that only sends a text out
more often; in the second, rows arrive sorted by length and hash, so subtrees
of earlier keys are complete.

Texts are equal when they agree after white space is deleted; NULL counts as
empty. Of equal texts, the row with the most characters stays, then the
smallest id; NULL ids come last. Repeated rows all count and share the kept id.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.session import run_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text that one trie holds before it is emptied.
TRIE_BYTES = 32 << 20
#: Rows after which a task's first trie is emptied, however few texts they share.
TRIE_ROWS = 200_000


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, and what ends here."""

    __slots__ = ("edge", "children", "best", "rows", "members")

    def __init__(self, edge: bytes) -> None:
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.best: tuple | None = None
        self.rows = 0
        self.members: list = []

    def add(self, rank: tuple, rows: int, member) -> None:
        """Count a row that ends here and keep the smallest rank."""
        self.best = rank if self.best is None else min(self.best, rank)
        self.rows += rows
        self.members.append(member)


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``edge`` stand in ``text`` from ``at``, by bisection."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes) -> Node:
    """The node at which ``text`` ends, made where missing."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
            return child
        if not text.startswith(child.edge, at):
            common = _shared(child.edge, text, at)
            upper = node.children[text[at]] = Node(child.edge[:common])
            child.edge = child.edge[common:]
            upper.children[child.edge[0]] = child
            child = upper
        node, at = child, at + len(child.edge)
    return node


def _rank(n_points: int, doc_id) -> tuple:
    return (-n_points, doc_id is None, doc_id)


LOCAL = "doc_id {id}, digest binary, owner {id}, text binary, n_bytes bigint, points bigint, rows bigint"
GLOBAL = "digest binary, owner {id}, keep_id {id}, group_size bigint"


def _local_owners(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per document, naming its text's best row in this task; that text's first row also carries the text."""

    def emptied(ends: list[tuple[Node, bytes]]) -> Iterator[pa.RecordBatch]:
        out = []
        for node, text in ends:
            digest = hashlib.sha256(text).digest()
            points, _, owner = node.best
            for i, doc_id in enumerate(node.members):
                whole = (text, len(text), -points, node.rows) if i == 0 else (None, None, None, None)
                out.append((doc_id, digest, owner, *whole))
            if len(out) >= 2000:
                yield record_batch(out, schema)
                out = []
        yield record_batch(out, schema)

    root, ends, held, rows = Node(b""), [], 0, 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for doc_id, text, points in zip(batch.column("doc_id").to_pylist(), texts, batch.column("points").to_pylist()):
            text = (text or b"").translate(None, WHITE_SPACE)
            node = insert(root, text)
            if node.best is None:
                ends.append((node, text))
                held += len(text)
            node.add(_rank(points, doc_id), 1, doc_id)
            rows += 1
            if held > TRIE_BYTES or rows == TRIE_ROWS:
                yield from emptied(ends)
                root, ends, held, rows = Node(b""), [], 0, 0
    yield from emptied(ends)


def _global_owners(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each task's best row of a text, the best row of all; input sorted by length and digest."""

    def emptied(ends: list[Node]) -> pa.RecordBatch:
        return record_batch([(*member, node.best[2], node.rows) for node in ends for member in set(node.members)], schema)

    root, ends, held, last = Node(b""), [], 0, None
    for batch in batches:
        names = ("text", "digest", "owner", "points", "rows")
        for text, digest, owner, points, rows in zip(*(batch.column(n).to_pylist() for n in names)):
            if held > TRIE_BYTES and digest != last:
                yield emptied(ends)
                root, ends, held = Node(b""), [], 0
            last = digest
            node = insert(root, text)
            if node.best is None:
                ends.append(node)
                held += len(text)
            node.add(_rank(points, owner), rows, (digest, owner))
    yield emptied(ends)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256`` (of the text without white space)."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    local, final = LOCAL.format(id=id_type), GLOBAL.format(id=id_type)
    points = F.coalesce(F.length("text"), F.lit(0)).alias("points")

    folder = run_dir(spark, "exact-duplicates")
    map_rows(docs.select("doc_id", "text", points), _local_owners, local).write.option("compression", "zstd").parquet(folder)
    found = spark.read.schema(local).parquet(folder)

    texts = (
        found.where(F.col("text").isNotNull())
        .select("n_bytes", "digest", "text", "owner", "points", "rows")
        .repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
    )
    owners = map_rows(texts, _global_owners, final)
    members = found.select("doc_id", "digest", "owner")
    same = (members["digest"] == owners["digest"]) & members["owner"].eqNullSafe(owners["owner"])
    return members.join(owners, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex(members["digest"])).alias("text_sha256"),
    )
