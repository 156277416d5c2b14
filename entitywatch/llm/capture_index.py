"""Web captures in WARC archives, found through a two-level index.

Captures are written as compressed WARC records. The index sorts them by URL
with the host reversed (``org,example,www)/path``), so that a site's captures
stand together, and keeps the sorted lines in compressed blocks. Each index
file ends with a sparse directory: the first key of every block and where the
block lies. Looking a capture up is a binary search over the first keys of the
index files, another over one file's directory, one range read of a block, and
one range read of the record. Nothing reads an index or an archive as a whole.

Equal payloads are stored once: the capture with the largest page id is a
response, the others are revisit records that refer to it.

Tasks write under names of their own, and a file counts only once the task
that wrote it has succeeded, so repeated and lost tasks do no harm. Archives
lie in a folder that every executor reaches; Arrow's file systems read and
write it. NULL pages are empty payloads, NULL URLs sort first, and a page id
that comes with several pages keeps a record for each.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.session import run_dir

#: Lines of an index block.
BLOCK_LINES = 3_000
#: Bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
#: Records that lie in the same stretch of an archive are read by one task.
STRETCH_BYTES = 64 << 20

ENTRY = "key string, archive string, start bigint, length bigint"


def capture_key(url: Column, page_id: Column) -> Column:
    """The sort key of a capture: reversed host, rest of the URL, page id."""
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\s\x00-\x1F]", "%20")
    host = F.lower(F.regexp_extract(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    rest = F.regexp_replace(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#:]*", "")
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(reversed_host, F.lit(")"), rest, F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("")))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, is_revisit: bool, date: str) -> bytes:
    """One uncompressed WARC record; a revisit has the HTTP header but not the payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\s\x00-\x1F]", "%20", url or "urn:unknown"), f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if is_revisit:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[str, int, str, str, str | None, bytes]:
    """``page, payload_bytes, payload_digest, record_type, refers_to`` and the payload of one record; a damaged one is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page = lambda name: name and name.removeprefix("<urn:page:").removesuffix(">")
    return page(fields["WARC-Record-ID"]), size, digest, kind, page(fields.get("WARC-Refers-To")), payload


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``is_revisit`` and ``refers_to``. Only ids and digests are grouped; payloads of fewer bytes stay apart."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", "html", F.unhex(F.sha1(payload)).alias("digest"))
    groups = (
        pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("size"))
        .where(F.col("size") >= least_bytes)
        .select("page_id", "digest")
    )
    originals = groups.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = groups.join(originals.drop("n"), "digest").where("page_id < refers_to").distinct()
    return marked.join(revisits, ["page_id", "digest"], "left").select(
        capture_key(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "html", "refers_to"
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record under ``folder``; returns where each record lies."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        archive, out, at = "", None, 0
        for batch in batches:
            rows = []
            for key, page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    archive, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{archive}", compression=None)
                record = warc_record(page_id, url, (html or "").encode(), refers_to, refers_to is not None, date)
                packed = gzip.compress(record, 5, mtime=0)
                out.write(packed)
                rows.append((key, archive, at, len(packed)))
                at += len(packed)
            yield record_batch(rows, schema)
        if out:
            out.close()

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    entries = map_rows(mark_revisits(pages, least_bytes), written, ENTRY)
    entries.write.parquet(f"{folder}/entries")  # records are written once, whatever reads the entries later
    return pages.sparkSession.read.parquet(f"{folder}/entries")


def write_index(entries: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort entries into index files; returns the first key and the name of each file, in order."""

    def written(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, lines, directory, at, out = f"{uuid.uuid4().hex}.index", [], [], 0, None
        for batch in chain(batches, [None]):
            lines += zip(*(c.to_pylist() for c in batch.columns)) if batch else []
            while lines and (len(lines) >= BLOCK_LINES or not batch):
                block, lines = lines[:BLOCK_LINES], lines[BLOCK_LINES:]
                packed = zlib.compress("\n".join("\t".join(map(str, line)) for line in block).encode())
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(packed)
                directory.append((block[0][0], at, len(packed)))
                at += len(packed)
        if out:
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "big"))
            out.close()
            yield record_batch([(directory[0][0], name)], schema)

    ordered = entries.repartitionByRange("key").sortWithinPartitions("key")
    map_rows(ordered, written, "first_key string, file string").write.parquet(f"{folder}/files")
    files = entries.sparkSession.read.parquet(f"{folder}/files").collect()  # one row per task of the sort
    return sorted(((r["first_key"], r["file"]) for r in files), key=lambda f: f[0].encode())


class IndexReader:
    """Finds entries by key with range reads; keeps the last directory and block it read."""

    def __init__(self, folder: str, files: list[tuple[str, str]]) -> None:
        self.store, self.root = _store(folder)
        self.first_keys, self.names = [f[0].encode() for f in files], [f[1] for f in files]
        self.file: int | None = None
        self.block: int | None = None

    def _open(self, file: int) -> None:
        """Read the directory at the end of an index file."""
        if file == self.file:
            return
        self.source = self.store.open_input_file(f"{self.root}/{self.names[file]}")
        end = self.source.size() - 8
        size = int.from_bytes(self.source.read_at(8, end), "big")
        self.directory = json.loads(zlib.decompress(self.source.read_at(size, end - size)))
        self.block_keys = [key.encode() for key, _, _ in self.directory]
        self.file, self.block = file, None

    def _read(self, block: int) -> None:
        if block != self.block:
            _, start, size = self.directory[block]
            self.lines = [line.split("\t") for line in zlib.decompress(self.source.read_at(size, start)).decode().split("\n")]
            self.line_keys, self.block = [line[0].encode() for line in self.lines], block

    def find(self, key: str) -> Iterator[tuple[str, str, int, int]]:
        """All entries of a key; equal keys never lie in two files but may lie in several blocks."""
        wanted = key.encode()
        file = bisect_right(self.first_keys, wanted) - 1
        if file < 0:
            return
        self._open(file)
        block = max(0, bisect_left(self.block_keys, wanted) - 1)
        while block < len(self.block_keys) and self.block_keys[block] <= wanted:
            self._read(block)
            for line in self.lines[bisect_left(self.line_keys, wanted) : bisect_right(self.line_keys, wanted)]:
                yield line[0], line[1], int(line[2]), int(line[3])
            block += 1


def look_up(keys: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """Index entries of the given ``key`` column; keys are sorted first, so a block is read once per task."""

    def found(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        index = IndexReader(folder, files)
        for batch in batches:
            yield record_batch([entry for key in batch.column(0).to_pylist() for entry in index.find(key)], schema)

    ordered = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return map_rows(ordered, found, ENTRY)


CAPTURE = "page string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"


def read_captures(entries: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at the given entries, each by one range read, in the order in which they lie."""

    def read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, start, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "length"))):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                *fields, payload = read_record(gzip.decompress(source.read_at(length, start)))
                rows.append((*fields, payload if with_payload else None))
                held += len(payload)
                if held > 16 << 20:
                    yield record_batch(rows, schema)
                    rows, held = [], 0
            yield record_batch(rows, schema)

    stretch = F.floor(F.col("start") / STRETCH_BYTES)
    return map_rows(entries.repartition("archive", stretch).sortWithinPartitions("archive", "start"), read, CAPTURE)


def archive_and_read_back(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), index them, and read every capture back through the index."""
    folder = folder or run_dir(pages.sparkSession, "captures")
    files = write_index(write_archives(pages, folder), folder)
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    captures = read_captures(look_up(keys, folder, files), folder, with_payload=False)
    id_type = pages.schema["page_id"].dataType
    page = lambda name: F.when(F.col(name) != "", F.col(name)).cast(id_type)
    return captures.select(
        page("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
