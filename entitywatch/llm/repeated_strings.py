"""Remove text that another document holds already, byte for byte, by sorting suffixes.

A byte is removed if it lies in a string of ``length`` bytes that also starts
in a document with a smaller id. Texts are UTF-8 bytes, strings never cross
documents, and they are judged on the input, not on what is left of it.

Two equal strings have the same anchor: of all ``GRAM``-byte pieces in them,
the one whose hash is least. Neighbouring strings with one anchor travel
together as a piece of text to the bucket of their anchor, so a bucket sees
all strings that can be equal. There the suffixes are sorted by bucket-pointer
refinement: they start in buckets of equal ``SEED``-byte grams, and every
round refines the buckets that still have several members by the bucket
pointers of a later offset, which earlier rounds have refined already. Once the
pointers tell strings of ``length`` bytes apart, each bucket keeps its
smallest document and all others lose the string.

Before anything is sent, equal pieces within a batch of documents become one,
so copies cost little however many there are. An anchor that is common in the
whole corpus would still fill its bucket: its strings travel alone, each to
the bucket of its own hash, where only equal strings meet.

NULL, empty and shorter texts lose nothing. Rows that share an id never take
from each other; rows without one keep their text and take from none. An empty
table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.session import run_dir

#: Bytes of the anchors, and of the grams that suffixes are first sorted by.
GRAM, SEED = 16, 8
#: Bytes of text taken at a time: for hashing, for joining equal pieces, and in one bucket.
BLOCK, PART, BUCKET = 1 << 18, 4 << 20, 4 << 20
#: Bytes of pieces whose suffixes are sorted at a time.
SORTED = 4 << 20
#: An anchor is common when more pieces than this have it; only those with several in one part of the corpus are counted.
COMMON, SEVERAL = 50_000, 4
#: One random number for each byte value, derived from the byte.
BYTES = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:8], "little") for b in range(256)], np.uint64)
FACTOR = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 20) - 1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    out, size = BYTES[text], 1
    while size < GRAM:
        out = out[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + out[size:]
        size *= 2
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchored_pieces(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces whose strings of ``length`` bytes have one anchor: starts, ends, places and hashes of the anchors, by block."""
    for block in range(0, len(text) - length + 1, BLOCK):
        hashes = gram_hashes(text[block : block + BLOCK + length - 1])
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        reach, span = 1, length - GRAM + 1
        while reach < span:  # the least of 2, 4, 8 ... neighbours, then of the whole span
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        places = (least & PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        ends = np.concatenate([starts[1:], [len(places)]]) + length - 1
        yield starts + block, ends + block, places[starts] + block, hashes[places[starts]]


def refine(pointers: np.ndarray, offset: int) -> np.ndarray:
    """Suffixes sorted into buckets, with those of several members sorted on by the buckets ``offset`` bytes later.

    A pointer is the place of the bucket's first member in the sorted order.
    """
    own, later = pointers[:-offset], pointers[offset:]
    several = np.flatnonzero(np.bincount(own)[own] > 1)
    keys = own[several] << 32 | later[several]
    order = np.argsort(keys)
    keys, places = keys[order], np.arange(len(order))

    def first(values: np.ndarray) -> np.ndarray:
        """For each place, where its run of equal values begins."""
        return np.maximum.accumulate(np.where(np.diff(values, prepend=-1) != 0, places, 0))

    refined = own.copy()
    if len(order):
        refined[several[order]] = (keys >> 32) + first(keys) - first(keys >> 32)
    return refined


def string_buckets(text: np.ndarray, length: int) -> np.ndarray:
    """For each place, a number that only equal strings of ``length`` bytes from there on share."""
    grams = np.lib.stride_tricks.sliding_window_view(text, SEED).copy().view(np.uint64)[:, 0]
    _, bucket, members = np.unique(grams, return_inverse=True, return_counts=True)
    pointers, known = (np.cumsum(members) - members)[bucket], SEED
    while known < length:
        offset = min(known, length - known)
        pointers, known = refine(pointers, offset), known + offset
    return pointers


def repeats_of_smaller(pieces: list[bytes], owners: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(piece, start, end)`` of strings that also occur in a piece with a smaller owner."""
    sizes = np.array([len(p) for p in pieces])
    ends, inside = np.cumsum(sizes), np.repeat(np.arange(len(pieces)), sizes)
    buckets = string_buckets(np.frombuffer(b"".join(pieces), np.uint8), length)
    at = np.flatnonzero(np.arange(ends[-1]) + length <= ends[inside])
    piece, bucket = inside[at], buckets[at]
    smallest = np.full(int(bucket.max()) + 1, owners.max())
    np.minimum.at(smallest, bucket, owners[piece])
    repeated = owners[piece] > smallest[bucket]
    at, piece = at[repeated], piece[repeated]
    begins = np.flatnonzero(np.diff(at, prepend=-2) + np.abs(np.diff(piece, prepend=-1)) != 1)  # not next to the one before
    for first, after in zip(begins.tolist(), [*begins[1:].tolist(), len(at)]):
        own = int(piece[first])
        before = int(ends[own] - sizes[own])
        yield own, int(at[first]) - before, int(at[after - 1]) - before + length


def merged(groups: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of group and start, those of a group that touch joined."""
    order = np.lexsort((starts, groups))
    base = groups[order] << 32  # spans of different groups never touch
    starts, reached = base + starts[order], np.maximum.accumulate(base + ends[order])
    first = np.flatnonzero(starts > np.concatenate([[-1], reached[:-1]]))
    last = np.concatenate([first[1:], [len(starts)]])[: len(first)] - 1
    groups = starts[first] >> 32
    return groups, starts[first] - (groups << 32), reached[last] - (groups << 32)


def ranks(ids: list) -> np.ndarray:
    """For each id, its place among the distinct ones."""
    place = {i: n for n, i in enumerate(sorted(set(ids)))}
    return np.array([place[i] for i in ids], np.int64)


def packed(numbers: Sequence) -> bytes:
    return zstandard.compress(np.array(numbers, np.int32).tobytes(), 1)


def unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(numbers), np.int32)


def _parts_of_text(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in parts of about ``PART`` bytes of text, which comes last in a row, as bytes."""
    rows, held = [], 0
    for batch in batches:
        *others, texts = batch.columns
        for row in zip(*(column.to_pylist() for column in others), texts.cast(pa.binary()).to_pylist()):
            rows.append(row)
            held += len(row[-1])
            if held >= PART:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def common_anchors(texts: DataFrame, length: int, common: int) -> np.ndarray:
    """Anchors of more than ``common`` pieces, ascending; there are at most as many as pieces divided by ``common``."""

    def counted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for rows in _parts_of_text(batches):
            found = [anchors for row in rows for *_, anchors in anchored_pieces(np.frombuffer(row[-1], np.uint8), length)]
            anchors, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            kept = counts >= SEVERAL
            yield pa.RecordBatch.from_arrays([pa.array(anchors[kept].view(np.int64)), pa.array(counts[kept])], schema=schema)

    found = map_rows(texts.select("text"), counted, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") > common).toPandas()["anchor"].to_numpy(np.int64).view(np.uint64))


def _dealt(length: int, buckets: int, common: np.ndarray) -> Callable:
    """Send each distinct piece to the bucket of its anchor; spans that are settled on the way go along."""

    def pieces_of(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Starts, ends, anchors' places in the piece, and buckets of the pieces of a text."""
        for starts, ends, places, anchors in anchored_pieces(np.frombuffer(text, np.uint8), length):
            alone = np.isin(anchors, common) if len(common) else np.zeros(len(anchors), bool)
            yield starts[~alone], ends[~alone], (places - starts)[~alone], (anchors % np.uint64(buckets)).astype(np.int64)[~alone]
            for start, end, place in zip(starts[alone].tolist(), ends[alone].tolist(), places[alone].tolist()):
                own = np.arange(start, end - length + 1)
                digests = [hashlib.blake2b(text[i : i + length], digest_size=8).digest() for i in own.tolist()]
                yield own, own + length, place - own, (np.frombuffer(b"".join(digests), np.uint64) % np.uint64(buckets)).astype(np.int64)

    def dealt(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for rows in _parts_of_text(batches):
            rows.sort(key=lambda row: row[0])
            numbers: dict[bytes, int] = {}  # the distinct pieces, in the order in which they come
            of, parts = [], []
            for row, (_, _, text) in enumerate(rows):
                for starts, ends, places, bucket in pieces_of(text):
                    of += [numbers.setdefault(text[i:j], len(numbers)) for i, j in zip(starts.tolist(), ends.tolist())]
                    parts.append(np.stack([np.full(len(starts), row), starts, ends, places, bucket]))
            piece, (row, starts, ends, places, bucket) = np.array(of, np.int64), np.concatenate(parts, axis=1)
            first = np.flatnonzero(np.diff(np.maximum.accumulate(piece), prepend=-1))  # in a document with the smallest id
            rank = ranks([doc_id for doc_id, *_ in rows])[row]
            settled = rank > rank[first][piece]
            tags = np.array([tag for _, tag, _ in rows])

            out = []
            own, low, high = merged(row[settled], starts[settled], ends[settled])
            bounds = np.flatnonzero(np.diff(own, prepend=-1)).tolist()
            for i, j in zip(bounds, [*bounds[1:], len(own)]):
                doc_id, tag, _ = rows[own[i]]
                out.append((len(out) % buckets, [doc_id], packed([tag]), None, None, packed(np.stack([low[i:j], high[i:j]])), None))

            texts, order = list(numbers), np.argsort(bucket[first], kind="stable")
            sent = np.flatnonzero(~settled)
            sent = sent[np.lexsort((piece[sent], bucket[first][piece[sent]]))]
            counts = np.bincount(piece[sent], minlength=len(texts))
            targets, begins = np.unique(bucket[first][order], return_index=True)
            at = np.concatenate([[0], np.cumsum(counts[order])])
            lengths, anchored = (ends - starts)[first], places[first]  # once for all buckets, however many there are
            for target, i, j in zip(targets.tolist(), begins.tolist(), [*begins[1:].tolist(), len(order)]):
                own, occurrences = order[i:j], sent[at[i] : at[j]]
                sizes = np.stack([lengths[own], anchored[own], counts[own]])
                text = zstandard.compress(b"".join([texts[k] for k in own.tolist()]), 3)
                ids = [rows[k][0] for k in row[first[own]].tolist()]
                out.append((target, ids, packed(tags[row[occurrences]]), packed(sizes), packed(starts[occurrences]), None, text))
            yield record_batch(out, schema)

    return dealt


def shared(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[number] > 1


def _settled(length: int, schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Find what a bucket's pieces repeat of smaller documents: spans with ``doc_id`` and ``tag``."""

    def settled(bucket: pa.Table) -> pa.Table:
        ready, sent = (bucket.filter(pc.is_valid(bucket[name])) for name in ("ready", "texts"))
        found = [
            (ids, np.full(own.shape[1], unpacked(tag)[0]), own[0], own[1])
            for ids, tag, own in zip(ready["ids"].to_pylist(), ready["tags"].to_pylist(), (unpacked(r).reshape(2, -1) for r in ready["ready"].to_pylist()))
        ]
        tables = [pa.table([pa.array(ids * len(tags), schema.types[0]), *map(pa.array, (tags, starts, ends))], schema.names) for ids, tags, starts, ends in found]
        if sent.num_rows:
            tables.append(_repeats(sent, length).rename_columns(schema.names))
        return pa.concat_tables([table.cast(schema) for table in tables])

    return settled


def _repeats(sent: pa.Table, length: int) -> pa.Table:
    """Spans that pieces of one bucket repeat of smaller documents."""
    text = b"".join(map(zstandard.decompress, sent["texts"].to_pylist()))
    sizes, places, counts = np.concatenate([unpacked(own).reshape(3, -1) for own in sent["sizes"].to_pylist()], axis=1).astype(np.int64)
    tags, starts = (np.concatenate([unpacked(own) for own in sent[name].to_pylist()]).astype(np.int64) for name in ("tags", "starts"))
    begins, first = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), GRAM)[begins + places].copy().view(np.uint64)
    anchors = grams[:, 0] * np.uint64(FACTOR) ^ grams[:, 1]

    # only pieces that share their anchor can repeat anything; of equal ones, a single one is sorted
    kept = np.flatnonzero(shared(anchors))
    ids = pc.list_flatten(sent["ids"]).take(pa.array(kept))
    owner = ranks(ids.to_pylist())
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(text[i : i + size], len(numbers)) for i, size in zip(begins[kept].tolist(), sizes[kept].tolist())], np.int64)
    smallest = np.full(len(numbers), len(owner))
    np.minimum.at(smallest, number, owner)
    whole = np.flatnonzero(owner > smallest[number])
    hits = [np.stack([whole, np.zeros(len(whole), np.int64), sizes[kept[whole]]])]

    pieces, anchor_of = list(numbers), np.zeros(len(numbers), np.uint64)
    anchor_of[number] = anchors[kept]
    least = np.flatnonzero(owner == smallest[number])
    least = least[np.argsort(number[least], kind="stable")]
    left = np.flatnonzero(shared(anchor_of))
    for group in _whole_groups(left[np.argsort(anchor_of[left])].tolist(), anchor_of.tolist(), pieces):
        runs = list(repeats_of_smaller([pieces[i] for i in group], smallest[group], length))
        if runs:
            own, low, high = np.array(runs, np.int64).T
            own = np.array(group)[own]
            after, before = np.searchsorted(number[least], own, side="right"), np.searchsorted(number[least], own)
            again = np.repeat(np.arange(len(own)), after - before)  # a piece may come from several rows of its document
            members = least[np.arange(len(again)) - np.repeat(np.cumsum(after - before) - after, after - before)]
            hits.append(np.stack([members, low[again], high[again]]))
    piece, low, high = np.concatenate(hits, axis=1)

    # from places in pieces to places in documents
    times = counts[kept[piece]]
    again = np.repeat(np.arange(len(piece)), times)
    occurrence = np.arange(len(again)) - np.repeat(np.cumsum(times) - times - first[kept[piece]], times)
    documents, group = np.unique(np.stack([owner[piece[again]], tags[occurrence]]), axis=1, return_inverse=True)
    group, low, high = merged(group.reshape(-1), starts[occurrence] + low[again], starts[occurrence] + high[again])
    _, holder = np.unique(owner, return_index=True)
    return pa.table([ids.take(pa.array(holder[documents[0][group]])), *map(pa.array, (documents[1][group], low, high))], ["id", "tag", "start", "end"])


def _whole_groups(order: list[int], anchors: list[int], pieces: list[bytes]) -> Iterator[list[int]]:
    """Pieces in the order of their anchors, in parts of about ``SORTED`` bytes that keep anchors together."""
    group: list[int] = []
    held = 0
    for i in order:
        if held > SORTED and anchors[i] != anchors[group[-1]]:
            yield group
            group, held = [], 0
        group.append(i)
        held += len(pieces[i])
    if group:
        yield group


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            text, removed, kept, last = text or b"", [], [], 0
            if spans:
                low, high = np.array([(span["start"], span["end"]) for span in spans]).T
                _, low, high = merged(np.zeros(len(low), np.int64), low, high)
                removed = list(zip(low.tolist(), high.tolist()))
            for start, end in removed:
                kept.append(text[last:start])
                last = end
            rows.append((doc_id, len(text), [{"start": start, "end": end} for start, end in removed], b"".join([*kept, text[last:]])))
        yield record_batch(rows, schema)


def _tagged(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, text``: the tag tells texts that share an id apart, and is 0 for all others."""
    text_hash = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(text_hash).alias("least"), F.max(text_hash).alias("most")).where("least < most")
    rows = docs.select("doc_id", "text")
    if several.isEmpty():
        return rows.select("doc_id", F.lit(0).alias("tag"), "text")
    tag = F.when(F.col("several"), F.pmod(text_hash, F.lit(1 << 31))).otherwise(0).cast("int")
    return rows.join(several.select("doc_id", F.lit(True).alias("several")), "doc_id", "left").select("doc_id", tag.alias("tag"), "text")


def without_repeated_strings(docs: DataFrame, length: int = 50, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, removed`` (spans of bytes, ends exclusive) and ``kept`` (the bytes left) of every row."""
    if not GRAM <= length <= 4096:
        raise ValueError(f"length must be from {GRAM} to 4096 bytes")
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    rows = _tagged(docs)
    texts = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    buckets = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET) + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = f"bucket int, ids array<{id_type}>, tags binary, sizes binary, starts binary, ready binary, texts binary"
    spans = StructType.fromDDL(f"doc_id {id_type}, tag int, start int, end int")

    dealt = map_rows(texts, _dealt(length, buckets, common_anchors(texts, length, common)), pieces)
    found = dealt.groupBy("bucket").applyInArrow(_settled(length, to_arrow_schema(spans)), spans)
    found.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans")).write.parquet(folder)
    # few repeats are sent to the texts, many meet them by id: Spark decides by the size of what was written
    joined = rows.join(spark.read.parquet(folder), ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    return map_rows(joined, _cut, f"doc_id {id_type}, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
