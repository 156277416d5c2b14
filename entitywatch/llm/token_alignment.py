"""Align the tokens that two tokenizers cut from the same text.

Both token sequences spell the text, so every token ends at a byte offset.
Where a token of either kind ends at the same offset, the text can be cut for
both; the tokens between two neighbouring cuts form a group. The last tokens of
a group are linked.

The cuts are found by divide and conquer: near the middle of an interval a
common end is located by bisection, and both halves are treated in the same
way. An interval without a cut inside is a group. All intervals of a level are
halved together.

Neither tokenizer joins text across the start of a word (a space after other
text), so texts are aligned word by word, and a task remembers the words it has
met. Punctuation after a letter is a word of its own where no token of either
kind joins the two, so that a word is aligned once, whatever follows it. Linked tokens end alike, so one is a suffix of the other; the vocabularies
alone bound the number of different links, and their corpus counts fit in one
small table.

NULL and empty texts have no tokens, nor has a text that either tokenizer does
not give back byte for byte. Repeated rows are all returned; an empty table
gives no rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.session import run_dir

SPACE_MARK = "▁"
#: A space that starts a word: after text that is no white space and no control character.
WORD_START = re.compile(r"(?<=[^\s\x00-\x1f\x7f-\x9f])(?= +[^\s\x00-\x1f\x7f-\x9f])")
#: White space in a row, the only places where words may start elsewhere than at each space.
WIDE_SPACE = re.compile(r"\s\s|[\x00-\x09\x0b-\x1f\x7f-\x9f]|^\s|\s$")
#: What a word is cut at, if no token crosses it: a letter before punctuation. U+FFFD stands for parts of letters in tokens.
LETTER, PUNCTUATION = "[A-Za-zÀ-ÖØ-öø-\u1fff\ufffd]", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Starts a word that follows a letter without a space; no text holds this code point.
INSIDE = "\ud800"
#: Bytes of words and of what is known about them that a task remembers, and the bytes that each entry has besides.
REMEMBERED_BYTES, ENTRY_BYTES = 100_000_000, 300


def cut_near_middle(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of A tokens ``low`` to ``high``, an inner token whose end B shares, or -1.

    From the middle the search goes up, then down: the nearest end of one
    sequence is looked up in the other until both agree or the interval ends.
    """
    found = np.full(len(low), -1)
    middle = (low + high) // 2
    at, open_ = middle.copy(), np.flatnonzero(middle < high)
    while len(open_):
        end = a_ends[at[open_]]
        other = b_ends[np.searchsorted(b_ends, end)]
        same = other == end
        found[open_[same]] = at[open_[same]]
        open_, other = open_[~same], other[~same]
        at[open_] = np.searchsorted(a_ends, other)
        open_ = open_[at[open_] < high[open_]]
    at, open_ = middle - 1, np.flatnonzero((found < 0) & (middle > low))
    while len(open_):
        end = a_ends[at[open_]]
        place = np.searchsorted(b_ends, end, side="right") - 1
        other = np.where(place < 0, -1, b_ends[place])
        same = other == end
        found[open_[same]] = at[open_[same]]
        open_, other = open_[~same], other[~same]
        at[open_] = np.searchsorted(a_ends, other, side="right") - 1
        open_ = open_[at[open_] >= low[open_]]
    return found


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The ends that both ascending sequences have; they must agree in the last one."""
    low, high = np.zeros(min(1, len(a_ends)), np.int64), np.full(min(1, len(a_ends)), len(a_ends) - 1)
    groups = []
    while len(low):
        cut = cut_near_middle(a_ends, b_ends, low, high)
        whole = cut < 0
        groups.append(high[whole])
        low, high, cut = low[~whole], high[~whole], cut[~whole]
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return a_ends[np.sort(np.concatenate(groups))] if groups else a_ends


def byte_characters() -> dict[str, int]:
    """The visible characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _spelled(ids: list[list[int]], table: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[bytes]]:
    """The tokens of all words in a row, how many each word has, and the bytes that each word's tokens spell."""
    row, counts = list(chain.from_iterable(ids)), np.fromiter(map(len, ids), np.int64, len(ids))
    tokens, spelled = np.array(row, np.int64), b"".join(map(table.__getitem__, row))
    ends = np.concatenate([[0], sizes[tokens].cumsum()])[counts.cumsum()].tolist()
    return tokens, counts, (spelled[start:end] for start, end in pairwise([0, *ends]))


def _without_lead(tokens: np.ndarray, counts: np.ndarray, inside: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and their counts without the first ``lead`` tokens of the words marked in ``inside``."""
    kept = np.ones(len(tokens), bool)
    kept[((counts.cumsum() - counts)[inside][:, None] + np.arange(lead)).ravel()] = False
    return tokens[kept], counts - lead * inside


class Aligner(dict):
    """Words met so far, each with its groups as text, its links and its two token counts.

    A word is written without the space before it, or with ``INSIDE`` if there
    is none. A word that a tokenizer does not give back is None.
    """

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        super().__init__()
        self.a = Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        as_byte = byte_characters()
        words = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(as_byte.get(c, 0x20) for c in word) for word in words]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in known], np.int64) for known in (self.a_bytes, self.b_bytes))
        self.pairs = self._possible_links()
        # what is written for a token: its id, and what comes after it inside and at the end of its group
        self.written = [f"{i}{after}" for known, last in ((words, "|"), (pieces, ";")) for i in range(len(known)) for after in (",", last)]
        self.written_sizes = np.array(list(map(len, self.written)))
        joined = set(re.findall(f"{LETTER}(?=([{re.escape(PUNCTUATION)}]))", "\n".join(t.decode(errors="replace") for t in self.a_bytes + self.b_bytes)))
        free = [re.escape(c) for c in PUNCTUATION if c not in joined]
        self.joint = re.compile(f"(?<={LETTER})(?={'|'.join(free) or '(?!)'})")
        self.a_lead, self.b_lead = len(self.a.encode(" x", add_special_tokens=False).ids), len(self.b.encode("x"))
        self.older: dict[str, tuple[str, bytes, int] | None] = {}
        self.size = 0

    def _possible_links(self) -> np.ndarray:
        """All links of two ids that can end together, as ascending numbers: one token must be a suffix of the other."""
        codes: list[int] = []
        ids_of_b: dict[bytes, list[int]] = {}
        for j, token in enumerate(self.b_bytes):
            ids_of_b.setdefault(token, []).append(j)
        ids_of_a: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.a_bytes):
            ids_of_a.setdefault(token, []).append(i)
            codes += [i << 32 | j for k in range(len(token)) for j in ids_of_b.get(token[k:], ())]
        for j, token in enumerate(self.b_bytes):
            codes += [i << 32 | j for k in range(1, len(token)) for i in ids_of_a.get(token[k:], ())]
        return np.unique(np.array(codes, np.int64))

    def learn(self, words: list[str]) -> None:
        """Tokenize and align words that were not met yet, all of them as one sequence."""
        inside = np.fromiter((w[:1] == INSIDE for w in words), bool, len(words))
        plain = [w.replace(INSIDE, "x") for w in words]  # with a letter before it, whose tokens are taken off again
        texts = [b" " + w.encode() for w in plain]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        a_ids = [e.ids for e in self.a.encode_batch_fast([" " + w for w in plain], add_special_tokens=False)]
        a, a_counts, a_spelled = _spelled(a_ids, self.a_bytes, self.a_sizes)
        b, b_counts, b_spelled = _spelled(self.b.encode(plain, num_threads=1), self.b_bytes, self.b_sizes)
        sound = np.fromiter((x == text == y for x, text, y in zip(a_spelled, texts, b_spelled)), bool, len(texts))
        if not sound.all():
            self.update((words[i], None) for i in np.flatnonzero(~sound))
            words, sizes, inside = [words[i] for i in np.flatnonzero(sound)], sizes[sound], inside[sound]
            a, b = a[np.repeat(sound, a_counts)], b[np.repeat(sound, b_counts)]
            a_counts, b_counts = a_counts[sound], b_counts[sound]
        if not words:
            return
        a, a_counts = _without_lead(a, a_counts, inside, self.a_lead)
        b, b_counts = _without_lead(b, b_counts, inside, self.b_lead)
        sizes = sizes - 2 * inside
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        cuts = shared_ends(a_ends, b_ends)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        links = np.searchsorted(self.pairs, a[a_last] << 32 | b[b_last]).astype(np.int32)

        # in the text, the A tokens of a group come before its B tokens
        codes = np.zeros(len(a) + len(b), np.int64)
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last] = b_mark[b_last] = 1
        a_group, b_group = a_mark.cumsum() - a_mark, b_mark.cumsum() - b_mark
        earlier_b, earlier_a = np.concatenate([[0], b_last + 1])[a_group], (a_last + 1)[b_group]
        codes[np.arange(len(a)) + earlier_b] = 2 * a + a_mark
        codes[np.arange(len(b)) + earlier_a] = 2 * (b + len(self.a_bytes)) + b_mark
        written = "".join(map(self.written.__getitem__, codes.tolist()))

        text_ends = self.written_sizes[codes].cumsum()[(a_counts + b_counts).cumsum() - 1]
        link_ends = 4 * (np.searchsorted(cuts, sizes.cumsum()) + 1)
        linked = links.tobytes()
        start = link_start = 0
        for word, end, link_end, counts in zip(words, text_ends.tolist(), link_ends.tolist(), (a_counts << 32 | b_counts).tolist()):
            self[word] = written[start:end], linked[link_start:link_end], counts
            start, link_start = end, link_end
        self.size += len(written) + len(linked) + int(sizes.sum()) + ENTRY_BYTES * len(words)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str | None, bytes]]:
        """For each text the counts of A tokens, B tokens and groups, the groups as text, and the links."""
        if self.size > REMEMBERED_BYTES // 2:
            self.older = dict(self)
            self.clear()
            self.size = 0
        split = [words_of(self.joint.sub(" " + INSIDE, text)) if text else [] for text in texts]
        unknown = set(chain.from_iterable(split)) - self.keys()
        again = unknown & self.older.keys()
        for word in again:
            self[word] = found = self.older[word]
            self.size += len(word) + ENTRY_BYTES + (len(found[0]) + len(found[1]) if found else 0)
        unknown -= again
        if unknown:
            self.learn(list(unknown))
        for words in split:
            found = [self[word] for word in words]
            if not found or None in found:
                yield 0, 0, 0, None, b""
                continue
            links = b"".join([f[1] for f in found])
            counts = sum([f[2] for f in found])
            yield counts >> 32, counts & 0xFFFFFFFF, len(links) // 4, "".join([f[0] for f in found])[:-1], links


def words_of(text: str) -> list[str]:
    """The words of a text, each without the space before it; other white space stays with them."""
    if not WIDE_SPACE.search(text):
        return text.split(" ")
    first, *others = WORD_START.split(text)
    return [first, *[word[1:] for word in others]]


_ALIGNERS: dict[bytes, Aligner] = {}


def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept by the Python worker from task to task."""
    key = hashlib.sha256(byte_model.encode() + piece_model).digest()
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(byte_model, piece_model)
    return _ALIGNERS[key]


def _parts(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, so that long texts come alone."""
    start, held = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        held += length or 0
        if held >= size:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def align_documents(docs: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` of every document.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` and is NULL without tokens; ``links``
    holds the number of each link among ``possible_links``, four bytes each.
    """
    with open(byte_model_file, encoding="utf-8") as file:
        byte_model = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()

    def aligned(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_model, piece_model)
        for batch in batches:
            for part in _parts(batch):
                found = aligner.align(part.column("text").to_pylist())
                yield record_batch([(i, *row) for i, row in zip(part.column("doc_id").to_pylist(), found)], schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
    return map_rows(docs.select("doc_id", "text"), aligned, schema)


def possible_links(byte_model_file: str, piece_model_file: str) -> np.ndarray:
    """Every link that two vocabularies allow: the A id in the upper, the B id in the lower 32 bits, ascending."""
    with open(byte_model_file, encoding="utf-8") as byte_file, open(piece_model_file, "rb") as piece_file:
        return Aligner(byte_file.read(), piece_file.read()).pairs


def _counted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        links = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int32)
        more = np.bincount(links, minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], schema=schema)


def link_counts(aligned: DataFrame, links: int) -> np.ndarray:
    """How often each of the ``links`` possible links occurs in all documents."""
    counted = map_rows(aligned.select("links"), _counted, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    out, rows = np.zeros(links, np.int64), counted.toPandas()  # a row for each possible link at most
    out[rows["link"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def link_statistics(docs: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """Alignments with corpus statistics: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A link counts as often as its two ids are linked in all documents. It is a
    best one if no other partner of its B id counts more.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    digest = F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256")
    found = align_documents(docs, byte_model_file, piece_model_file).select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    found.write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)

    pairs = possible_links(byte_model_file, piece_model_file)
    counts = link_counts(aligned, len(pairs))
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max()) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    table = spark.sparkContext.broadcast((counts, counts == highest[pairs & 0xFFFFFFFF]))

    def summed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        count_of, is_best = table.value
        for batch in batches:
            links = [np.frombuffer(own, np.int32) for own in batch.column("links").to_pylist()]
            sums = [(len(own), int(is_best[own].sum()), int(count_of[own].sum())) for own in links]
            kept = zip(*(batch.column(name).to_pylist() for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")))
            yield record_batch([(*row[:4], *own, row[4]) for row, own in zip(kept, sums)], schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return map_rows(aligned, summed, schema)
