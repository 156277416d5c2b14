"""Encode and decode whole texts with a merge-type (BPE) SentencePiece vocabulary.

Text is encoded as the vocabulary was trained: symbols start as single
characters, and an agenda ordered by score (ties: leftmost first) repeatedly
merges the best adjacent pair that forms a piece. Characters outside the
vocabulary become UTF-8 byte pieces.

No piece of such a vocabulary has a space mark after another character, so no
merge crosses into the next word. Texts are therefore encoded word by word,
and each task remembers the words it has met. The new words of an Arrow batch
are merged side by side, one merge of each word at a time; only long words
take the agenda. Every new word is checked against the ``sentencepiece``
library, in one call per batch; a difference stops the job with an error.

NULL counts as the empty text, which has no ids. Repeated rows are all returned.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Bytes of words and ids that a task remembers before it starts to collect them anew, and the bytes that each entry has besides.
REMEMBERED_BYTES, ENTRY_BYTES = 100_000_000, 200
#: More than the characters of any word.
PLACES = 1 << 40
#: Characters, space mark included, from which on a word is merged by itself, and how many shorter ones are merged side by side.
LONG, TOGETHER = 64, 10_000


class PairTable:
    """Merges many short words side by side.

    A symbol is a number: the id of a piece, or for a character that is no piece
    its code point, counted from the size of the vocabulary. ``none`` is no symbol.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, int], size: int) -> None:
        """``ids`` and ``ranks`` (0 is merged first) of all pieces that text can form."""
        self.none = size + 0x110000
        self.characters = np.arange(size, self.none)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        symbol = lambda part: self.characters[ord(part)] if len(part) == 1 else ids.get(part)
        pairs = sorted(
            (int(left) * (self.none + 1) + int(right), ranks[piece], i)
            for piece, i in ids.items()
            for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        )
        pairs.append((np.iinfo(np.int64).max, len(ids), self.none))  # stands for all pairs that form no piece
        self.pairs, self.ranks, self.merged = map(np.array, zip(*pairs))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs of symbols in the table; the last place if they form no piece."""
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)

    def merge(self, words: Sequence[str]) -> tuple[list[int], list[int]]:
        """The symbols of all words in a row, and how many each word has.

        Words are columns, with one row more than the longest has characters. Each
        round merges the best pair of every word, the leftmost of equally good ones.
        """
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        rows = int(lengths.max()) + 1
        grid = np.full((n, rows), self.none)
        grid[np.arange(rows) < lengths[:, None]] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        symbols = grid.T.ravel()
        places = np.arange(rows * n)
        before, after = np.roll(places, n), places + n  # before the first row comes the last, which holds no symbols
        found = np.append(self.find(symbols[:-n], symbols[n:]), np.full(n, len(self.pairs) - 1))
        agenda = self.ranks[found] * rows + places // n
        closed = self.ranks[-1] * rows
        while True:
            best = agenda.reshape(rows, n).min(axis=0)
            word = np.flatnonzero(best < closed)
            if not len(word):
                break
            left = best[word] % rows * n + word
            right = after[left]
            following = after[right]
            symbols[left], symbols[right], agenda[right] = self.merged[found[left]], self.none, closed
            after[left], before[following] = following, left
            for first, second in ((left, following), (before[left], left)):
                found[first] = pair = self.find(symbols[first], symbols[second])
                agenda[first] = self.ranks[pair] * rows + first // n
        grid = symbols.reshape(rows, n).T
        return grid[grid != self.none].tolist(), (grid != self.none).sum(axis=1).tolist()


class MergeEncoder(dict):
    """Encodes and decodes with the pieces and scores of one model.

    As a dictionary it maps each word met so far to its ids, as text.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        library = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if any(library.is_unused(i) for i in ids):
            raise ValueError("the model has unused pieces, which this encoder does not support")
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        scores = {p: library.get_score(i) for p, i in self.ids.items()}
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        ranks = {p: order[score] for p, score in scores.items()}
        self.ranks = {p: rank * PLACES for p, rank in ranks.items()}
        self.table = PairTable(self.ids, ranks, len(self.pieces))
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.byte_values = {i: value for value, i in self.bytes.items()}
        self.unknown = library.unk_id()
        self.symbols: dict[int, tuple[str, str]] = {}
        self.unchecked: list[str] = []
        self.changed: dict[str, str] = {}
        self.held = 0

    def merge(self, word: str) -> list[str]:
        """The pieces of a word, by merging the best-scored adjacent pair until none is left.

        An agenda entry is the rank of the merged piece plus the place of its left symbol.
        """
        symbols: list[str] = list(word)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        rank = self.ranks.get
        agenda = [r + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry % PLACES
            right = after[left]
            if right == end or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if rank(merged) != entry - left:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (r := rank(merged + symbols[following])) is not None:
                    heapq.heappush(agenda, r + left)
            previous = before[left]
            if previous >= 0 and (r := rank(symbols[previous] + merged)) is not None:
                heapq.heappush(agenda, r + previous)
        return [s for s in symbols if s]

    def encode(self, pieces: Sequence[str]) -> list[int]:
        """Ids of pieces, and of characters that are none."""
        out: list[int] = []
        for piece in pieces:
            if (found := self.ids.get(piece)) is not None:
                out.append(found)
            elif self.bytes:
                out.extend([self.bytes[b] for b in piece.encode()])
            else:
                out.append(self.unknown)
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """Text of the ids with space marks read as spaces; stray byte pieces become U+FFFD."""
        out, pending = [], bytearray()
        for i in ids:
            if i in self.byte_values:
                pending.append(self.byte_values[i])
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            out.append(" ⁇ " if i == self.unknown else self.pieces[i])
        return ("".join(out) + pending.decode(errors="replace")).replace(SPACE, " ")

    def __missing__(self, word: str) -> str:
        """``word`` stands without the space mark before it."""
        ids = self.encode(self.merge(SPACE + word))
        return self.remember(word, ",".join(map(str, ids)), self.decode(ids))

    def remember(self, word: str, ids: str, decoded: str) -> str:
        """Keep a new word for later texts and for the next check; returns its ids."""
        self.unchecked.append(word)
        if decoded[1:] != word:
            self.changed[word] = decoded[1:]
        self[word] = ids
        self.held += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def learn(self, texts: Sequence[str]) -> None:
        """Encode the new words of all texts together, but for long ones."""
        words: set[str] = set()
        for text in filter(None, texts):
            words.update(words_of(text))
        new = sorted([w for w in words if w not in self and len(w) < LONG - 1], key=len)
        for start in range(0, len(new), TOGETHER):
            block = new[start : start + TOGETHER]
            symbols, counts = self.table.merge([SPACE + w for w in block])
            for symbol in set(symbols).difference(self.symbols):
                size = len(self.pieces)
                ids = [symbol] if symbol < size else self.encode(chr(symbol - size))
                self.symbols[symbol] = ",".join(map(str, ids)), self.decode(ids)
            ids, decoded = zip(*map(self.symbols.__getitem__, symbols))
            for word, (first, end) in zip(block, pairwise(accumulate(counts, initial=0))):
                self.remember(word, ",".join(ids[first:end]), "".join(decoded[first:end]))

    def check(self) -> None:
        """Compare the words encoded since the last check with the library."""
        plain = [word.replace(SPACE, " ") for word in self.unchecked]
        for word, expected in zip(self.unchecked, self.library.encode(plain, num_threads=1)):
            if word and self[word] != ",".join(map(str, expected)):  # a lone space mark has no text of its own
                raise ValueError(f"the library encodes {word!r} as {expected}, not as {self[word]}")
        self.unchecked.clear()
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.changed.clear()
            self.symbols.clear()
            self.held = 0

    def encode_text(self, text: str) -> tuple[str, str]:
        """Ids of a whole text, comma-separated, and the text they decode to."""
        if not text:
            return "", ""
        words = words_of(text)
        ids = ",".join(map(self.__getitem__, words))
        if self.changed:
            return ids, " ".join([self.changed.get(w, w) for w in words])
        return ids, text


def words_of(text: str) -> list[str]:
    """Words without their first space mark; of a run of spaces, the others stay with the word after it."""
    if "  " not in text and text[:1] != " " and SPACE not in text:
        return text.split(" ")
    return [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]


_ENCODERS: dict[bytes, MergeEncoder] = {}


def _encoder(model: bytes) -> MergeEncoder:
    """The encoder of a model, kept by the Python worker from task to task."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = MergeEncoder(model)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (comma-separated) and ``decoded`` text of every document."""
    with open(model_file, "rb") as file:
        model = file.read()

    def encoded(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in (batch.slice(start, 500) for start in range(0, batch.num_rows, 500)):
                texts = [text or "" for text in part.column("text").to_pylist()]
                encoder.learn(texts)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids, decoded = encoder.encode_text(text)
                    rows.append((doc_id, ids.count(",") + 1 if ids else 0, ids, decoded))
                encoder.check()
                yield record_batch(rows, schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), encoded, f"doc_id {id_type}, n_tokens bigint, ids string, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Encodings with SHA-256 digests in place of ids and text."""
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
