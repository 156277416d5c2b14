"""Secrets in texts: fixed patterns, and further tokens tagged by a conditional random field.

``fixed_spans`` finds assigned passwords and keys, access key ids and long hex
strings by their exact patterns. A linear-chain conditional random field tags
the white-space separated tokens as begin of a secret, inside or outside. It
looks at a token's shape, at the words beside it and at the document.

The field scores every token of a text. Where no secret around a token could
score better than none, however long, the token is outside in the best tagging
of the whole text; the runs between such tokens are decoded by the Viterbi
algorithm. This gives the same tags as decoding the text as one chain.

The field learns from every token of every document, where the fixed spans,
with and without the words that announce them, are the secrets. Tokens with the
same features and tags are counted together, so what is learned from grows with
the kinds of tokens, not with the texts. NULL counts as the empty text, which
holds nothing. Repeated rows are all returned.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.llm.spans import TakenPlaces

#: In the order in which spans of one start are listed; "secret" marks those that the field adds.
KINDS = ("assign", "access", "hex", "secret")
Span = tuple[str, int, int]

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"\S+")
DIGIT, CAPITAL_INSIDE = re.compile("[0-9]"), re.compile("[a-z][A-Z]")
#: Letters that take the place of digits, to learn secrets without any.
LETTERS = str.maketrans("0123456789", "kTqRwZxBvN")
HEX_DIGITS = "0123456789abcdef"
AROUND = "\"'`,;:.()[]{}<>"
CUES = re.compile("pass|secret|token|key|auth|credential|pwd")  # in lower case

OUTSIDE, BEGIN, INSIDE = range(3)
TRAINING_STEPS = 150
#: Secrets of more tokens than this are learned from in several blocks.
BLOCK = 4
#: Features are looked up by their first bits and by the others.
HALF = 14
#: How many words a task remembers the features of, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 40


def fixed_spans(text: str) -> list[Span]:
    """Spans of the exact patterns by start, then kind; those of one kind never overlap."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


FEATURES = [
    "always", "under 8", "8 to 15", "16 to 31", "32 and more", "lower", "upper", "both cases", "marks", "only digits and marks",
    "only hex", "few distinct", "mostly digits", "at sign", "dots", "assigned inside", "cue inside", "cue before",
    "assigned before", "cue after", "first of document", "last of document", "many digit tokens", "code",
    "no digit", "cue assigned", "capital inside",
]


OWN_FEATURES = 17
(CUE_BEFORE, ASSIGNED_BEFORE, CUE_AFTER, FIRST, LAST, BUSY, CODE, NO_DIGIT, CUE_ASSIGNED, CAPITAL) = range(OWN_FEATURES, len(FEATURES))
#: Further bits of a word, for the features of its neighbours and of the document.
ENDS_IN_CUE, ENDS_ASSIGNED, STARTS_WITH_CUE, HAS_DIGIT = range(len(FEATURES), len(FEATURES) + 4)
PLAIN_WORD = 1 | 1 << NO_DIGIT
OWN = (1 << OWN_FEATURES) - 1 | 1 << NO_DIGIT | 1 << CAPITAL


def describe(token: str) -> int:
    """Which of ``FEATURES`` hold for a token by itself, and what its neighbours need to know of it, as bits."""
    core = token.strip(AROUND)
    size = len(core)
    if 1 < size < 20 and core.isalpha() and core[1:].islower() and token[-1] not in "=:" and not CUES.search(token.lower()):  # as most are
        few, only_hex = 2 * len(set(core)) < size, not core.strip(HEX_DIGITS)
        return PLAIN_WORD | 1 << (1 if size < 8 else 2 if size < 16 else 3) | 1 << (5 if core[0].islower() else 7) | only_hex << 10 | few << 11
    lowered = token.lower()
    cue = CUES.search(lowered)
    head = core[:200]
    letters, lower, upper = sum(map(str.isalpha, head)), any(map(str.islower, head)), any(map(str.isupper, head))
    holds = [
        True, size < 8, 8 <= size < 16, 16 <= size < 32, size >= 32, lower and not upper, upper and not lower, lower and upper,
        size > 0 and not head.isalnum(), not letters, letters > 0 and not head.strip(HEX_DIGITS),
        len(set(head)) < min(size, 20) / 2, 2 * letters < min(size, 200), "@" in core, core.count(".") > 1,
        "=" in core or ":" in core, cue and CUES.search(head.lower()),
    ]
    others = {
        NO_DIGIT: not DIGIT.search(head), CAPITAL: CAPITAL_INSIDE.search(head), ENDS_IN_CUE: cue and CUES.search(lowered[-40:]),
        ENDS_ASSIGNED: token[-1:] in ("=", ":"), STARTS_WITH_CUE: cue and CUES.search(lowered[:40]), HAS_DIGIT: DIGIT.search(token),
    }
    return sum(1 << bit for bit, held in [*enumerate(holds), *others.items()] if held)


class Words(dict):
    """The bits of ``describe`` by word; the first and so the most frequent words are remembered."""

    def __missing__(self, word: str) -> int:
        bits = describe(word)
        if len(self) < REMEMBERED and len(word) <= REMEMBERED_LENGTH:
            self[word] = bits
        return bits


def beside(earlier, before, own, after):
    """The features of a token between others, as bits; all are bits of words, or arrays of them."""
    cue, assigned = before >> ENDS_IN_CUE & 1, before >> ENDS_ASSIGNED & 1
    announced = assigned & (cue | earlier >> ENDS_IN_CUE)
    return own & OWN | cue << CUE_BEFORE | assigned << ASSIGNED_BEFORE | (after >> STARTS_WITH_CUE & 1) << CUE_AFTER | announced << CUE_ASSIGNED


def token_features(text: str, words: Words) -> np.ndarray:
    """The features of every token of a text, as bits."""
    tokens = text.split()
    bits = np.zeros(len(tokens) + 3, np.int64)
    bits[2:-1] = own = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
    found = beside(bits[:-3], bits[1:-2], own, bits[3:])
    busy = 5 * np.count_nonzero(own >> HAS_DIGIT & 1) > len(tokens)
    found |= busy << BUSY | ("{" in text and ";" in text) << CODE
    found[:1] |= 1 << FIRST
    found[-1:] |= 1 << LAST
    return found


def as_matrix(features: np.ndarray) -> np.ndarray:
    """Bits of features as numbers, along a further axis."""
    return (features[..., None] >> np.arange(len(FEATURES)) & 1).astype(np.float64)


class SecretTagger:
    """A linear-chain conditional random field over runs of tokens that start and end outside a secret."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(FEATURES), 3))
        self.steps = np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = -1e9  # a secret has a begin

    def decode(self, features: np.ndarray) -> list[int]:
        """The best tags of a run (Viterbi)."""
        scores, steps = features @ self.weights, self.steps + self.allowed
        best, came_from = steps[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + steps
            came_from.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int((best + steps[:, OUTSIDE]).argmax())]
        for back in reversed(came_from):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def tag(self, features: np.ndarray) -> np.ndarray:
        """The best tags of a whole text, given the bits of its tokens' features."""
        low, high = self._tables
        scores = low[features & len(low) - 1] + high[features >> HALF]
        gains = np.cumsum(np.maximum(scores[:, BEGIN], scores[:, INSIDE]) - scores[:, OUTSIDE] + self._within)
        most = np.maximum.accumulate(gains[::-1])[::-1] - np.minimum.accumulate(np.append(0, gains))[:-1] + self._around
        tags, places = np.zeros(len(features), np.int64), np.flatnonzero(most > -1e-6)
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
            tags[run] = self.decode(as_matrix(features[run]))
        return tags

    def prepare(self) -> None:
        """Tables for ``tag``: scores by half of the features, and the most that steps within and around a secret add."""
        self._tables = as_matrix(np.arange(1 << HALF)) @ self.weights, as_matrix(np.arange(1 << len(FEATURES) - HALF) << HALF) @ self.weights
        steps = self.steps - self.steps[OUTSIDE, OUTSIDE]
        self._within = steps[BEGIN:, BEGIN:].max()
        self._around = steps[OUTSIDE, BEGIN] + steps[BEGIN:, OUTSIDE].max() - self._within

    def gradient(self, features: np.ndarray, tags: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the log likelihood of a run's tags, by forward and backward sums."""
        around = np.full(1, OUTSIDE)
        return self.gradients(features[None], np.array([tags]), around, around, np.ones(1))

    def gradients(self, features: np.ndarray, tags: np.ndarray, before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of such slopes over many runs of one length, given the tags around each and how often it occurs."""
        scores, steps, n = features @ self.weights, self.steps + self.allowed, tags.shape[1]
        forward, backward = np.zeros(scores.shape), np.zeros(scores.shape)
        forward[:, 0], backward[:, -1] = steps[before] + scores[:, 0], steps[:, after].T
        for i in range(1, n):
            forward[:, i] = np.logaddexp.reduce(forward[:, i - 1, :, None] + steps, axis=1) + scores[:, i]
            backward[:, -1 - i] = np.logaddexp.reduce(steps + (scores[:, n - i] + backward[:, n - i])[:, None], axis=2)
        total = np.logaddexp.reduce(forward[:, -1] + backward[:, -1], axis=1)[:, None]
        nodes = np.exp(forward + backward - total[:, None]) * counts[:, None, None]
        by_step = np.zeros((3, 3))
        np.subtract.at(by_step, before, nodes[:, 0])
        np.subtract.at(by_step.T, after, nodes[:, -1])
        for i in range(1, n):
            pairs = forward[:, i - 1, :, None] + steps + (scores[:, i] + backward[:, i])[:, None] - total[:, None]
            by_step -= np.einsum("nab,n->ab", np.exp(pairs), counts)
        path = np.concatenate([before[:, None], tags, after[:, None]], axis=1)
        np.add.at(by_step, (path[:, :-1], path[:, 1:]), counts[:, None])
        return np.einsum("nif,nit->ft", features, np.eye(3)[tags] * counts[:, None, None] - nodes, optimize=True), by_step

    def fit(self, blocks: list[tuple[list[int], int]]) -> None:
        """Climb the regularised likelihood of counted blocks, as ``training_blocks`` writes them."""
        by_length = defaultdict(list)
        for block, count in sorted(blocks):
            by_length[len(block)].append((*block, count))
        groups = []
        for rows in map(np.array, by_length.values()):
            tokens = rows[:, 1:-1]
            groups.append((as_matrix(tokens // 3), tokens % 3, rows[:, 0] // 3, rows[:, 0] % 3, rows[:, -1].astype(np.float64)))
        speed = [np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(TRAINING_STEPS if groups else 0):
            slopes = [-0.01 * self.weights, -0.01 * self.steps]
            for group in groups:
                for slope, part in zip(slopes, self.gradients(*group)):
                    slope += part
            for values, slope, size in zip((self.weights, self.steps), slopes, speed):
                size += slope**2
                values += 0.5 * slope / np.sqrt(size)
        self.prepare()


def fixed_tags(text: str, fixed: list[Span]) -> np.ndarray:
    """Tags of a text's tokens: one that reaches into a fixed span belongs to a secret."""
    places = np.array([m.span() for m in TOKEN.finditer(text)]).reshape(-1, 2)
    tags = np.full(len(places), OUTSIDE)
    for _, start, end in fixed:
        first, after = np.searchsorted(places[:, 1], start, side="right"), np.searchsorted(places[:, 0], end)
        tags[first] = tags[first] or BEGIN
        tags[first + 1 : after] = INSIDE
    return tags


def training_blocks(text: str, features: np.ndarray, words: Words) -> Iterator[tuple[int, ...]]:
    """What a text with fixed spans teaches: each token outside them, each secret, and the same secrets behind other words.

    A block is written as the tags before and after it and then its tokens, each as its features times 3 and its tag.
    """
    fixed = fixed_spans(text)
    tags = fixed_tags(text, fixed)
    around, tokens = [OUTSIDE, *tags.tolist(), OUTSIDE], (features * 3 + tags).tolist()
    at = 0
    while at < len(tokens):
        end = at + 1
        while around[at + 1] != OUTSIDE and end < len(tokens) and around[end + 1] == INSIDE and end - at < BLOCK:
            end += 1
        yield around[at] * 3 + around[end + 1], *tokens[at:end]
        at = end

    of_text = int(features[0]) & (1 << BUSY | 1 << CODE)
    for kind, start, end in fixed:
        if kind == "hex":
            continue
        secret = re.split(r"[:=\s\"']+", text[start:end].rstrip("\"'"))[-1]
        left, right = text[max(0, start - 60) : start].split(), text[end : end + 60].split()
        word = re.sub("[^a-z]", "", "".join(left).lower())[:7] or "word"
        alike = {secret, secret[:19], secret[:11], secret.translate(LETTERS)[:19]}
        told = [(announced, value, BEGIN) for announced in ("pwd =", "auth:", "credentials") for value in sorted(alike)]
        plain = [(announced, value, OUTSIDE) for announced in ("note:", "see =", "the key", "pass") for value in (word, word.title())]
        for announced, value, tag in [("", secret, BEGIN), *told, *plain]:
            new = [*announced.split(), value]
            bits = [words[w] if w else 0 for w in [*["", "", *left][-2:], *new, "".join(right[:1])]]
            yield 0, *((beside(*bits[i : i + 4]) | of_text) * 3 + (tag if i == len(new) - 1 else OUTSIDE) for i in range(len(new)))


def train(docs: DataFrame) -> SecretTagger:
    """A tagger that has learned from all documents."""

    def counted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            blocks, plain = Counter(), [np.zeros(0, np.int64)]
            for text in filter(None, batch.column(0).to_pylist()):
                features = token_features(text, words)
                if fixed_spans(text):
                    blocks.update(training_blocks(text, features, words))
                else:
                    plain.append(features)
            for features, count in zip(*map(np.ndarray.tolist, np.unique(np.concatenate(plain), return_counts=True))):
                blocks[0, 3 * features] += count
            yield record_batch(list(blocks.items()), schema)

    blocks = map_rows(docs.select("text"), counted, "block array<int>, n bigint").groupBy("block").agg(F.sum("n").alias("n"))
    tagger = SecretTagger()
    tagger.fit([(r["block"], r["n"]) for r in blocks.collect()])
    return tagger


def tagged_spans(text: str, tagger: SecretTagger, words: Words | None = None) -> Iterator[Span]:
    """Secrets that the field finds, without the quotes and marks around them."""
    tags = tagger.tag(token_features(text, Words() if words is None else words))
    if not tags.any():
        return
    begun = None
    for (start, end), tag in [*zip((m.span() for m in TOKEN.finditer(text)), tags.tolist()), ((0, 0), OUTSIDE)]:
        if begun and tag != INSIDE:
            whole = text[begun[0] : begun[1]]
            left = len(whole) - len(whole.lstrip(AROUND))
            if left < len(whole):
                yield "secret", begun[0] + left, begun[0] + left + len(whole.strip(AROUND))
            begun = None
        if tag != OUTSIDE:
            begun = (begun[0] if begun else start, end)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, spans`` per document: arrays of (kind, start, end) in characters, ends exclusive."""
    tagger = train(docs)

    def searched(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fixed = fixed_spans(text or "")
                taken = TakenPlaces((start, end) for _, start, end in fixed)
                spans = in_order(fixed + [s for s in tagged_spans(text or "", tagger, words) if taken.take(*s[1:])])
                rows.append((doc_id, *([{"kind": k, "start": s, "end": e} for k, s, e in part] for part in (fixed, spans))))
            yield record_batch(rows, schema)

    spans = "array<struct<kind: string, start: int, end: int>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), searched, f"doc_id {id_type}, fixed {spans}, spans {spans}")
