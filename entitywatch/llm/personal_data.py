"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

``fixed_spans`` finds e-mail addresses, IP addresses, card numbers and phone
numbers by their exact patterns. Other spellings ("name at host dot org", a
phone number without its plus) are proposed by loose generators and scored by
gradient-boosted trees on the span's format and the characters around it. A
proposal becomes a span above a threshold that is calibrated on documents the
trees have not seen, and only where no fixed span lies.

The trees learn from three quarters of all documents and the threshold from the
others: their fixed spans, the same data in other spellings, and proposals that
are something else, such as dates and plain numbers. Equal descriptions are
counted together first, so the trees see each once, with its weight. Proposals
that are already spelled like rewritten data may well be personal data, so
nothing is learned or calibrated from them.

NULL counts as the empty text, which holds nothing. Repeated rows are all returned.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch
from entitywatch.llm.spans import TakenPlaces
from entitywatch.session import run_dir

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

MAIL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")

#: Other spellings: a written-out address, and any run of digits and marks.
SPELLED_MAIL = re.compile(r"(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]+(?:(?: dot | ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]+)+")
DIGIT_RUN = re.compile(r"[0-9][0-9 ().-]*")
#: The spellings that ``examples`` gives to personal data, as far as they tell it from other text.
REWRITTEN = {
    "email": re.compile(r".* dot .*|.*[\[(](?:at|dot)[\])].*"),
    "phone": re.compile(r"(?:1[-. ]?)?(?:\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([-. ])[0-9]{3}\1[0-9]{4})"),
    "card": re.compile(r"[0-9]{4}(\.|  )[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
}

#: One document in so many is kept from the trees, to calibrate the threshold.
FOLDS = 4
#: Share of the proposals above the threshold that must be personal data.
PRECISION = 0.99


def digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, read to the left from each host so that long words cost nothing."""
    free = 0
    for host in MAIL_HOST.finditer(text):
        before = text[max(free, host.start() - 1000) : host.start()]
        name = len(before) - len(before.rstrip(MAIL_CHARACTERS))
        if name == 1000:  # longer than any real name, but read in full
            before = text[free : host.start()]
            name = len(before) - len(before.rstrip(MAIL_CHARACTERS))
        if name:
            yield "email", host.start() - name, host.end()
            free = host.end()


def fixed_spans(text: str) -> list[Span]:
    """Spans of the exact patterns by kind, then place; those of one kind never overlap."""
    found = list(_emails(text)) if "@" in text else []
    if DIGIT_RUN.search(text):
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
                found.append(("card", m.start(), m.end()))
        if "+" in text:
            found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Loose candidates; they may overlap each other and the fixed spans."""
    found = []
    for m in SPELLED_MAIL.finditer(text) if "at" in text else ():
        before = text[max(0, m.start() - 64) : m.start()]
        if name := len(before) - len(before.rstrip(MAIL_CHARACTERS)):
            found.append(("email", m.start() - name, m.end()))
    for m in DIGIT_RUN.finditer(text):
        run = m[0].rstrip(" ().-")
        if 7 <= len(number := digits(run)) <= 19:
            start = m.start() - (m.start() > 0 and text[m.start() - 1] in "(+")
            found.append(("card" if len(number) >= 13 else "phone", start, m.start() + len(run)))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal, as numbers."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 24) : start].lower(), text[end : end + 1]
    number = digits(inside)
    groups = [len(g) for g in re.findall("[0-9]+", inside)] or [0]
    return [
        float(KINDS.index(kind)), float(len(inside)), float(len(number)), float(len(groups)), float(groups[0]), float(groups[-1]),
        float(max(groups)), float(min(groups)), float(inside.count("-")), float(inside.count(".")), float(inside.count(" ")),
        float("(" in inside), float(inside[:1] == "+"), float(" dot " in inside or "dot]" in inside or "dot)" in inside),
        float("at]" in inside or "at)" in inside), float(bool(number) and passes_luhn(number)), float(before[-1:].isalnum()),
        float(after.isalnum()), float(bool(re.search("tel|phone|call|fax|mobile", before))), float(bool(re.search("card|visa|account", before))),
        float(bool(re.search("mail|contact|write", before))),
    ]


def may_be_personal(text: str, span: Span) -> bool:
    """Whether a proposal is spelled like rewritten personal data."""
    kind, start, end = span
    return bool(REWRITTEN[kind].fullmatch(text, start, end)) and (kind != "card" or passes_luhn(digits(text[start:end])))


def examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Descriptions with 1 for personal data, 0 for others, made from one document."""
    fixed = fixed_spans(text)
    taken = TakenPlaces((start, end) for _, start, end in fixed)
    for span in proposals(text):
        if not may_be_personal(text, span) and taken.is_free(*span[1:]):
            yield describe(text, span), 0.0
    for kind, start, end in fixed:
        inside, number = text[start:end], digits(text[start:end])
        if kind == "email":
            name, _, host = inside.partition("@")
            same = [f"{name} at {host.replace('.', ' dot ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}"]
            other = [f"{name} at {host.split('.')[0]}.{name[:4]}"]
        elif kind == "phone" and len(number) >= 10:
            a, b, c = number[-10:-7], number[-7:-4], number[-4:]
            same = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"]
            other = [f"20{a[:2]}-{b[:2]}-{c[:2]}", f"{a}{b}.{c}", f"{a}{b}{c}", f"{a[0]} {b} {c[:3]}", f"19{a[:2]}-20{b[:2]}", f"{a}.{b}{c}"]
        elif kind == "card" and len(number) == 16:
            same = [".".join(number[i : i + 4] for i in range(0, 16, 4)), "  ".join(number[i : i + 4] for i in range(0, 16, 4))]
            other = [str((int(number) + 1) % 10**16).zfill(16), f"{number[:8]}.{number[8:]}", number[:14]]
        else:
            continue
        for label, spellings in ((1.0, same), (0.0, other)):
            for spelling in spellings:
                changed = text[max(0, start - 40) : start] + spelling + text[end : end + 40]
                at = min(start, 40)
                for span in proposals(changed):
                    if span[1] <= at + 1 and span[2] >= at + len(spelling) - 1:
                        yield describe(changed, span), label


def _read_tree(lines: Iterator[str]) -> tuple | float:
    """A tree from its printed form: nested (feature, threshold, at most, above), or the value of a leaf."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)  # the matching Else
    return int(feature), float(threshold), low, _read_tree(lines)


def _value(tree: tuple | float, features: list[float]) -> float:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


class Scorer:
    """Boosted trees with the score above which a proposal is taken."""

    def __init__(self, trees: list[tuple[float, tuple | float]]) -> None:
        self.trees, self.threshold = trees, float("inf")

    def score(self, features: list[float]) -> float:
        return sum(weight * _value(tree, features) for weight, tree in self.trees)

    def calibrate(self, unseen: list[tuple[float, float, int]]) -> None:
        """Set the lowest threshold that keeps ``PRECISION`` on examples not learned from: scores, labels and counts."""
        right, taken, ranked = 0.0, 0, sorted(unseen, reverse=True)
        for place, (score, label, count) in enumerate(ranked, 1):
            right, taken = right + label * count, taken + count
            last_of_ties = place == len(ranked) or ranked[place][0] < score
            if score > 0 and last_of_ties and right >= PRECISION * taken:
                self.threshold = score


def _counted_examples(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for unseen, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update((unseen, tuple(described), label) for described, label in examples(text))
        yield record_batch([(*example, count) for example, count in counts.items()], schema)


def train(docs: DataFrame) -> Scorer:
    """Trees and their threshold, from all documents that hold digits or addresses."""
    unseen = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    usable = docs.where(F.col("text").rlike("[0-9@]")).select(unseen.alias("unseen"), "text")
    counted = map_rows(usable, _counted_examples, "unseen boolean, described array<double>, label double, n bigint")
    counted = counted.groupBy("unseen", "described", "label").agg(F.sum("n").cast("double").alias("n"))
    folder = run_dir(docs.sparkSession, "examples")
    counted.write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    seen = rows.where(~F.col("unseen"))
    if seen.select("label").distinct().count() < 2:
        return Scorer([])
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False, weightCol="n").fit(
        seen.select(array_to_vector("described").alias("features"), "label", "n")
    )
    scorer = Scorer([(w, _read_tree(iter(t.toDebugString.splitlines()[1:]))) for w, t in zip(trees.treeWeights, trees.trees)])

    def scored(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described, *others = (column.to_pylist() for column in batch.columns)
            yield record_batch(list(zip(map(scorer.score, described), *others)), schema)

    scores = map_rows(rows.where("unseen").select("described", "label", "n"), scored, "score double, label double, n double")
    scorer.calibrate([tuple(r) for r in scores.groupBy("score", "label").agg(F.sum("n")).collect()])
    return scorer


def all_spans(text: str, fixed: list[Span], scorer: Scorer) -> list[Span]:
    """The fixed spans and the accepted proposals, best first where these overlap."""
    found, taken = list(fixed), TakenPlaces((start, end) for _, start, end in fixed)
    scored = ((scorer.score(describe(text, s)), s) for s in proposals(text))
    for score, span in sorted(scored, key=lambda x: (-x[0], x[1])):
        if score >= scorer.threshold and taken.take(*span[1:]):
            found.append(span)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def _searcher(scorer: Scorer) -> Callable:
    def searched(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fixed = fixed_spans(text or "")
                rows.append((doc_id, fixed, all_spans(text or "", fixed, scorer)))
            as_structs = [(d, *([{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in both)) for d, *both in rows]
            yield record_batch(as_structs, schema)

    return searched


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, spans`` per document: arrays of (kind, start, end) in characters, ends exclusive."""
    spans = "array<struct<kind: string, start: int, end: int>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), _searcher(train(docs)), f"doc_id {id_type}, fixed {spans}, spans {spans}")
