"""Language identification by prediction by partial matching (PPM).

For every language a context tree of bytes is learned: how often each byte
follows each context of 0 to ``ORDER`` bytes. A byte's probability is taken
from the longest context known to that language; a byte that the context has
never seen costs an escape to the next shorter one (method C: the number of
distinct followers counts as the escapes), down to a uniform byte. The
statistics stay frozen while scoring, so the cost of a byte depends on the
context alone, and a whole text costs one table lookup per byte. The language
with the shortest code for the whole text wins.

A text in a language that was never learned needs many more bits for each byte
than texts in the language that comes nearest. How many are usual is measured on
documents that the measuring trees have not learned from.

Texts that are NULL or hold no letter are ``und`` with score 0, as is every
text when nothing could be learned. Equal code lengths go to the first
language by name. Repeated rows are all returned.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.llm.batches import map_rows, record_batch

UNDETERMINED = "und"
#: Bytes of the longest context.
ORDER = 3
#: Per language, about how many documents are learned from, and the bytes taken from each at most.
TRAINING_DOCUMENTS, TRAINING_BYTES = 250, 20_000
#: Bytes scored at a time.
BLOCK = 1 << 16
#: A text is foreign beyond this multiple of the longest usual code, plus some bits that short texts may need.
FOREIGN, SHORT_TEXT_BITS = 1.3, 100.0
#: Bits for each byte that are usual in any learned language, however alike its few texts are.
USUAL_BITS = 4.0


@dataclass
class ContextTrees:
    """Frozen code lengths of all languages.

    ``symbols`` maps a byte to its number; bytes never learned share 0. A
    node is a context that some language has seen. ``nodes`` gives the node of
    the longest known end of the last ``ORDER`` symbols; ``bits[node, symbol]``
    the code lengths by language.
    """

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: np.ndarray) -> np.ndarray:
        """Bits that each language needs for a text, given as an array of bytes."""
        size = self.bits.shape[1]
        padded = np.zeros(len(text) + ORDER, np.int32)
        padded[ORDER:] = self.symbols[text]
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), BLOCK):
            part = padded[start : start + BLOCK + ORDER]
            count = len(part) - ORDER
            context = part[:count].copy()
            for back in range(1, ORDER):
                context *= size
                context += part[back : back + count]
            rows = self.nodes[context] * size + part[ORDER:]
            total += self.bits.reshape(-1, len(self.languages)).take(rows, axis=0).sum(axis=0, dtype=np.float64)
        return total


def learn(texts: list[tuple[str, bytes]]) -> ContextTrees:
    """Context trees from (language, text) pairs."""
    languages = sorted({language for language, _ in texts})
    seen = sorted({b for _, text in texts for b in set(text)})
    size = len(seen) + 1
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, size)

    grams: list[dict[int, list[tuple[np.ndarray, np.ndarray]]]] = []
    for language in languages:
        own = [symbols[np.frombuffer(text, np.uint8)].astype(np.int64) for of, text in texts if of == language]
        by_order = {}
        for order in range(ORDER + 1):
            codes = [sum(t[i : len(t) - order + i] * size ** (order - i) for i in range(order + 1)) for t in own if len(t) > order]
            by_order[order] = np.unique(np.concatenate(codes or [np.zeros(0, np.int64)]), return_counts=True)
        grams.append(by_order)

    # nodes by order: the contexts seen in any language; 0 is the empty context
    contexts = [np.zeros(1, np.int64)]
    for order in range(1, ORDER + 1):
        contexts.append(np.unique(np.concatenate([g[order][0] // size for g in grams])))
    first = np.concatenate([[0], np.cumsum([len(c) for c in contexts])])
    bits = np.full((first[-1], size, len(languages)), 8.0, np.float32)
    for order, known in enumerate(contexts):
        here = slice(first[order], first[order + 1])
        if order:  # what this context does not know is coded by the next shorter one
            shorter = known % size ** (order - 1)
            bits[here] = bits[first[order - 1] + np.searchsorted(contexts[order - 1], shorter)]
        for k, by_order in enumerate(grams):
            codes, counts = by_order[order]
            at = np.searchsorted(known, codes // size)
            followers, total = np.bincount(at, minlength=len(known)), np.bincount(at, counts, minlength=len(known))
            used = followers > 0
            escape = np.zeros(len(known), np.float32)
            escape[used] = np.log2((total[used] + followers[used]) / followers[used])
            bits[here, :, k] += escape[:, None]
            bits[first[order] + at, codes % size, k] = np.log2((total[at] + followers[at]) / counts)

    nodes = np.zeros(size**ORDER, np.int32)
    every = np.arange(size**ORDER)
    for order in range(1, ORDER + 1):
        ending = every % size**order
        at = np.minimum(np.searchsorted(contexts[order], ending), len(contexts[order]) - 1)
        found = contexts[order][at] == ending if len(contexts[order]) else np.zeros(len(every), bool)
        nodes[found] = first[order] + at[found]
    return ContextTrees(languages, symbols, nodes, bits)


def training_texts(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """A bounded sample of labelled documents per language, chosen by a hash; of long ones, a part from anywhere in them."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, F.lit(min(1.0, TRAINING_DOCUMENTS / count))).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("language")), F.lit(1 << 20)) < share * (1 << 20)
    spare = F.greatest(F.length("text") - TRAINING_BYTES, F.lit(0))
    first = F.pmod(F.xxhash64("text", F.lit("part")), spare + 1).cast("int") + 1
    parts = usable.where(drawn).select("lang", F.substring("text", first, F.lit(TRAINING_BYTES)).alias("part"))
    return sorted((r["lang"], r["part"].encode()[:TRAINING_BYTES]) for r in parts.collect())


def usual_code_lengths(sample: list[tuple[str, bytes]], languages: list[str]) -> np.ndarray:
    """For each language, the most bits a byte that one of its texts needs, told by trees that have not seen the text."""
    longest = np.full(len(languages), USUAL_BITS)
    for half in (0, 1):
        known, others = sample[half::2], sample[1 - half :: 2]
        trees = learn(known) if known else None
        for language, text in others:
            if trees and language in trees.languages:
                bits = trees.code_lengths(np.frombuffer(text, np.uint8))[trees.languages.index(language)] - SHORT_TEXT_BITS
                at = languages.index(language)
                longest[at] = max(longest[at], bits / len(text))
    return longest


def told_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame | None:
    """Whole rows of ``docs`` in ``row``, with ``lang_pred, score`` and ``foreign``; None if nothing can be learned.

    ``foreign`` tells that the text is in none of the learned languages, or has
    no letter. Rows pass through as they are, so none has to be looked up.
    """
    sample = training_texts(labelled)
    if not sample:
        return None
    trees = learn(sample)
    model = docs.sparkSession.sparkContext.broadcast((trees, usual_code_lengths(sample, trees.languages)))

    def scored(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        trees, usual = model.value
        for batch in batches:
            found = []
            texts = batch.column("row").field("text")
            for i, letters in enumerate(batch.column("has_letters").to_pylist()):
                if not letters:
                    found.append((UNDETERMINED, 0.0, True))
                    continue
                text = np.frombuffer(texts[i].as_buffer(), np.uint8)
                lengths = trees.code_lengths(text)
                best = int(lengths.argmin())
                foreign = lengths[best] > FOREIGN * usual[best] * len(text) + SHORT_TEXT_BITS
                found.append((trees.languages[best], float(1 / np.exp2(lengths[best] - lengths).sum()), bool(foreign)))
            told = record_batch(found, pa.schema(list(schema)[1:]))
            yield pa.RecordBatch.from_arrays([batch.column("row").cast(schema.types[0]), *told.columns], schema=schema)

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters")
    rows = docs.select(F.struct(*docs.columns).alias("row"), has_letters)
    row_type = rows.schema["row"].dataType.simpleString()
    return map_rows(rows, scored, f"row {row_type}, lang_pred string, score double, foreign boolean")


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document of ``docs``.

    ``labelled`` has ``doc_id, text, lang`` and is all that is learned from.
    ``score`` is the posterior probability of the language.
    """
    told = told_languages(docs.select("doc_id", "text"), labelled)
    if told is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return told.select("row.doc_id", "lang_pred", "score")
