"""Turn raw documents into encoded training text.

Five stages in a row: drop documents in no known language, keep one of equal
texts, keep one of nearly equal texts, drop documents that hold benchmark
passages, and encode what is left. Every stage reads what the stage before it
kept; its result is written as Parquet in the shared folder and read again, so
a lost executor never costs more than one stage.

The first stage gives each row a key of its own, which is written with its
result. Later stages decide and drop by that key, so ids that are missing or
repeated neither save a row nor take another one with it.

    from corpus_pipeline import run
    run(spark, "s3://bucket/tables").write.parquet("s3://bucket/encoded")
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from entitywatch.llm import decontamination, exact_duplicates, language_id, near_duplicates, sentencepiece_bpe
from entitywatch.llm.keys import split_by_keys
from entitywatch.session import run_dir


#: The column with each row's own key, from the first stage to the last but one.
ROW_KEY = "row_key"


def _new_keys(doc_id: Column, kind: DataType) -> Column:
    """A text for each row, unlike all others, in the order of the ids; rows without an id come last."""
    if isinstance(kind, IntegralType):  # with the sign bit turned, digits sort like the numbers
        sortable = F.lpad(F.hex(doc_id.cast("bigint").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    else:
        sortable = doc_id.cast("string")
    return F.concat(F.coalesce(F.concat(F.lit("0"), sortable), F.lit("1")), F.lit("\0"), F.hex(F.monotonically_increasing_id()))


def _by_key(docs: DataFrame) -> DataFrame:
    """Keys and texts, as the operators read them."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose key is not among the dropped ones; only rows that may be dropped are moved."""
    keys = dropped.select(F.col("doc_id").alias(ROW_KEY)).checkpoint()
    candidates, others = split_by_keys(docs, ROW_KEY, keys)
    return others.unionByName(candidates.join(keys, ROW_KEY, "left_anti").select(*docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that labelled documents are in, and those without a letter.

    Without labelled documents no language is known, and all texts with letters stay. Adds the rows' keys.
    """
    told = language_id.told_languages(docs, docs)
    kept = docs.where(F.col("text").rlike(r"\p{L}")) if told is None else told.where(~F.col("foreign")).select("row.*")
    return kept.withColumn(ROW_KEY, _new_keys(F.col("doc_id"), docs.schema["doc_id"].dataType))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the longest original of texts that are equal up to white space."""
    return _without(docs, exact_duplicates.exact_duplicates(_by_key(docs)).where(~F.col("kept")))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(_by_key(docs)).where(~F.col("kept")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(_by_key(docs), benchmark).where(F.col("n_hit") > 0))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_bpe.encode_documents(docs, model)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("without_benchmarks", without_benchmarks),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns ``doc_id, n_tokens, ids, decoded``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
