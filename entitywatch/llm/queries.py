"""Jobs over the text tables: each applies one operator to a whole table.

The tables folder holds ``documents`` (doc_id, text, lang), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.llm import (
    capture_index,
    decontamination,
    exact_duplicates,
    language_id,
    merkle_manifest,
    near_duplicates,
    personal_data,
    repeated_passages,
    repeated_strings,
    secret_scan,
    sentencepiece_bpe,
    sharding,
    token_alignment,
)

SHARDS = 16
TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
#: One fold in so many is held out of training.
FOLDS = 5


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items of benchmark passages found in it."""
    found = decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of 16, its slot there, and its shard if there were 17."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = sentencepiece_bpe.encode_documents(read_table(spark, tables_dir, "documents"), model)
    return sentencepiece_bpe.encoding_digests(encoded)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, by id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that shares a long passage with others: its passages, and the first document holding one."""
    found = repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))
    place = F.concat_ws(":", "start", "end")
    return found.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_passages"),
        F.sum("n_words").alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", place.alias("place")))), lambda p: p["place"]), ",").alias("spans"),
    )


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of fixed spans by kind, a digest of them, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as places in its text."""
    return _span_digests(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")), personal_data.KINDS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as places in its text."""
    return _span_digests(secret_scan.find_secrets(read_table(spark, tables_dir, "documents")), secret_scan.KINDS[:3])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives: size and digest of its payload, and the page it repeats."""
    return capture_index.archive_and_read_back(read_table(spark, tables_dir, "pages"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its leaf, its proof and the root; a third of them are checked with altered text."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = merkle_manifest.merkle_manifest(read_table(spark, tables_dir, "documents"), altered)
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified"
    )


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with the groups and links between the tokens of two vocabularies."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.link_statistics(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER_FILE), os.path.join(folder, TOKENIZER_FILE)
    )


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left once strings of 50 bytes that earlier documents hold are removed."""
    found = repeated_strings.without_repeated_strings(read_table(spark, tables_dir, "documents"), length=50)
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    n_spans = F.size("removed").cast("bigint")
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), n_spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
