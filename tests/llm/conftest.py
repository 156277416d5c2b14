"""Small inputs for the text operators; all texts, addresses and keys in these tests are made up for them."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@pytest.fixture(scope="session")
def document_texts(documents) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").collect()}


@pytest.fixture()
def docs_of(spark):
    """Build documents from (doc_id, text) pairs, with extra columns whose names operators also use."""

    def build(rows):
        return spark.createDataFrame(
            [(doc_id, text, "x", 1) for doc_id, text in rows], "doc_id bigint, text string, kept string, size int"
        )

    return build


ODD_TEXTS = [(1, None), (2, ""), (3, " \n"), (None, "a lone text"), (4, "same  text"), (5, "same text"), (5, "same text"),
             (6, "é日本𝔘 ▁ x\x00"), (7, "long " * 40_000)]


@pytest.fixture()
def odd_docs(docs_of):
    """NULLs, empty and very long texts, ties, repeated rows."""
    return docs_of(ODD_TEXTS)
