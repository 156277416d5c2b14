"""The filtering stages on rows whose ids are missing or repeated; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(words))


@pytest.fixture()
def filtered(spark, tmp_path):
    """The (doc_id, text) rows that all stages before the encoding keep."""

    def run(rows):
        spark.createDataFrame([("b1", prose(99))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
        return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)

    return run


def test_rows_are_dropped_one_by_one(filtered):
    near = prose(4, 200)
    rows = [
        (1, prose(1)), (1, prose(1)),  # a repeated row
        (None, prose(2)), (None, prose(2)), (None, "12 34"), (None, "so " + prose(99)),  # no id: copies, no letter, a benchmark
        (3, prose(3)), (3, "56 78"), (3, prose(1)), (3, prose(99)),  # one id for a clean text and for three to drop
        (-5, near), (4, near + " end"), (None, near + " stop"),  # near copies: the least id stays
    ]
    kept = [(1, prose(1)), (None, prose(2)), (3, prose(3)), (-5, near)]
    assert filtered([(*row, "en") for row in rows]) == sorted(kept, key=str)


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_languages_that_were_never_learned_go(spark):
    english = ["the cat sat on the mat and looked at the bird in the garden", "a bird sang in the tree while the cat was on the mat"]
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. " * 5, "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 3]
    rows = [(i, english[i % 2] + f" number {i}", "en") for i in range(20)] + [(20 + i, text, None) for i, text in enumerate(foreign)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == list(range(20))
