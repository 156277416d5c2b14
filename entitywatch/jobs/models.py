"""Jobs that learn from the snapshot history: invalid-email tagging and entity matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import raw_entities
from entitywatch.operators import matching, modeling
from entitywatch.operators.changes import one_row_per_id
from entitywatch.operators.cleaning import latest_snapshot_id, prepare_entities, rows_of_snapshot
from entitywatch.sources.tables import SNAPSHOT_ID, property_columns

INVALID_EMAIL_TAG = "T:Invalid Email"


def _contacts(entities: DataFrame) -> DataFrame:
    return entities.where(F.lower("entityType") == "/person")


def predict_invalid_email_tag(
    spark: SparkSession, tables_dir: str, train_from: int = 4, train_to: int = 8, score_snapshot: int | None = None
) -> DataFrame:
    """Learn from past tagging which current contacts would be tagged for an invalid email, and score them.

    Trains on /Person rows (any case) of snapshots ``train_from`` to
    ``train_to``; scores the same kind of rows of ``score_snapshot`` (the
    latest by default), one row per id with its greatest score.
    """
    raw = raw_entities(spark, tables_dir)
    entities = prepare_entities(raw)
    target = score_snapshot if score_snapshot is not None else latest_snapshot_id(raw)
    training = modeling.with_email_features(
        _contacts(entities.where(F.col(SNAPSHOT_ID).between(train_from, train_to)))
    ).withColumn("label", F.array_contains("tags", INVALID_EMAIL_TAG).cast("double"))
    model = modeling.fit_email_model(training.select("label", *modeling.EMAIL_FEATURES))
    current = modeling.with_email_features(_contacts(rows_of_snapshot(entities, target)))
    scored = modeling.score(model, current.select(F.col("Key").alias("id"), *modeling.EMAIL_FEATURES))
    best = scored.groupBy("id").agg(F.max("score").alias("score"))
    return best.select("id", "score", (F.col("score") >= 0.5).alias("predicted"))


def entity_match_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score candidate pairs of current entities as likely the same person or organization."""
    raw = raw_entities(spark, tables_dir)
    latest = rows_of_snapshot(raw, latest_snapshot_id(raw))
    order = ["modifiedDate", "name", "entityType", "codes", "tags", *property_columns(raw)]
    one_per_id = one_row_per_id(latest, order).withColumn(SNAPSHOT_ID, F.lit(0).cast("bigint"))
    entities = prepare_entities(one_per_id.withColumn("discoveryDate", F.lit(None).cast("string"))
                                .withColumn("createdDate", F.lit(None).cast("string")))
    features = matching.match_features(entities)
    return matching.score_pairs(matching.candidate_pairs(features), features)
