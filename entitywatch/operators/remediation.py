"""Steps of a clean-up of entities, each a ``DataFrame -> DataFrame`` over cleaned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.lists import format_list_text
from entitywatch.sources.tables import SNAPSHOT_ID

INVALID_EMAIL_TAG = "T:Invalid Email"
#: The core property of a person for each one of a contact.
CORE_PROPERTIES = {"person_email": "user_email", "person_lastName": "user_lastName"}


def with_core_properties(entities: DataFrame) -> DataFrame:
    """Persons take missing core properties from those of the contact."""
    is_person = F.lower("entityType") == "/person"
    return entities.withColumns({core: F.coalesce(F.col(core), F.when(is_person, F.col(own))) for core, own in CORE_PROPERTIES.items()})


def _or_untagged(tags: Column) -> Column:
    """Rows without tags hold one empty item."""
    return F.when(F.size(tags) == 0, F.array(F.lit(""))).otherwise(tags)


def with_invalid_email_tag(entities: DataFrame) -> DataFrame:
    """Rows whose email has no '@' carry the tag for invalid emails."""
    invalid = (F.col("user_email") != "") & ~F.contains("user_email", F.lit("@")) & ~F.array_contains("tags", INVALID_EMAIL_TAG)
    added = F.concat(F.filter("tags", lambda tag: tag != ""), F.array(F.lit(INVALID_EMAIL_TAG)))
    return entities.withColumn("tags", F.when(invalid, added).otherwise(F.col("tags")))


def with_repaired_emails(entities: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace each ``email`` by its ``repaired`` form; rows with a sound email lose the tag for invalid ones."""
    fixed = entities
    for column in ("user_email", "person_email"):
        named = repairs.select(F.col("email").alias("__broken"), F.col("repaired").alias("__repaired"))
        joined = fixed.join(named, F.col(column) == F.col("__broken"), "left")
        fixed = joined.withColumn(column, F.coalesce("__repaired", column)).select(*entities.columns)
    left = _or_untagged(F.filter("tags", lambda tag: tag != INVALID_EMAIL_TAG))
    return fixed.withColumn("tags", F.when(F.contains("user_email", F.lit("@")), left).otherwise(F.col("tags")))


def as_landed(entities: DataFrame, snapshot_id: int) -> DataFrame:
    """Cleaned rows in the form of a landed snapshot: all text, lists as list text."""
    text = {c: format_list_text(F.col(c)) for c in ("codes", "tags")}
    rows = entities.drop(SNAPSHOT_ID).withColumns(text).withColumnRenamed("Key", "id")
    return rows.select(F.lit(snapshot_id).cast("bigint").alias(SNAPSHOT_ID), *rows.columns)
