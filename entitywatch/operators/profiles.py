"""Value profiles of entity attributes: frequent values, shared values, lengths and domains.

Attributes are unpivoted to a long ``snapshot_id, property, value`` form with
NULLs dropped before any shuffle. Counts per value are partial-then-final
aggregates, so a placeholder value held by a large share of rows is combined
map-side. Top-k selection filters a ``row_number`` window, which Spark turns
into a per-group limit before the shuffle, so at most k rows per group and
map task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.functions.text import normalize_name
from entitywatch.sources.tables import SNAPSHOT_ID


def long_values(raw: DataFrame, attributes: Sequence[str], *keep: str) -> DataFrame:
    """``snapshot_id, *keep, property, value`` for every non-NULL attribute value ('' kept)."""
    wide = raw.select(SNAPSHOT_ID, *keep, *[F.col(f"`{a}`").cast("string").alias(a) for a in attributes])
    long = wide.unpivot([SNAPSHOT_ID, *keep], list(attributes), "property", "value")
    return long.where(F.col("value").isNotNull())


def value_counts(long: DataFrame) -> DataFrame:
    """Rows per ``snapshot_id, property, value``."""
    return long.groupBy(SNAPSHOT_ID, "property", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(long: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent values per (snapshot, property), ties by value ascending, with shares."""
    counts = value_counts(long)
    totals = long.groupBy(SNAPSHOT_ID, "property").agg(F.count(F.lit(1)).alias("__n"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(SNAPSHOT_ID, "property").orderBy(F.col("count").desc(), F.col("value").asc())
        ),
    ).where(F.col("rank") <= k)
    return ranked.join(totals, [SNAPSHOT_ID, "property"]).select(
        SNAPSHOT_ID,
        "property",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("__n")).alias("share"),
    )


def shared_values(long_with_id: DataFrame, min_ids: int = 2) -> DataFrame:
    """Values held by at least ``min_ids`` distinct ids: ``ids`` and ``rows`` per value."""
    per_id = long_with_id.groupBy(SNAPSHOT_ID, "property", "value", "id").agg(F.count(F.lit(1)).alias("__n"))
    per_value = per_id.groupBy(SNAPSHOT_ID, "property", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("ids"), F.sum("__n").cast("bigint").alias("rows")
    )
    return per_value.where(F.col("ids") >= min_ids)


def most_frequent_value(long: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Per (snapshot, property): the most frequent value (smallest on ties) and its share of all rows.

    The pick is an aggregate over per-value counts: the least of
    (-count, value) is the most frequent value, then the smallest.
    """
    counts = value_counts(long)
    best = counts.groupBy(SNAPSHOT_ID, "property").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("__best")
    )
    return best.join(snapshot_rows, SNAPSHOT_ID).select(
        SNAPSHOT_ID,
        "property",
        F.col("__best.value").alias("top_value"),
        (-F.col("__best.neg")).cast("bigint").alias("top_rows"),
        (-F.col("__best.neg") / F.col("__rows")).alias("share_of_rows"),
    )


def length_profile(long: DataFrame) -> DataFrame:
    """Min, max and mean length in code points of each property's values per snapshot."""
    length = F.char_length("value")
    return long.groupBy(SNAPSHOT_ID, "property").agg(
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.avg(length).alias("avg_length"),
    )


def email_domain(email) -> F.Column:
    """Text after the last '@', lower-cased; '(none)' when there is no '@'."""
    return F.when(F.instr(email, "@") > 0, F.lower(F.substring_index(email, "@", -1))).otherwise(F.lit("(none)"))


def email_domain_counts(raw: DataFrame, column: str = "user_email") -> DataFrame:
    """Rows, distinct raw emails and distinct ids per (snapshot, email domain)."""
    emails = raw.where(F.col(column).isNotNull()).select(
        SNAPSHOT_ID, "id", F.col(column).alias("email"), email_domain(F.col(column)).alias("domain")
    )
    return emails.groupBy(SNAPSHOT_ID, "domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("email").cast("bigint").alias("emails"),
        F.count_distinct("id").cast("bigint").alias("ids"),
    )


def tag_lifecycle(entities: DataFrame, tag: str, latest_id: int | None, email: str = "user_email") -> DataFrame:
    """Every id ever carrying ``tag``: first and last tagged snapshot, and its state in the latest one."""
    per_snapshot = entities.groupBy(SNAPSHOT_ID, F.col("Key").alias("id")).agg(
        F.max(F.array_contains("tags", tag)).alias("tagged"), F.max(email).alias("email")
    )
    in_latest = F.col(SNAPSHOT_ID) == F.lit(latest_id).cast("bigint")
    tagged_at = F.when(F.col("tagged"), F.col(SNAPSHOT_ID))
    per_id = per_snapshot.groupBy("id").agg(
        F.min(tagged_at).alias("first_tagged"),
        F.max(tagged_at).alias("last_tagged"),
        F.count(tagged_at).cast("bigint").alias("tagged_snapshots"),
        F.coalesce(F.max(in_latest), F.lit(False)).alias("in_latest"),
        F.coalesce(F.max(in_latest & F.col("tagged")), F.lit(False)).alias("still_tagged"),
        F.max(F.when(in_latest, F.col("email"))).alias("latest_email"),
    )
    return per_id.where(F.col("tagged_snapshots") > 0)


def duplicate_names(entities_of_snapshot: DataFrame) -> DataFrame:
    """Names that match within a type once case, white space and Unicode form are ignored."""
    named = entities_of_snapshot.where(F.col("name").isNotNull()).select(
        "entityType", F.col("Key").alias("id"), "name", normalize_name(F.col("name")).alias("normalized_name")
    )
    grouped = named.groupBy("entityType", "normalized_name").agg(
        F.count_distinct("id").cast("bigint").alias("ids"), F.count_distinct("name").cast("bigint").alias("variants")
    )
    return grouped.where(F.col("ids") >= 2)
