"""One best record for each group of duplicate entities.

Survivorship is decided for each attribute on its own: the value of the most
recently modified row that has one. Rows are first merged by id and then by
group, always as aggregates that combine where the rows are, so a group of any
size never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.operators.cleaning import entity_column_order
from entitywatch.sources.tables import SNAPSHOT_ID

_LISTS = ["codes", "tags"]
_DATES = ["discoveryDate", "createdDate", "modifiedDate"]


def _items(column: str) -> Column:
    """The distinct non-empty items of all rows, in byte order."""
    return F.array_sort(F.filter(F.array_distinct(F.flatten(F.collect_set(column))), lambda item: item != ""))


def _dates() -> list[Column]:
    return [F.min("discoveryDate").alias("discoveryDate"), F.min("createdDate").alias("createdDate"), F.max("modifiedDate").alias("modifiedDate")]


def golden_entities(entities: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge cleaned entities of one snapshot: ``Key, members``, then the columns of the entity fact.

    ``clusters`` has ``id, cluster_id`` for ids that have duplicates; every
    other id stands alone. ``Key`` is the smallest id of a group. ``name``,
    ``entityType`` and the properties take, each, the value of the latest
    ``modifiedDate`` among rows where they are neither NULL nor '' (on ties
    the greatest one). Dates are the earliest, for ``modifiedDate`` the latest,
    and lists hold every item once.
    """
    rows = entities.drop(SNAPSHOT_ID)
    single = [c for c in rows.columns if c not in ("Key", *_LISTS, *_DATES)]
    held = [F.max(F.when(F.col(c) != "", F.struct(F.col("modifiedDate").alias("at"), F.col(c).alias("value")))).alias(c) for c in single]
    by_id = rows.groupBy("Key").agg(*_dates(), *map(lambda c: _items(c).alias(c), _LISTS), *held)

    named = by_id.join(clusters.select(F.col("id").alias("Key"), "cluster_id"), "Key", "left")
    merged = named.groupBy(F.coalesce("cluster_id", "Key").alias("Key")).agg(
        F.count(F.lit(1)).alias("members"),
        *_dates(),
        *map(lambda c: _items(c).alias(c), _LISTS),
        *[F.max(c).getField("value").alias(c) for c in single],
    )
    key, *others = entity_column_order([c for c in merged.columns if c != "members"])
    return merged.select(key, "members", *others)
