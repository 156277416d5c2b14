"""Star-schema builders: the entity fact, the tag bridge, the dimensions and star joins.

Dimensions only accumulate: they are merged (UNION DISTINCT on all columns)
into what is stored. Their labels are functions of the key, computed after
the distinct so each key is labelled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitywatch.functions.labels import entity_type_label, metric_label, property_label, tag_label
from entitywatch.sources.tables import SNAPSHOT_ID

BRIDGE_SCHEMA = T.StructType(
    [T.StructField("Entity_Key", T.StringType()), T.StructField("Tag_Key", T.StringType())]
)
DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("Key", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Year", T.StringType()),
    ]
)
PROPERTY_DIM_SCHEMA = T.StructType(
    [T.StructField("Key", T.StringType()), T.StructField("Property", T.StringType())]
)


def fact_entities(entities_of_snapshot: DataFrame) -> DataFrame:
    """Current-state entity fact: cleaned rows of one snapshot, ``Key`` first, no snapshot id."""
    df = entities_of_snapshot.drop(SNAPSHOT_ID)
    return df.select("Key", *[c for c in df.columns if c != "Key"])


def bridge_entities_tags(fact: DataFrame) -> DataFrame:
    """One (entity, tag) row per non-empty tag occurrence; repeats kept."""
    exploded = fact.select(F.col("Key").alias("Entity_Key"), F.explode("tags").alias("Tag_Key"))
    return exploded.where(F.col("Tag_Key") != "")


def entity_type_rows(entities: DataFrame) -> DataFrame:
    """``Key, EntityType`` for every distinct type, NULL included."""
    types = entities.select(F.col("entityType").alias("Key")).distinct()
    return types.select("Key", entity_type_label(F.col("Key")).alias("EntityType"))


def tag_rows(entities: DataFrame) -> DataFrame:
    """``Key, Tag`` for every distinct non-empty tag item."""
    tags = entities.select(F.explode("tags").alias("Key")).where(F.col("Key") != "").distinct()
    return tags.select("Key", tag_label(F.col("Key")).alias("Tag"))


def calendar_bounds(as_of: dt.date | str, years_back: int = 5) -> tuple[dt.date, dt.date]:
    """1 January ``years_back`` years before ``as_of``'s year to 31 December of that year."""
    year = dt.date.fromisoformat(str(as_of)).year
    return dt.date(year - years_back, 1, 1), dt.date(year, 12, 31)


def dim_date(spark: SparkSession, as_of: dt.date | str, years_back: int = 5, extended: bool = False) -> DataFrame:
    """One row per calendar day: ``Key`` (YYYY-MM-DD), ``Month`` (YYYY-MM), ``Year`` (YYYY).

    The span is fixed by ``as_of``, not by the data, so its size is bounded
    (about 365 rows per year). ``extended`` adds ``Day`` (DD) and
    ``Quarter`` (YYYY-Qn).
    """
    return calendar(spark, *calendar_bounds(as_of, years_back), extended)


def calendar(spark: SparkSession, first: dt.date, last: dt.date, extended: bool = False) -> DataFrame:
    """One row per day from ``first`` to ``last``, as in ``dim_date``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    columns = [
        F.date_format("d", "yyyy-MM-dd").alias("Key"),
        F.date_format("d", "yyyy-MM").alias("Month"),
        F.date_format("d", "yyyy").alias("Year"),
    ]
    if extended:
        columns += [
            F.date_format("d", "dd").alias("Day"),
            F.concat(F.date_format("d", "yyyy"), F.lit("-Q"), F.quarter("d").cast("string")).alias("Quarter"),
        ]
    return days.select(*columns)


def widened_bounds(bounds: tuple[dt.date, dt.date], days: DataFrame) -> tuple[dt.date, dt.date]:
    """Calendar bounds stretched to whole years, so that they hold every date of the one column of ``days``."""
    day = F.try_to_date(F.col(days.columns[0]), "yyyy-MM-dd")
    least, greatest = days.where(day.isNotNull()).agg(F.year(F.min(day)), F.year(F.max(day))).first()
    years = [bounds[0].year, bounds[1].year] + ([least, greatest] if least else [])
    return dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)


def metric_rows(history: DataFrame) -> DataFrame:
    """``Key, Metric`` for every distinct metric key of a metric history."""
    keys = history.select(F.col("Metric_Key").alias("Key")).distinct()
    return keys.select("Key", metric_label(F.col("Key")).alias("Metric"))


def property_rows(history: DataFrame) -> DataFrame:
    """``Key, Property`` for every distinct non-NULL property key of a metric history."""
    keys = history.select(F.col("Property_Key").alias("Key")).where(F.col("Key").isNotNull()).distinct()
    return keys.select("Key", property_label(F.col("Key")).alias("Property"))


def metric_dimension_extended(metric_dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """Metric dimension with type and description from a small metric catalogue (left join)."""
    described = catalog.select(
        F.col("metric_key").alias("Key"),
        F.col("metric_type").alias("MetricType"),
        F.col("description").alias("MetricDescription"),
    )
    return metric_dim.join(described, "Key", "left").select("Key", "Metric", "MetricType", "MetricDescription")


def labeled_history(
    history: DataFrame, type_dim: DataFrame, tag_dim: DataFrame, metric_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Metric rows with their labels. Left joins: a missing match gives NULL, never a dropped row.

    The dimensions are small (one row per type, tag, metric or calendar
    day), so adaptive execution broadcasts them after measuring them.
    """
    h = history.alias("h")
    joined = (
        h.join(type_dim.alias("ty"), F.col("h.EntityType_Key") == F.col("ty.Key"), "left")
        .join(tag_dim.alias("tg"), F.col("h.Tag_Key") == F.col("tg.Key"), "left")
        .join(metric_dim.alias("m"), F.col("h.Metric_Key") == F.col("m.Key"), "left")
        .join(date_dim.alias("d"), F.col("h.Date_Key") == F.col("d.Key"), "left")
    )
    return joined.select(
        F.col("h.Key").alias("Key"),
        "h.Date_Key",
        "h.EntityType_Key",
        F.col("ty.EntityType").alias("EntityType"),
        "h.Property_Key",
        "h.Tag_Key",
        F.col("tg.Tag").alias("Tag"),
        "h.Metric_Key",
        F.col("m.Metric").alias("Metric"),
        F.col("d.Month").alias("Month"),
        F.col("d.Year").alias("Year"),
        "h.Value",
    )


def entities_with_tags(fact: DataFrame, bridge: DataFrame, tag_dim: DataFrame) -> DataFrame:
    """Each entity row with each of its bridge rows and tag labels; untagged rows kept with NULLs.

    Repeated entity rows and repeated tags multiply as joins do. The entity
    join shuffles both sides on the key (adaptive execution splits a skewed
    key); the tag dimension is small and joined last.
    """
    joined = fact.select("Key", "name", "entityType").join(
        bridge, F.col("Key") == F.col("Entity_Key"), "left"
    )
    labelled = joined.join(tag_dim.alias("tg"), joined["Tag_Key"] == F.col("tg.Key"), "left")
    return labelled.select(
        joined["Key"].alias("Key"), "name", "entityType", joined["Tag_Key"].alias("Tag_Key"), F.col("tg.Tag").alias("Tag")
    )


def calendar_roles(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each entity row with the calendar month and year of its three dates (the calendar in three roles)."""
    cal = date_dim.select("Key", "Month", "Year")
    out = fact.select("Key", "discoveryDate", "createdDate", "modifiedDate")
    for column, role in [("discoveryDate", "discovery"), ("createdDate", "created"), ("modifiedDate", "modified")]:
        c = cal.select(
            F.col("Key").alias(f"__{role}"),
            F.col("Month").alias(f"{role}_month"),
            F.col("Year").alias(f"{role}_year"),
        )
        out = out.join(F.broadcast(c), out[column] == c[f"__{role}"], "left").drop(f"__{role}")
    return out.select(
        "Key",
        "discoveryDate",
        "discovery_month",
        "discovery_year",
        "createdDate",
        "created_month",
        "created_year",
        "modifiedDate",
        "modified_month",
        "modified_year",
    )


def label_conflicts(dimensions: dict[str, DataFrame]) -> DataFrame:
    """``dimension, Key, labels, label_list`` for keys with more than one distinct label.

    Each dimension is small (one row per key and label); the labels of one
    key are gathered into a sorted list, a NULL label last.
    """
    rows = None
    for name, dim in dimensions.items():
        part = dim.select(F.lit(name).alias("dimension"), "Key", "label")
        rows = part if rows is None else rows.unionByName(part)
    def nulls_last(a, b):
        return (
            F.when(a.isNull() & b.isNull(), 0)
            .when(a.isNull(), 1)
            .when(b.isNull(), -1)
            .when(a < b, -1)
            .when(a > b, 1)
            .otherwise(0)
        )

    labels = F.transform(F.collect_list(F.struct("label")), lambda x: x["label"])
    grouped = rows.groupBy("dimension", "Key").agg(
        F.count(F.lit(1)).cast("bigint").alias("labels"), F.array_sort(labels, nulls_last).alias("label_list")
    )
    return grouped.where(F.col("labels") > 1)
