"""Data-quality metrics over cleaned entities, for any number of snapshots at once.

Each metric aggregates by ``snapshot_id`` first and is dated afterwards, so
the join to the snapshot dates sees aggregated rows only. Metric rows share
one long schema (``METRIC_ROW_COLUMNS``); dimensions that do not apply to a
metric are NULL.

Aggregations are partial-then-final hash aggregates, so a hot group (one tag
on a third of all rows, one placeholder value) is combined map-side before
the shuffle. Exact distinct counts shuffle on (snapshot, property, value),
which spreads a large property across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.labels import metric_row_key
from entitywatch.functions.lists import code_origin
from entitywatch.operators.cleaning import profiled_columns
from entitywatch.sources.tables import NOT_PROFILED_COLUMNS, SNAPSHOT_ID

COUNT_METRIC = "entities.count"
UNIQUENESS_METRIC = "properties.uniqueness"
UNIQUENESS_BY_TYPE_METRIC = "properties.uniqueness_by_type"
COMPLETENESS_METRIC = "properties.completeness"

METRIC_ROW_COLUMNS = ["EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key", "Value"]
FACT_COLUMNS = ["Key", "Date_Key", "EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key", "Value"]

MetricFunction = Callable[[DataFrame], DataFrame]


def _null() -> F.Column:
    return F.lit(None).cast("string")


def _rows(df: DataFrame, entity_type, prop, tag, metric: str, value, *keep: str) -> DataFrame:
    return df.select(
        SNAPSHOT_ID,
        *keep,
        entity_type.alias("EntityType_Key"),
        prop.alias("Property_Key"),
        tag.alias("Tag_Key"),
        F.lit(metric).alias("Metric_Key"),
        value.cast("double").alias("Value"),
    )


def _sizes(subsets: Sequence[str]) -> list[F.Column]:
    """Number of rows, and of those in each subset, as doubles under the subset's name."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(s).cast("double").alias(s) for s in subsets]]


def type_counts(entities: DataFrame, subsets: Sequence[str] = ()) -> DataFrame:
    """``snapshot_id, entityType, rows`` for every type of every snapshot, NULL included."""
    return entities.groupBy(SNAPSHOT_ID, "entityType").agg(*_sizes(subsets))


def count_entities_by_type(entities: DataFrame, subsets: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL entity type; a type absent from a snapshot gets no row."""
    counts = type_counts(entities, subsets).where(F.col("entityType").isNotNull())
    return _rows(counts, F.col("entityType"), _null(), _null(), COUNT_METRIC, F.col("rows"), *subsets)


def exploded_tags(entities: DataFrame, *keep: str) -> DataFrame:
    """One row per tag occurrence (repeats kept), in column ``tag``."""
    return entities.select(SNAPSHOT_ID, *keep, F.explode("tags").alias("tag"))


def count_entities_by_tag(entities: DataFrame, subsets: Sequence[str] = ()) -> DataFrame:
    """Occurrences per tag item; untagged entities count under ''."""
    counts = exploded_tags(entities, *subsets).groupBy(SNAPSHOT_ID, "tag").agg(*_sizes(subsets))
    return _rows(counts, _null(), _null(), F.col("tag"), COUNT_METRIC, F.col("rows"), *subsets)


def property_values(entities: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot properties to ``snapshot_id, *keep, Property_Key, value``, NULL values dropped."""
    long = entities.select(SNAPSHOT_ID, *keep, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    long = long.unpivot([SNAPSHOT_ID, *keep], list(columns), "Property_Key", "value")
    return long.where(F.col("value").isNotNull())


def property_cardinality(entities: DataFrame, excluded: Sequence[str] = NOT_PROFILED_COLUMNS) -> DataFrame:
    """Exact ``distinct_values`` and ``non_null`` per (snapshot, property) with a value."""
    values = property_values(entities, profiled_columns(entities, excluded))
    return values.groupBy(SNAPSHOT_ID, "Property_Key").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.count("value").alias("non_null"),
    )


def uniqueness_ratios(
    entities: DataFrame, excluded: Sequence[str] = NOT_PROFILED_COLUMNS, subsets: Sequence[str] = ()
) -> DataFrame:
    """``snapshot_id, Property_Key, ratio``: distinct non-NULL values over non-NULL rows.

    With ``subsets``, each value is sent once, with how often each subset has it.
    """
    if subsets:
        values = property_values(entities, profiled_columns(entities, [*excluded, *subsets]), *subsets)
        counts = values.groupBy(SNAPSHOT_ID, "Property_Key", "value").agg(*_sizes(subsets))
        ratio = lambda n: F.try_divide(F.count_if(F.col(n) > 0).cast("double"), F.sum(n))
        return counts.groupBy(SNAPSHOT_ID, "Property_Key").agg(ratio("rows").alias("ratio"), *[ratio(s).alias(s) for s in subsets])
    cardinality = property_cardinality(entities, excluded)
    return cardinality.select(
        SNAPSHOT_ID,
        "Property_Key",
        F.try_divide(F.col("distinct_values").cast("double"), F.col("non_null")).alias("ratio"),
    )


def property_uniqueness(
    entities: DataFrame, excluded: Sequence[str] = NOT_PROFILED_COLUMNS, subsets: Sequence[str] = ()
) -> DataFrame:
    """Snapshot-wide uniqueness of every property, repeated for each type of the snapshot.

    The ratio is computed once per (snapshot, property) and then paired with
    the snapshot's distinct types (NULL included), so every type gets the
    same value, even types that never carry the property.
    """
    ratios = uniqueness_ratios(entities, excluded, subsets)
    present = [(F.col(s) > 0).alias(f"__has_{s}") for s in subsets]
    types = type_counts(entities, subsets).select(SNAPSHOT_ID, "entityType", *present)
    paired = ratios.join(types, SNAPSHOT_ID).withColumns({s: F.when(F.col(f"__has_{s}"), F.col(s)) for s in subsets})
    return _rows(paired, F.col("entityType"), F.col("Property_Key"), _null(), UNIQUENESS_METRIC, F.col("ratio"), *subsets)


def property_uniqueness_by_type(
    entities: DataFrame, excluded: Sequence[str] = NOT_PROFILED_COLUMNS
) -> DataFrame:
    """Uniqueness within each entity type (NULL type a group of its own)."""
    values = property_values(entities, profiled_columns(entities, excluded), "entityType")
    ratios = values.groupBy(SNAPSHOT_ID, "entityType", "Property_Key").agg(
        F.try_divide(F.count_distinct("value").cast("double"), F.count("value")).alias("ratio")
    )
    return _rows(
        ratios, F.col("entityType"), F.col("Property_Key"), _null(), UNIQUENESS_BY_TYPE_METRIC, F.col("ratio")
    )


def property_completeness(entities: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of a type's rows with a non-NULL, non-'' value, for every (type, property); 0 allowed.

    All properties are counted in one aggregation over the wide rows, and
    only the small aggregate is unpivoted.
    """
    filled = {
        c: F.count(F.when(F.col(f"`{c}`").isNotNull() & (F.col(f"`{c}`") != ""), 1)).alias(c) for c in columns
    }
    per_type = (
        entities.where(F.col("entityType").isNotNull())
        .groupBy(SNAPSHOT_ID, "entityType")
        .agg(F.count(F.lit(1)).alias("__rows"), *filled.values())
    )
    long = per_type.unpivot([SNAPSHOT_ID, "entityType", "__rows"], list(columns), "Property_Key", "filled")
    share = F.try_divide(F.col("filled").cast("double"), F.col("__rows"))
    return _rows(long, F.col("entityType"), F.col("Property_Key"), _null(), COMPLETENESS_METRIC, share)


def metrics_by_origin(entities: DataFrame) -> DataFrame:
    """The three built-in metrics for each source system that codes name, as metric rows with ``Origins_Key``.

    An entity counts once for each of its origins; one without any belongs to
    NULL. Rows are counted by their whole set of origins first and copied for
    each origin only then, when few are left.
    """
    named = F.array_sort(F.array_distinct(F.filter(F.transform("codes", code_origin), lambda o: o.isNotNull())))
    entities = entities.withColumn("__origins", named)
    origin = F.explode_outer("__origins").alias("Origins_Key")

    def counted(rows: DataFrame, by: str) -> DataFrame:
        sets = rows.groupBy(SNAPSHOT_ID, "__origins", by).agg(F.count(F.lit(1)).alias("n"))
        return sets.select(SNAPSHOT_ID, by, "n", origin).groupBy(SNAPSHOT_ID, "Origins_Key", by).agg(F.sum("n").alias("n"))

    types = counted(entities.where(F.col("entityType").isNotNull()), "entityType")
    tags = counted(exploded_tags(entities, "__origins"), "tag")
    columns = [c for c in profiled_columns(entities) if c != "__origins"]
    values = property_values(entities, columns, "__origins").groupBy(SNAPSHOT_ID, "__origins", "Property_Key", "value").agg(F.count(F.lit(1)).alias("n"))
    values = values.select(SNAPSHOT_ID, "Property_Key", "value", "n", origin)
    distinct = values.groupBy(SNAPSHOT_ID, "Origins_Key", "Property_Key", "value").agg(F.sum("n").alias("n"))
    ratios = distinct.groupBy(SNAPSHOT_ID, "Origins_Key", "Property_Key").agg((F.count(F.lit(1)) / F.sum("n")).alias("ratio"))

    def with_origin(rows: DataFrame, *dimensions, metric: str, value: str) -> DataFrame:
        return _rows(rows, *dimensions, metric, F.col(value), "Origins_Key")

    return (
        with_origin(types, F.col("entityType"), _null(), _null(), metric=COUNT_METRIC, value="n")
        .unionByName(with_origin(tags, _null(), _null(), F.col("tag"), metric=COUNT_METRIC, value="n"))
        .unionByName(with_origin(ratios, _null(), F.col("Property_Key"), _null(), metric=UNIQUENESS_METRIC, value="ratio"))
    )


def snapshot_metrics(
    entities: DataFrame,
    extra: Sequence[MetricFunction] = (),
    excluded: Sequence[str] = NOT_PROFILED_COLUMNS,
    subsets: Sequence[str] = (),
) -> DataFrame:
    """The three built-in metrics, plus any ``extra`` metric functions, as one UNION ALL.

    An extra metric is a function from cleaned entities to rows with
    ``snapshot_id`` and the columns of ``METRIC_ROW_COLUMNS``; a column it
    leaves out is NULL.

    ``subsets`` names boolean columns. The rows where one is true are measured
    in the same pass, into a further column of that name: a count that the
    subset lacks is 0, a missing uniqueness NULL.
    """
    parts = [
        count_entities_by_type(entities, subsets),
        count_entities_by_tag(entities, subsets),
        property_uniqueness(entities, excluded, subsets),
    ]
    parts += [fn(entities) for fn in extra]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined.select(SNAPSHOT_ID, *[F.col(c) for c in METRIC_ROW_COLUMNS], *subsets)


def date_metrics(metric_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Date metric rows by their snapshot and key them; output in fact column order.

    ``dates`` has ``snapshot_id, Date_Key`` (one row per snapshot); rows of
    snapshots without a date are dropped.
    """
    dated = metric_rows.join(dates.select(SNAPSHOT_ID, "Date_Key"), SNAPSHOT_ID)
    key = metric_row_key(*[F.col(c) for c in ["Date_Key", "EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key"]])
    return dated.select(key.alias("Key"), *FACT_COLUMNS[1:])


def stamp_metrics(metric_rows: DataFrame, date_key: str) -> DataFrame:
    """Key metric rows of one run under a single given date (``YYYY-MM-DD``)."""
    dated = metric_rows.withColumn("Date_Key", F.lit(date_key))
    key = metric_row_key(*[F.col(c) for c in ["Date_Key", "EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key"]])
    return dated.select(key.alias("Key"), *FACT_COLUMNS[1:])
