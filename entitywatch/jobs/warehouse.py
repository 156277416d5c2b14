"""Jobs that build, fold and query the seven-table quality warehouse.

Jobs that write take ``warehouse_dir``; by default each run gets a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``). Jobs
that start from stored state seed the warehouse with ``quality_history``,
``type_dim`` and ``tag_dim`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import DEFAULT_AS_OF, raw_entities
from entitywatch.jobs.quality import CLEAN_SNAPSHOT_SERIES_SQL, SNAPSHOT_QUALITY_METRICS_SQL
from entitywatch.operators import metrics
from entitywatch.operators.cleaning import latest_snapshot_id, prepare_entities, rows_of_snapshot
from entitywatch.plans import star
from entitywatch.plans.snapshots import snapshot_dates
from entitywatch.plans.warehouse import (
    BRIDGE,
    DIM_ENTITY_TYPE,
    DIM_METRIC,
    DIM_PROPERTY,
    DIM_TAG,
    FACT_ENTITIES,
    FACT_QUALITY,
    Warehouse,
    keyed_metric_rows,
)
from entitywatch.session import run_dir
from entitywatch.sources import tables
from entitywatch.sources.tables import METRIC_DIM_SCHEMA, TAG_DIM_SCHEMA, TYPE_DIM_SCHEMA, attribute_columns

# Oracle: the stored history after upserting every snapshot's metric rows; stored repeats of a
# key collapse to the greatest row.
FACT_DATA_QUALITY_SQL = f"""
with n as ({SNAPSHOT_QUALITY_METRICS_SQL}),
s as (select distinct on (Key) * from quality_history where Key not in (select Key from n)
      order by Key, Date_Key desc nulls last, EntityType_Key desc nulls last, Property_Key desc nulls last,
               Tag_Key desc nulls last, Metric_Key desc nulls last, Value desc nulls last)
select * from n union all select * from s
"""

# Oracle: snapshot 11's metric rows upserted into the stored history.
APPLY_SNAPSHOT_SQL = f"""
with n as (select * from ({SNAPSHOT_QUALITY_METRICS_SQL}) where Date_Key =
           (select strftime(min(snapshot_date), '%Y-%m-%d') from snapshot_markers where snapshot_id = 11)),
s as (select distinct on (Key) * from quality_history where Key not in (select Key from n)
      order by Key, Date_Key desc nulls last, EntityType_Key desc nulls last, Property_Key desc nulls last,
               Tag_Key desc nulls last, Metric_Key desc nulls last, Value desc nulls last)
select * from n union all select * from s
"""

# Oracle: metric keys of the upserted history with their title-cased labels.
DIM_METRIC_SQL = f"""
with h as ({FACT_DATA_QUALITY_SQL}), k as (select distinct Metric_Key as Key from h)
select Key, array_to_string(list_transform(regexp_extract_all(replace(Key, '.', ' '), '(\\p{{L}}+|\\P{{L}}+)'),
       lambda r: case when regexp_matches(r, '^\\p{{L}}') then upper(r[1]) || lower(r[2:]) else r end), '') as Metric
from k
"""

# Oracle: every type of every snapshot with its label, merged with the stored rows.
DIM_ENTITY_TYPE_SQL = """
select Key, EntityType from type_dim
union
select distinct entityType, trim(replace(entityType, '/', ' ')) from entity_snapshots
"""

_CLEAN = f"c as ({CLEAN_SNAPSHOT_SERIES_SQL})"
_FACT = "f as (select * exclude (snapshot_id) from c where snapshot_id = (select max(snapshot_id) from entity_snapshots))"
_CAL = """cal as (select strftime(d, '%Y-%m-%d') as Key, strftime(d, '%Y-%m') as Month, strftime(d, '%Y') as Year
       from (select unnest(generate_series(date '2020-01-01', date '2025-12-31', interval 1 day))::date as d))"""
_TAG_DIM = f"""td as (select Key, Tag from tag_dim union
       select distinct t, replace(t, 'T:', '') from (select unnest(tags) as t from c) where t <> '')"""
_BRIDGE = "b as (select Key as Entity_Key, t as Tag_Key from (select Key, unnest(tags) as t from f) where t <> '')"

# Oracle: the cleaned rows of the latest snapshot with rows.
FACT_ENTITIES_SQL = f"with {_CLEAN}, {_FACT} select * from f"

# Oracle: one row per non-empty tag occurrence of the latest snapshot.
BRIDGE_ENTITIES_TAGS_SQL = f"with {_CLEAN}, {_FACT}, {_BRIDGE} select * from b"

# Oracle: stored tag dimension merged with every non-empty tag item.
DIM_TAG_SQL = f"with {_CLEAN}, {_TAG_DIM} select * from td"

# Oracle: every property key of the upserted history with its label.
DIM_PROPERTY_SQL = f"""
with h as ({FACT_DATA_QUALITY_SQL})
select distinct Property_Key, replace(Property_Key, '_', ' ') from h where Property_Key is not null
"""

# Oracle: the metric dimension with the catalogue's type and description.
DIM_METRIC_EXTENDED_SQL = f"""
with m as ({DIM_METRIC_SQL})
select m.Key, m.Metric, c.metric_type, c.description from m left join metric_catalog c on c.metric_key = m.Key
"""

# Oracle: current entities with each bridge row and tag label.
ENTITIES_WITH_TAGS_SQL = f"""
with {_CLEAN}, {_FACT}, {_BRIDGE}, {_TAG_DIM}
select f.Key, f.name, f.entityType, b.Tag_Key, td.Tag
from f left join b on b.Entity_Key = f.Key left join td on td.Key = b.Tag_Key
"""

# Oracle: current entities with the calendar month and year of their three dates.
ENTITY_CALENDAR_ROLES_SQL = f"""
with {_CLEAN}, {_FACT}, {_CAL}
select f.Key, f.discoveryDate, a.Month, a.Year, f.createdDate, b.Month, b.Year, f.modifiedDate, m.Month, m.Year
from f left join cal a on a.Key = f.discoveryDate left join cal b on b.Key = f.createdDate
left join cal m on m.Key = f.modifiedDate
"""

# Oracle: dated rows, rows outside the calendar and the earliest day per date role.
DATES_OUTSIDE_CALENDAR_SQL = f"""
with {_CLEAN}, {_FACT},
r as (select 'discovery' as role, discoveryDate as d from f union all select 'created', createdDate from f
      union all select 'modified', modifiedDate from f)
select role, count(d), count(d) filter (where d < '2020-01-01' or d > '2025-12-31'), min(d) from r group by role
"""

# Oracle: current entities per type by calendar month of discovery.
ENTITIES_BY_DISCOVERY_MONTH_SQL = f"""
with {_CLEAN}, {_FACT}, {_CAL}
select cal.Year, cal.Month, f.entityType, count(*) from f left join cal on cal.Key = f.discoveryDate group by all
"""

# Oracle: dimension keys that no current row or bridge row uses.
ORPHAN_DIMENSION_MEMBERS_SQL = f"""
with {_CLEAN}, {_FACT}, {_BRIDGE}, {_TAG_DIM},
ty as (select Key from type_dim union select distinct entityType from c)
select 'EntityType', Key from ty where not exists (select 1 from f where f.entityType is not distinct from ty.Key)
union all
select distinct 'Tag', Key from td where Key not in (select Tag_Key from b)
"""

# Oracle: the upserted history with type, tag, metric and calendar labels.
LABELED_METRIC_HISTORY_SQL = f"""
with h as ({FACT_DATA_QUALITY_SQL}), {_CLEAN}, {_TAG_DIM}, {_CAL},
ty as (select Key, EntityType from type_dim union select distinct entityType, trim(replace(entityType, '/', ' ')) from c),
m as ({DIM_METRIC_SQL})
select h.Key, h.Date_Key, h.EntityType_Key, ty.EntityType, h.Property_Key, h.Tag_Key, td.Tag, h.Metric_Key,
       m.Metric, cal.Month, cal.Year, h.Value
from h left join ty on ty.Key = h.EntityType_Key left join td on td.Key = h.Tag_Key
left join m on m.Key = h.Metric_Key left join cal on cal.Key = h.Date_Key
"""


def _warehouse(spark: SparkSession, purpose: str, warehouse_dir: str | None, **kwargs) -> Warehouse:
    return Warehouse(spark, warehouse_dir or run_dir(spark, purpose), **kwargs)


def _seeded(spark: SparkSession, tables_dir: str, purpose: str, warehouse_dir: str | None, **kwargs) -> Warehouse:
    wh = _warehouse(spark, purpose, warehouse_dir, **kwargs)
    wh.seed(
        history=tables.read_quality_history(spark, tables_dir),
        type_dim=tables.read_type_dim(spark, tables_dir),
        tag_dim=tables.read_tag_dim(spark, tables_dir),
    )
    return wh


def _latest_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    entities = prepare_entities(raw_entities(spark, tables_dir))
    return rows_of_snapshot(entities, latest_snapshot_id(entities))


def rebuild_warehouse(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from scratch from every landed snapshot; return its metric history."""
    wh = _warehouse(spark, "rebuild", warehouse_dir, as_of=as_of)
    return wh.rebuild(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir))


def export_warehouse_csv(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild, export every table to CSV, and report ``table, rows, header`` per table."""
    wh = _warehouse(spark, "export", warehouse_dir, as_of=as_of)
    wh.rebuild(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir), export=False)
    return wh.export_csv()


def apply_snapshot(
    spark: SparkSession,
    tables_dir: str,
    snapshot_id: int = 11,
    as_of: str = DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fold one landed snapshot into the stored warehouse; return the new metric history."""
    wh = _seeded(spark, tables_dir, "apply", warehouse_dir, as_of=as_of)
    return wh.apply_snapshot(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir), snapshot_id)


def replay_snapshot_series(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply every landed snapshot in order to the stored warehouse, one at a time."""
    wh = _seeded(spark, tables_dir, "replay", warehouse_dir, as_of=as_of)
    return wh.replay(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir))


def fact_entities(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Current-state entity fact: the cleaned rows of the latest snapshot with rows, written as Parquet."""
    wh = _warehouse(spark, "fact-entities", warehouse_dir)
    wh.store.replace(FACT_ENTITIES, star.fact_entities(_latest_entities(spark, tables_dir)))
    return wh.table(FACT_ENTITIES)


def bridge_entities_tags(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Entity-to-tag bridge of the latest snapshot, written as Parquet."""
    wh = _warehouse(spark, "bridge", warehouse_dir)
    wh.store.replace(BRIDGE, star.bridge_entities_tags(star.fact_entities(_latest_entities(spark, tables_dir))))
    return wh.table(BRIDGE)


def dim_entity_type(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every type seen in any snapshot, with its label, merged into the stored dimension."""
    wh = _warehouse(spark, "dim-entity-type", warehouse_dir)
    wh.seed(type_dim=tables.read_type_dim(spark, tables_dir))
    entities = prepare_entities(raw_entities(spark, tables_dir))
    wh.store.merge_dimension(DIM_ENTITY_TYPE, star.entity_type_rows(entities), TYPE_DIM_SCHEMA)
    return wh.table(DIM_ENTITY_TYPE)


def dim_tag(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every non-empty tag seen in any snapshot, with its label, merged into the stored dimension."""
    wh = _warehouse(spark, "dim-tag", warehouse_dir)
    wh.seed(tag_dim=tables.read_tag_dim(spark, tables_dir))
    entities = prepare_entities(raw_entities(spark, tables_dir))
    wh.store.merge_dimension(DIM_TAG, star.tag_rows(entities), TAG_DIM_SCHEMA)
    return wh.table(DIM_TAG)


def _upserted_history(wh: Warehouse, spark: SparkSession, tables_dir: str, extra_metrics=()) -> DataFrame:
    """Upsert every snapshot's metric rows into the seeded history and return it."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    dates = snapshot_dates(tables.read_markers(spark, tables_dir))
    new_rows = keyed_metric_rows(entities, dates, extra_metrics)
    wh.store.upsert(FACT_QUALITY, new_rows, tables.QUALITY_SCHEMA)
    return wh.history()


def fact_data_quality(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Metric history after upserting every landed snapshot's metric rows into the stored history."""
    wh = _warehouse(spark, "fact-quality", warehouse_dir)
    wh.seed(history=tables.read_quality_history(spark, tables_dir))
    return _upserted_history(wh, spark, tables_dir)


def dim_metric(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every metric key of the upserted history, with its title-cased label, merged into Dim_Metric."""
    wh = _warehouse(spark, "dim-metric", warehouse_dir)
    wh.seed(history=tables.read_quality_history(spark, tables_dir))
    history = _upserted_history(wh, spark, tables_dir)
    wh.store.merge_dimension(DIM_METRIC, star.metric_rows(history), METRIC_DIM_SCHEMA)
    return wh.table(DIM_METRIC)


def dim_metric_extended(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The metric dimension with each metric's type and description from the metric catalogue."""
    metric_dim = dim_metric(spark, tables_dir, warehouse_dir)
    return star.metric_dimension_extended(metric_dim, tables.read_metric_catalog(spark, tables_dir))


def dim_property(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every property profiled in the upserted history, with a readable label, merged into Dim_Property."""
    wh = _warehouse(spark, "dim-property", warehouse_dir)
    wh.seed(history=tables.read_quality_history(spark, tables_dir))
    history = _upserted_history(wh, spark, tables_dir)
    wh.store.merge_dimension(DIM_PROPERTY, star.property_rows(history), star.PROPERTY_DIM_SCHEMA)
    return wh.table(DIM_PROPERTY)


def labeled_metric_history(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """The upserted history with type, tag, metric and calendar labels."""
    wh = _seeded(spark, tables_dir, "labeled-history", warehouse_dir, as_of=as_of)
    entities = prepare_entities(raw_entities(spark, tables_dir))
    history = _upserted_history(wh, spark, tables_dir)
    wh.store.merge_dimension(DIM_ENTITY_TYPE, star.entity_type_rows(entities), TYPE_DIM_SCHEMA)
    wh.store.merge_dimension(DIM_TAG, star.tag_rows(entities), TAG_DIM_SCHEMA)
    wh.store.merge_dimension(DIM_METRIC, star.metric_rows(history), METRIC_DIM_SCHEMA)
    return star.labeled_history(
        history,
        wh.table(DIM_ENTITY_TYPE),
        wh.table(DIM_TAG),
        wh.table(DIM_METRIC),
        star.dim_date(spark, as_of),
    )


def entities_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entities with each of their tags and tag labels, through the bridge."""
    fact = star.fact_entities(_latest_entities(spark, tables_dir))
    entities = prepare_entities(raw_entities(spark, tables_dir))
    tag_dim = tables.read_tag_dim(spark, tables_dir).unionByName(star.tag_rows(entities)).distinct()
    return star.entities_with_tags(fact, star.bridge_entities_tags(fact), tag_dim)


def entity_calendar_roles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current entities with the calendar month and year of their three dates."""
    fact = star.fact_entities(_latest_entities(spark, tables_dir))
    return star.calendar_roles(fact, star.dim_date(spark, as_of))


def dates_outside_calendar(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per date role of the current entities: dated rows, rows outside the calendar, earliest date."""
    first, last = star.calendar_bounds(as_of)
    fact = star.fact_entities(_latest_entities(spark, tables_dir))
    roles = fact.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(role).alias("role"), F.col(column).alias("day"))
                    for role, column in [
                        ("discovery", "discoveryDate"),
                        ("created", "createdDate"),
                        ("modified", "modifiedDate"),
                    ]
                ]
            )
        ).alias("r")
    ).select("r.role", "r.day")
    outside = (F.col("day") < F.lit(first.isoformat())) | (F.col("day") > F.lit(last.isoformat()))
    return roles.groupBy("role").agg(
        F.count("day").alias("dated"),
        F.count(F.when(outside, 1)).alias("outside"),
        F.min("day").alias("earliest"),
    )


def entities_by_discovery_month(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Star query: current entities per type by calendar month of discovery."""
    fact = star.fact_entities(_latest_entities(spark, tables_dir))
    per_day = fact.groupBy("discoveryDate", "entityType").agg(F.count(F.lit(1)).alias("n"))
    calendar = F.broadcast(star.dim_date(spark, as_of))
    joined = per_day.join(calendar, per_day["discoveryDate"] == calendar["Key"], "left")
    return joined.groupBy("Year", "Month", "entityType").agg(F.sum("n").cast("bigint").alias("entities"))


def orphan_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys (types, tags) that no current entity uses any more."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    fact = star.fact_entities(rows_of_snapshot(entities, latest_snapshot_id(entities)))
    type_keys = tables.read_type_dim(spark, tables_dir).select("Key").unionByName(
        star.entity_type_rows(entities).select("Key")
    ).distinct()
    tag_keys = tables.read_tag_dim(spark, tables_dir).select("Key").unionByName(
        star.tag_rows(entities).select("Key")
    ).distinct()
    used_types = fact.select(F.col("entityType").alias("used")).distinct()
    used_tags = star.bridge_entities_tags(fact).select(F.col("Tag_Key").alias("used")).distinct()
    orphan_types = type_keys.join(used_types, type_keys["Key"].eqNullSafe(used_types["used"]), "left_anti")
    orphan_tags = tag_keys.join(used_tags, tag_keys["Key"].eqNullSafe(used_tags["used"]), "left_anti")
    return orphan_types.select(F.lit("EntityType").alias("dimension"), "Key").unionByName(
        orphan_tags.select(F.lit("Tag").alias("dimension"), "Key")
    )


def normalize_contact_text(entities: DataFrame) -> DataFrame:
    """Example cleaning step: collapse white space in names, trim and lower-case emails."""
    cleaned = {"name": F.regexp_replace(F.trim(F.col("name")), r"\s+", " ")}
    for column in ("user_email", "person_email"):
        if column in entities.columns:
            cleaned[column] = F.lower(F.trim(F.col(column)))
    return entities.withColumns(cleaned)


def custom_transform(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild with an extra cleaning step before facts are written and metrics computed.

    Returns the resulting entity fact; the metric history of the same run
    is measured on the cleaned text.
    """
    wh = _warehouse(spark, "custom-transform", warehouse_dir, as_of=as_of, transforms=[normalize_contact_text])
    wh.rebuild(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir), export=False)
    return wh.table(FACT_ENTITIES)


def completeness_metric(columns):
    """Example metric function: per-type property completeness, in metric-row form."""

    def measure(entities: DataFrame) -> DataFrame:
        return metrics.property_completeness(entities, columns)

    return measure


def custom_metric(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert the built-in metrics plus a user metric (completeness) into the stored history.

    The user metric's rows join the history and its key joins Dim_Metric;
    returns the metric dimension.
    """
    raw = raw_entities(spark, tables_dir)
    wh = _warehouse(spark, "custom-metric", warehouse_dir)
    wh.seed(history=tables.read_quality_history(spark, tables_dir))
    history = _upserted_history(wh, spark, tables_dir, extra_metrics=[completeness_metric(attribute_columns(raw))])
    wh.store.merge_dimension(DIM_METRIC, star.metric_rows(history), METRIC_DIM_SCHEMA)
    return wh.table(DIM_METRIC)



# Oracle: merged dimension keys that carry more than one label.
DIMENSION_LABEL_CONFLICTS_SQL = f"""
with {_CLEAN}, {_TAG_DIM},
ty as (select Key, EntityType from type_dim union select distinct entityType, trim(replace(entityType, '/', ' ')) from c),
d as (select 'EntityType' as dimension, Key, EntityType as label from ty union all
      select 'Tag', Key, Tag from td)
select dimension, Key, count(*) as labels, list_sort(list(label)) from d group by all having count(*) > 1
"""


def dimension_label_conflicts(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type and tag keys that the merged dimensions store with more than one label."""
    types = dim_entity_type(spark, tables_dir, warehouse_dir and f"{warehouse_dir}/types")
    tags = dim_tag(spark, tables_dir, warehouse_dir and f"{warehouse_dir}/tags")
    return star.label_conflicts(
        {"EntityType": types.withColumnRenamed("EntityType", "label"), "Tag": tags.withColumnRenamed("Tag", "label")}
    )


# Oracle: every day of the years that the calendar and the dated tables span.
DIM_DATE_EXTENDED_SQL = f"""
with {_CLEAN},
d as (select unnest([discoveryDate, createdDate, modifiedDate]) as day from c union all
      select strftime(snapshot_date, '%Y-%m-%d') from snapshot_markers union all select Date_Key from quality_history),
y as (select least(min(year(try_cast(day as date))), 2020) as a, greatest(max(year(try_cast(day as date))), 2025) as b from d),
g as (select unnest(generate_series(make_date(a, 1, 1), make_date(b, 12, 31), interval 1 day))::date as day from y)
select strftime(day, '%Y-%m-%d'), strftime(day, '%d'), strftime(day, '%Y-%m'), strftime(day, '%Y') || '-Q' || quarter(day), strftime(day, '%Y') from g
"""


def dim_date_extended(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The calendar with day and quarter, widened to whole years so that every date of the facts has its row."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    days = (
        entities.select(F.explode(F.array("discoveryDate", "createdDate", "modifiedDate")).alias("day"))
        .unionByName(tables.read_markers(spark, tables_dir).select(F.col("snapshot_date").cast("string").alias("day")))
        .unionByName(tables.read_quality_history(spark, tables_dir).select(F.col("Date_Key").alias("day")))
    )
    bounds = star.widened_bounds(star.calendar_bounds(as_of), days)
    return star.calendar(spark, *bounds, extended=True).select("Key", "Day", "Month", "Quarter", "Year")
