"""Jobs that measure data quality per landed snapshot.

Each job reads the tables under ``tables_dir`` and returns a DataFrame.
Snapshots are dated by their completion markers; metric rows carry the
16-hex-digit key of the metric history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.functions.dates import clean_date
from entitywatch.jobs.common import clean_entities, marker_dates, raw_entities
from entitywatch.operators import metrics
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.plans.snapshots import assign_snapshot_dates as assign_dates
from entitywatch.plans.snapshots import snapshot_positions
from entitywatch.sources import tables
from entitywatch.sources.tables import SNAPSHOT_ID, attribute_columns

# Oracle: type counts per dated snapshot, for a DuckDB run over the same tables.
COUNT_ENTITIES_BY_TYPE_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
c as (select d.Date_Key, e.entityType, count(*) as n
      from entity_snapshots e join d using (snapshot_id)
      where e.entityType is not null group by all)
select substr(sha256(Date_Key || '|' || entityType || '|||entities.count'), 1, 16) as Key,
       Date_Key, entityType as EntityType_Key, null::varchar as Property_Key,
       null::varchar as Tag_Key, 'entities.count' as Metric_Key, n::double as Value
from c
"""

# Oracle: tag occurrences per dated snapshot, '' for untagged rows.
COUNT_ENTITIES_BY_TAG_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
t as (select snapshot_id,
             unnest(string_split(replace(trim(coalesce(tags, '[]'), '[]'), '''', ''), ', ')) as tag
      from entity_snapshots),
c as (select d.Date_Key, t.tag, count(*) as n from t join d using (snapshot_id) group by all)
select substr(sha256(Date_Key || '|||' || tag || '|entities.count'), 1, 16) as Key,
       Date_Key, null::varchar as EntityType_Key, null::varchar as Property_Key,
       tag as Tag_Key, 'entities.count' as Metric_Key, n::double as Value
from c
"""

_PROFILED = [
    "id", "name", "organization_address", "organization_industry", "organization_name",
    "organization_website", "person_email", "person_lastName", "user_email", "user_firstName",
    "user_jobTitle", "user_lastName", "user_notes", "user_phoneNumber",
]
_UNPIVOT = ", ".join(f'"{c}"' for c in _PROFILED)

# Oracle: snapshot-wide uniqueness per property, repeated for every type of the snapshot.
PROPERTY_UNIQUENESS_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
v as (unpivot (select snapshot_id, {_UNPIVOT} from entity_snapshots)
      on {_UNPIVOT} into name prop value val),
r as (select snapshot_id, case when prop = 'id' then 'Key' else prop end as prop,
             count(distinct val)::double / count(val) as ratio
      from v where val is not null group by all),
ty as (select distinct snapshot_id, entityType from entity_snapshots),
x as (select d.Date_Key, ty.entityType, r.prop, r.ratio
      from r join ty using (snapshot_id) join d using (snapshot_id))
select substr(sha256(Date_Key || '|' || coalesce(entityType, '') || '|' || prop || '||properties.uniqueness'), 1, 16) as Key,
       Date_Key, entityType as EntityType_Key, prop as Property_Key, null::varchar as Tag_Key,
       'properties.uniqueness' as Metric_Key, ratio as Value
from x
"""

# Oracle: uniqueness of each property within each type (NULL a type of its own).
PROPERTY_UNIQUENESS_BY_TYPE_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
v as (unpivot (select snapshot_id, entityType, {_UNPIVOT} from entity_snapshots)
      on {_UNPIVOT} into name prop value val),
r as (select snapshot_id, entityType, case when prop = 'id' then 'Key' else prop end as prop,
             count(distinct val)::double / count(val) as ratio
      from v where val is not null group by all)
select substr(sha256(Date_Key || '|' || coalesce(entityType, '') || '|' || prop || '||properties.uniqueness_by_type'), 1, 16),
       Date_Key, entityType, prop, null::varchar, 'properties.uniqueness_by_type', ratio
from r join d using (snapshot_id)
"""

# Oracle: exact distinct and non-null counts per snapshot and property.
PROPERTY_CARDINALITY_SQL = f"""
with v as (unpivot (select snapshot_id, {_UNPIVOT} from entity_snapshots)
           on {_UNPIVOT} into name prop value val)
select snapshot_id, case when prop = 'id' then 'Key' else prop end as Property_Key,
       count(distinct val) as distinct_values, count(val) as non_null
from v where val is not null group by all
"""

# Oracle: the snapshot series with dates, positions and sizes.
SNAPSHOT_INVENTORY_SQL = f"""
with m as (select snapshot_id, min(snapshot_date) as snapshot_date, count(*) as markers
           from snapshot_markers group by all),
p as (select *, (row_number() over (order by snapshot_id) - 1)::int as position from m),
i as (select snapshot_id, id, count(*) as copies from entity_snapshots group by all),
s as (select snapshot_id, sum(copies)::bigint as rows, count(*) as entities,
             count(*) filter (where copies > 1) as repeated_ids from i group by all),
v as (unpivot (select snapshot_id, {_UNPIVOT} from entity_snapshots) on {_UNPIVOT} into name prop value val),
f as (select snapshot_id, count(distinct prop)::int as properties from v where val is not null group by all)
select p.snapshot_id, p.snapshot_date, p.position, coalesce(s.rows, 0), coalesce(s.entities, 0),
       coalesce(s.repeated_ids, 0), coalesce(f.properties, 0), p.markers
from p left join s using (snapshot_id) left join f using (snapshot_id)
"""

# Oracle: snapshot positions and the demo clock's dates.
ASSIGN_SNAPSHOT_DATES_SQL = """
with s as (select distinct snapshot_id from snapshot_markers),
r as (select snapshot_id, (row_number() over (order by snapshot_id) - 1)::int as position,
             count(*) over () as n from s)
select snapshot_id, position, (date '2025-01-24' - (n - position)::int) as assigned_date from r
"""


def _sql_day(c: str) -> str:
    """DuckDB: ISO-8601 text to its day, offset ignored, fraction rounded up to the microsecond."""
    local = f"regexp_replace({c}, '([Zz]|[+-]\\d{{2}}(:?\\d{{2}})?)$', '')"
    whole = f"regexp_replace({local}, '[.,]\\d+$', '')"
    nanos = f"cast(rpad(coalesce(nullif(regexp_extract({local}, '[.,](\\d+)$', 1), ''), '0'), 9, '0')[1:9] as bigint)"
    more = f"(regexp_extract({local}, '[.,]\\d{{9}}(\\d*)$', 1) similar to '.*[1-9].*')::int"
    stamp = f"cast({whole} as timestamp) + to_microseconds(({nanos} + {more} + 999) // 1000)"
    return f"case when {c} is null or {c} = '' then null else strftime(cast({stamp} as date), '%Y-%m-%d') end"


def _sql_items(c: str) -> str:
    return f"string_split(replace(trim(coalesce({c}, '[]'), '[]'), '''', ''), ', ')"


# Oracle: every landed row cleaned: days, date order repaired, list text parsed.
CLEAN_SNAPSHOT_SERIES_SQL = f"""
with d as (select *, {_sql_day("discoveryDate")} as dd, {_sql_day("createdDate")} as cd,
                     {_sql_day("modifiedDate")} as md from entity_snapshots)
select snapshot_id, id as Key, name, entityType, dd as discoveryDate,
       case when cd > md then md else cd end as createdDate,
       case when cd > md then cd else md end as modifiedDate,
       {_sql_items("codes")} as codes, {_sql_items("tags")} as tags,
       organization_address, organization_industry, organization_name, organization_website, person_email,
       person_lastName, user_email, user_firstName, user_jobTitle, user_lastName, user_notes, user_phoneNumber
from d
"""

# Oracle: per snapshot and type, rows whose cleaned created day is after the modified day.
DATE_ORDER_REPAIRS_SQL = f"""
with d as (select snapshot_id, entityType, {_sql_day("createdDate")} as c, {_sql_day("modifiedDate")} as m
           from entity_snapshots)
select snapshot_id, entityType, count(*), count(*) filter (where c > m),
       count(*) filter (where c is null or m is null) from d group by all
"""

# Oracle: share of each type's rows with a non-empty value, per property and dated snapshot.
PROPERTY_COMPLETENESS_SQL = f"""
with dt as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
            from snapshot_markers group by snapshot_id),
v as (select snapshot_id, entityType, prop, val
      from (select snapshot_id, entityType, {", ".join(_PROFILED[1:])} from entity_snapshots where entityType is not null)
      unpivot include nulls (val for prop in ({", ".join(_PROFILED[1:])}))),
r as (select snapshot_id, entityType, prop, count(*) filter (where val <> '') / count(*) as share from v group by all)
select substr(sha256(Date_Key || '|' || entityType || '|' || prop || '||properties.completeness'), 1, 16),
       Date_Key, entityType, prop, null::varchar, 'properties.completeness', share
from r join dt using (snapshot_id)
"""


def count_entities_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many entities of each type each landed snapshot holds, as metric rows."""
    entities = clean_entities(spark, tables_dir)
    return metrics.date_metrics(metrics.count_entities_by_type(entities), marker_dates(spark, tables_dir))


def count_entities_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag occurs in each landed snapshot; untagged rows count under ''."""
    entities = clean_entities(spark, tables_dir)
    return metrics.date_metrics(metrics.count_entities_by_tag(entities), marker_dates(spark, tables_dir))


def property_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-wide uniqueness of every property, repeated for each entity type."""
    entities = clean_entities(spark, tables_dir)
    return metrics.date_metrics(metrics.property_uniqueness(entities), marker_dates(spark, tables_dir))


def property_uniqueness_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of each property within each entity type, per snapshot."""
    entities = clean_entities(spark, tables_dir)
    return metrics.date_metrics(metrics.property_uniqueness_by_type(entities), marker_dates(spark, tables_dir))


def property_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each type's entities carrying a non-empty value for each property."""
    raw = raw_entities(spark, tables_dir)
    entities = prepare_entities(raw)
    rows = metrics.property_completeness(entities, attribute_columns(raw))
    return metrics.date_metrics(rows, marker_dates(spark, tables_dir))


def property_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct and non-null counts of every property in every snapshot that has a completion marker."""
    complete = marker_dates(spark, tables_dir).select("snapshot_id")
    return metrics.property_cardinality(clean_entities(spark, tables_dir).join(complete, "snapshot_id", "left_semi"))


def snapshot_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by type, counts by tag and property uniqueness of every snapshot, keyed."""
    entities = clean_entities(spark, tables_dir)
    return metrics.date_metrics(metrics.snapshot_metrics(entities), marker_dates(spark, tables_dir))


def clean_snapshot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row, cleaned: key renamed, days, date order repaired, lists parsed."""
    return clean_entities(spark, tables_dir)


def date_order_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per snapshot and type whose created date is later than the modified date."""
    raw = raw_entities(spark, tables_dir)
    created = clean_date(F.col("createdDate"))
    modified = clean_date(F.col("modifiedDate"))
    days = raw.select(SNAPSHOT_ID, "entityType", created.alias("c"), modified.alias("m"))
    return days.groupBy(SNAPSHOT_ID, "entityType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("c").isNotNull() & F.col("m").isNotNull() & (F.col("c") > F.col("m")), 1)).alias(
            "swapped"
        ),
        F.count(F.when(F.col("c").isNull() | F.col("m").isNull(), 1)).alias("missing_dates"),
    )


def assign_snapshot_dates(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-24") -> DataFrame:
    """Date the marker series by position; the last snapshot gets the day before ``as_of``."""
    return assign_dates(tables.read_markers(spark, tables_dir), as_of)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot of the markers with its date, position, sizes and marker count."""
    markers = tables.read_markers(spark, tables_dir)
    raw = raw_entities(spark, tables_dir)
    profiled = ["id"] + attribute_columns(raw)
    per_id = raw.groupBy(SNAPSHOT_ID, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(F.col(f"`{c}`").isNotNull().cast("int")).alias(f"has__{c}") for c in profiled],
    )
    sizes = per_id.groupBy(SNAPSHOT_ID).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_ids"),
        sum(F.max(f"has__{c}") for c in profiled).cast("int").alias("properties"),
    )
    per_marker = markers.groupBy(SNAPSHOT_ID).agg(
        F.min("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("markers")
    )
    positions = snapshot_positions(markers).select(SNAPSHOT_ID, "position")
    return (
        per_marker.join(positions, SNAPSHOT_ID)
        .join(sizes, SNAPSHOT_ID, "left")
        .select(
            SNAPSHOT_ID,
            "snapshot_date",
            "position",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
            F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
            F.coalesce("properties", F.lit(0)).cast("int").alias("properties"),
            F.col("markers").cast("bigint").alias("markers"),
        )
    )


# Oracle: the three metrics of every dated snapshot.
SNAPSHOT_QUALITY_METRICS_SQL = (
    f"({COUNT_ENTITIES_BY_TYPE_SQL}) union all ({COUNT_ENTITIES_BY_TAG_SQL}) union all ({PROPERTY_UNIQUENESS_SQL})"
)


# Oracle: the three metrics for each source system, NULL for entities without one.
ORIGIN_QUALITY_METRICS_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key from snapshot_markers group by snapshot_id),
e as (select d.Date_Key, {_sql_items("codes")} as codes_, {_sql_items("tags")} as tags_, s.*, row_number() over () as n
      from entity_snapshots s join d using (snapshot_id)),
o as (select n, unnest(list_distinct(list_transform(list_filter(codes_, lambda c: regexp_matches(c, '^[^#]*#[^:]*:')),
                       lambda c: regexp_extract(c, '^[^#]*#([^:]*):', 1)))) as origin from e),
r as (select o.origin, e.* from e left join o using (n)),
v as (unpivot (select Date_Key, origin, {_UNPIVOT} from r) on {_UNPIVOT} into name prop value val)
select Date_Key, origin, entityType, null, null, 'entities.count', count(*)::double from r where entityType is not null group by all
union all
select Date_Key, origin, null, null, t, 'entities.count', count(*)::double from (select Date_Key, origin, unnest(tags_) as t from r) group by all
union all
select Date_Key, origin, null, case when prop = 'id' then 'Key' else prop end, null, 'properties.uniqueness',
       count(distinct val)::double / count(val) from v where val is not null group by all
"""


def origin_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three built-in metrics of every dated snapshot for each source system that codes name."""
    rows = metrics.metrics_by_origin(clean_entities(spark, tables_dir))
    dated = rows.join(marker_dates(spark, tables_dir).select(SNAPSHOT_ID, "Date_Key"), SNAPSHOT_ID)
    keys = ["Date_Key", "Origins_Key", *metrics.METRIC_ROW_COLUMNS[:-1]]
    # where two snapshots share a date, the later one counts
    return dated.groupBy(*keys).agg(F.max(F.struct(SNAPSHOT_ID, "Value")).getField("Value").alias("Value"))
