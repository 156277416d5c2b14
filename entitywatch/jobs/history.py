"""Jobs that follow the snapshot series: changes between snapshots, churn and entity versions.

Each job reads the tables under ``tables_dir`` and returns a DataFrame.
Consecutive means consecutive among snapshots with rows, in numeric order;
dated results carry the snapshot's ``Date_Key`` from its completion markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import marker_dates, raw_entities
from entitywatch.jobs.quality import _sql_items
from entitywatch.operators import changes, metrics, rollups
from entitywatch.operators.cleaning import latest_snapshot_id, prepare_entities
from entitywatch.plans.snapshots import previous_nonempty
from entitywatch.sources.tables import ENTITY_HEAD_COLUMNS, SNAPSHOT_ID, property_columns

# Oracle: per-type count changes between consecutive non-empty snapshots.
TYPE_COUNT_CHANGES_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
s as (select snapshot_id, lag(snapshot_id) over (order by snapshot_id) as prev
      from (select distinct snapshot_id from entity_snapshots)),
c as (select snapshot_id, entityType, count(*) as n from entity_snapshots
      where entityType is not null group by all),
cur as (select s.snapshot_id, c.entityType, c.n from s join c using (snapshot_id)),
pre as (select s.snapshot_id, c.entityType, c.n from s join c on c.snapshot_id = s.prev),
j as (select coalesce(cur.snapshot_id, pre.snapshot_id) as snapshot_id,
             coalesce(cur.entityType, pre.entityType) as entityType,
             coalesce(pre.n, 0) as previous, coalesce(cur.n, 0) as current
      from cur full join pre on cur.snapshot_id = pre.snapshot_id and cur.entityType = pre.entityType)
select d.Date_Key, entityType, previous, current, current - previous as change
from j join d using (snapshot_id)
"""

# Oracle: ids whose type changed since the previous non-empty snapshot, by (from, to).
TYPE_TRANSITIONS_SQL = """
with s as (select snapshot_id, lag(snapshot_id) over (order by snapshot_id) as prev
           from (select distinct snapshot_id from entity_snapshots)),
i as (select snapshot_id, id, max(entityType) as t from entity_snapshots group by snapshot_id, id),
d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
      from snapshot_markers group by snapshot_id),
j as (select s.snapshot_id, p.t as from_type, c.t as to_type
      from s join i c on c.snapshot_id = s.snapshot_id join i p on p.snapshot_id = s.prev and p.id = c.id
      where p.t is distinct from c.t)
select d.Date_Key, from_type, to_type, coalesce(lower(from_type) = lower(to_type), false) as case_only,
       count(*) as entities
from j join d using (snapshot_id) group by all
"""

# Oracle: gone ids whose codes the smallest current holder of each code now carries.
ENTITY_MERGES_SQL = f"""
with s as (select snapshot_id, lag(snapshot_id) over (order by snapshot_id) as prev
           from (select distinct snapshot_id from entity_snapshots)),
d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
      from snapshot_markers group by snapshot_id),
h as (select distinct snapshot_id, id, code
      from (select snapshot_id, id, unnest({_sql_items("codes")}) as code from entity_snapshots)
      where code <> ''),
p as (select distinct snapshot_id, id from entity_snapshots),
gone as (select s.snapshot_id, b.id from s join p b on b.snapshot_id = s.prev
         where not exists (select 1 from p c where c.snapshot_id = s.snapshot_id and c.id = b.id)),
gc as (select g.snapshot_id, g.id, hb.code from gone g join s using (snapshot_id)
       join h hb on hb.snapshot_id = s.prev and hb.id = g.id),
sv as (select snapshot_id, code, min(id) as survivor_id from h group by snapshot_id, code),
c as (select gc.snapshot_id, gc.id as merged_id, sv.survivor_id,
             exists (select 1 from s join h hb on hb.snapshot_id = s.prev
                     where s.snapshot_id = gc.snapshot_id and hb.id = sv.survivor_id and hb.code = gc.code) as had
      from gc join sv using (snapshot_id, code))
select d.Date_Key, merged_id, survivor_id, count(*) as codes_carried,
       count(*) filter (where not had) as codes_taken_over
from c join d using (snapshot_id) group by all
"""

# Oracle: ids added, removed and kept per snapshot and type.
ENTITY_CHURN_SQL = """
with s as (select snapshot_id, lag(snapshot_id) over (order by snapshot_id) as prev
           from (select distinct snapshot_id from entity_snapshots)),
i as (select snapshot_id, id, max(entityType) as t from entity_snapshots group by all),
cur as (select i.* from i),
pre as (select s.snapshot_id, i.id, i.t from s join i on i.snapshot_id = s.prev),
j as (select coalesce(cur.snapshot_id, pre.snapshot_id) as snapshot_id,
             case when cur.id is not null then cur.t else pre.t end as entityType,
             cur.id is not null as here, pre.id is not null as before
      from cur full join pre on cur.snapshot_id = pre.snapshot_id and cur.id = pre.id)
select snapshot_id, entityType,
       count(*) filter (where here and not before) as added,
       count(*) filter (where before and not here) as removed,
       count(*) filter (where here and before) as kept
from j group by all
"""

# Oracle: tag occurrences and distinct ids per snapshot, type and tag item.
TYPE_TAG_COUNTS_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
t as (select snapshot_id, id, entityType,
             unnest(string_split(replace(trim(coalesce(tags, '[]'), '[]'), '''', ''), ', ')) as tag
      from entity_snapshots)
select d.Date_Key, entityType, tag, count(*) as occurrences, count(distinct id) as entities
from t join d using (snapshot_id) group by all
"""

# Oracle: ids listed more than once in a snapshot, with distinct full rows among the copies.
DUPLICATE_ENTITY_IDS_SQL = """
with r as (select *, count(*) as n from entity_snapshots group by all)
select snapshot_id, id, sum(n)::bigint as copies, count(*) as versions
from r group by snapshot_id, id having sum(n) > 1
"""


_SEQ = """s as (select snapshot_id, lag(snapshot_id) over (order by snapshot_id) as prev
      from (select distinct snapshot_id from entity_snapshots))"""

_TAGS = """t as (select distinct snapshot_id, id,
             unnest(string_split(replace(trim(coalesce(tags, '[]'), '[]'), '''', ''), ', ')) as tag
      from entity_snapshots)"""

# Oracle: tags gained and lost by ids present in consecutive non-empty snapshots.
TAG_CHURN_SQL = f"""
with {_SEQ}, {_TAGS},
ts as (select * from t where tag <> ''),
ids as (select distinct snapshot_id, id from entity_snapshots),
both_ids as (select s.snapshot_id, a.id from s join ids a on a.snapshot_id = s.snapshot_id
             join ids b on b.snapshot_id = s.prev and b.id = a.id),
pre as (select s.snapshot_id, ts.id, ts.tag from s join ts on ts.snapshot_id = s.prev)
select b.snapshot_id, b.id, x.tag, x.change from both_ids b join (
  select snapshot_id, id, tag, 'gained' as change from (select snapshot_id, id, tag from ts except select * from pre)
  union all
  select snapshot_id, id, tag, 'lost' from (select * from pre except select snapshot_id, id, tag from ts)
) x using (snapshot_id, id)
"""

_PROPS = """* exclude (snapshot_id, id, name, entityType, discoveryDate, createdDate, modifiedDate, codes, tags)"""

# Oracle: properties present (any non-NULL value) in a snapshot but not the previous one, and back.
SCHEMA_DRIFT_SQL = f"""
with {_SEQ},
v as (unpivot (select snapshot_id, {_PROPS} from entity_snapshots)
      on columns(* exclude (snapshot_id)) into name property value val),
p as (select distinct snapshot_id, property from v where val is not null),
pre as (select s.snapshot_id, p.property from s join p on p.snapshot_id = s.prev)
select snapshot_id, property, 'added' as change from (select * from p except select * from pre)
union all
select snapshot_id, property, 'removed' from (select * from pre except select * from p)
"""

# Oracle: tag pairs held by one id, per dated snapshot.
TAG_COOCCURRENCE_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
{_TAGS}, ts as (select * from t where tag <> '')
select d.Date_Key, a.tag as tag_a, b.tag as tag_b, count(*) as entities
from ts a join ts b on a.snapshot_id = b.snapshot_id and a.id = b.id and a.tag < b.tag
join d on d.snapshot_id = a.snapshot_id group by all
"""

# Oracle: per-type counts rolled up every ancestor of the type path.
TYPE_HIERARCHY_ROLLUP_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
c as (select snapshot_id, entityType, count(*) as n from entity_snapshots
      where entityType is not null group by all),
pc as (select *, list_filter(string_split(entityType, '/'), lambda x: x <> '') as pieces from c),
a as (select distinct snapshot_id, '/' || array_to_string(pieces[1:k], '/') as type_path, k::int as depth
      from pc, unnest(generate_series(1, len(pieces))) g(k) where len(pieces) > 0)
select d.Date_Key, a.type_path, a.depth,
       coalesce(sum(c.n) filter (where c.entityType = a.type_path), 0)::bigint as own,
       coalesce(sum(c.n), 0)::bigint as entities
from a left join c on c.snapshot_id = a.snapshot_id
     and (c.entityType = a.type_path or starts_with(c.entityType, a.type_path || '/'))
join d on d.snapshot_id = a.snapshot_id
group by all
"""

_ATTRS = ["name", "entityType", "organization_address", "organization_industry", "organization_name",
          "organization_website", "person_email", "person_lastName", "user_email", "user_firstName",
          "user_jobTitle", "user_lastName", "user_notes", "user_phoneNumber"]
_LATEST_ORDER = ", ".join(f"{c} desc nulls last" for c in ["modifiedDate", "name", "entityType", "codes", "tags", *_ATTRS[2:]])
_CHANGE_ORDER = ", ".join(f"{c} desc nulls last" for c in ["modifiedDate", *_ATTRS])

# Oracle: the last known row of every id over the whole series.
LATEST_ENTITY_VERSIONS_SQL = f"""
with r as (select *, row_number() over (partition by id order by snapshot_id desc, {_LATEST_ORDER}) as rn,
                  min(snapshot_id) over (partition by id) as first_seen
           from entity_snapshots)
select id, first_seen, snapshot_id as last_seen, name, entityType, modifiedDate, codes, tags,
       {", ".join(_ATTRS[2:])}
from r where rn = 1
"""

# Oracle: attribute values that differ for an id between consecutive non-empty snapshots.
PROPERTY_VALUE_CHANGES_SQL = f"""
with {_SEQ},
r as (select * from (select *, row_number() over (partition by snapshot_id, id order by {_CHANGE_ORDER}) as rn
                     from entity_snapshots) where rn = 1),
v as (select snapshot_id, id, attribute, val from (select snapshot_id, id, {", ".join(_ATTRS)} from r)
      unpivot include nulls (val for attribute in ({", ".join(_ATTRS)})))
select s.snapshot_id, n.id, n.attribute, o.val as old_value, n.val as new_value
from s join v n on n.snapshot_id = s.snapshot_id
join v o on o.snapshot_id = s.prev and o.id = n.id and o.attribute = n.attribute
where o.val is distinct from n.val
"""

# Oracle: change of the snapshot-wide uniqueness of each property.
UNIQUENESS_CHANGES_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
{_SEQ},
v as (unpivot (select snapshot_id, id, name, {_PROPS} from entity_snapshots)
      on columns(* exclude (snapshot_id)) into name prop value val),
r as (select snapshot_id, case when prop = 'id' then 'Key' else prop end as prop,
             count(distinct val)::double / count(val) as ratio from v where val is not null group by all),
cur as (select s.snapshot_id, r.prop, r.ratio from s join r using (snapshot_id)),
pre as (select s.snapshot_id, r.prop, r.ratio from s join r on r.snapshot_id = s.prev),
j as (select coalesce(cur.snapshot_id, pre.snapshot_id) as snapshot_id, coalesce(cur.prop, pre.prop) as prop,
             pre.ratio as previous, cur.ratio as current
      from cur full join pre on cur.snapshot_id = pre.snapshot_id and cur.prop = pre.prop)
select d.Date_Key, prop, previous, current, current - previous from j join d using (snapshot_id)
"""


def _dated(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.join(marker_dates(spark, tables_dir).select(SNAPSHOT_ID, "Date_Key"), SNAPSHOT_ID)


def type_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in entity counts per type from each non-empty snapshot to the next."""
    raw = raw_entities(spark, tables_dir)
    counts = (
        metrics.type_counts(raw).where(F.col("entityType").isNotNull()).withColumnRenamed("rows", "n")
    )
    changed = changes.count_changes(counts, previous_nonempty(raw), ["entityType"], "n")
    return _dated(changed, spark, tables_dir).select("Date_Key", "entityType", "previous", "current", "change")


def tag_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in tag occurrence counts ('' included) from each non-empty snapshot to the next."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    counts = metrics.exploded_tags(entities).groupBy(SNAPSHOT_ID, "tag").agg(F.count(F.lit(1)).alias("n"))
    changed = changes.count_changes(counts, previous_nonempty(entities), ["tag"], "n")
    return _dated(changed, spark, tables_dir).select("Date_Key", "tag", "previous", "current", "change")


def uniqueness_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each property's snapshot-wide uniqueness between consecutive non-empty snapshots."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    ratios = metrics.uniqueness_ratios(entities)
    changed = changes.ratio_changes(ratios, previous_nonempty(entities), ["Property_Key"], "ratio")
    return _dated(changed, spark, tables_dir).select("Date_Key", "Property_Key", "previous", "current", "change")


def type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dated snapshot: entities whose type changed since the previous non-empty snapshot, by (from, to)."""
    moved = changes.type_transitions(raw_entities(spark, tables_dir))
    return _dated(moved, spark, tables_dir).select("Date_Key", "from_type", "to_type", "case_only", "entities")


def entity_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dated snapshot: ids gone since the previous non-empty snapshot and the id now carrying their codes."""
    merged = changes.entity_merges(raw_entities(spark, tables_dir))
    return _dated(merged, spark, tables_dir).select(
        "Date_Key", "merged_id", "survivor_id", "codes_carried", "codes_taken_over"
    )


def entity_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and type: entities added, removed and kept since the previous non-empty snapshot."""
    return changes.entity_churn(raw_entities(spark, tables_dir))


def tag_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that entities gained or lost between consecutive non-empty snapshots."""
    return changes.tag_churn(raw_entities(spark, tables_dir))


def property_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change capture: attribute values that differ for an entity between consecutive snapshots."""
    raw = raw_entities(spark, tables_dir)
    return changes.property_value_changes(raw, ["name", "entityType", *property_columns(raw)])


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties that appear in or vanish from each snapshot compared with the one before."""
    raw = raw_entities(spark, tables_dir)
    return changes.schema_drift(raw, property_columns(raw))


def _version_columns(raw: DataFrame) -> list[str]:
    return ["name", "entityType", "modifiedDate", "codes", "tags", *property_columns(raw)]


def latest_entity_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known row of every entity ever seen, with the snapshots it was first and last seen in."""
    raw = raw_entities(spark, tables_dir)
    return changes.latest_versions(raw, _version_columns(raw))


def entity_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per run of an entity's snapshots with unchanged values."""
    raw = raw_entities(spark, tables_dir)
    order = ["modifiedDate"] + [c for c in _version_columns(raw) if c != "modifiedDate"]
    compared = [c for c in _version_columns(raw) if c != "modifiedDate"]
    return changes.version_history(raw, order, compared, latest_snapshot_id(raw))


def duplicate_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity ids listed more than once within a snapshot, and how many distinct versions the copies hold."""
    raw = raw_entities(spark, tables_dir)
    columns = [SNAPSHOT_ID, *ENTITY_HEAD_COLUMNS, *property_columns(raw)]
    return changes.duplicate_ids(raw.select(*[F.col(f"`{c}`") for c in columns]))


def type_hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts rolled up the type path, so /Organization includes /Organization/Unit."""
    counts = metrics.type_counts(raw_entities(spark, tables_dir)).where(F.col("entityType").isNotNull())
    rolled = rollups.type_path_rollup(counts)
    return _dated(rolled, spark, tables_dir).select("Date_Key", "type_path", "depth", "own", "entities")


def type_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences and tagged entities broken down by entity type in every snapshot."""
    entities = prepare_entities(raw_entities(spark, tables_dir))
    counted = rollups.type_tag_counts(entities)
    return _dated(counted, spark, tables_dir).select("Date_Key", "entityType", "tag", "occurrences", "entities")


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tags carried together by the same entity, per snapshot."""
    pairs = rollups.tag_pairs(changes.tag_sets(raw_entities(spark, tables_dir)))
    return _dated(pairs, spark, tables_dir).select("Date_Key", "tag_a", "tag_b", "entities")


# Oracle: per snapshot and attribute, entities whose value changed since the previous snapshot.
PROPERTY_CHANGE_SUMMARY_SQL = f"""
with x as ({PROPERTY_VALUE_CHANGES_SQL})
select snapshot_id, attribute, count(*) as changed,
       count(*) filter (where old_value is null) as filled,
       count(*) filter (where new_value is null) as cleared
from x group by all
"""


def property_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and attribute: entities whose value changed, was filled in or was cleared."""
    changed = property_value_changes(spark, tables_dir)
    return changed.groupBy(SNAPSHOT_ID, "attribute").agg(
        F.count(F.lit(1)).cast("bigint").alias("changed"),
        F.count(F.when(F.col("old_value").isNull(), 1)).cast("bigint").alias("filled"),
        F.count(F.when(F.col("new_value").isNull(), 1)).cast("bigint").alias("cleared"),
    )


# Oracle: tag occurrence changes ('' included) between consecutive non-empty snapshots.
TAG_COUNT_CHANGES_SQL = f"""
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
{_SEQ},
t as (select snapshot_id, unnest(string_split(replace(trim(coalesce(tags, '[]'), '[]'), '''', ''), ', ')) as tag
      from entity_snapshots),
c as (select snapshot_id, tag, count(*) as n from t group by all),
cur as (select s.snapshot_id, c.tag, c.n from s join c using (snapshot_id)),
pre as (select s.snapshot_id, c.tag, c.n from s join c on c.snapshot_id = s.prev),
j as (select coalesce(cur.snapshot_id, pre.snapshot_id) as snapshot_id, coalesce(cur.tag, pre.tag) as tag,
             coalesce(pre.n, 0) as previous, coalesce(cur.n, 0) as current
      from cur full join pre on cur.snapshot_id = pre.snapshot_id and cur.tag = pre.tag)
select d.Date_Key, tag, previous, current, current - previous from j join d using (snapshot_id)
"""


def explain_metric_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each quality metric moved between two snapshots: entities that left, were edited, or are new."""
    return changes.explained_metric_changes(prepare_entities(raw_entities(spark, tables_dir)))
