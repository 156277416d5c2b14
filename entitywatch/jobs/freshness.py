"""Jobs about how current and complete the data is: landing lag, volume, stale records, entity presence.

Each job reads the tables under ``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitywatch.jobs.common import clean_entities, marker_dates, raw_entities
from entitywatch.jobs.quality import _sql_day
from entitywatch.operators import freshness
from entitywatch.sources import tables

# Oracle: per snapshot of the markers, lag from the extract's day to its first marker and retries.
SNAPSHOT_FRESHNESS_SQL = """
with m as (select snapshot_id, min(snapshot_date) as d, count(*) as markers,
                  min(landed_at) as first_at, max(landed_at) as last_at
           from snapshot_markers group by snapshot_id)
select snapshot_id, strftime(d, '%Y-%m-%d') as Date_Key, markers,
       (floor(epoch(first_at)) - epoch(cast(d as timestamp))) / 3600.0 as landing_lag_hours,
       (floor(epoch(last_at)) - floor(epoch(first_at))) / 3600.0 as retry_span_hours,
       coalesce(first_at < max(first_at) over (order by snapshot_id rows between unbounded preceding
                                                and 1 preceding), false) as landed_out_of_order
from m
"""

# Oracle: distinct entities per marker-listed snapshot against the previous one, and drops over 20%.
SNAPSHOT_VOLUME_CHANGES_SQL = """
with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as Date_Key
           from snapshot_markers group by snapshot_id),
c as (select snapshot_id, count(distinct id) as n from entity_snapshots group by snapshot_id),
o as (select d.snapshot_id, d.Date_Key, coalesce(c.n, 0) as entities,
             lag(coalesce(c.n, 0)) over (order by d.snapshot_id) as previous
      from d left join c using (snapshot_id))
select snapshot_id, Date_Key, entities, previous, entities - previous as change,
       case when previous > 0 then (entities - previous) / previous end as change_share,
       coalesce(previous > 0 and entities < previous * 0.8, false) as suspicious_drop
from o
"""

# Oracle: per dated snapshot and type, ids whose latest modification is over a year before the snapshot.
STALE_ENTITIES_BY_TYPE_SQL = f"""
with d as (select snapshot_id, min(snapshot_date) as sd from snapshot_markers group by snapshot_id),
c as (select snapshot_id, id, entityType, {_sql_day("createdDate")} as cd, {_sql_day("modifiedDate")} as md
      from entity_snapshots),
i as (select snapshot_id, id, max(entityType) as entityType,
             max(case when cd > md then cd else md end) as m
      from c group by snapshot_id, id)
select strftime(d.sd, '%Y-%m-%d') as Date_Key, entityType, count(*) as entities,
       count(*) filter (where d.sd - cast(m as date) > 365) as stale,
       count(*) filter (where m is null) as undated,
       (count(*) filter (where d.sd - cast(m as date) > 365)) / count(*) as stale_share
from i join d using (snapshot_id) group by all
"""

# Oracle: per id, first and last non-empty snapshot, snapshots held, absences inside the span, returns.
ENTITY_PRESENCE_SPANS_SQL = """
with s as (select snapshot_id, id, max(entityType) as t from entity_snapshots group by snapshot_id, id),
p as (select snapshot_id, (row_number() over (order by snapshot_id) - 1)::int as pos
      from (select distinct snapshot_id from s)),
x as (select s.*, p.pos, p.pos - lag(p.pos) over (partition by id order by p.pos) as step
      from s join p using (snapshot_id))
select id, arg_max({'t': t}, pos).t as entityType, min(snapshot_id) as first_snapshot, max(snapshot_id) as last_snapshot,
       count(*) as snapshots, (max(pos) - min(pos) + 1 - count(*))::bigint as missed,
       count(*) filter (where step > 1) as returns,
       max(snapshot_id) = (select max(snapshot_id) from s) as current
from x group by id
"""


def snapshot_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its extract's day each snapshot first landed, how often it was retried, and order."""
    return freshness.landing_freshness(tables.read_markers(spark, tables_dir))


def snapshot_volume_changes(spark: SparkSession, tables_dir: str, max_drop: float = 0.2) -> DataFrame:
    """Distinct entities per landed snapshot against the one before; drops over ``max_drop`` are flagged."""
    return freshness.volume_changes(raw_entities(spark, tables_dir), marker_dates(spark, tables_dir), max_drop)


def stale_entities_by_type(spark: SparkSession, tables_dir: str, max_age_days: int = 365) -> DataFrame:
    """Per dated snapshot and type: entities not modified for over ``max_age_days`` days before the extract."""
    return freshness.stale_entities(clean_entities(spark, tables_dir), marker_dates(spark, tables_dir), max_age_days)


def entity_presence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity id: first and last snapshot that held it, gaps in between and whether it is current."""
    return freshness.presence_spans(raw_entities(spark, tables_dir))
