"""Jobs that check the stored metric history before a run builds on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitywatch.jobs.common import clean_entities, marker_dates
from entitywatch.jobs.quality import SNAPSHOT_QUALITY_METRICS_SQL
from entitywatch.operators import audits
from entitywatch.plans.warehouse import keyed_metric_rows
from entitywatch.sources import tables

# Oracle: one row for each broken rule of a stored row.
AUDIT_METRIC_HISTORY_SQL = """
with h as (select distinct * from quality_history),
p as (select h.*, unnest([
  case when Key is distinct from substr(sha256(coalesce(Date_Key, '') || '|' || coalesce(EntityType_Key, '') || '|' ||
       coalesce(Property_Key, '') || '|' || coalesce(Tag_Key, '') || '|' || coalesce(Metric_Key, '')), 1, 16) then 'wrong_key' end,
  case when (select count(*) from h o where o.Key = h.Key) > 1 then 'shared_key' end,
  case when EntityType_Key is not null and EntityType_Key not in (select Key from type_dim where Key is not null) then 'unknown_type' end,
  case when Tag_Key <> '' and Tag_Key not in (select Key from tag_dim) then 'unknown_tag' end,
  case when Metric_Key not in (select metric_key from metric_catalog) then 'unknown_metric' end,
  case when Metric_Key = 'entities.count' and (Property_Key is not null or (EntityType_Key is null) = (Tag_Key is null)) then 'wrong_dimensions'
       when Metric_Key = 'properties.uniqueness' and (Tag_Key is not null or Property_Key is null) then 'wrong_dimensions' end,
  case when Metric_Key = 'entities.count' and not (Value >= 1 and Value = floor(Value)) then 'wrong_value'
       when Metric_Key = 'properties.uniqueness' and not (Value > 0 and Value <= 1) then 'wrong_value' end]) as problem from h)
select * from p where problem is not null
"""

# Oracle: stored rows of snapshot dates beside those that the snapshots give.
RECONCILE_METRIC_HISTORY_SQL = f"""
with n as ({SNAPSHOT_QUALITY_METRICS_SQL}),
o as (select distinct * from quality_history where Date_Key in (select strftime(snapshot_date, '%Y-%m-%d') from snapshot_markers))
select o.Key, o.Date_Key, o.EntityType_Key, o.Property_Key, o.Tag_Key, o.Metric_Key, o.Value, n.Value,
       case when n.Key is null then 'left_over' when abs(o.Value - n.Value) <= 1e-9 * greatest(abs(o.Value), abs(n.Value)) then 'same' else 'stale' end
from o left join n on n.Key = o.Key
union all
select Key, Date_Key, EntityType_Key, Property_Key, Tag_Key, Metric_Key, null, Value, 'missing' from n where Key not in (select Key from o)
"""


def audit_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of the stored metric history: wrong keys, unknown members, rows that fit no metric."""
    return audits.audit_history(
        tables.read_quality_history(spark, tables_dir),
        tables.read_type_dim(spark, tables_dir),
        tables.read_tag_dim(spark, tables_dir),
        tables.read_metric_catalog(spark, tables_dir),
    )


def reconcile_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metric values on snapshot dates beside what the landed snapshots give today."""
    dates = marker_dates(spark, tables_dir)
    current = keyed_metric_rows(clean_entities(spark, tables_dir), dates)
    stored = tables.read_quality_history(spark, tables_dir)
    return audits.reconcile_history(stored.join(dates.select("Date_Key").distinct(), "Date_Key", "left_semi"), current)
