"""Jobs that change a stored warehouse: bring in new extracts, take a snapshot out, rename a type.

Each starts from the state that earlier runs stored, folded up to the landed
snapshots, in ``warehouse_dir``. That start is logged there as a finished step,
so a job that is run again goes on with the warehouse as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import DEFAULT_AS_OF, raw_entities
from entitywatch.jobs.warehouse import FACT_DATA_QUALITY_SQL
from entitywatch.plans.runlog import RunLog
from entitywatch.plans.warehouse import Warehouse
from entitywatch.session import run_dir
from entitywatch.sources import pages, tables
from entitywatch.sources.tables import SNAPSHOT_ID

# Oracle: the upserted history without the rows of snapshot 11's date.
WITHDRAW_SNAPSHOT_SQL = f"""
select * from ({FACT_DATA_QUALITY_SQL})
where Date_Key <> (select strftime(min(snapshot_date), '%Y-%m-%d') from snapshot_markers where snapshot_id = 11)
"""

# Oracle: the upserted history with the rows of '/person' moved to '/Person'.
RENAME_ENTITY_TYPE_SQL = f"""
with h as ({FACT_DATA_QUALITY_SQL}),
r as (select case when EntityType_Key = '/person' then substr(sha256(Date_Key || '|/Person|' || coalesce(Property_Key, '') || '|' ||
                  coalesce(Tag_Key, '') || '|' || Metric_Key), 1, 16) else Key end as Key,
             coalesce(EntityType_Key = '/person', false) as moved, * exclude (Key) from h)
select Key, any_value(Date_Key), case when bool_or(moved) then '/Person' else any_value(EntityType_Key) end, any_value(Property_Key),
       any_value(Tag_Key), any_value(Metric_Key),
       case when any_value(Metric_Key) = 'entities.count' then sum(Value) else arg_min(Value, moved) end
from r group by Key
"""


def stored_warehouse(spark: SparkSession, tables_dir: str, purpose: str, warehouse_dir: str | None, as_of: str) -> tuple[Warehouse, RunLog]:
    """The warehouse with the stored history and dimensions and every landed snapshot folded in."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, purpose), as_of=as_of)
    log = RunLog(wh.store)
    log.step(
        "stored state",
        lambda: wh.seed(
            history=tables.read_quality_history(spark, tables_dir),
            type_dim=tables.read_type_dim(spark, tables_dir),
            tag_dim=tables.read_tag_dim(spark, tables_dir),
        ),
    )
    log.step("landed snapshots", lambda: wh.fold_series(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir)))
    return wh, log


def refresh_warehouse_from_pages(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Check, land and apply every complete extract of the search pages; returns the metric history.

    An extract is complete when a page without a cursor has arrived. Entries
    with problems go to ``quarantine``, the others land under ``landing`` as a
    numbered snapshot with a marker, dated by the day of the first fetch. All
    of it lies in the warehouse folder. A run that stopped goes on with the
    step it was at; extracts that were applied before are passed over.
    """
    wh, log = stored_warehouse(spark, tables_dir, "refresh", warehouse_dir, as_of)
    landing = wh.store.path("landing")
    every = tables.read_search_pages(spark, tables_dir)
    complete = every.groupBy(SNAPSHOT_ID).agg(
        F.min(F.unix_seconds("fetched_at")).alias("fetched"), F.bool_or(F.col("data.search.cursor").isNull()).alias("complete")
    )
    extracts = complete.where("complete").orderBy(SNAPSHOT_ID).collect()  # one row per extract
    for snapshot_id, fetched, _ in extracts:  # in order, as each is folded into the warehouse that the one before left
        entries = pages.with_reasons(pages.page_entries(every.where(F.col(SNAPSHOT_ID) == snapshot_id), "page_no"))
        rejected = entries.where(F.size("reasons") > 0)
        log.step(f"quarantine {snapshot_id}", lambda: wh.store.replace(f"quarantine/{SNAPSHOT_ID}={snapshot_id}", rejected.drop(SNAPSHOT_ID)))

        def land() -> None:
            accepted = pages.with_one_spelling(entries.where(F.size("reasons") == 0).drop("reasons", "page_no"))
            day = dt.datetime.fromtimestamp(fetched, dt.timezone.utc).date()
            pages.land_once(spark, pages.flatten_entries(accepted), landing, snapshot_id, day)

        def apply() -> None:
            landed = pages.read_landed_snapshot(spark, landing, snapshot_id)
            wh.apply_snapshot(landed, pages.read_landed_markers(spark, landing), snapshot_id, export=False)

        log.step(f"land {snapshot_id}", land)
        log.step(f"apply {snapshot_id}", apply)
    log.step(f"export {[row[0] for row in extracts]}", wh.export_csv)
    return wh.history()


def withdraw_snapshot(
    spark: SparkSession, tables_dir: str, snapshot_id: int = 11, warehouse_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Take a faulty snapshot back out of the warehouse; returns the metric history."""
    wh, _ = stored_warehouse(spark, tables_dir, "withdraw", warehouse_dir, as_of)
    return wh.withdraw(raw_entities(spark, tables_dir), tables.read_markers(spark, tables_dir), snapshot_id)


def rename_entity_type(
    spark: SparkSession,
    tables_dir: str,
    old: str = "/person",
    new: str = "/Person",
    warehouse_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Carry a renamed entity type through the warehouse; returns the metric history."""
    wh, _ = stored_warehouse(spark, tables_dir, "rename", warehouse_dir, as_of)
    return wh.rename_type(old, new)
