"""Jobs over the landed search pages: typed entries, flat snapshots landed by number, entry checks.

Jobs that land data take ``landing_dir``; by default each run gets a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import DEFAULT_AS_OF
from entitywatch.operators import metrics
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.operators.numbering import with_positions
from entitywatch.session import run_dir
from entitywatch.sources import pages, tables
from entitywatch.sources.tables import SNAPSHOT_ID

_LIST = "case when {c} is null then null else '[' || array_to_string(list_transform({c}, lambda x: '''' || x || ''''), ', ') || ']' end"
_PAGES = """p as (select * from (select *, row_number() over (partition by snapshot_id, page_no order by fetched_at, page_id) as rn
                         from search_pages) where rn = 1)"""
_PROPERTY_NAMES = ["organization.address", "organization.industry", "organization.name", "organization.website",
                   "person.email", "person.lastName", "user.email", "user.firstName", "user.jobTitle",
                   "user.lastName", "user.notes", "user.phoneNumber"]

# Oracle: one typed row per entry of the distinct pages.
INGEST_ENTITY_PAGES_SQL = f"""
with {_PAGES}, e as (select snapshot_id, unnest(data.search.entries) as e from p)
select snapshot_id, e.id, e.name, e.entityType, e.discoveryDate, e.createdDate, e.modifiedDate,
       e.codes, e.tags, e.properties from e
"""

# Oracle: the flat all-text snapshot of extract 12.
FETCH_SNAPSHOT_SQL = f"""
with {_PAGES}, e as (select snapshot_id, unnest(data.search.entries) as e from p where snapshot_id = 12)
select snapshot_id, e.id, e.name, e.entityType, e.discoveryDate, e.createdDate, e.modifiedDate,
       {_LIST.format(c="e.codes")}, {_LIST.format(c="e.tags")},
       {", ".join(f"e.properties['{n}'] as {n.replace('.', '_')}" for n in _PROPERTY_NAMES)}
from e
"""


def ingest_entity_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per entry of the distinct pages, native arrays and the property map kept."""
    return pages.page_entries(tables.read_search_pages(spark, tables_dir))


def fetch_snapshot(
    spark: SparkSession,
    tables_dir: str,
    snapshot_id: int = 12,
    landing_dir: str | None = None,
    order_by_id: bool = False,
) -> DataFrame:
    """Flatten one extract's pages to an all-text snapshot, land it under its number and read it back.

    ``order_by_id`` writes the rows sorted by id (a range-partitioned sort),
    as the search returns them.
    """
    landing = landing_dir or run_dir(spark, "landing")
    entries = pages.page_entries(tables.read_search_pages(spark, tables_dir).where(F.col(SNAPSHOT_ID) == snapshot_id))
    flat = pages.flatten_entries(entries)
    if order_by_id:
        flat = flat.orderBy("id")
    pages.land_snapshot(spark, flat, landing, snapshot_id)
    landed = pages.read_landed(spark, landing).where(F.col(SNAPSHOT_ID) == snapshot_id)
    return landed.select(*flat.columns)


def extract_quality_metrics(
    spark: SparkSession, tables_dir: str, snapshot_id: int = 12, date_key: str | None = None
) -> DataFrame:
    """Keyed quality metrics of one extract, straight from its pages, before it is landed.

    All rows carry ``date_key`` (``YYYY-MM-DD``); by default that is the UTC
    day on which the extract's last page was fetched. An extract without
    pages gives no row.
    """
    extract = tables.read_search_pages(spark, tables_dir).where(F.col(SNAPSHOT_ID) == snapshot_id)
    if date_key is None:
        last = extract.agg(F.max(F.unix_seconds("fetched_at"))).first()[0]
        date_key = dt.datetime.fromtimestamp(last or 0, dt.timezone.utc).date().isoformat()
    entities = prepare_entities(pages.flatten_entries(pages.page_entries(extract)))
    return metrics.stamp_metrics(metrics.snapshot_metrics(entities), date_key)


def stamp_metric_date(
    spark: SparkSession, tables_dir: str, snapshot_id: int = 13, metric_date: str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Measure one extract under a given date before it is landed; None is the UTC day of the run.

    Entries are measured whatever their own dates say, readable or not.
    """
    extract = tables.read_search_pages(spark, tables_dir).where(F.col(SNAPSHOT_ID) == snapshot_id)
    entities = prepare_entities(pages.flatten_entries(pages.page_entries(extract)), on_invalid_date="null")
    date_key = metric_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    return metrics.stamp_metrics(metrics.snapshot_metrics(entities), str(date_key))


def order_entities(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Every extract in ascending order of ids, each row with its ``position``, and landed in that order."""
    landing = landing_dir or run_dir(spark, "ordered-landing")
    flat = pages.flatten_entries(pages.page_entries(tables.read_search_pages(spark, tables_dir)))
    placed = with_positions(flat, [SNAPSHOT_ID], ["id"])
    for (snapshot,) in placed.select(SNAPSHOT_ID).distinct().orderBy(SNAPSHOT_ID).collect():
        in_order = placed.where(F.col(SNAPSHOT_ID) == snapshot).orderBy("position")
        pages.land_snapshot(spark, in_order.drop("position"), landing, snapshot)
    return placed.select(SNAPSHOT_ID, "position", *flat.columns[1:])


def page_entry_checks(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Problems found in page entries; rejected entries go to a quarantine table, the rest are landed.

    Returns the problems: one row per (entry, reason).
    """
    landing = landing_dir or run_dir(spark, "checked-landing")
    entries = pages.page_entries(tables.read_search_pages(spark, tables_dir), "page_no")
    checked = pages.with_reasons(entries)
    checked.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{landing}/quarantine")
    accepted = pages.with_one_spelling(checked.where(F.size("reasons") == 0).drop("reasons", "page_no"))
    flat = pages.flatten_entries(accepted)
    for (snapshot,) in accepted.select(SNAPSHOT_ID).distinct().orderBy(SNAPSHOT_ID).collect():
        pages.land_snapshot(spark, flat.where(F.col(SNAPSHOT_ID) == snapshot), landing, snapshot)
    quarantine = spark.read.parquet(f"{landing}/quarantine")
    return quarantine.select(SNAPSHOT_ID, "page_no", "id", F.explode("reasons").alias("reason"))
