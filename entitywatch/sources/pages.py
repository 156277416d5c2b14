"""Landed responses of the paged entity search: entries, flat snapshots, checks and landing.

A page can be fetched twice (same extract and page number, later fetch
time); it counts once. Each entry becomes one row. A flat snapshot has the
eight head columns as text, list columns as list text such as
``['a', 'b']`` and one text column per property name, with every '.' read
as '_'. Only the property names (a schema-sized list) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitywatch.functions.dates import is_iso_datetime
from entitywatch.functions.lists import format_list_text
from entitywatch.plans.storage import TableStore
from entitywatch.sources.tables import ENTITY_HEAD_COLUMNS, MARKER_SCHEMA, SNAPSHOT_ID

ENTRY_FIELDS = [*ENTITY_HEAD_COLUMNS, "properties"]
DATE_FIELDS = ["discoveryDate", "createdDate", "modifiedDate"]


#: Ids of fetched-again pages that are sent to every executor (8 bytes each).
MAX_BROADCAST_RETRIES = 4_000_000


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One page per (snapshot_id, page_no): the earliest fetch. Retries of a page hold the same entries.

    Retries are found from the small columns and taken out by ``page_id``, so
    that the pages with their entries stay where they were read. Only when the
    retries outgrow ``MAX_BROADCAST_RETRIES`` are the pages shuffled. Of rows
    that repeat a ``page_id``, such as a batch that was staged twice, one
    stays; only these rows move.
    """
    ids = pages.groupBy("page_id", SNAPSHOT_ID, "page_no").agg(F.min("fetched_at").alias("first"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy(SNAPSHOT_ID, "page_no").orderBy("first", "page_id")
    numbered = ids.select("page_id", "rows", F.row_number().over(order).alias("copy"))
    others = numbered.where((F.col("copy") > 1) | (F.col("rows") > 1)).select("page_id")
    if others.count() <= MAX_BROADCAST_RETRIES:
        others = F.broadcast(others)
    single = pages.join(others, "page_id", "left_anti")
    repeated = numbered.where((F.col("copy") == 1) & (F.col("rows") > 1)).select("page_id")
    if repeated.isEmpty():
        return single
    return single.unionByName(pages.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"]))


def page_entries(pages: DataFrame, *keep: str) -> DataFrame:
    """``snapshot_id, *keep`` and the nine entry fields, one row per entry of the distinct pages."""
    return distinct_pages(pages).select(SNAPSHOT_ID, *keep, F.inline("data.search.entries"))


def column_name(property_name: str) -> str:
    return property_name.replace(".", "_")


def property_names(entries: DataFrame) -> list[str]:
    """Distinct property names of the entries (names only, one small job)."""
    keys = entries.select(F.explode(F.map_keys("properties")).alias("k")).distinct()
    return sorted(r.k for r in keys.collect())


def fixed_columns() -> dict[str, str]:
    """Columns of every snapshot, by their name in lower case."""
    return {c.lower(): c for c in [SNAPSHOT_ID, "Key", *ENTITY_HEAD_COLUMNS]}


def with_one_spelling(entries: DataFrame) -> DataFrame:
    """Entries whose property names can all become columns.

    Names that differ only in case or between '.' and '_' from one entry to
    another take the first spelling; a name like a fixed column gets the
    prefix ``property.``. No single entry may hold two such names.
    """
    spellings = {folded: f"property.{name}" for folded, name in fixed_columns().items()}
    renamed = {}
    for name in property_names(entries):
        chosen = spellings.setdefault(column_name(name).lower(), name)
        if chosen != name:
            renamed[name] = chosen
    if not renamed:
        return entries
    new_names = F.create_map(*[F.lit(text) for pair in renamed.items() for text in pair])
    return entries.withColumn("properties", F.transform_keys("properties", lambda k, _: F.coalesce(new_names[k], k)))


def check_name_collisions(names: Sequence[str]) -> None:
    """Fail when two property names, or a property and a fixed column, give one column name ignoring case.

    Spark resolves column names ignoring case, and ``id`` becomes ``Key``
    when cleaned, so ``key`` and ``Name`` are rejected as well.
    """
    seen = fixed_columns()
    for name in names:
        folded = column_name(name).lower()
        if folded in seen and seen[folded] != name:
            raise ValueError(f"property names {seen[folded]!r} and {name!r} collide as columns")
        seen[folded] = name


def flatten_entries(entries: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """A flat all-text snapshot: head columns, list text, then one column per property in name order."""
    names = list(names) if names is not None else property_names(entries)
    check_name_collisions(names)
    by_column = {column_name(n): n for n in names}
    head = [
        F.col(c).alias(c) if c not in ("codes", "tags") else format_list_text(F.col(c)).alias(c)
        for c in ENTITY_HEAD_COLUMNS
    ]
    props = [F.col("properties").getItem(by_column[c]).alias(c) for c in sorted(by_column)]
    return entries.select(F.col(SNAPSHOT_ID).cast("bigint").alias(SNAPSHOT_ID), *head, *props)


def with_reasons(entries: DataFrame) -> DataFrame:
    """Entries with a ``reasons`` array naming every problem found; empty for a valid entry.

    Reasons: ``missing_id`` (NULL or ''), ``name_collision`` (two property
    names equal ignoring case once '.' is '_'), ``bad_date`` (a non-empty
    date that is not ISO-8601).
    """
    keys = F.map_keys("properties")
    folded = F.transform(keys, lambda k: F.lower(F.translate(k, ".", "_")))
    bad_date = F.lit(False)
    for c in DATE_FIELDS:
        bad_date = bad_date | (F.col(c).isNotNull() & (F.col(c) != "") & ~F.coalesce(is_iso_datetime(F.col(c)), F.lit(False)))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("missing_id")),
            F.when(F.size(F.array_distinct(folded)) < F.size(keys), F.lit("name_collision")),
            F.when(bad_date, F.lit("bad_date")),
        )
    )
    return entries.withColumn("reasons", reasons)


def entry_reasons(entries: DataFrame) -> DataFrame:
    """``snapshot_id, page_no, id, reason`` for every problem found in an entry; valid entries give none."""
    return with_reasons(entries).select(SNAPSHOT_ID, "page_no", "id", F.explode("reasons").alias("reason"))


def land_snapshot(
    spark: SparkSession,
    flat: DataFrame,
    landing_root: str,
    snapshot_id: int,
    source: str = "search-pages",
    snapshot_date: dt.date | None = None,
) -> str:
    """Write a flat snapshot as ``snapshot_id=S`` under the landing root, then its completion marker.

    The data is staged and moved in when complete; what an interrupted write
    left at its place is moved aside. A complete snapshot is never touched:
    landing it again is an error. The marker is appended last.
    """
    path, name = landed_path(landing_root, snapshot_id), f"entities/{SNAPSHOT_ID}={snapshot_id}"
    store = TableStore(spark, landing_root)
    if store.exists(f"{name}/_SUCCESS"):
        raise FileExistsError(f"snapshot {snapshot_id} has landed already")
    store.replace(name, flat.drop(SNAPSHOT_ID))
    write_marker(spark, landing_root, snapshot_id, source, snapshot_date)
    return path


def land_once(
    spark: SparkSession, flat: DataFrame, landing_root: str, snapshot_id: int, snapshot_date: dt.date | None = None
) -> None:
    """Land a snapshot; if its data is complete already, as after a stop, only write the missing marker."""
    if TableStore(spark, landing_root).exists(f"entities/{SNAPSHOT_ID}={snapshot_id}/_SUCCESS"):
        write_marker(spark, landing_root, snapshot_id, snapshot_date=snapshot_date)
    else:
        land_snapshot(spark, flat, landing_root, snapshot_id, snapshot_date=snapshot_date)


def landed_path(landing_root: str, snapshot_id: int) -> str:
    return f"{landing_root.rstrip('/')}/entities/{SNAPSHOT_ID}={snapshot_id}"


def write_marker(
    spark: SparkSession, landing_root: str, snapshot_id: int, source: str = "search-pages", snapshot_date: dt.date | None = None
) -> None:
    """Append the completion marker of a landed snapshot (dated by the UTC day of landing unless a date is given)."""
    now = dt.datetime.now(dt.timezone.utc)
    marker = spark.createDataFrame(
        [(int(snapshot_id), snapshot_date or now.date(), landed_path(landing_root, snapshot_id), now, source)], MARKER_SCHEMA
    )
    marker.write.mode("append").parquet(f"{landing_root.rstrip('/')}/markers")


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed snapshot that has a completion marker, with its ``snapshot_id`` from the folder name."""
    landed = spark.read.option("mergeSchema", True).parquet(f"{landing_root.rstrip('/')}/entities")
    complete = read_landed_markers(spark, landing_root).select(SNAPSHOT_ID).distinct()
    return landed.withColumn(SNAPSHOT_ID, F.col(SNAPSHOT_ID).cast("bigint")).join(complete, SNAPSHOT_ID, "left_semi")


def read_landed_snapshot(spark: SparkSession, landing_root: str, snapshot_id: int) -> DataFrame:
    """One landed snapshot with the columns it landed with."""
    rows = spark.read.parquet(landed_path(landing_root, snapshot_id))
    return rows.select(F.lit(snapshot_id).cast("bigint").alias(SNAPSHOT_ID), *rows.columns)


def read_landed_markers(spark: SparkSession, landing_root: str) -> DataFrame:
    return spark.read.schema(MARKER_SCHEMA).parquet(f"{landing_root.rstrip('/')}/markers")


def read_json_pages(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Landed search responses stored as JSON (one page per line, or one document per file).

    Read with the declared page schema, so a field the server adds or drops
    cannot change the column types; the result has the same columns as the
    Parquet ``search_pages`` table.
    """
    from entitywatch.sources.tables import PAGE_SCHEMA

    return spark.read.schema(PAGE_SCHEMA).option("multiLine", multiline).json(path)
