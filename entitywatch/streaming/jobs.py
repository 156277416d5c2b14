"""Structured Streaming jobs: snapshot markers and search pages processed as they arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. Output goes through ``foreachBatch``; each batch
write is idempotent (a staged replacement of a table, or an upsert keyed by
what the batch applies), so a batch that is re-run after a failure changes
nothing twice. Jobs run with ``trigger(availableNow=True)`` by default and
return their final result; pass ``trigger`` options to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitywatch.jobs.pages import FETCH_SNAPSHOT_SQL, INGEST_ENTITY_PAGES_SQL
from entitywatch.plans.storage import TableStore
from entitywatch.plans.warehouse import APPLIED, FACT_QUALITY, Warehouse
from entitywatch.session import run_dir
from entitywatch.sources import pages, tables
from entitywatch.sources.tables import SNAPSHOT_ID

# Oracle: per snapshot, first landing, marker rows and whether a greater snapshot landed first.
STREAM_SNAPSHOT_ARRIVALS_SQL = """
with a as (select snapshot_id, min(snapshot_date) d, min(landed_at) f, count(*) n from snapshot_markers group by all)
select snapshot_id, d, f::timestamp, n,
       coalesce((select min(b.f) from a b where b.snapshot_id > a.snapshot_id) < a.f, false)
from a
"""

# Oracle: entries of the distinct pages per extract and non-NULL type.
STREAM_ENTITY_COUNTS_SQL = f"""
select snapshot_id, entityType, count(*) from ({INGEST_ENTITY_PAGES_SQL})
where entityType is not null group by all
"""

# Oracle: the flat snapshots of both extracts.
STREAM_PAGE_LANDING_SQL = f"""
({FETCH_SNAPSHOT_SQL}) union all ({FETCH_SNAPSHOT_SQL.replace("snapshot_id = 12", "snapshot_id = 13")})
"""


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """A file stream over table ``name``: its folder, or the one file of that name in ``tables_dir``."""
    path = tables.table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(str(hadoop_path.getParent()))


def _run(stream_writer, checkpoint: str, trigger: dict | None) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


# -- snapshot arrivals -------------------------------------------------------


def arrival_counts(markers: DataFrame) -> DataFrame:
    """Per snapshot: its date, first landing time and marker rows (repeats included)."""
    return markers.groupBy(SNAPSHOT_ID).agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("landed_at").alias("first_landed"),
        F.count(F.lit(1)).cast("bigint").alias("markers"),
    )


def mark_late(arrivals: DataFrame) -> DataFrame:
    """``late`` = a greater snapshot id first landed strictly before this one.

    One row per snapshot, so the un-partitioned window ranks metadata only.
    """
    greater = Window.orderBy(F.col(SNAPSHOT_ID).desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_greater = F.min("first_landed").over(greater)
    return arrivals.select(
        SNAPSHOT_ID,
        "snapshot_date",
        "first_landed",
        "markers",
        F.coalesce(earliest_greater < F.col("first_landed"), F.lit(False)).alias("late"),
    )


def stream_snapshot_arrivals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None, **options
) -> DataFrame:
    """Track completion markers as they arrive: first landing, retries and late snapshots."""
    root = output_dir or run_dir(spark, "arrivals")
    store = TableStore(spark, root)
    markers = stream_table(spark, tables_dir, "snapshot_markers", tables.MARKER_SCHEMA, **options)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace("arrivals", batch)

    writer = arrival_counts(markers).writeStream.outputMode("complete").foreachBatch(write)
    _run(writer, f"{root}/_checkpoint", trigger)
    return mark_late(store.read("arrivals"))


# -- entity counts from pages -----------------------------------------------


def stream_entity_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None, **options
) -> DataFrame:
    """Running entity counts by type from search pages; a page fetched twice counts once."""
    root = output_dir or run_dir(spark, "page-counts")
    store = TableStore(spark, root)
    stream = stream_table(spark, tables_dir, "search_pages", tables.PAGE_SCHEMA, **options)
    entries = stream.dropDuplicates([SNAPSHOT_ID, "page_no"]).select(SNAPSHOT_ID, F.inline("data.search.entries"))
    counts = (
        entries.where(F.col("entityType").isNotNull())
        .groupBy(SNAPSHOT_ID, "entityType")
        .agg(F.count(F.lit(1)).cast("bigint").alias("entities"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace("entity_counts", batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{root}/_checkpoint", trigger)
    return store.read("entity_counts")


# -- snapshots applied to the warehouse -------------------------------------


def stream_snapshots(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    as_of: str = "2025-01-24",
    trigger: dict | None = None,
    **options,
) -> DataFrame:
    """Apply snapshots to the warehouse as their completion markers arrive; returns the metric history.

    Within a batch snapshots are applied in order of their first landing.
    A snapshot already applied (a repeated marker, or a batch re-run after a
    failure) is skipped. The warehouse is seeded with the stored history and
    dimensions only when it is new, so a restart continues from its state.
    """
    root = warehouse_dir or run_dir(spark, "stream-warehouse")
    wh = Warehouse(spark, root, as_of=as_of)
    if not wh.store.exists(FACT_QUALITY):
        wh.seed(
            history=tables.read_quality_history(spark, tables_dir),
            type_dim=tables.read_type_dim(spark, tables_dir),
            tag_dim=tables.read_tag_dim(spark, tables_dir),
        )
    markers = stream_table(spark, tables_dir, "snapshot_markers", tables.MARKER_SCHEMA, **options)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.groupBy(SNAPSHOT_ID).agg(F.min("landed_at").alias("first")).orderBy("first", SNAPSHOT_ID)
        applied = {r[0] for r in wh.table(APPLIED).select(SNAPSHOT_ID).collect()}
        raw = tables.read_entity_snapshots(spark, tables_dir)  # opened anew, so that files landed meanwhile are seen
        for row in arrivals.collect():
            if row[SNAPSHOT_ID] in applied:
                continue
            wh.apply_snapshot(raw, batch, row[SNAPSHOT_ID], export=False)
            applied.add(row[SNAPSHOT_ID])

    _run(markers.writeStream.foreachBatch(apply), f"{root}/_checkpoint", trigger)
    return wh.history()


# -- extracts landed from pages ---------------------------------------------


def stream_page_landing(
    spark: SparkSession, tables_dir: str, landing_dir: str | None = None, trigger: dict | None = None, **options
) -> DataFrame:
    """Land each extract as a snapshot once its final page (NULL cursor) has arrived.

    Arrived pages are kept in a staging table; an extract is landed once,
    guarded by its completion marker. Returns every landed snapshot.
    """
    root = landing_dir or run_dir(spark, "page-landing")
    staged_path = f"{root}/_pages"
    stream = stream_table(spark, tables_dir, "search_pages", tables.PAGE_SCHEMA, **options)
    store = TableStore(spark, root)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Pages are staged in one folder per extract, and only extracts whose
        # final page is in this batch are looked at, so a batch reads the pages
        # of the extracts it completes rather than every page staged so far.
        # A batch that runs again stages its pages twice; each page counts once.
        batch.write.mode("append").partitionBy(SNAPSHOT_ID).parquet(staged_path)
        finished = batch.where(F.col("data.search.cursor").isNull()).select(SNAPSHOT_ID).distinct()
        finished_ids = [r[0] for r in finished.orderBy(SNAPSHOT_ID).collect()]
        if not finished_ids:
            return
        staged = spark.read.schema(tables.PAGE_SCHEMA).parquet(staged_path)
        landed = (
            {r[0] for r in pages.read_landed_markers(spark, root).select(SNAPSHOT_ID).collect()}
            if store.exists("markers")
            else set()
        )
        for snapshot_id in finished_ids:
            if snapshot_id in landed:
                continue
            entries = pages.page_entries(staged.where(F.col(SNAPSHOT_ID) == snapshot_id))
            pages.land_once(spark, pages.flatten_entries(entries), root, snapshot_id)

    _run(stream.writeStream.foreachBatch(land), f"{root}/_checkpoint", trigger)
    columns = ["snapshot_id", *tables.ENTITY_HEAD_COLUMNS]
    if not store.exists("entities"):
        head = T.StructType([T.StructField(c, T.LongType() if c == SNAPSHOT_ID else T.StringType()) for c in columns])
        return spark.createDataFrame([], head)
    landed = pages.read_landed(spark, root)
    return landed.select(*columns, *sorted(c for c in landed.columns if c not in columns))

