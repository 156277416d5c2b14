"""Streaming jobs: results after a stop and a restart equal the batch results."""

from __future__ import annotations

import os
import tempfile

from compare import normalized
from pyspark.sql import functions as F

from entitywatch.jobs import pages as page_jobs
from entitywatch.jobs import warehouse
from entitywatch.streaming import jobs
from entitywatch.sources import tables

LINKED = ["entity_snapshots", "quality_history", "type_dim", "tag_dim", "metric_catalog"]


def _split_tables(spark, tables_dir, name, order, parts):
    """A tables folder whose ``name`` is a folder of files in ``order``, written one by one."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for other in LINKED:
        os.symlink(tables.table_path(tables_dir, other), tables.table_path(root, other))
    rows = spark.read.parquet(tables.table_path(tables_dir, name)).orderBy(*order).collect()
    schema = spark.read.parquet(tables.table_path(tables_dir, name)).schema
    chunk = (len(rows) + parts - 1) // parts
    chunks = [rows[i : i + chunk] for i in range(0, len(rows), chunk)]
    return root, schema, chunks


def _write_part(spark, root, name, schema, rows, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(tables.table_path(root, name))


def test_snapshot_arrivals_survive_restart(spark, duck, tables_dir, scratch_dir):
    root, schema, chunks = _split_tables(spark, tables_dir, "snapshot_markers", ["landed_at"], 5)
    for i, rows in enumerate(chunks[:2]):
        _write_part(spark, root, "snapshot_markers", schema, rows, i)
    jobs.stream_snapshot_arrivals(spark, root, output_dir=scratch_dir, maxFilesPerTrigger=1)
    for i, rows in enumerate(chunks[2:], start=2):
        _write_part(spark, root, "snapshot_markers", schema, rows, i)
    got = jobs.stream_snapshot_arrivals(spark, root, output_dir=scratch_dir, maxFilesPerTrigger=1)
    want = duck.execute(
        """
        with a as (select snapshot_id, min(snapshot_date) d, min(landed_at) f, count(*) n
                   from snapshot_markers group by all)
        select snapshot_id, d, f::timestamp, n,
               coalesce((select min(b.f) from a b where b.snapshot_id > a.snapshot_id) < a.f, false)
        from a
        """
    ).fetchall()
    assert normalized(got.collect()) == normalized(want)
    late = {r.snapshot_id for r in got.where("late").collect()}
    assert 7 in late


def test_entity_counts_from_pages_survive_restart(spark, duck, tables_dir, scratch_dir):
    root, schema, chunks = _split_tables(spark, tables_dir, "search_pages", ["fetched_at"], 4)
    _write_part(spark, root, "search_pages", schema, chunks[0], 0)
    jobs.stream_entity_counts(spark, root, output_dir=scratch_dir, maxFilesPerTrigger=1)
    for i, rows in enumerate(chunks[1:], start=1):
        _write_part(spark, root, "search_pages", schema, rows, i)
    got = jobs.stream_entity_counts(spark, root, output_dir=scratch_dir, maxFilesPerTrigger=1)
    want = duck.execute(
        f"select snapshot_id, entityType, count(*) from ({page_jobs.INGEST_ENTITY_PAGES_SQL}) "
        "where entityType is not null group by all"
    ).fetchall()
    assert normalized(got.collect()) == normalized(want)


def test_page_landing_survives_restart(spark, duck, tables_dir, scratch_dir):
    root, schema, chunks = _split_tables(spark, tables_dir, "search_pages", ["fetched_at"], 3)
    _write_part(spark, root, "search_pages", schema, chunks[0], 0)
    jobs.stream_page_landing(spark, root, landing_dir=scratch_dir, maxFilesPerTrigger=1)
    for i, rows in enumerate(chunks[1:], start=1):
        _write_part(spark, root, "search_pages", schema, rows, i)
    got = jobs.stream_page_landing(spark, root, landing_dir=scratch_dir, maxFilesPerTrigger=1)
    want = []
    for snapshot_id in (12, 13):
        want += duck.execute(page_jobs.FETCH_SNAPSHOT_SQL.replace("snapshot_id = 12", f"snapshot_id = {snapshot_id}")).fetchall()
    assert normalized(got.collect()) == normalized(want)
    markers = spark.read.parquet(f"{scratch_dir}/markers")
    assert sorted(r.snapshot_id for r in markers.collect()) == [12, 13]


def test_stream_snapshots_survive_restart_and_match_batch(spark, tables_dir, scratch_dir):
    root, schema, chunks = _split_tables(spark, tables_dir, "snapshot_markers", ["landed_at"], 3)
    _write_part(spark, root, "snapshot_markers", schema, chunks[0], 0)
    jobs.stream_snapshots(spark, root, warehouse_dir=f"{scratch_dir}/stream", maxFilesPerTrigger=1)
    for i, rows in enumerate(chunks[1:], start=1):
        _write_part(spark, root, "snapshot_markers", schema, rows, i)
    got = jobs.stream_snapshots(spark, root, warehouse_dir=f"{scratch_dir}/stream", maxFilesPerTrigger=1)
    want = warehouse.fact_data_quality(spark, tables_dir, warehouse_dir=f"{scratch_dir}/batch")
    assert normalized(got.collect()) == normalized(want.collect())
    fact = spark.read.parquet(f"{scratch_dir}/stream/Fact_Entities")
    raw = tables.read_entity_snapshots(spark, tables_dir)
    assert fact.count() == raw.where(F.col("snapshot_id") == 11).count()
