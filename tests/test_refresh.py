"""Jobs that change a stored warehouse, stopped and run again; and readers that come during a table swap."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, normalized
from pyspark.sql import functions as F

from entitywatch.jobs import pages as page_jobs
from entitywatch.jobs import refresh, warehouse
from entitywatch.jobs.common import raw_entities
from entitywatch.plans.storage import TableStore
from entitywatch.plans.warehouse import DIM_ENTITY_TYPE, FACT_ENTITIES, WAREHOUSE_TABLES, Warehouse
from entitywatch.sources import pages, tables
from entitywatch.streaming import jobs as streams


class Stopped(Exception):
    """Stands for a job that was ended from outside."""


def contents(wh: Warehouse) -> dict:
    return {name: normalized(wh.table(name).collect()) for name in WAREHOUSE_TABLES}


def test_folding_the_series_equals_replaying_it(spark, small_dir, scratch_dir):
    wh, _ = refresh.stored_warehouse(spark, small_dir, "test", f"{scratch_dir}/folded", "2025-01-24")
    warehouse.replay_snapshot_series(spark, small_dir, warehouse_dir=f"{scratch_dir}/replayed")
    assert contents(wh) == contents(Warehouse(spark, f"{scratch_dir}/replayed"))


def test_refresh_resumes_at_any_step(spark, small_dir, scratch_dir, monkeypatch):
    whole = refresh.refresh_warehouse_from_pages(spark, small_dir, f"{scratch_dir}/whole")
    expected = contents(Warehouse(spark, f"{scratch_dir}/whole"))
    assert {r["Date_Key"] for r in whole.collect()} > {r["Date_Key"] for r in warehouse.fact_data_quality(spark, small_dir).collect()}

    original = TableStore.append
    stops = iter(range(100))

    def append(self, name, rows):
        """Stop before each third step is logged, when its work is done."""
        if name == "_Run_Log" and next(stops) % 3 == 1:
            raise Stopped
        original(self, name, rows)

    monkeypatch.setattr(TableStore, "append", append)
    stopped = 0
    while True:
        try:
            refresh.refresh_warehouse_from_pages(spark, small_dir, f"{scratch_dir}/parts")
            break
        except Stopped:
            stopped += 1
    assert stopped > 2
    assert contents(Warehouse(spark, f"{scratch_dir}/parts")) == expected
    refresh.refresh_warehouse_from_pages(spark, small_dir, f"{scratch_dir}/parts")
    assert contents(Warehouse(spark, f"{scratch_dir}/parts")) == expected


def test_withdraw_twice_and_apply_again(spark, small_dir, scratch_dir):
    wh, _ = refresh.stored_warehouse(spark, small_dir, "test", scratch_dir, "2025-01-24")
    before = contents(wh)
    refresh.withdraw_snapshot(spark, small_dir, warehouse_dir=scratch_dir)
    once = contents(wh)
    raw = raw_entities(spark, small_dir)
    assert len(once[FACT_ENTITIES]) == raw.where("snapshot_id = 10").count()
    refresh.withdraw_snapshot(spark, small_dir, warehouse_dir=scratch_dir)
    assert contents(wh) == once != before
    wh.apply_snapshot(raw, tables.read_markers(spark, small_dir), 11, export=False)
    assert contents(wh) == before


def test_withdrawn_and_renamed_histories_match_sql(spark, duck, tables_dir, scratch_dir):
    assert_same_rows(refresh.withdraw_snapshot(spark, tables_dir), duck.execute(refresh.WITHDRAW_SNAPSHOT_SQL).fetchall())
    got = refresh.rename_entity_type(spark, tables_dir, warehouse_dir=scratch_dir)
    assert_same_rows(got, duck.execute(refresh.RENAME_ENTITY_TYPE_SQL).fetchall())
    wh = Warehouse(spark, scratch_dir)
    before = contents(wh)
    assert wh.table(FACT_ENTITIES).where("entityType = '/person'").isEmpty()
    refresh.rename_entity_type(spark, tables_dir, warehouse_dir=scratch_dir)
    assert contents(wh) == before


def test_new_name_joins_the_dimension(spark, small_dir, scratch_dir):
    refresh.rename_entity_type(spark, small_dir, "/Person", "/Natural/Person", warehouse_dir=scratch_dir)
    members = {r["Key"]: r["EntityType"] for r in Warehouse(spark, scratch_dir).table(DIM_ENTITY_TYPE).collect()}
    assert members["/Natural/Person"] == "Natural Person" and "/Person" in members


def test_reader_during_a_swap_changes_nothing(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3))
    seen = []

    class Renames:
        """A file system whose table is opened by another reader after each rename."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, source, target):
            done = self.fs.rename(source, target)
            seen.append(TableStore(spark, scratch_dir).read("t").count())
            return done

    store._fs = Renames(store._fs)
    store.replace("t", spark.range(10))
    assert seen == [3, 10]
    assert store.read("t").count() == 10


def test_stop_after_staging_loses_no_extract(spark, duck, tables_dir, scratch_dir, monkeypatch):
    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(pages, "land_snapshot", stop)
        with pytest.raises(Exception, match="Stopped"):
            streams.stream_page_landing(spark, tables_dir, landing_dir=scratch_dir)
    got = streams.stream_page_landing(spark, tables_dir, landing_dir=scratch_dir)
    assert_same_rows(got, duck.execute(streams.STREAM_PAGE_LANDING_SQL).fetchall())


def test_page_rows_with_one_id_count_once(spark, tables_dir):
    every = tables.read_search_pages(spark, tables_dir)
    assert pages.page_entries(every.unionByName(every.where("page_id % 3 = 0"))).count() == pages.page_entries(every).count()


def test_extracts_land_in_order(spark, tables_dir, scratch_dir):
    placed = page_jobs.order_entities(spark, tables_dir, landing_dir=scratch_dir)
    for (snapshot_id,) in placed.select("snapshot_id").distinct().collect():
        rows = placed.where(F.col("snapshot_id") == snapshot_id).orderBy("position").select("position", "id").collect()
        assert [r["position"] for r in rows] == list(range(len(rows)))
        assert [r["id"] for r in rows] == sorted(r["id"] for r in rows)
        fetched = page_jobs.fetch_snapshot(spark, tables_dir, snapshot_id)
        assert_same_rows(placed.where(F.col("snapshot_id") == snapshot_id).select(*fetched.columns), fetched.collect())
        files = spark.read.parquet(pages.landed_path(scratch_dir, snapshot_id)).select("id", F.input_file_name().alias("file")).collect()
        assert [r["id"] for r in sorted(files, key=lambda r: r["file"])] == [r["id"] for r in rows]


def test_another_metric_date_changes_only_date_and_key(spark, tables_dir):
    given, other = (page_jobs.stamp_metric_date(spark, tables_dir, metric_date=day).drop("Key") for day in ("2025-01-24", "2030-12-31"))
    assert normalized(given.drop("Date_Key").collect()) == normalized(other.drop("Date_Key").collect())
    assert {r["Date_Key"] for r in other.collect()} == {"2030-12-31"}
    entries = page_jobs.ingest_entity_pages(spark, tables_dir).where("snapshot_id = 13 and entityType is not null").count()
    assert given.where("EntityType_Key is not null and Property_Key is null").agg(F.sum("Value")).first()[0] == entries
