"""The quality warehouse: rebuild, fold, replay, merges, upserts, staged writes and CSV export."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, normalized
from pyspark.sql import functions as F

from entitywatch.jobs import quality, warehouse
from entitywatch.plans import star
from entitywatch.plans.storage import TableStore
from entitywatch.plans.warehouse import DIM_ENTITY_TYPE, DIM_METRIC, DIM_TAG, FACT_ENTITIES, Warehouse
from entitywatch.sources import tables


def test_fact_data_quality_matches_sql(spark, duck, tables_dir, scratch_dir):
    got = warehouse.fact_data_quality(spark, tables_dir, warehouse_dir=scratch_dir)
    assert_same_rows(got, duck.execute(warehouse.FACT_DATA_QUALITY_SQL).fetchall())
    assert got.count() == got.select("Key").distinct().count()


def test_dim_metric_matches_sql(spark, duck, tables_dir, scratch_dir):
    got = warehouse.dim_metric(spark, tables_dir, warehouse_dir=scratch_dir)
    assert_same_rows(got, duck.execute(warehouse.DIM_METRIC_SQL).fetchall())
    labels = {r.Key: r.Metric for r in got.collect()}
    assert labels["entities.count"] == "Entities Count"
    assert labels["null_rate.p95x"] == "Null_Rate P95X"


def test_dim_entity_type_matches_sql(spark, duck, tables_dir, scratch_dir):
    got = warehouse.dim_entity_type(spark, tables_dir, warehouse_dir=scratch_dir)
    assert_same_rows(got, duck.execute(warehouse.DIM_ENTITY_TYPE_SQL).fetchall())


def test_rebuild_returns_snapshot_metrics_and_writes_seven_tables(spark, tables_dir, scratch_dir):
    history = warehouse.rebuild_warehouse(spark, tables_dir, warehouse_dir=scratch_dir)
    assert normalized(history.collect()) == normalized(quality.snapshot_quality_metrics(spark, tables_dir).collect())
    wh = Warehouse(spark, scratch_dir)
    fact = wh.table(FACT_ENTITIES)
    assert fact.columns[0] == "Key"
    raw = tables.read_entity_snapshots(spark, tables_dir)
    assert fact.count() == raw.where("snapshot_id = 11").count()
    bridge_rows = wh.table("Bridge_Entities_Tags").count()
    tag_total = history.where("Tag_Key <> '' and Date_Key = '2025-01-20'").agg(F.sum("Value")).first()[0]
    assert bridge_rows == tag_total
    assert wh.table("Dim_Date").count() in (2191, 2192)
    for name in ["Fact_Entities", "Bridge_Entities_Tags", "Dim_EntityType", "Dim_Tag", "Dim_Date", "Dim_Metric",
                 "Fact_DataQuality"]:
        assert os.path.isdir(os.path.join(scratch_dir, "csv", name))


def test_replay_equals_fact_data_quality_and_dimensions(spark, tables_dir, scratch_dir):
    replayed = warehouse.replay_snapshot_series(spark, tables_dir, warehouse_dir=f"{scratch_dir}/replay")
    upserted = warehouse.fact_data_quality(spark, tables_dir, warehouse_dir=f"{scratch_dir}/upsert")
    assert normalized(replayed.collect()) == normalized(upserted.collect())
    wh = Warehouse(spark, f"{scratch_dir}/replay")
    assert normalized(wh.table(DIM_ENTITY_TYPE).collect()) == normalized(
        warehouse.dim_entity_type(spark, tables_dir, warehouse_dir=f"{scratch_dir}/types").collect()
    )
    assert normalized(wh.table(DIM_TAG).collect()) == normalized(
        warehouse.dim_tag(spark, tables_dir, warehouse_dir=f"{scratch_dir}/tags").collect()
    )
    assert normalized(wh.table(DIM_METRIC).collect()) == normalized(
        warehouse.dim_metric(spark, tables_dir, warehouse_dir=f"{scratch_dir}/metrics").collect()
    )
    raw = tables.read_entity_snapshots(spark, tables_dir)
    assert wh.table(FACT_ENTITIES).count() == raw.where("snapshot_id = 11").count()


def test_apply_twice_is_idempotent_and_late_snapshot_keeps_current_state(spark, tables_dir, scratch_dir):
    raw = tables.read_entity_snapshots(spark, tables_dir)
    markers = tables.read_markers(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir)
    wh.apply_snapshot(raw, markers, 9, export=False)
    first = normalized(wh.history().collect())
    dims = normalized(wh.table(DIM_TAG).collect())
    wh.apply_snapshot(raw, markers, 9, export=False)
    assert normalized(wh.history().collect()) == first
    assert normalized(wh.table(DIM_TAG).collect()) == dims
    current = normalized(wh.table(FACT_ENTITIES).collect())
    wh.apply_snapshot(raw, markers, 7, export=False)
    assert normalized(wh.table(FACT_ENTITIES).collect()) == current
    assert wh.history().where("Date_Key = '2025-01-15'").count() > 0


def test_failed_write_leaves_previous_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(5))

    def broken(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("made-up failure after a partial write")

    with pytest.raises(RuntimeError):
        store.replace_with("t", broken)
    assert store.read("t").count() == 5


def test_merge_dimension_is_idempotent_and_keeps_two_labels(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    # Made-up dimension rows: one key with two labels.
    rows = spark.createDataFrame(
        [("/Organization/Unit", "Organization Unit"), ("/Organization/Unit", "Org Unit")], tables.TYPE_DIM_SCHEMA
    )
    store.merge_dimension("d", rows, tables.TYPE_DIM_SCHEMA)
    store.merge_dimension("d", rows, tables.TYPE_DIM_SCHEMA)
    assert store.read("d").count() == 2


def test_export_csv_round_trip(spark, tables_dir, scratch_dir):
    report = {r.table: r for r in warehouse.export_warehouse_csv(spark, tables_dir, warehouse_dir=scratch_dir).collect()}
    assert set(report) == set(star_tables := [
        "Fact_Entities", "Bridge_Entities_Tags", "Dim_EntityType", "Dim_Tag", "Dim_Date", "Dim_Metric", "Fact_DataQuality"
    ])
    wh = Warehouse(spark, scratch_dir)
    for name in star_tables:
        back = spark.read.option("header", True).option("escape", '"').csv(wh.csv_path(name))
        assert back.count() == report[name].rows == wh.table(name).count()
        assert ",".join(back.columns) == report[name].header == ",".join(wh.table(name).columns)
    back = spark.read.option("header", True).option("escape", '"').csv(wh.csv_path("Fact_Entities"))
    assert back.where(F.col("tags").startswith('["')).count() > 0


def test_labels(spark):
    # Made-up keys.
    df = spark.createDataFrame([("/Organization/Unit", "T:NOT:Checked", "null_rate.p95x")], "t string, g string, m string")
    from entitywatch.functions.labels import entity_type_label, metric_label, tag_label

    row = df.select(entity_type_label(F.col("t")), tag_label(F.col("g")), metric_label(F.col("m"))).first()
    assert tuple(row) == ("Organization Unit", "NOChecked", "Null_Rate P95X")
    assert star.calendar_bounds("2025-01-24")[0].isoformat() == "2020-01-01"


STAR_CASES = [
    "fact_entities",
    "bridge_entities_tags",
    "dim_tag",
    "dim_property",
    "dim_metric_extended",
    "entities_with_tags",
    "entity_calendar_roles",
    "dates_outside_calendar",
    "entities_by_discovery_month",
    "orphan_dimension_members",
    "labeled_metric_history",
    "dimension_label_conflicts",
]


@pytest.mark.parametrize("name", STAR_CASES)
def test_star_queries_match_sql(spark, duck, tables_dir, scratch_dir, name):
    job = getattr(warehouse, name)
    takes_dir = "warehouse_dir" in job.__code__.co_varnames
    got = job(spark, tables_dir, warehouse_dir=scratch_dir) if takes_dir else job(spark, tables_dir)
    assert_same_rows(got, duck.execute(getattr(warehouse, f"{name.upper()}_SQL")).fetchall())


def test_upsert_twice_gives_the_same_table(spark, tables_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    stored = tables.read_quality_history(spark, tables_dir)
    store.replace("h", stored)
    new_rows = quality.snapshot_quality_metrics(spark, tables_dir)
    store.upsert("h", new_rows, tables.QUALITY_SCHEMA)
    once = normalized(store.read("h", tables.QUALITY_SCHEMA).collect())
    store.upsert("h", new_rows, tables.QUALITY_SCHEMA)
    assert normalized(store.read("h", tables.QUALITY_SCHEMA).collect()) == once
    keys = [row[0] for row in once]
    assert len(keys) == len(set(keys))


def test_merge_collapses_stored_repeats_and_skips_no_op(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    # Made-up dimension rows: one key stored twice, one NULL key.
    stored = spark.createDataFrame([("/A", "A"), ("/A", "A"), (None, None)], tables.TYPE_DIM_SCHEMA)
    store.replace("d", stored)
    store.merge_dimension("d", spark.createDataFrame([(None, None)], tables.TYPE_DIM_SCHEMA), tables.TYPE_DIM_SCHEMA)
    assert sorted(map(tuple, store.read("d").collect()), key=str) == [("/A", "A"), (None, None)]
    before = os.listdir(store.path("d"))
    store.merge_dimension("d", spark.createDataFrame([("/A", "A")], tables.TYPE_DIM_SCHEMA), tables.TYPE_DIM_SCHEMA)
    assert os.listdir(store.path("d")) == before


def test_only_versions_written_in_this_run_are_dropped(spark, scratch_dir):
    earlier = TableStore(spark, scratch_dir)
    earlier.replace("t", spark.range(1))
    store = TableStore(spark, scratch_dir)
    for n in range(2, 5):
        store.replace("t", spark.range(n))
    assert store.read("t").count() == 4
    kept = os.listdir(os.path.join(scratch_dir, "_replaced"))
    assert len(kept) == 1
    assert spark.read.parquet(os.path.join(scratch_dir, "_replaced", kept[0])).count() == 1
