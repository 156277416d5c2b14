"""Physical plans: no Python in the core metrics, scans that do not multiply, top-k limited early,
and results that do not depend on partitioning or the session time zone."""

from __future__ import annotations

from compare import normalized
from pyspark.sql import functions as F

from entitywatch.jobs import profile, quality
from entitywatch.operators import metrics
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_metrics_stay_in_the_jvm(spark, tables_dir):
    plan = _plan(quality.snapshot_quality_metrics(spark, tables_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Expand" in plan


def test_scan_count_does_not_grow_with_properties(spark, tables_dir):
    entities = prepare_entities(tables.read_entity_snapshots(spark, tables_dir))
    few = ["Key", "name", "user_email"]
    many = [c for c in entities.columns if c not in metrics.NOT_PROFILED_COLUMNS and c != "snapshot_id"]
    exclude_many = [c for c in entities.columns if c not in few]
    plan_few = _plan(metrics.property_cardinality(entities, exclude_many))
    plan_many = _plan(metrics.property_cardinality(entities))
    assert len(many) > len(few)
    assert plan_few.count("FileScan") == plan_many.count("FileScan") == 1


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(quality.count_entities_by_type(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(entityType)" in plan
    assert "ReadSchema: struct<snapshot_id:bigint,entityType:string>" in plan


def test_top_values_limit_each_group_before_the_shuffle(spark, tables_dir):
    assert "WindowGroupLimit" in _plan(profile.top_property_values(spark, tables_dir))


def test_results_do_not_depend_on_partitions_or_time_zone(spark, tables_dir):
    before = normalized(quality.snapshot_quality_metrics(spark, tables_dir).collect())
    cleaned = normalized(quality.clean_snapshot_series(spark, tables_dir).select("Key", "createdDate").collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert normalized(quality.snapshot_quality_metrics(spark, tables_dir).collect()) == before
        again = quality.clean_snapshot_series(spark, tables_dir).select("Key", "createdDate")
        assert normalized(again.collect()) == cleaned
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_hot_tag_on_a_third_of_rows_counts_exactly(spark):
    # Made-up rows: one tag on a third of all rows, spread over many partitions.
    rows = [(1, f"id{i}", "['T:Hot']" if i % 3 == 0 else f"['T:t{i % 50}']") for i in range(30000)]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, tags string").repartition(13)
    counts = metrics.count_entities_by_tag(prepare_entities(raw))
    got = {r.Tag_Key: r.Value for r in counts.collect()}
    assert got["T:Hot"] == 10000
    assert sum(got.values()) == 30000
    assert counts.where(F.col("Tag_Key").startswith("T:t")).count() == 50
