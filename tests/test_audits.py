"""Audits of the stored history, metrics by source system, and the widened calendar."""

from __future__ import annotations

from compare import assert_same_rows
from pyspark.sql import functions as F

from entitywatch.functions.labels import metric_row_key
from entitywatch.jobs import audits as jobs
from entitywatch.jobs import quality, warehouse
from entitywatch.operators.audits import audit_history, reconcile_history
from entitywatch.sources.tables import QUALITY_SCHEMA

COUNT, RATIO = "entities.count", "properties.uniqueness"


def test_jobs_match_sql(spark, duck, tables_dir):
    for job, sql in [
        (jobs.audit_metric_history, jobs.AUDIT_METRIC_HISTORY_SQL),
        (jobs.reconcile_metric_history, jobs.RECONCILE_METRIC_HISTORY_SQL),
        (quality.origin_quality_metrics, quality.ORIGIN_QUALITY_METRICS_SQL),
        (warehouse.dim_date_extended, warehouse.DIM_DATE_EXTENDED_SQL),
    ]:
        assert_same_rows(job(spark, tables_dir), duck.execute(sql).fetchall())


def keyed(spark, rows):
    """Made-up metric rows with their right keys."""
    parts = [F.col(c) for c in QUALITY_SCHEMA.names[1:-1]]
    return spark.createDataFrame([("", *r) for r in rows], QUALITY_SCHEMA).withColumn("Key", metric_row_key(*parts))


def test_every_problem_is_found(spark):
    rows = [
        ("2024-01-01", "/A", None, None, COUNT, 3.0),
        ("2024-01-01", None, None, "", COUNT, 1.0),
        ("2024-01-01", None, "name", None, RATIO, 1.0),
        ("2024-01-02", "/B", None, None, COUNT, 2.5),
        ("2024-01-02", "/A", None, "T:x", COUNT, float("nan")),
        ("2024-01-02", "/A", None, None, RATIO, 0.0),
        ("2024-01-03", None, None, "T:y", "other", -1.0),
        ("2024-01-04", None, None, None, COUNT, 1.0),
    ]
    wrong = spark.createDataFrame([("key", "2024-01-05", "/A", None, None, COUNT, float(n)) for n in (1, 2, 2)], QUALITY_SCHEMA)
    dims = [spark.createDataFrame([(k, k)], f"{name} string, label string") for k, name in (("/A", "Key"), ("T:x", "Key"))]
    catalog = spark.createDataFrame([(COUNT,), (RATIO,)], "metric_key string")
    found = audit_history(keyed(spark, rows).unionByName(wrong), *dims, catalog).collect()
    assert sorted((r["Date_Key"][-1], r["problem"]) for r in found) == sorted(
        [("2", "unknown_type"), ("2", "wrong_value"), ("2", "wrong_dimensions"), ("2", "wrong_value"), ("2", "wrong_dimensions"), ("2", "wrong_value")]
        + [("3", "unknown_tag"), ("3", "unknown_metric"), ("4", "wrong_dimensions")]
        + [("5", "wrong_key"), ("5", "shared_key")] * 2
    )


def test_all_four_states(spark):
    old = keyed(spark, [("d", t, None, None, COUNT, v) for t, v in (("same", 1.0), ("same", 1.0), ("stale", 1.0), ("left", 1.0))])
    new = keyed(spark, [("d", t, None, None, COUNT, v) for t, v in (("same", 1.0 + 1e-12), ("stale", 1.1), ("new", 4.0))])
    found = reconcile_history(old, new).collect()
    assert {(r["EntityType_Key"], r["stored_value"], r["status"]) for r in found} == {
        ("same", 1.0, "same"), ("stale", 1.0, "stale"), ("left", 1.0, "left_over"), ("new", None, "missing"),
    }
    assert len(found) == 4


def test_upserted_history_is_up_to_date(spark, tables_dir, scratch_dir):
    history = warehouse.fact_data_quality(spark, tables_dir)
    current = quality.snapshot_quality_metrics(spark, tables_dir)
    assert {r["status"] for r in reconcile_history(history, current).select("status").distinct().collect()} == {"same", "left_over"}
