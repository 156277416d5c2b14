"""Clean-up steps, deletions carried to the archive, and explained metric changes."""

from __future__ import annotations

from compare import assert_same_rows, normalized
from pyspark.sql import functions as F

from entitywatch.jobs import history, records, vocabulary
from entitywatch.jobs.common import raw_entities
from entitywatch.operators import metrics
from entitywatch.operators.changes import explained_metric_changes
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.operators.origins import deleted_ids
from entitywatch.operators.vocabulary import email_repairs
from entitywatch.sources import pages

SERIES = metrics.METRIC_ROW_COLUMNS[:-1]


def test_jobs_match_sql(spark, duck, tables_dir):
    assert_same_rows(vocabulary.vocabulary_mapping_candidates(spark, tables_dir), duck.execute(vocabulary.VOCABULARY_MAPPING_CANDIDATES_SQL).fetchall())
    assert_same_rows(vocabulary.repair_invalid_emails(spark, tables_dir), duck.execute(vocabulary.REPAIR_INVALID_EMAILS_SQL).fetchall())


def test_one_repair_or_none(spark):
    # Made-up addresses: one place fits, two fit, none fits, and text that starts with the mark.
    emails = ["a@b.example", "x@example", "jo.b.example", "jo at B.example", "jo.b.b.example", "nobody", ".b.example", "jo.example", "", None]
    raw = spark.createDataFrame([(1, f"i{n}", e) for n, e in enumerate(emails)] + [(2, "i", "jo.b.example")], "snapshot_id bigint, id string, user_email string")
    found = {(r["snapshot_id"], r["email"]): r["repaired"] for r in email_repairs(raw).collect()}
    assert found == {
        (1, "jo.b.example"): None, (1, "jo at B.example"): None, (1, "jo.b.b.example"): None,
        (1, "nobody"): None, (1, ".b.example"): ".b@example", (1, "jo.example"): "jo@example", (2, "jo.b.example"): None,
    }


def test_steps_between_two_snapshots(spark):
    # Made-up rows: a leaves, b is edited, c is new and comes twice; snapshot 2 is empty.
    rows = [(1, "a", "/P", "x", ["t"]), (1, "b", "/P", "x", [""]), (3, "b", "/Q", "y", [""]), (3, "c", "/P", "y", ["u"]), (3, "c", "/P", "y", ["u"])]
    entities = spark.createDataFrame(rows, "snapshot_id bigint, Key string, entityType string, name string, tags array<string>")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in explained_metric_changes(entities).collect()}
    count, ratio = metrics.COUNT_METRIC, metrics.UNIQUENESS_METRIC
    assert found[3, "/P", None, None, count] == (2, 1, 0, 2)
    assert found[3, "/Q", None, None, count] == (0, 0, 1, 1)
    assert found[3, None, None, "t", count] == (1, 0, 0, 0)
    assert found[3, "/P", "name", None, ratio] == (0.5, 1, None, 1 / 3)
    assert {k[0] for k in found} == {3}


def test_each_row_is_measured_once_for_all_steps(spark, monkeypatch):
    """The metrics take no more rows than there are, whatever number of steps they serve; the rows are made up."""
    rows = [(s, f"k{i}", "/P", f"n{i % 7}", ["t"]) for s in (1, 2, 3) for i in range(s, 40 + s)]
    entities = spark.createDataFrame(rows, "snapshot_id bigint, Key string, entityType string, name string, tags array<string>")
    measured, measure = [], metrics.snapshot_metrics
    monkeypatch.setattr(metrics, "snapshot_metrics", lambda taken, *a, **b: measured.append(taken.count()) or measure(taken, *a, **b))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in explained_metric_changes(entities).collect()}
    assert measured == [len(rows)]
    assert found[3, "/P", None, None, metrics.COUNT_METRIC] == (40, 39, 39, 40)
    assert found[2, "/P", "name", None, metrics.UNIQUENESS_METRIC] == (7 / 40, 7 / 39, 7 / 39, 7 / 40)


def test_outer_steps_are_the_metrics_of_the_snapshots(spark, tables_dir):
    found = history.explain_metric_changes(spark, tables_dir).where("snapshot_id = 11")
    measured = metrics.snapshot_metrics(prepare_entities(raw_entities(spark, tables_dir)))
    for column, snapshot_id in (("previous", 10), ("current", 11)):
        expected = measured.where(F.col("snapshot_id") == snapshot_id).select(*SERIES, "Value")
        assert_same_rows(found.where(F.col(column) > 0).select(*SERIES, column), expected.collect())


def test_only_whole_groups_are_deleted(spark):
    # Made-up codes: a and b are one through a chain of former ids, c was alone and left.
    rows = [(1, "a", "['k1']"), (1, "x", "['k1', 'k2']"), (2, "b", "['k2']"), (1, "c", "['k3']"), (1, "d", "[]"), (2, "d", "[]"), (1, "e", "[]")]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, codes string")
    now = raw.where("snapshot_id = 2").select("id").distinct()
    assert {r["id"] for r in deleted_ids(raw, now).collect()} == {"c", "e"}


def test_purged_archive(spark, tables_dir, scratch_dir):
    raw = raw_entities(spark, tables_dir)
    purged = records.purge_deleted_entities(spark, tables_dir, f"{scratch_dir}/archive")
    assert 0 < purged.count() < raw.count() and purged.exceptAll(raw).isEmpty()
    assert normalized(purged.where("snapshot_id = 11").collect()) == normalized(raw.where("snapshot_id = 11").collect())
    purged.coalesce(1).write.parquet(f"{scratch_dir}/entity_snapshots.parquet")
    assert records.purge_deleted_entities(spark, scratch_dir, f"{scratch_dir}/again").count() == purged.count()


def test_remediation_lands_each_step(spark, tables_dir, scratch_dir):
    rows = records.remediate_snapshot(spark, tables_dir, landing_dir=scratch_dir).collect()
    loaded = metrics.snapshot_metrics(prepare_entities(raw_entities(spark, tables_dir).where("snapshot_id = 2"))).drop("snapshot_id")
    assert normalized([tuple(r)[1:] for r in rows if r["stage"] == "loaded"]) == normalized(loaded.collect())

    def value(stage, **wanted):
        return sum(r["Value"] for r in rows if r["stage"] == stage and all(r[k] == v for k, v in wanted.items()))

    invalid = {s: value(s, Tag_Key="T:Invalid Email") for s in ("mapped", "tagged", "merged", "fixed")}
    assert invalid["mapped"] < invalid["tagged"] >= invalid["merged"] > invalid["fixed"]
    sizes = {s: sum(r["Value"] for r in rows if r["stage"] == s and r["EntityType_Key"] and not r["Property_Key"]) for s in ("loaded", "tagged", "merged", "fixed")}
    assert sizes["loaded"] == sizes["tagged"] > sizes["merged"] == sizes["fixed"]
    assert {r["snapshot_id"] for r in pages.read_landed(spark, scratch_dir).select("snapshot_id").distinct().collect()} == set(range(12, 17))
