"""Search pages: typed entries, flat snapshots, landing and entry checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from entitywatch.jobs import pages as page_jobs
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.plans.warehouse import keyed_metric_rows
from entitywatch.sources import pages, tables


def test_ingest_matches_sql(spark, duck, tables_dir):
    got = page_jobs.ingest_entity_pages(spark, tables_dir).withColumn(
        "properties", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("properties"))))
    )
    want = duck.execute(
        f"select * exclude (properties), to_json(map_from_entries(list_sort(map_entries(properties)))) "
        f"from ({page_jobs.INGEST_ENTITY_PAGES_SQL})"
    ).fetchall()
    assert_same_rows(got, want)


def test_fetch_snapshot_matches_sql_and_lands_once(spark, duck, tables_dir, scratch_dir):
    got = page_jobs.fetch_snapshot(spark, tables_dir, 12, landing_dir=scratch_dir)
    assert got.columns[:9] == ["snapshot_id", *tables.ENTITY_HEAD_COLUMNS]
    assert_same_rows(got, duck.execute(page_jobs.FETCH_SNAPSHOT_SQL).fetchall())
    markers = pages.read_landed_markers(spark, scratch_dir).collect()
    assert [m.snapshot_id for m in markers] == [12]
    with pytest.raises(Exception):
        page_jobs.fetch_snapshot(spark, tables_dir, 12, landing_dir=scratch_dir)
    assert pages.read_landed(spark, scratch_dir).count() == got.count()


def test_colliding_property_names_fail(spark):
    with pytest.raises(ValueError):
        pages.check_name_collisions(["user.email", "User_email"])
    pages.check_name_collisions(["user.email", "user.firstName"])


def test_entry_reasons_on_made_up_entries(spark):
    # Made-up entries: a missing id, colliding property names, a junk date and a valid one.
    rows = [
        (12, 0, None, "2024-01-01", "", None, {"a": "1"}),
        (12, 0, "x1", "2024-01-01T10:00:00Z", "2024-01-02", "2024-01-03", {"user.email": "a", "User_Email": "b"}),
        (12, 1, "x2", "n/a", "2024-01-02T23:59:59.9999999-05:00", "2024-01-03", {}),
        (12, 1, "x3", "2024-01-01T10:00:00.123456+02:00", "", None, {"user.email": "a"}),
    ]
    df = spark.createDataFrame(
        rows,
        "snapshot_id bigint, page_no int, id string, discoveryDate string, createdDate string, "
        "modifiedDate string, properties map<string,string>",
    )
    got = sorted((r.id or "", r.reason) for r in pages.entry_reasons(df).collect())
    assert got == [("", "missing_id"), ("x1", "name_collision"), ("x2", "bad_date")]


def test_page_entry_checks_land_only_valid_entries(spark, tables_dir, scratch_dir):
    reasons = page_jobs.page_entry_checks(spark, tables_dir, landing_dir=scratch_dir)
    bad = {(r.snapshot_id, r.id) for r in reasons.collect()}
    assert bad
    landed = pages.read_landed(spark, scratch_dir)
    entries = page_jobs.ingest_entity_pages(spark, tables_dir)
    assert landed.count() + spark.read.parquet(f"{scratch_dir}/quarantine").count() == entries.count()


def _made_up_pages(spark, *properties: dict):
    """One page of made-up entries, one for each map of properties, fetched twice."""
    entries = [(f"e{i}", "A", "/Person", None, None, None, [], [], held) for i, held in enumerate(properties)]
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(n, 12, 0, at + dt.timedelta(hours=n), ((len(entries), None, entries),)) for n in (1, 2)]
    return spark.createDataFrame(rows, tables.PAGE_SCHEMA)


def test_names_that_differ_in_case_between_entries_do_not_stop_the_checks(spark, scratch_dir):
    made_up = _made_up_pages(spark, {"user.email": "a"}, {"User.Email": "b"}, {"name": "c"}, {"x.y": "d", "X_y": "e"})
    made_up.write.parquet(f"{scratch_dir}/search_pages.parquet")
    reasons = page_jobs.page_entry_checks(spark, scratch_dir, landing_dir=f"{scratch_dir}/landing")
    assert [(r.id, r.reason) for r in reasons.collect()] == [("e3", "name_collision")]
    landed = {r.id: r for r in pages.read_landed(spark, f"{scratch_dir}/landing").collect()}
    assert [landed["e0"].User_Email, landed["e1"].User_Email, landed["e2"].property_name] == ["a", "b", "c"]


def test_retried_pages_count_once_without_moving_page_contents(spark, tables_dir):
    assert pages.page_entries(_made_up_pages(spark, {"a": "1"}, {"a": "2"})).count() == 2
    lines = page_jobs.ingest_entity_pages(spark, tables_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    joined = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    assert all("Exchange" not in line for line in lines[:joined]) and "LeftAnti" in lines[joined]


def test_extract_can_land_ordered_by_id(spark, tables_dir, scratch_dir):
    page_jobs.fetch_snapshot(spark, tables_dir, 12, landing_dir=scratch_dir, order_by_id=True)
    landed = spark.read.parquet(pages.landed_path(scratch_dir, 12)).select("id", F.input_file_name().alias("file")).collect()
    by_file: dict[str, list[str]] = {}
    for row in landed:
        by_file.setdefault(row.file, []).append(row.id)
    in_order = [i for file in sorted(by_file) for i in by_file[file]]
    assert in_order == sorted(in_order)


def test_extract_metrics_equal_those_of_the_landed_snapshot(spark, tables_dir, scratch_dir):
    landed = prepare_entities(page_jobs.fetch_snapshot(spark, tables_dir, 12, landing_dir=scratch_dir))
    dates = spark.createDataFrame([(12, "2024-05-01")], "snapshot_id bigint, Date_Key string")
    got = page_jobs.extract_quality_metrics(spark, tables_dir, 12, "2024-05-01")
    assert_same_rows(got, keyed_metric_rows(landed, dates).collect())
    undated = page_jobs.extract_quality_metrics(spark, tables_dir, 12)
    [day] = undated.select("Date_Key").distinct().collect()
    last = tables.read_search_pages(spark, tables_dir).where("snapshot_id = 12").agg(F.max("fetched_at")).first()[0]
    assert day.Date_Key == last.date().isoformat()


def test_property_names_may_not_shadow_fixed_columns():
    for name in ["key", "Name", "TAGS", "snapshot.id"]:
        with pytest.raises(ValueError):
            pages.check_name_collisions([name])


def test_snapshot_series_from_flat_numbered_files(spark, tables_dir, scratch_dir):
    raw = tables.read_entity_snapshots(spark, tables_dir)
    os.makedirs(f"{scratch_dir}/flat")
    for snapshot_id in (2, 10):
        part = raw.where(F.col("snapshot_id") == snapshot_id).drop("snapshot_id")
        if snapshot_id == 2:
            part = part.drop("person_email")
        part.coalesce(1).write.parquet(f"{scratch_dir}/parts{snapshot_id}")
        [name] = [f for f in os.listdir(f"{scratch_dir}/parts{snapshot_id}") if f.endswith(".parquet")]
        os.link(f"{scratch_dir}/parts{snapshot_id}/{name}", f"{scratch_dir}/flat/{snapshot_id}.parquet")
    with open(f"{scratch_dir}/flat/notes.txt", "w") as handle:
        handle.write("made-up file that is not a snapshot\n")
    series = tables.read_snapshot_series(spark, f"{scratch_dir}/flat")
    counts = {r[0]: r[1] for r in series.groupBy("snapshot_id").count().collect()}
    assert counts == {2: raw.where("snapshot_id = 2").count(), 10: raw.where("snapshot_id = 10").count()}
    assert series.where("snapshot_id = 2 and person_email is not null").count() == 0
    assert series.where("snapshot_id = 10 and person_email is not null").count() > 0


def test_json_pages_read_like_parquet_pages(spark, tables_dir, scratch_dir):
    parquet_pages = tables.read_search_pages(spark, tables_dir)
    parquet_pages.write.json(f"{scratch_dir}/json_pages")
    json_pages = pages.read_json_pages(spark, f"{scratch_dir}/json_pages")
    assert json_pages.schema == parquet_pages.schema
    left = pages.page_entries(json_pages).withColumn("properties", F.to_json("properties"))
    right = pages.page_entries(parquet_pages).withColumn("properties", F.to_json("properties"))
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
