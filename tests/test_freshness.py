"""Landing lag, volume changes, stale records and presence spans against DuckDB and hand-built rows."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from compare import assert_same_rows
from conftest import TABLES

from entitywatch.jobs import freshness as jobs
from entitywatch.operators import freshness
from entitywatch.plans.snapshots import snapshot_dates

CASES = [
    ("snapshot_freshness", jobs.SNAPSHOT_FRESHNESS_SQL),
    ("snapshot_volume_changes", jobs.SNAPSHOT_VOLUME_CHANGES_SQL),
    ("stale_entities_by_type", jobs.STALE_ENTITIES_BY_TYPE_SQL),
    ("entity_presence_spans", jobs.ENTITY_PRESENCE_SPANS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, name, sql):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"create view {table} as select * from read_parquet('{odd_dir}/{table}.parquet')")
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), con.execute(sql).fetchall())


def test_landing_lag_and_order(spark):
    utc = dt.timezone.utc
    markers = spark.createDataFrame(
        [
            (1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 6, 0, tzinfo=utc)),
            (1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9, 30, tzinfo=utc)),  # a retry
            (2, dt.date(2025, 1, 2), dt.datetime(2025, 1, 3, 1, 0, tzinfo=utc)),
            (3, dt.date(2025, 1, 3), dt.datetime(2025, 1, 3, 0, 30, tzinfo=utc)),  # lands before 2
            (3, dt.date(2025, 1, 3), dt.datetime(2025, 1, 3, 0, 30, tzinfo=utc)),  # an exact repeat
        ],
        "snapshot_id bigint, snapshot_date date, landed_at timestamp",
    )
    rows = {r.snapshot_id: r for r in freshness.landing_freshness(markers).collect()}
    assert (rows[1].markers, rows[1].landing_lag_hours, rows[1].retry_span_hours) == (2, 6.0, 3.5)
    assert (rows[2].landing_lag_hours, rows[2].landed_out_of_order) == (25.0, False)
    assert (rows[3].markers, rows[3].landing_lag_hours, rows[3].landed_out_of_order) == (2, 0.5, True)
    assert rows[1].landed_out_of_order is False


def test_stale_counts_edges(spark):
    markers = spark.createDataFrame(
        [(1, dt.date(2025, 1, 10))], "snapshot_id bigint, snapshot_date date"
    )
    entities = spark.createDataFrame(
        [
            (1, "a", "/Person", "2024-01-11"),  # 365 days old: not stale
            (1, "b", "/Person", "2024-01-10"),  # 366 days old: stale
            (1, "c", "/Person", None),  # undated
            (1, "d", "/Person", "2020-01-01"),  # repeated id: the later version counts
            (1, "d", "/Person", "2025-01-01"),
            (1, "e", None, "2019-05-05"),  # NULL type is its own group
        ],
        "snapshot_id bigint, Key string, entityType string, modifiedDate string",
    )
    rows = {r.entityType: r for r in freshness.stale_entities(entities, snapshot_dates(markers)).collect()}
    person = rows["/Person"]
    assert (person.Date_Key, person.entities, person.stale, person.undated) == ("2025-01-10", 4, 1, 1)
    assert person.stale_share == 0.25
    assert (rows[None].entities, rows[None].stale) == (1, 1)


def test_presence_spans_against_brute_force(spark):
    # Snapshot 0 holds no rows and 5 is never landed; ids come and go.
    held = {
        1: ["a", "b", "c"],
        2: ["a", "c"],
        3: ["a", "b", "b"],
        4: ["b", "d"],
        6: ["a", "b", "d"],
    }
    rows = [(s, i, "/Person" if i != "d" else None) for s, ids in held.items() for i in ids]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, entityType string")
    got = {r.id: r for r in freshness.presence_spans(raw).collect()}

    order = sorted(held)
    for ident in "abcd":
        present = [order.index(s) for s in order if ident in held[s]]
        returns = sum(1 for x, y in zip(present, present[1:]) if y - x > 1)
        r = got[ident]
        assert r.first_snapshot == order[present[0]] and r.last_snapshot == order[present[-1]]
        assert r.snapshots == len(present)
        assert r.missed == present[-1] - present[0] + 1 - len(present)
        assert r.returns == returns
        assert r.current == (ident in held[order[-1]])
    assert got["d"].entityType is None and got["a"].entityType == "/Person"


def test_volume_changes_flag_drops_and_empty_snapshots(spark):
    markers = spark.createDataFrame(
        [(0, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 2)), (2, dt.date(2025, 1, 3)),
         (3, dt.date(2025, 1, 4)), (3, dt.date(2025, 1, 4)), (4, dt.date(2025, 1, 5))],
        "snapshot_id bigint, snapshot_date date",
    )
    # Snapshot 0 landed empty; 2 lost exactly a fifth; 3 lost more; 4 is listed without rows.
    ids = {1: 10, 2: 8, 3: 5}
    rows = [(s, f"id{k}") for s, n in ids.items() for k in range(n)] + [(1, "id0"), (3, "id0")]  # repeats
    rows += [(9, "late")]  # no marker yet: not listed
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string")
    got = {r.snapshot_id: (r.entities, r.previous, r.change, r.suspicious_drop)
           for r in freshness.volume_changes(raw, snapshot_dates(markers)).collect()}
    assert got == {
        0: (0, None, None, False),
        1: (10, 0, 10, False),
        2: (8, 10, -2, False),
        3: (5, 8, -3, True),
        4: (0, 5, -5, True),
    }
