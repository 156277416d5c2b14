"""Series comparisons against DuckDB versions of the same computation, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from entitywatch.jobs import history

CASES = [
    ("type_count_changes", history.TYPE_COUNT_CHANGES_SQL),
    ("entity_churn", history.ENTITY_CHURN_SQL),
    ("type_transitions", history.TYPE_TRANSITIONS_SQL),
    ("entity_merges", history.ENTITY_MERGES_SQL),
    ("type_tag_counts", history.TYPE_TAG_COUNTS_SQL),
    ("duplicate_entity_ids", history.DUPLICATE_ENTITY_IDS_SQL),
    ("tag_churn", history.TAG_CHURN_SQL),
    ("schema_drift", history.SCHEMA_DRIFT_SQL),
    ("tag_cooccurrence", history.TAG_COOCCURRENCE_SQL),
    ("type_hierarchy_rollup", history.TYPE_HIERARCHY_ROLLUP_SQL),
    ("latest_entity_versions", history.LATEST_ENTITY_VERSIONS_SQL),
    ("property_value_changes", history.PROPERTY_VALUE_CHANGES_SQL),
    ("uniqueness_changes", history.UNIQUENESS_CHANGES_SQL),
    ("property_change_summary", history.PROPERTY_CHANGE_SUMMARY_SQL),
    ("tag_count_changes", history.TAG_COUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(history, name)(spark, tables_dir), duck.execute(sql).fetchall())


def test_tag_count_changes_add_up(spark, tables_dir):
    rows = history.tag_count_changes(spark, tables_dir).collect()
    assert rows and all(r.change == r.current - r.previous for r in rows)
    first = min(r.Date_Key for r in rows)
    assert all(r.previous == 0 for r in rows if r.Date_Key == first)


def test_version_history_against_brute_force(spark, tables_dir):
    import pandas as pd

    got = history.entity_version_history(spark, tables_dir).toPandas()
    raw = pd.read_parquet(f"{tables_dir}/entity_snapshots.parquet")
    compared = [c for c in raw.columns if c not in ("snapshot_id", "id", "discoveryDate", "createdDate", "modifiedDate")]
    order = ["modifiedDate", "name", "entityType", "codes", "tags"] + [c for c in compared if c not in ("name", "entityType", "codes", "tags")]
    expected = []
    latest = raw.snapshot_id.max()
    for entity_id, rows in raw.groupby("id"):
        picked = []
        for snap, g in sorted(rows.groupby("snapshot_id"), key=lambda kv: kv[0]):
            best = max(g.itertuples(index=False), key=lambda r: tuple((getattr(r, c) is not None, getattr(r, c) or "") for c in order))
            picked.append((snap, tuple(getattr(best, c) for c in compared)))
        starts = [i for i, (snap, vals) in enumerate(picked) if i == 0 or picked[i - 1][1] != vals]
        for n, i in enumerate(starts):
            valid_to = picked[starts[n + 1]][0] if n + 1 < len(starts) else None
            expected.append((entity_id, int(picked[i][0]), None if valid_to is None else int(valid_to),
                             valid_to is None and picked[-1][0] == latest))
    have = sorted(
        (r.id, int(r.valid_from), None if pd.isna(r.valid_to) else int(r.valid_to), bool(r.is_current))
        for r in got.itertuples()
    )
    assert have == sorted(expected, key=lambda r: (r[0], r[1]))


def test_type_transitions_on_hand_built_rows(spark):
    from entitywatch.operators import changes

    rows = [
        (1, "a", "/Person"), (1, "b", "/Person"), (1, "c", None), (1, "d", "/Organization"),
        (3, "a", "/person"),  # case drift only
        (3, "b", "/Organization"), (3, "b", "/Organization"),  # reclassified, repeated row
        (3, "c", "/Person"),  # NULL type filled in
        (3, "e", "/Person"),  # new id: not a transition
        (4, "a", "/person"), (4, "b", None), (4, "b", "/Organization"),  # NULL rows do not hide a type
    ]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, entityType string")
    got = {(r.snapshot_id, r.from_type, r.to_type, r.case_only): r.entities
           for r in changes.type_transitions(raw).collect()}
    assert got == {
        (3, "/Person", "/person", True): 1,
        (3, "/Person", "/Organization", False): 1,
        (3, None, "/Person", False): 1,
    }


def test_entity_merges_on_hand_built_rows(spark):
    from entitywatch.operators import changes

    # Made-up codes. Snapshot 1: a and b are duplicates sharing code s; x holds only its own code;
    # h1..h3 share a hot code with many others. Snapshot 2: a is merged into b, x just vanishes,
    # h2 and h3 vanish while the hot code stays with h1 and the others.
    hot = [f"o{i}" for i in range(30)]
    before = [("a", "['/P#crm:s', '/P#erp:a']"), ("b", "['/P#crm:s', '/P#web:b']"), ("x", "['/P#crm:x']"),
              ("h1", "['/P#crm:hot']"), ("h2", "['/P#crm:hot', '/P#erp:h2']"), ("h3", "['/P#crm:hot']")]
    before += [(o, "['/P#crm:hot']") for o in hot]
    after = [("b", "['/P#crm:s', '/P#erp:a', '/P#web:b']"), ("h1", "['/P#crm:hot']")]
    after += [(o, "['/P#crm:hot']") for o in hot]
    rows = [(1, i, c) for i, c in before] + [(2, i, c) for i, c in after]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, codes string").repartition(5)
    got = {(r.snapshot_id, r.merged_id, r.survivor_id): (r.codes_carried, r.codes_taken_over)
           for r in changes.entity_merges(raw).collect()}
    assert got == {
        (2, "a", "b"): (2, 1),
        (2, "h2", "h1"): (1, 0),
        (2, "h3", "h1"): (1, 0),
    }
