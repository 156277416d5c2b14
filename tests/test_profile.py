"""Value and code profiles against DuckDB versions and brute-force checks."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import assert_same_rows

from entitywatch.jobs import profile
from entitywatch.operators import origins, profiles

CASES = [
    ("duplicate_property_values", profile.DUPLICATE_PROPERTY_VALUES_SQL),
    ("top_property_values", profile.TOP_PROPERTY_VALUES_SQL),
    ("value_length_profile", profile.VALUE_LENGTH_PROFILE_SQL),
    ("placeholder_share", profile.PLACEHOLDER_SHARE_SQL),
    ("email_domain_counts", profile.EMAIL_DOMAIN_COUNTS_SQL),
    ("invalid_email_lifecycle", profile.INVALID_EMAIL_LIFECYCLE_SQL),
    ("dim_origins", profile.DIM_ORIGINS_SQL),
    ("origin_counts", profile.ORIGIN_COUNTS_SQL),
    ("multi_origin_entities", profile.MULTI_ORIGIN_ENTITIES_SQL),
    ("shared_codes", profile.SHARED_CODES_SQL),
    ("origins_by_type", profile.ORIGINS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(profile, name)(spark, tables_dir), duck.execute(sql).fetchall())


def _union_find_clusters(raw: pd.DataFrame) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders: dict[str, str] = {}
    for row in raw.itertuples():
        text = (row.codes or "[]").strip("[]").replace("'", "")
        for code in text.split(", "):
            if not code:
                continue
            if code in holders and holders[code] != row.id:
                a, b = find(holders[code]), find(row.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            holders.setdefault(code, row.id)
    members: dict[str, list[str]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        if len(group) > 1:
            for node in group:
                out[node] = (min(group), len(group))
    return out


def test_duplicate_clusters_against_union_find(spark, tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/entity_snapshots.parquet")
    latest = raw[raw.snapshot_id == raw.snapshot_id.max()]
    want = _union_find_clusters(latest)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in profile.duplicate_entity_clusters(spark, tables_dir).collect()}
    assert got == want
    assert any(size >= 3 for _, size in want.values())


def test_components_of_a_long_chain(spark):
    # Made-up chain 0-1-...-39 plus a separate pair; one component per part.
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(39)] + [("x1", "x2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in origins.connected_components(df).collect()}
    assert got == {**{f"n{i:02d}": "n00" for i in range(40)}, "x1": "x1", "x2": "x1"}


def test_components_take_few_tasks(spark):
    # Made-up hub with 3,000 leaves, some of them tied to a smaller node each. The driver keeps figures of every task.
    edges = [("m", f"n{i:04d}") for i in range(3000)] + [(f"a{i:02d}", f"n{i:04d}") for i in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string").repartition(8)
    context, merged = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    context.setJobGroup("components", "")
    try:
        got = {r.component for r in origins.connected_components(df).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(merged, before)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert got == {"a00"}
    assert tasks < 600


def test_duplicate_names_ignore_case_space_and_unicode_form(spark):
    # Made-up names: composed and decomposed accents, case and spacing variants.
    rows = [
        ("a", "/Person", "José  Núñez"),
        ("b", "/Person", "josé núñez".replace("josé", "josé")),
        ("c", "/Person", " JOSÉ NÚÑEZ "),
        ("d", "/Organization", "José Núñez"),
        ("e", "/Person", None),
    ]
    df = spark.createDataFrame(rows, "Key string, entityType string, name string")
    got = {(r.entityType, r.normalized_name): (r.ids, r.variants) for r in profiles.duplicate_names(df).collect()}
    assert got == {("/Person", "josé núñez"): (3, 3)}


def test_top_values_keep_five_and_break_ties_by_value(spark):
    # Made-up values: six values, two tied counts.
    values = ["b"] * 3 + ["a"] * 3 + ["c"] * 2 + ["d", "e", "f"]
    df = spark.createDataFrame([(1, "p", v) for v in values], "snapshot_id bigint, property string, value string")
    got = [(r["rank"], r.value, r["count"]) for r in profiles.top_values(df, 5).orderBy("rank").collect()]
    assert got == [(1, "a", 3), (2, "b", 3), (3, "c", 2), (4, "d", 1), (5, "e", 1)]


def _fold(name):
    import re
    import unicodedata

    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).casefold()).strip()


def test_duplicate_names_against_python(spark, tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/entity_snapshots.parquet")
    latest = raw[(raw.snapshot_id == raw.snapshot_id.max()) & raw["name"].notna()].copy()
    latest["norm"] = latest["name"].map(_fold)
    latest["etype"] = latest["entityType"].fillna("<no type>")
    grouped = latest.groupby(["etype", "norm"]).agg(ids=("id", "nunique"), variants=("name", "nunique")).reset_index()
    want = {
        (None if r.etype == "<no type>" else r.etype, r.norm): (r.ids, r.variants)
        for r in grouped.itertuples()
        if r.ids >= 2
    }
    got = {(r.entityType, r.normalized_name): (r.ids, r.variants) for r in profile.duplicate_names(spark, tables_dir).collect()}
    assert got == want
    assert any(v > 1 for _, v in want.values())
