"""Hot keys: one block, code or key held by a third of all rows stays linear and exact."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from entitywatch.operators import matching, origins
from entitywatch.plans.storage import keep_last_per_key

N = 900
HOT = N // 3


def _ids(n: int) -> list[str]:
    return [f"id{i:05d}" for i in range(n)]


def test_hot_email_block_pairs_each_member_with_its_anchor(spark):
    # Made-up contacts: a third share one placeholder email, the rest have their own. Two of the third are one person.
    ids = _ids(N)
    rows = [
        (i, "/Person", hashlib.sha256(str(k).encode()).hexdigest(), "unknown@placeholder.invalid" if k < HOT else f"p{k}@mail.example", None,
         "roe" if k in (5, 9) else None)
        for k, i in enumerate(ids)
    ]
    features = spark.createDataFrame(
        rows, "id string, entityType string, name_key string, email_key string, phone_key string, last_key string"
    ).repartition(7)
    pairs = matching.candidate_pairs(features)
    email_pairs = pairs.where(F.array_contains("matched_on", "email"))
    assert email_pairs.count() == HOT - 1 + 1
    assert [(r.id_a, r.id_b) for r in email_pairs.where(F.col("id_a") != ids[0]).collect()] == [(ids[5], ids[9])]
    assert pairs.count() == HOT - 1 + 1


def test_hot_code_gives_star_edges_and_one_whole_cluster(spark):
    # Made-up codes: a third of the entities carry one shared code; two form a chain A-B-C elsewhere.
    ids = _ids(N)
    rows = []
    for k, i in enumerate(ids):
        codes = [f"/Person#crm:{k}"]
        if k < HOT:
            codes.append("/Person#erp:HOT")
        rows.append((i, "[" + ", ".join(f"'{c}'" for c in codes) + "]"))
    rows += [("chainA", "['/Person#crm:ab']"), ("chainB", "['/Person#crm:ab', '/Person#crm:bc']"),
             ("chainC", "['/Person#crm:bc']")]
    raw = spark.createDataFrame(rows, "id string, codes string").repartition(7)

    edges = origins.code_star_edges(raw)
    assert edges.count() == (HOT - 1) + 2

    clusters = {r.id: r for r in origins.duplicate_clusters(raw).collect()}
    hot = [clusters[i] for i in ids[:HOT]]
    assert {r.cluster_id for r in hot} == {ids[0]} and {r.cluster_size for r in hot} == {HOT}
    assert {clusters[i].cluster_id for i in ["chainA", "chainB", "chainC"]} == {"chainA"}
    assert all(i not in clusters for i in ids[HOT:])

    shared = {r.code: r.ids for r in origins.shared_codes(raw).collect()}
    assert shared["/Person#erp:HOT"] == sorted(ids[:HOT])


def test_hot_key_keeps_its_last_row(spark):
    rows = [("hot", v, f"x{v}") for v in range(HOT)] + [(f"k{v}", v, "y") for v in range(N - HOT)]
    df = spark.createDataFrame(rows, "Key string, version int, payload string").repartition(7)
    got = {r.Key: (r.version, r.payload) for r in keep_last_per_key(df, "Key", "version").collect()}
    assert got["hot"] == (HOT - 1, f"x{HOT - 1}")
    assert len(got) == 1 + (N - HOT)
