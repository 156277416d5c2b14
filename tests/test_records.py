"""Golden records, the crosswalk of source records, and pseudonymized copies."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from compare import normalized
from pyspark.sql import functions as F

from entitywatch.jobs import quality, records
from entitywatch.jobs.common import raw_entities
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.operators.golden import golden_entities
from entitywatch.operators.origins import duplicate_clusters, source_records
from entitywatch.operators.pseudonyms import keyed_token, pseudonymize

LISTS, DATES = ("codes", "tags"), ("discoveryDate", "createdDate", "modifiedDate")


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def latest(spark, folder):
    raw = raw_entities(spark, folder)
    return raw.where(F.col("snapshot_id") == raw.agg(F.max("snapshot_id")).first()[0])


def test_golden_entities_against_plain_python(spark, folder, latest):
    entities = [r.asDict() for r in prepare_entities(latest).collect()]
    cluster = {r["id"]: r["cluster_id"] for r in duplicate_clusters(latest).collect()}
    groups = defaultdict(list)
    for row in entities:
        groups[cluster.get(row["Key"], row["Key"])].append(row)

    found = {r["Key"]: r.asDict() for r in records.golden_entities(spark, folder).collect()}
    assert found.keys() == groups.keys()
    assert sum(r["members"] for r in found.values()) == len({r["Key"] for r in entities})
    for key, rows in groups.items():
        best = {"Key": min(r["Key"] for r in rows), "members": len({r["Key"] for r in rows})}
        for column in rows[0].keys() - {"Key", "snapshot_id"}:
            values = [r[column] for r in rows if r[column]]
            if column in LISTS:
                best[column] = sorted({item for items in values for item in items if item}, key=str.encode)
            elif column in DATES:
                best[column] = (max if column == "modifiedDate" else min)(values, default=None)
            else:
                best[column] = max(((r["modifiedDate"] or "", r[column].encode(), r[column]) for r in rows if r[column]), default=(None,))[-1]
        assert found[key] == best


def test_best_value_comes_from_the_latest_row_that_has_one(spark):
    # Made-up rows of two people who are one, with repeats and blanks.
    rows = [("b", "Jo", "", "2024-01-05"), ("a", "J. Doe", "1", "2024-01-03"), ("a", None, "2", None), ("a", "J. Doe", "1", "2024-01-03"), ("c", "", None, None)]
    entities = spark.createDataFrame([(*r[:3], r[3], r[3], r[3], [""], ["", "T:x"]) for r in rows],
        "Key string, name string, phone string, discoveryDate string, createdDate string, modifiedDate string, codes array<string>, tags array<string>")
    found = golden_entities(entities, spark.createDataFrame([("a", "a"), ("b", "a")], "id string, cluster_id string"))
    assert [(r.Key, r.members, r.name, r.phone, r.createdDate, r.modifiedDate, r.codes, r.tags) for r in found.orderBy("Key").collect()] == [
        ("a", 2, "Jo", "1", "2024-01-03", "2024-01-05", [], ["T:x"]),
        ("c", 1, None, None, None, None, [], ["T:x"]),
    ]


def test_crosswalk_names_the_golden_record_of_every_current_code(spark, folder):
    found = {r["code"]: r for r in records.source_record_crosswalk(spark, folder).collect()}
    golden = records.golden_entities(spark, folder).collect()
    held = {code: r["Key"] for r in golden for code in r["codes"] if code in found}
    assert held and all(found[code]["golden_key"] == key for code, key in held.items())
    assert all(r["first_seen"] <= r["last_seen"] for r in found.values())


def test_crosswalk_follows_merged_and_lost_entities(spark):
    # Made-up codes: one moved to another record, one whose carriers merged, one whose carrier left.
    rows = [(1, "a", "['/P#crm:1:2', '/P#erp:7']"), (1, "b", "['/P#crm:9']"), (1, "gone", "['/P#web:5', 'no origin']"), (2, "b", "['/P#crm:1:2']"), (2, "a", "[]")]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, codes string")
    now = raw.where("snapshot_id = 2")
    found = source_records(raw, now.select("id").distinct(), duplicate_clusters(now)).orderBy("code").collect()
    assert [tuple(r) for r in found] == [
        ("/P#crm:1:2", "crm", "1:2", 1, 2, "b"),
        ("/P#crm:9", "crm", "9", 1, 1, "b"),
        ("/P#erp:7", "erp", "7", 1, 1, "a"),
        ("/P#web:5", "web", "5", 1, 1, None),
    ]


def test_token_is_an_hmac(spark):
    [row] = spark.range(1).select(keyed_token(F.lit("é x"), b"made-up secret", "name").alias("t"), keyed_token(F.lit(None).cast("string"), b"k" * 99, "n").alias("n")).collect()
    assert row["t"] == hmac.new(b"made-up secret", b"name\0" + "é x".encode(), hashlib.sha256).hexdigest()
    assert row["n"] is None


def test_pseudonyms_keep_metrics_and_clusters(spark, folder, latest, scratch_dir):
    secret = b"made-up secret of this test"
    copy = records.pseudonymize_snapshots(spark, folder, secret)
    for name in ("snapshot_markers",):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    copy.write.parquet(f"{scratch_dir}/entity_snapshots.parquet")
    assert normalized(quality.snapshot_quality_metrics(spark, scratch_dir).collect()) == normalized(quality.snapshot_quality_metrics(spark, folder).collect())

    def sizes(raw):
        return Counter(r["cluster_size"] for r in duplicate_clusters(raw).collect())

    assert sizes(copy.where(F.col("snapshot_id") == latest.first()["snapshot_id"])) == sizes(latest)
    original = {v for r in latest.select("id", "name", "user_email").collect() for v in r if v}
    assert not original & {v for r in copy.select("id", "name", "user_email").collect() for v in r if v}


def test_codes_keep_type_and_origin(spark):
    raw = spark.createDataFrame([(1, "", "['/P#crm:1', 'plain', '']"), (1, None, "[]"), (1, "x", None)], "snapshot_id bigint, id string, codes string")
    rows = pseudonymize(raw, b"made-up", ["id"]).collect()
    first = rows[0]["codes"].strip("[]").replace("'", "").split(", ")
    assert first[0].startswith("/P#crm:") and len(first[0]) == 7 + 64 and len(first[1]) == 64 and first[2] == ""
    assert [r["id"] for r in rows[:2]] == ["", None] and [r["codes"] for r in rows[1:]] == ["[]", None]
    with pytest.raises(ValueError):
        pseudonymize(raw, b"", ["id"])
