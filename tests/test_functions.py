"""Column functions and edge cases on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from entitywatch.functions.dates import clean_date
from entitywatch.functions.labels import metric_row_key, title_case
from entitywatch.functions.lists import code_origin, format_list_text, parse_list_text
from entitywatch.operators.cleaning import prepare_entities
from entitywatch.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from entitywatch.sources import tables


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


# Made-up date texts covering the forms entity dates arrive in.
@pytest.mark.parametrize(
    "text,day",
    [
        ("2019-11-08T23:59:59.9999999Z", "2019-11-09"),
        ("2019-11-08T23:59:59.9999990Z", "2019-11-08"),
        ("2019-11-08T23:59:59.999999Z", "2019-11-08"),
        ("2024-01-31T23:30:00-05:00", "2024-01-31"),
        ("2012-03-27T06:45:00+02:00", "2012-03-27"),
        ("2024-12-31T23:59:59.999999999+01:00", "2025-01-01"),
        ("2022-04-06T14:02:11Z", "2022-04-06"),
        ("2022-04-06", "2022-04-06"),
        ("", None),
        (None, None),
    ],
)
def test_clean_date(spark, text, day):
    assert _one(spark, clean_date, text) == day


def test_junk_date_raises_or_gives_null(spark):
    with pytest.raises(Exception):
        _one(spark, clean_date, "n/a")
    assert _one(spark, lambda c: clean_date(c, on_invalid="null"), "n/a") is None


# Made-up list texts, including a tag with a comma and a quote inside a name.
@pytest.mark.parametrize(
    "text,items",
    [
        ("['T:VIP', 'T:NOT:Checked']", ["T:VIP", "T:NOT:Checked"]),
        ("[]", [""]),
        (None, [""]),
        ("['T:Sales, EMEA']", ["T:Sales", "EMEA"]),
        ("[\"O'Neil\"]", ['"ONeil"']),
        ("['a', 'a']", ["a", "a"]),
    ],
)
def test_parse_list_text(spark, text, items):
    assert _one(spark, parse_list_text, text) == items


def test_format_list_text_round_trip(spark):
    # Made-up arrays.
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    got = [r.r for r in df.select(format_list_text(F.col("v")).alias("r")).collect()]
    assert got == ["['a', 'b']", "[]", None]


def test_code_origin(spark):
    # Made-up codes.
    assert _one(spark, code_origin, "/Person#crm:00A1") == "crm"
    assert _one(spark, code_origin, "/Person#crm") is None
    assert _one(spark, code_origin, "nohash:1") is None


def test_metric_key_matches_sha256_of_piped_text(spark):
    # A made-up metric row.
    df = spark.createDataFrame([("2025-01-20", None, "user_email", "", "properties.uniqueness")],
                               "d string, t string, p string, g string, m string")
    got = df.select(metric_row_key(*[F.col(c) for c in "dtpgm"]).alias("k")).first().k
    want = hashlib.sha256("2025-01-20||user_email||properties.uniqueness".encode()).hexdigest()[:16]
    assert got == want


def test_title_case_like_python(spark):
    for text in ["entities count", "null_rate p95x", "éTé 2x", "properties uniqueness_by_type"]:
        assert _one(spark, title_case, text) == text.title()


def test_date_order_repair_swaps_only_when_both_present(spark):
    # Made-up rows: created after modified, a missing created date, and a correct pair.
    rows = [
        (1, "a", "2020-01-05", "2020-01-01"),
        (1, "b", "", "2020-01-01"),
        (1, "c", "2020-01-01", "2020-01-05"),
    ]
    raw = spark.createDataFrame(rows, "snapshot_id bigint, id string, createdDate string, modifiedDate string")
    got = {r.Key: (r.createdDate, r.modifiedDate) for r in prepare_entities(raw).collect()}
    assert got == {"a": ("2020-01-01", "2020-01-05"), "b": (None, "2020-01-01"), "c": ("2020-01-01", "2020-01-05")}


def test_rebuild_of_an_empty_series_gives_empty_tables_with_schemas(spark, tables_dir, scratch_dir):
    raw = tables.read_entity_snapshots(spark, tables_dir).where(F.lit(False))
    markers = tables.read_markers(spark, tables_dir).where(F.col("snapshot_id") == 0)
    wh = Warehouse(spark, scratch_dir)
    history = wh.rebuild(raw, markers)
    assert history.count() == 0
    assert history.columns == ["Key", "Date_Key", "EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key", "Value"]
    for name in WAREHOUSE_TABLES:
        assert wh.table(name) is not None
    assert wh.table("Dim_Date").count() > 0
