"""Approximate profiles against exact counts, the sample's bounds, the classifier's quality bar,
metric-series checks against DuckDB, and candidate-pair invariants."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from entitywatch.jobs import models, monitoring, quality, warehouse
from entitywatch.sources import tables


def _exact_value_counts(tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/entity_snapshots.parquet")
    attrs = ["name"] + [c for c in raw.columns if c not in tables.ENTITY_HEAD_COLUMNS and c != "snapshot_id"]
    long = raw.melt(id_vars=["snapshot_id"], value_vars=attrs, var_name="property", value_name="value").dropna()
    counts = long.groupby(["snapshot_id", "property", "value"]).size().rename("n").reset_index()
    totals = long.groupby(["snapshot_id", "property"]).size().rename("total").reset_index()
    return counts.merge(totals, on=["snapshot_id", "property"])


def test_invalid_email_classifier_meets_quality_bar(spark, tables_dir):
    scored = models.predict_invalid_email_tag(spark, tables_dir).toPandas()
    cleaned = quality.clean_snapshot_series(spark, tables_dir).where("snapshot_id = 11 and lower(entityType) = '/person'")
    truth = cleaned.groupBy(F.col("Key").alias("id")).agg(
        F.max(F.array_contains("tags", "T:Invalid Email")).alias("tagged")
    ).toPandas()
    joined = scored.merge(truth, on="id")
    assert len(joined) == len(scored) == len(truth)
    assert scored.score.between(0, 1).all()
    tp = (joined.predicted & joined.tagged).sum()
    precision = tp / max(joined.predicted.sum(), 1)
    recall = tp / max(joined.tagged.sum(), 1)
    assert joined.tagged.sum() > 0
    assert precision >= 0.95 and recall >= 0.95, (precision, recall)


@pytest.fixture(scope="module")
def history_view(spark, duck, tables_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = warehouse.fact_data_quality(spark, tables_dir, warehouse_dir=folder).toPandas()
    duck.register("upserted_history", history)
    return folder


def test_series_gaps_match_sql(spark, duck, tables_dir, history_view):
    got = monitoring.metric_series_gaps(spark, tables_dir, warehouse_dir=history_view + "/again")
    sql = monitoring.SERIES_GAPS_TEMPLATE.format(history="select * from upserted_history")
    assert_same_rows(got, duck.execute(sql).fetchall())


def test_zscore_alerts_match_sql(spark, duck, tables_dir, history_view):
    got = monitoring.metric_zscore_alerts(spark, tables_dir, warehouse_dir=history_view + "/alerts")
    sql = monitoring.ZSCORE_ALERTS_TEMPLATE.format(history="select * from upserted_history")
    want = duck.execute(sql).fetchall()
    assert want
    assert_same_rows(got, want)


def test_forecast_matches_least_squares(spark, tables_dir, history_view):
    got = monitoring.metric_forecast(spark, tables_dir, warehouse_dir=history_view + "/forecast").toPandas()
    history = spark.read.parquet(f"{history_view}/Fact_DataQuality").toPandas()
    row = got[(got.Metric_Key == "entities.count") & got.Tag_Key.isna() & (got.EntityType_Key == "/Person")].iloc[0]
    series = history[(history.Metric_Key == "entities.count") & history.Tag_Key.isna() & (history.EntityType_Key == "/Person")]
    x = (pd.to_datetime(series.Date_Key) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
    slope, intercept = np.polyfit(x, series.Value.to_numpy(float), 1)
    x_next = (pd.Timestamp(row.Date_Key) - pd.Timestamp("1970-01-01")).days
    assert row.forecast == pytest.approx(intercept + slope * x_next, rel=1e-6)
    assert row.lower <= row.forecast <= row.upper


def test_match_pairs_are_linked_and_scored(spark, tables_dir):
    pairs = models.entity_match_scoring(spark, tables_dir)
    rows = pairs.collect()
    assert rows
    assert all(r.id_a < r.id_b and 0 <= r.score <= 1 and r.matched_on for r in rows)
    assert pairs.select("id_a", "id_b").distinct().count() == len(rows)
    assert any(r.email_match for r in rows if "email" in r.matched_on)


def test_match_candidates_against_python_blocks(spark, tables_dir):
    import re
    import unicodedata

    raw = pd.read_parquet(f"{tables_dir}/entity_snapshots.parquet")
    latest = raw[raw.snapshot_id == raw.snapshot_id.max()]
    blocks: dict[tuple, set] = {}
    for r in latest.itertuples():
        email = r.user_email.strip().lower() if isinstance(r.user_email, str) and r.user_email.strip() else None
        name = re.sub(r"\s+", " ", unicodedata.normalize("NFC", r.name).casefold()).strip() if isinstance(r.name, str) else ""
        phone = re.sub(r"\D", "", r.user_phoneNumber) if isinstance(r.user_phoneNumber, str) else ""
        last = next((v.strip().lower() for v in (r.user_lastName, r.person_lastName) if isinstance(v, str) and v.strip()), None)
        keys = [("email", email), ("email", email and last and (email, last)), ("email", email and name and (email, name, "")),
                ("name", name and (r.entityType or "", name)), ("phone", phone), ("phone", phone and last and (phone, last))]
        keys += [(kind, value and (value, name[:i] + name[i + 1 :], "less")) for kind, value in (("email", email), ("phone", phone)) for i in range(len(name))]
        for kind, block in keys:
            if block:
                blocks.setdefault((kind, block), set()).add(r.id)
    want = {}
    for (kind, _), ids in blocks.items():
        anchor = min(ids)
        for other in ids - {anchor}:
            want.setdefault((min(anchor, other), max(anchor, other)), set()).add(kind)
    got = {(r.id_a, r.id_b): set(r.matched_on) for r in models.entity_match_scoring(spark, tables_dir).collect()}
    assert got == want


def test_nearly_equal_names_meet_behind_a_placeholder(spark):
    # Made-up contacts that all carry one placeholder email; two of them are one person.
    from entitywatch.operators.matching import candidate_pairs

    names = ["ann lee", "jon smith", "john smith", "mary smith", "jan smit"]
    features = spark.createDataFrame(
        [(f"e{i}", "/Person", name, "unknown@placeholder.invalid", None, name.split()[1]) for i, name in enumerate(names)],
        "id string, entityType string, name_key string, email_key string, phone_key string, last_key string",
    )
    pairs = {(r.id_a, r.id_b) for r in candidate_pairs(features).collect()}
    assert ("e1", "e2") in pairs and ("e2", "e4") not in pairs


def test_custom_metric_rows_join_history_and_dimension(spark, tables_dir, scratch_dir):
    dim = {r.Key: r.Metric for r in warehouse.custom_metric(spark, tables_dir, warehouse_dir=scratch_dir).collect()}
    assert dim["properties.completeness"] == "Properties Completeness"
    history = spark.read.parquet(f"{scratch_dir}/Fact_DataQuality")
    shares = history.where("Metric_Key = 'properties.completeness'")
    assert shares.count() > 0
    assert shares.where("Value < 0 or Value > 1").count() == 0


def test_custom_transform_cleans_before_facts_and_metrics(spark, tables_dir, scratch_dir):
    fact = warehouse.custom_transform(spark, tables_dir, warehouse_dir=scratch_dir)
    assert fact.where(F.col("name").rlike(r"\s\s|^\s|\s$")).count() == 0
    assert fact.where(F.col("user_email") != F.lower(F.trim("user_email"))).count() == 0
    raw = tables.read_entity_snapshots(spark, tables_dir)
    assert raw.where(F.col("name").rlike(r"\s\s|^\s|\s$")).count() > 0
    emails = spark.read.parquet(f"{scratch_dir}/Fact_DataQuality").where(
        "Metric_Key = 'properties.uniqueness' and Property_Key = 'user_email' and Date_Key = '2025-01-20'"
    ).select("Value").distinct().collect()
    assert len(emails) == 1


def test_forecast_interval_covers_a_held_out_date(spark, tables_dir, history_view):
    from entitywatch.operators import series

    history = spark.read.parquet(f"{history_view}/Fact_DataQuality")
    last = history.agg(F.max("Date_Key")).first()[0]
    forecast = series.with_series(series.linear_forecast(history.where(F.col("Date_Key") < last), last))
    actual = series.with_series(history.where(F.col("Date_Key") == last)).select("series", F.col("Value").alias("actual"))
    joined = forecast.where("points >= 5").join(actual, "series")
    covered = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    n, share = joined.agg(F.count(F.lit(1)), F.avg(covered.cast("double"))).first()
    assert n >= 50
    assert share >= 0.9


def test_pairs_sharing_a_code_score_higher(spark, tables_dir):
    scores = {
        r.shares_code: r.mean
        for r in models.entity_match_scoring(spark, tables_dir).groupBy("shares_code").agg(F.avg("score").alias("mean")).collect()
    }
    assert scores[True] > scores[False] + 0.2
