"""Metric queries against DuckDB versions of the same computation, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from entitywatch.jobs import quality

CASES = [
    ("count_entities_by_type", quality.COUNT_ENTITIES_BY_TYPE_SQL),
    ("count_entities_by_tag", quality.COUNT_ENTITIES_BY_TAG_SQL),
    ("property_uniqueness", quality.PROPERTY_UNIQUENESS_SQL),
    ("property_cardinality", quality.PROPERTY_CARDINALITY_SQL),
    ("assign_snapshot_dates", quality.ASSIGN_SNAPSHOT_DATES_SQL),
    ("snapshot_inventory", quality.SNAPSHOT_INVENTORY_SQL),
    ("clean_snapshot_series", quality.CLEAN_SNAPSHOT_SERIES_SQL),
    ("date_order_repairs", quality.DATE_ORDER_REPAIRS_SQL),
    ("property_completeness", quality.PROPERTY_COMPLETENESS_SQL),
    ("property_uniqueness_by_type", quality.PROPERTY_UNIQUENESS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(quality, name)(spark, tables_dir), duck.execute(sql).fetchall())


def test_type_counts_sum_to_typed_rows(spark, duck, tables_dir):
    got = {r[0]: r[1] for r in quality.count_entities_by_type(spark, tables_dir).groupBy("Date_Key").sum("Value").collect()}
    want = dict(
        duck.execute(
            "select strftime(m.snapshot_date, '%Y-%m-%d'), count(*)::double from entity_snapshots e "
            "join (select distinct snapshot_id, snapshot_date from snapshot_markers) m using (snapshot_id) "
            "where entityType is not null group by 1"
        ).fetchall()
    )
    assert got == want


def test_uniqueness_in_unit_interval(spark, tables_dir):
    values = [r[0] for r in quality.property_uniqueness(spark, tables_dir).select("Value").collect()]
    assert values and all(0 < v <= 1 for v in values)


def test_snapshot_metrics_are_the_union(spark, tables_dir):
    combined = quality.snapshot_quality_metrics(spark, tables_dir)
    parts = (
        quality.count_entities_by_type(spark, tables_dir)
        .unionByName(quality.count_entities_by_tag(spark, tables_dir))
        .unionByName(quality.property_uniqueness(spark, tables_dir))
    )
    assert combined.count() == combined.select("Key").distinct().count()
    assert sorted(combined.collect()) == sorted(parts.collect())


def test_uniqueness_by_type_groups_within_type(spark, duck, tables_dir):
    got = {
        (r.Date_Key, r.EntityType_Key, r.Property_Key): r.Value
        for r in quality.property_uniqueness_by_type(spark, tables_dir).collect()
    }
    want = duck.execute(
        f"""
        with d as (select snapshot_id, strftime(min(snapshot_date), '%Y-%m-%d') as dk from snapshot_markers group by 1),
        v as (unpivot (select snapshot_id, entityType, {quality._UNPIVOT} from entity_snapshots)
              on {quality._UNPIVOT} into name prop value val)
        select dk, entityType, case when prop = 'id' then 'Key' else prop end,
               count(distinct val)::double / count(val)
        from v join d using (snapshot_id) where val is not null group by all
        """
    ).fetchall()
    assert len(got) == len(want)
    for dk, ty, prop, ratio in want:
        assert got[(dk, ty, prop)] == pytest.approx(ratio)


def test_date_order_repairs_never_leave_created_after_modified(spark, tables_dir):
    cleaned = quality.clean_snapshot_series(spark, tables_dir)
    assert cleaned.where("createdDate > modifiedDate").count() == 0
    repairs = quality.date_order_repairs(spark, tables_dir)
    assert repairs.agg({"swapped": "sum"}).first()[0] > 0
    assert repairs.agg({"rows": "sum"}).first()[0] == cleaned.count()
