"""Positions in a global order, against Python's own sort."""

from __future__ import annotations

from entitywatch.operators.numbering import with_positions


def test_positions_have_no_gaps_and_follow_the_order(spark):
    rows = [(None if i % 11 == 0 else f"g{i % 3 // 2}", None if i % 17 == 0 else (i * 7919) % 500) for i in range(3000)]
    found = with_positions(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()
    for group in {g for g, _ in rows}:
        values = [r["v"] for r in sorted((r for r in found if r["g"] == group), key=lambda r: r["position"])]
        assert sorted(r["position"] for r in found if r["g"] == group) == list(range(len(values)))
        assert values == sorted((v for g, v in rows if g == group), key=lambda v: (v is not None, v))


def test_without_groups_or_rows(spark):
    found = with_positions(spark.createDataFrame([("b",), ("é",), ("B",), (None,)], "name string"), [], ["name"]).collect()
    assert [r["name"] for r in sorted(found, key=lambda r: r["position"])] == [None, "B", "b", "é"]
    assert with_positions(spark.createDataFrame([], "name string"), [], ["name"]).collect() == []
