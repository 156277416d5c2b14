"""Property tests: presence spans, type transitions and merges agree with plain-Python versions.

Inputs are random made-up series: a few ids over a few snapshot numbers,
with repeated rows, NULL and case-variant types, gaps and codes that move.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from entitywatch.operators import changes, freshness

TYPES = [None, "/Person", "/person", "/Organization"]
CODES = ["/Person#crm:1", "/Person#crm:2", "/Person#erp:3"]

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=5),
        st.sampled_from(["a", "b", "c", "d"]),
        st.sampled_from(TYPES),
        st.sets(st.sampled_from(CODES), max_size=2),
    ),
    min_size=1,
    max_size=25,
)


def _frame(spark, rows):
    data = [(s, i, t, "[" + ", ".join(f"'{c}'" for c in sorted(codes)) + "]") for s, i, t, codes in rows]
    return spark.createDataFrame(data, "snapshot_id bigint, id string, entityType string, codes string")


def _per_snapshot(rows):
    types, codes = {}, defaultdict(set)
    for s, i, t, cs in rows:
        key = (s, i)
        known = types.get(key)
        types[key] = t if known is None else (known if t is None else max(known, t))
        codes[key] |= cs
    order = sorted({s for s, _, _, _ in rows})
    return order, types, codes


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_presence_spans_match_python(spark, rows):
    order, types, _ = _per_snapshot(rows)
    want = {}
    for ident in {i for _, i in types}:
        present = [p for p, s in enumerate(order) if (s, ident) in types]
        returns = sum(1 for x, y in zip(present, present[1:]) if y - x > 1)
        last = order[present[-1]]
        want[ident] = (
            types[(last, ident)], order[present[0]], last, len(present),
            present[-1] - present[0] + 1 - len(present), returns, last == order[-1],
        )
    got = {
        r.id: (r.entityType, r.first_snapshot, r.last_snapshot, r.snapshots, r.missed, r.returns, r.current)
        for r in freshness.presence_spans(_frame(spark, rows)).collect()
    }
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_type_transitions_match_python(spark, rows):
    order, types, _ = _per_snapshot(rows)
    want = defaultdict(int)
    for prev, cur in zip(order, order[1:]):
        for (s, ident), to_type in types.items():
            if s != cur or (prev, ident) not in types:
                continue
            from_type = types[(prev, ident)]
            if from_type != to_type:
                case_only = from_type is not None and to_type is not None and from_type.lower() == to_type.lower()
                want[(cur, from_type, to_type, case_only)] += 1
    got = {
        (r.snapshot_id, r.from_type, r.to_type, r.case_only): r.entities
        for r in changes.type_transitions(_frame(spark, rows)).collect()
    }
    assert got == dict(want)


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_entity_merges_match_python(spark, rows):
    order, types, codes = _per_snapshot(rows)
    want = defaultdict(lambda: [0, 0])
    for prev, cur in zip(order, order[1:]):
        now = {i for s, i in types if s == cur}
        gone = {i for s, i in types if s == prev} - now
        for g in gone:
            for c in codes[(prev, g)]:
                holders = [i for i in now if c in codes[(cur, i)]]
                if not holders:
                    continue
                survivor = min(holders)
                counts = want[(cur, g, survivor)]
                counts[0] += 1
                counts[1] += c not in codes.get((prev, survivor), set())
    got = {
        (r.snapshot_id, r.merged_id, r.survivor_id): [r.codes_carried, r.codes_taken_over]
        for r in changes.entity_merges(_frame(spark, rows)).collect()
    }
    assert got == dict(want)
