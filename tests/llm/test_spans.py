"""Taken places against a comparison with every span."""

from __future__ import annotations

import time

from hypothesis import given
from hypothesis import strategies as st

from entitywatch.llm.spans import TakenPlaces

SPAN = st.tuples(st.integers(0, 60), st.integers(1, 9)).map(lambda s: (s[0], s[0] + s[1]))


@given(st.lists(SPAN, max_size=9), st.lists(SPAN, max_size=20))
def test_spans_are_taken_where_all_is_free(fixed, wanted):
    taken, places = list(fixed), TakenPlaces(fixed)
    for start, end in wanted:
        free = not any(start < b and a < end for a, b in taken)
        assert places.take(start, end) == free
        if free:
            taken.append((start, end))


def test_many_spans_take_little_time():
    places, begun = TakenPlaces(), time.perf_counter()
    assert all(places.take(i * 7919 % 200_000 * 3, i * 7919 % 200_000 * 3 + 2) for i in range(200_000))
    assert time.perf_counter() - begun < 20
