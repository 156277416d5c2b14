"""Spans of text that must not overlap."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable


class TakenPlaces:
    """Places that spans take up; overlaps are found by bisection, however many there are."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def is_free(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at == len(self.starts) or self.starts[at] >= end

    def take(self, start: int, end: int) -> bool:
        """Take a span if all of it is free."""
        if not self.is_free(start, end):
            return False
        at = bisect_right(self.ends, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True
