"""Row comparison for tests: multisets of rows, floats rounded."""

from __future__ import annotations

import math


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, duck_rows) -> None:
    """Spark rows equal DuckDB rows as multisets, floats compared to nine places."""
    got = normalized(spark_df.collect())
    want = normalized(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
