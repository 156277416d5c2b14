"""Cleaning raw snapshot rows into entity facts.

One output row per input row: nothing is dropped or deduplicated. The id
becomes ``Key``, the three dates are reduced to days and their order
repaired, and the list text of ``codes`` and ``tags`` becomes arrays. Every
step is a column expression, so cleaning is a single narrow projection with
no shuffle, and columns a later step does not use are pruned by Catalyst.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitywatch.functions.dates import clean_date, repair_date_order
from entitywatch.functions.lists import parse_list_text
from entitywatch.sources.tables import ENTITY_HEAD_COLUMNS, NOT_PROFILED_COLUMNS, SNAPSHOT_ID

DATE_COLUMNS = ["discoveryDate", "createdDate", "modifiedDate"]
LIST_COLUMNS = ["codes", "tags"]

Transform = Callable[[DataFrame], DataFrame]


def _as_items(df: DataFrame, column: str):
    """List text is parsed; a native array keeps its items, an empty or NULL one becomes ['']."""
    if isinstance(df.schema[column].dataType, T.ArrayType):
        c = F.col(column)
        return F.when(c.isNull() | (F.size(c) == 0), F.array(F.lit(""))).otherwise(c)
    return parse_list_text(F.col(column))


def entity_column_order(columns: Sequence[str]) -> list[str]:
    """``snapshot_id`` if present, ``Key``, the head columns, then the rest in case-sensitive order."""
    head = [SNAPSHOT_ID] if SNAPSHOT_ID in columns else []
    head += ["Key"] + [c for c in ENTITY_HEAD_COLUMNS[1:] if c in columns]
    return head + sorted(c for c in columns if c not in head)


def prepare_entities(
    raw: DataFrame,
    transforms: Sequence[Transform] = (),
    on_invalid_date: str = "error",
) -> DataFrame:
    """Clean raw snapshot rows (all snapshots at once, or one).

    ``transforms`` are extra cleaning steps, each a ``DataFrame -> DataFrame``
    function applied in order after the built-in steps and before anything is
    written or measured. ``on_invalid_date`` is ``'error'`` (fail on a date
    that is not ISO-8601) or ``'null'``.
    """
    df = raw.withColumnRenamed("id", "Key")
    df = df.withColumns({c: clean_date(F.col(c), on_invalid_date) for c in DATE_COLUMNS if c in df.columns})
    if {"createdDate", "modifiedDate"} <= set(df.columns):
        df = repair_date_order(df)
    df = df.withColumns({c: _as_items(df, c) for c in LIST_COLUMNS if c in df.columns})
    for transform in transforms:
        df = df.transform(transform)
    return df.select(*entity_column_order(df.columns))


def profiled_columns(entities: DataFrame, excluded: Sequence[str] = NOT_PROFILED_COLUMNS) -> list[str]:
    """Columns of cleaned entities that the uniqueness metric treats as properties.

    With the default exclusions these are ``Key``, ``name`` and every
    property column, in table order.
    """
    skip = set(excluded) | {SNAPSHOT_ID}
    return [c for c in entities.columns if c not in skip]


def latest_snapshot_id(entities: DataFrame) -> int | None:
    """The greatest snapshot id that has rows (numeric order); None for no rows.

    One small job that reads only the id column; the result is a literal, so
    the filters built from it reach the Parquet scan.
    """
    return entities.agg(F.max(SNAPSHOT_ID)).first()[0]


def rows_of_snapshot(entities: DataFrame, snapshot_id: int | None) -> DataFrame:
    if snapshot_id is None:
        return entities.where(F.lit(False))
    return entities.where(F.col(SNAPSHOT_ID) == F.lit(snapshot_id))
