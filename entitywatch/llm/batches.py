"""What the operators that run Python inside tasks share: Arrow batches in and out."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch; no rows give an empty one."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch], pa.Schema], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` for functions that also take the Arrow schema of what they return."""
    returned = StructType.fromDDL(schema)
    arrow = to_arrow_schema(returned)
    return rows.mapInArrow(lambda batches: function(batches, arrow), returned)
