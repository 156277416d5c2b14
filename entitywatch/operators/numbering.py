"""Gapless positions in a global order, for tables of any size.

A window over the whole table would sort it in one task. Here rows are dealt
to tasks by ranges of the order, each task numbers its own rows, and a small
table of how many rows come before each task turns these numbers into
positions. A group with a large share of the rows is spread over tasks like
any other range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.session import run_dir

_ROW, _TASK = "__row", "__task"


def with_positions(rows: DataFrame, groups: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``position``: the place within its group, from 0 without gaps, when ``order`` ascends.

    NULLs come first, and a NULL group is a group of its own. Rows that are
    equal in ``order`` take neighbouring places. Without ``groups`` the whole
    table is numbered. The ordered rows are written to the shared folder, so
    that a task that runs again finds the same numbers.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "positions")
    keys = [*groups, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(_ROW, F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    numbered = spark.read.schema(ordered.schema).parquet(folder).withColumn(_TASK, F.shiftright(_ROW, 33))

    per_task = numbered.groupBy(*groups, _TASK).agg(F.min(_ROW).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*groups).orderBy(_TASK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col(_TASK).alias("__of_task"),
        *[F.col(g).alias(f"__of_{g}") for g in groups],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__offset"),
    )
    same = F.col(_TASK) == F.col("__of_task")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    return numbered.join(offsets, same).select(*rows.columns, (F.col(_ROW) + F.col("__offset")).alias("position"))
