"""The snapshot series: which snapshots exist, their dates and their order.

Snapshots are numbered; numeric order is series order (2 before 10). The
markers written after each landing name every snapshot, empty ones
included, with the extract's real date. These tables have one row per
snapshot, so the small windows over them rank metadata, never entity rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.sources.tables import SNAPSHOT_ID


def snapshot_dates(markers: DataFrame) -> DataFrame:
    """One row per snapshot of the markers: ``snapshot_id, snapshot_date, Date_Key``.

    Retried markers repeat a snapshot; its date is the earliest they state.
    """
    return (
        markers.groupBy(SNAPSHOT_ID)
        .agg(F.min("snapshot_date").alias("snapshot_date"))
        .withColumn("Date_Key", F.date_format("snapshot_date", "yyyy-MM-dd"))
    )


def snapshot_positions(snapshot_ids: DataFrame) -> DataFrame:
    """Rank distinct snapshot ids from 0 in numeric order, and count them."""
    ids = snapshot_ids.select(SNAPSHOT_ID).distinct()
    ordered = Window.orderBy(SNAPSHOT_ID)
    return ids.select(
        SNAPSHOT_ID,
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("snapshots"),
    )


def assign_snapshot_dates(markers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Date an undated series by position: position i of n gets ``as_of - (n - i)`` days.

    The last snapshot is dated the day before ``as_of``.
    """
    as_of_date = F.to_date(F.lit(str(as_of)))
    positions = snapshot_positions(markers)
    return positions.select(
        SNAPSHOT_ID,
        "position",
        F.date_sub(as_of_date, (F.col("snapshots") - F.col("position")).cast("int")).alias("assigned_date"),
    )


def previous_nonempty(entities: DataFrame) -> DataFrame:
    """``snapshot_id, previous_id`` for every snapshot with rows; the first has previous NULL."""
    ids = entities.select(SNAPSHOT_ID).distinct()
    return ids.select(SNAPSHOT_ID, F.lag(SNAPSHOT_ID).over(Window.orderBy(SNAPSHOT_ID)).alias("previous_id"))
