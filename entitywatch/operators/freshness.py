"""How current and complete the landed data is: landing lag, volume, stale records, presence.

All three work on grouped rows: markers per snapshot (one row per extract,
so the series-wide window runs over a handful of rows), entity rows per
(snapshot, id) and per id. Nothing is gathered per group beyond counts and
extremes, so a hot type or a repeated id adds rows to a task but never a
large buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.operators.cleaning import latest_snapshot_id
from entitywatch.sources.tables import SNAPSHOT_ID

_SECONDS_PER_HOUR = 3600.0


def landing_freshness(markers: DataFrame) -> DataFrame:
    """Per snapshot of the markers: its date, how many markers, lag to first landing, retry span.

    ``landing_lag_hours`` is the time from the start (UTC) of the extract's
    date to its first marker; ``retry_span_hours`` the time between its first
    and last marker. ``landed_out_of_order`` marks a snapshot whose first
    marker came before the first marker of some lower-numbered snapshot.
    """
    per_snapshot = markers.groupBy(SNAPSHOT_ID).agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).cast("bigint").alias("markers"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    # One row per extract: the ordered window over all snapshots stays tiny.
    earlier = Window.orderBy(SNAPSHOT_ID).rowsBetween(Window.unboundedPreceding, -1)
    latest_earlier = F.max("first_landed_at").over(earlier)
    day_start = F.unix_date("snapshot_date") * 86_400
    return per_snapshot.select(
        SNAPSHOT_ID,
        F.date_format("snapshot_date", "yyyy-MM-dd").alias("Date_Key"),
        "markers",
        ((F.unix_timestamp("first_landed_at") - day_start) / _SECONDS_PER_HOUR).alias("landing_lag_hours"),
        ((F.unix_timestamp("last_landed_at") - F.unix_timestamp("first_landed_at")) / _SECONDS_PER_HOUR).alias(
            "retry_span_hours"
        ),
        F.coalesce(F.col("first_landed_at") < latest_earlier, F.lit(False)).alias("landed_out_of_order"),
    )


def volume_changes(raw: DataFrame, dates: DataFrame, max_drop: float = 0.2) -> DataFrame:
    """Per snapshot of the markers: distinct entities, the previous snapshot's, and suspicious drops.

    Every snapshot with a marker is listed, so one that landed empty counts
    0. ``previous`` is the count of the next lower snapshot id among the
    markers (NULL for the first); ``change_share`` is the change relative to
    it (NULL when it was 0). ``suspicious_drop`` marks a fall of more than
    ``max_drop`` of the previous count, the sign of a partial extract.
    """
    # Two-phase distinct count: partial on (snapshot, id), so a snapshot that
    # holds a large share of all rows is still spread over many tasks.
    counts = raw.groupBy(SNAPSHOT_ID).agg(F.count_distinct("id").cast("bigint").alias("n"))
    # One row per snapshot on both sides: the ordered window stays tiny.
    listed = dates.select(SNAPSHOT_ID, "Date_Key").join(F.broadcast(counts), SNAPSHOT_ID, "left")
    entities = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    previous = F.lag(entities).over(Window.orderBy(SNAPSHOT_ID))
    ordered = listed.select(SNAPSHOT_ID, "Date_Key", entities.alias("entities"), previous.alias("previous"))
    change = F.col("entities") - F.col("previous")
    return ordered.select(
        SNAPSHOT_ID,
        "Date_Key",
        "entities",
        "previous",
        change.alias("change"),
        F.when(F.col("previous") > 0, change / F.col("previous")).alias("change_share"),
        F.coalesce(
            (F.col("previous") > 0) & (F.col("entities") < F.col("previous") * (1 - max_drop)), F.lit(False)
        ).alias("suspicious_drop"),
    )


def stale_entities(entities: DataFrame, dates: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Per dated snapshot and type: entities, those not modified for over ``max_age_days``, undated ones.

    ``entities`` are cleaned rows (``Key``, ``entityType``, ``modifiedDate``
    as ``YYYY-MM-DD``). An id repeated in a snapshot counts once, with the
    greatest non-NULL type and its latest modification day. An id is stale
    when its snapshot's date is more than ``max_age_days`` after that day and
    undated when it has none; a NULL type is a group of its own.
    """
    per_id = entities.groupBy(SNAPSHOT_ID, "Key").agg(
        F.max("entityType").alias("entityType"), F.max("modifiedDate").alias("last_modified")
    )
    # The dates hold one row per snapshot (bounded by the number of extracts).
    dated = per_id.join(F.broadcast(dates.select(SNAPSHOT_ID, "snapshot_date", "Date_Key")), SNAPSHOT_ID)
    age = F.datediff(F.col("snapshot_date"), F.to_date("last_modified"))
    counted = dated.groupBy("Date_Key", "entityType").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.count(F.when(age > max_age_days, 1)).cast("bigint").alias("stale"),
        F.count(F.when(F.col("last_modified").isNull(), 1)).cast("bigint").alias("undated"),
    )
    return counted.withColumn("stale_share", F.col("stale") / F.col("entities"))


def presence_spans(raw: DataFrame) -> DataFrame:
    """Per id: where it first and last appeared among non-empty snapshots, and its gaps.

    Positions count non-empty snapshots in numeric order from 0.
    ``snapshots`` is how many of them hold the id, ``missed`` how many it is
    absent from between its first and last, ``returns`` how often it came back
    after an absence, ``current`` whether the latest non-empty snapshot holds
    it. ``entityType`` is the greatest non-NULL type of its last snapshot.
    """
    # Partitioning on id alone serves the (snapshot, id) grouping, the per-id
    # window and the per-id aggregate with a single shuffle. An id holds one
    # row per snapshot plus repeats, so no id can grow into a hot partition.
    by_id = raw.select(SNAPSHOT_ID, "id", "entityType").repartition("id")
    per_snapshot = by_id.groupBy(SNAPSHOT_ID, "id").agg(F.max("entityType").alias("entityType"))
    # One row per non-empty snapshot: ranking them is a tiny single-partition
    # window, and the result is bounded by the number of snapshots, so it is
    # broadcast instead of shuffling the entity rows on snapshot_id.
    positions = raw.select(SNAPSHOT_ID).distinct().select(
        SNAPSHOT_ID, (F.row_number().over(Window.orderBy(SNAPSHOT_ID)) - 1).cast("int").alias("position")
    )
    placed = per_snapshot.join(F.broadcast(positions), SNAPSHOT_ID)
    step = F.col("position") - F.lag("position").over(Window.partitionBy("id").orderBy("position"))
    stepped = placed.withColumn("came_back", (step > 1).cast("int"))
    spans = stepped.groupBy("id").agg(
        F.min(SNAPSHOT_ID).alias("first_snapshot"),
        F.max(SNAPSHOT_ID).alias("last_snapshot"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_pos"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.coalesce(F.sum("came_back"), F.lit(0)).cast("bigint").alias("returns"),
        F.max_by("entityType", "position").alias("entityType"),
    )
    latest = latest_snapshot_id(raw)
    return spans.select(
        "id",
        "entityType",
        "first_snapshot",
        "last_snapshot",
        "snapshots",
        ((F.col("last_pos") - F.col("first_position") + 1) - F.col("snapshots")).cast("bigint").alias("missed"),
        "returns",
        (F.col("last_snapshot") == F.lit(latest)).alias("current"),
    )
