"""Comparisons between consecutive non-empty snapshots, and entity versions over the series.

Every comparison pairs a snapshot with the previous snapshot that has rows,
in numeric order. The pairing is a small table (one row per snapshot); each
side is aggregated to one row per key *before* it is joined, so joins see
per-snapshot aggregates or per-(snapshot, id) rows, never raw repeats. The
"previous" side is re-keyed to the snapshot it is compared with, so a
comparison is one equi-join on (snapshot_id, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitywatch.functions.lists import parse_list_text
from entitywatch.operators import metrics
from entitywatch.operators.origins import code_items
from entitywatch.plans.snapshots import previous_nonempty
from entitywatch.sources.tables import SNAPSHOT_ID


def _shift_to_next(previous_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of each snapshot re-keyed to the snapshot that follows it in ``pairs``."""
    shifted = previous_rows.withColumnRenamed(SNAPSHOT_ID, "previous_id")
    return pairs.where(F.col("previous_id").isNotNull()).join(shifted, "previous_id").drop("previous_id")


def count_changes(counts: DataFrame, pairs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``snapshot_id, *keys, previous, current, change`` for counts here or in the previous snapshot.

    ``counts`` has one row per (snapshot_id, *keys); absent counts are 0.
    Only snapshots listed in ``pairs`` appear.
    """
    current = counts.join(pairs.select(SNAPSHOT_ID), SNAPSHOT_ID).withColumnRenamed(value, "current")
    previous = _shift_to_next(counts, pairs).withColumnRenamed(value, "previous")
    joined = current.join(previous, [SNAPSHOT_ID, *keys], "full_outer")
    prev = F.coalesce("previous", F.lit(0)).cast("bigint")
    cur = F.coalesce("current", F.lit(0)).cast("bigint")
    return joined.select(SNAPSHOT_ID, *keys, prev.alias("previous"), cur.alias("current"), (cur - prev).alias("change"))


def ratio_changes(ratios: DataFrame, pairs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Like ``count_changes`` for ratios: an absent side is NULL, and so is the change."""
    current = ratios.join(pairs.select(SNAPSHOT_ID), SNAPSHOT_ID).withColumnRenamed(value, "current")
    previous = _shift_to_next(ratios, pairs).withColumnRenamed(value, "previous")
    joined = current.join(previous, [SNAPSHOT_ID, *keys], "full_outer")
    return joined.select(
        SNAPSHOT_ID, *keys, "previous", "current", (F.col("current") - F.col("previous")).alias("change")
    )


def type_transitions(raw: DataFrame) -> DataFrame:
    """Per snapshot: ids whose type differs from the previous non-empty snapshot, by (from, to).

    An id's type in a snapshot is the greatest non-NULL entityType among its
    rows (NULL when there is none); only ids held by both snapshots count,
    and a type that becomes or stops being NULL is a change. ``case_only``
    marks changes that differ in letter case alone, such as ``/Person`` to
    ``/person``, which are spelling drift rather than a reclassification.
    """
    pairs = previous_nonempty(raw)
    ids = raw.groupBy(SNAPSHOT_ID, "id").agg(F.max("entityType").alias("entityType"))
    current = ids.withColumnRenamed("entityType", "to_type")
    previous = _shift_to_next(ids, pairs).withColumnRenamed("entityType", "from_type")
    changed = current.join(previous, [SNAPSHOT_ID, "id"]).where(~F.col("from_type").eqNullSafe(F.col("to_type")))
    case_only = F.coalesce(F.lower("from_type") == F.lower("to_type"), F.lit(False))
    return changed.groupBy(SNAPSHOT_ID, "from_type", "to_type", case_only.alias("case_only")).agg(
        F.count(F.lit(1)).cast("bigint").alias("entities")
    )


def entity_merges(raw: DataFrame) -> DataFrame:
    """Per snapshot: ids gone since the previous non-empty snapshot whose codes another id now carries.

    Each code a gone id held is credited to the smallest id holding that
    code now, so every (gone id, code) links to one survivor: linear in the
    codes even when many ids share one code, never all pairs of its holders.
    ``codes_carried`` counts the gone id's codes credited to the survivor and
    ``codes_taken_over`` those of them the survivor did not hold before.
    """
    pairs = previous_nonempty(raw)
    held = code_items(raw, SNAPSHOT_ID, "id").select(SNAPSHOT_ID, "id", "code").distinct()
    present = raw.select(SNAPSHOT_ID, "id").distinct()
    held_before = _shift_to_next(held, pairs)
    gone = _shift_to_next(present, pairs).join(present, [SNAPSHOT_ID, "id"], "left_anti")
    gone_codes = held_before.join(gone, [SNAPSHOT_ID, "id"], "left_semi")
    survivors = held.groupBy(SNAPSHOT_ID, "code").agg(F.min("id").alias("survivor_id"))
    carried = gone_codes.join(survivors, [SNAPSHOT_ID, "code"])
    had = held_before.select(
        SNAPSHOT_ID, F.col("id").alias("survivor_id"), "code", F.lit(True).alias("__had")
    )
    flagged = carried.join(had, [SNAPSHOT_ID, "survivor_id", "code"], "left")
    return flagged.groupBy(SNAPSHOT_ID, F.col("id").alias("merged_id"), "survivor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("codes_carried"),
        F.count(F.when(F.col("__had").isNull(), 1)).cast("bigint").alias("codes_taken_over"),
    )


def entity_churn(raw: DataFrame) -> DataFrame:
    """Per snapshot and type: ids added, removed and kept since the previous non-empty snapshot.

    An id's type in a snapshot is the greatest non-NULL entityType among its
    rows there. Removed ids are typed by the previous snapshot.
    """
    pairs = previous_nonempty(raw)
    ids = raw.groupBy(SNAPSHOT_ID, "id").agg(F.max("entityType").alias("entityType"))
    current = ids.withColumnRenamed("entityType", "type_here").withColumn("__here", F.lit(True))
    previous = (
        _shift_to_next(ids, pairs).withColumnRenamed("entityType", "type_before").withColumn("__before", F.lit(True))
    )
    joined = current.join(previous, [SNAPSHOT_ID, "id"], "full_outer")
    here = F.col("type_here")
    in_here = F.col("__here").isNotNull()
    in_before = F.col("__before").isNotNull()
    typed = F.when(in_here, here).otherwise(F.col("type_before"))
    counted = joined.select(
        SNAPSHOT_ID,
        typed.alias("entityType"),
        (in_here & ~in_before).cast("int").alias("a"),
        (~in_here & in_before).cast("int").alias("r"),
        (in_here & in_before).cast("int").alias("k"),
    )
    return counted.groupBy(SNAPSHOT_ID, "entityType").agg(
        F.sum("a").cast("bigint").alias("added"),
        F.sum("r").cast("bigint").alias("removed"),
        F.sum("k").cast("bigint").alias("kept"),
    )


def tag_sets(raw: DataFrame) -> DataFrame:
    """Distinct ``snapshot_id, id, tag`` for every non-empty tag item an id carries in a snapshot."""
    items = raw.select(SNAPSHOT_ID, "id", F.explode(parse_list_text(F.col("tags"))).alias("tag"))
    return items.where(F.col("tag") != "").distinct()


def tag_churn(raw: DataFrame) -> DataFrame:
    """Tags gained or lost by ids present in a non-empty snapshot and the previous one."""
    pairs = previous_nonempty(raw)
    ids = raw.select(SNAPSHOT_ID, "id").distinct()
    in_both = ids.join(_shift_to_next(ids, pairs), [SNAPSHOT_ID, "id"])
    current = tag_sets(raw).withColumn("__here", F.lit(True))
    previous = _shift_to_next(tag_sets(raw), pairs).withColumn("__before", F.lit(True))
    joined = current.join(previous, [SNAPSHOT_ID, "id", "tag"], "full_outer").join(
        in_both, [SNAPSHOT_ID, "id"], "left_semi"
    )
    change = F.when(F.col("__before").isNull(), "gained").when(F.col("__here").isNull(), "lost")
    return joined.select(SNAPSHOT_ID, "id", "tag", change.alias("change")).where(F.col("change").isNotNull())


def one_row_per_id(raw: DataFrame, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (snapshot_id, id): the greatest row by ``order`` (NULL lowest), compared in turn.

    A map-side-combined aggregate, not a window, so an id repeated many
    times in a snapshot is reduced before the shuffle.
    """
    columns = list(dict.fromkeys([*order, *keep]))
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("__best")
    return raw.groupBy(SNAPSHOT_ID, "id").agg(best).select(SNAPSHOT_ID, "id", "__best.*")


def property_value_changes(raw: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Attribute values that differ for an id between a non-empty snapshot and the previous one.

    Per snapshot an id's row is the one with the greatest ``modifiedDate``,
    then the greatest attributes in the given order. NULL equals NULL.
    """
    pairs = previous_nonempty(raw)
    rows = one_row_per_id(raw, ["modifiedDate", *attributes])
    old = _shift_to_next(rows, pairs).select(
        SNAPSHOT_ID, "id", *[F.col(f"`{a}`").alias(f"old__{a}") for a in attributes]
    )
    joined = rows.join(old, [SNAPSHOT_ID, "id"])
    diffs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"`old__{a}`").cast("string").alias("old_value"),
                F.col(f"`{a}`").cast("string").alias("new_value"),
            )
            for a in attributes
        ]
    )
    exploded = joined.select(SNAPSHOT_ID, "id", F.inline(diffs))
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def present_properties(raw: DataFrame, properties: Sequence[str]) -> DataFrame:
    """``snapshot_id, property`` for every property with a non-NULL value in a snapshot.

    One aggregation counts every property column at once; only the small
    per-snapshot result is unpivoted.
    """
    counts = raw.groupBy(SNAPSHOT_ID).agg(*[F.count(F.col(f"`{p}`")).alias(p) for p in properties])
    long = counts.unpivot([SNAPSHOT_ID], list(properties), "property", "filled")
    return long.where(F.col("filled") > 0).select(SNAPSHOT_ID, "property")


def schema_drift(raw: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Properties added to or removed from each non-empty snapshot relative to the previous one."""
    pairs = previous_nonempty(raw)
    present = present_properties(raw, properties)
    here = present.withColumn("__here", F.lit(True))
    before = _shift_to_next(present, pairs).withColumn("__before", F.lit(True))
    joined = here.join(before, [SNAPSHOT_ID, "property"], "full_outer")
    change = F.when(F.col("__before").isNull(), "added").when(F.col("__here").isNull(), "removed")
    return joined.select(SNAPSHOT_ID, "property", change.alias("change")).where(F.col("change").isNotNull())


def latest_versions(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The last known row of every id: its greatest snapshot, then greatest ``modifiedDate``, then columns.

    One aggregate by id; ``first_seen`` and ``last_seen`` are its smallest and
    greatest snapshot ids.
    """
    ordered = [c for c in columns if c != "modifiedDate"]
    best = F.max(F.struct(F.col(SNAPSHOT_ID), F.col("modifiedDate"), *[F.col(f"`{c}`") for c in ordered]))
    picked = raw.groupBy("id").agg(F.min(SNAPSHOT_ID).alias("first_seen"), best.alias("__best"))
    return picked.select(
        "id",
        "first_seen",
        F.col(f"__best.{SNAPSHOT_ID}").alias("last_seen"),
        *[F.col(f"__best.`{c}`").alias(c) for c in columns],
    )


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the values as JSON; NULL and '' give different hashes."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])), 256)


def version_history(raw: DataFrame, order: Sequence[str], compared: Sequence[str], latest_id: int | None) -> DataFrame:
    """Slowly changing versions: one row per run of an id's snapshots with identical values.

    The window is per id and ordered by snapshot, so a partition holds at
    most one row per snapshot of that id.
    """
    rows = one_row_per_id(raw, order)
    hashed = rows.select(SNAPSHOT_ID, "id", row_hash(compared).alias("row_hash"))
    by_id = Window.partitionBy("id").orderBy(SNAPSHOT_ID)
    starts = hashed.withColumn("__prev", F.lag("row_hash").over(by_id)).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col("row_hash"))
    )
    last_seen = hashed.groupBy("id").agg(F.max(SNAPSHOT_ID).alias("__last"))
    versions = starts.select(
        "id",
        F.col(SNAPSHOT_ID).alias("valid_from"),
        F.lead(SNAPSHOT_ID).over(by_id).alias("valid_to"),
        "row_hash",
    ).join(last_seen, "id")
    latest = F.lit(latest_id).cast("bigint")
    current = F.col("valid_to").isNull() & (F.col("__last") == latest)
    return versions.select(
        "id", "valid_from", "valid_to", F.coalesce(current, F.lit(False)).alias("is_current"), "row_hash"
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """(snapshot_id, id) listed more than once: ``copies`` rows, ``versions`` distinct full rows.

    Exact repeats are combined by the first grouping (on every column, NULL
    equal to NULL); the second groups the distinct rows by id.
    """
    columns = [F.col(f"`{c}`") for c in raw.columns]
    full_rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = full_rows.groupBy(SNAPSHOT_ID, "id").agg(
        F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_id.where(F.col("copies") > 1)


def explained_metric_changes(entities: DataFrame) -> DataFrame:
    """Every metric series between two snapshots in steps: entities that left, were edited, or are new.

    For each non-empty snapshot with one before it, four sets of rows are
    measured: ``previous``; ``after_removals``, those of them whose id is
    still there; ``after_edits``, today's rows of these ids; and ``current``.
    A count that a set lacks is 0, a missing uniqueness NULL.

    Every row learns whether its id is in the snapshots before and after it.
    Each snapshot then goes through the metrics once, whole and by these two
    subsets, and its values serve the comparisons on both sides.
    """
    around = previous_nonempty(entities).withColumn("next_id", F.lead(SNAPSHOT_ID).over(Window.orderBy(SNAPSHOT_ID)))
    around = F.broadcast(around.where(F.col(SNAPSHOT_ID).isNotNull()))
    seen = entities.groupBy("Key").agg(F.collect_set(SNAPSHOT_ID).alias("__seen"))
    held = lambda other: F.coalesce(F.array_contains("__seen", F.col(other)), F.lit(False))
    rows = entities.join(seen, "Key", "left").join(around, SNAPSHOT_ID)
    rows = rows.select(*entities.columns, held("next_id").alias("__stays"), held("previous_id").alias("__stayed"))
    measured = metrics.snapshot_metrics(rows, subsets=["__stays", "__stayed"]).join(around, SNAPSHOT_ID)

    series, steps = metrics.METRIC_ROW_COLUMNS[:-1], ["previous", "after_removals", "after_edits", "current"]
    unknown = F.lit(None).cast("double")
    as_previous = [F.col("next_id"), F.col("Value"), F.col("__stays"), unknown, unknown]
    as_current = [F.when(F.col("previous_id").isNotNull(), F.col(SNAPSHOT_ID)), unknown, unknown, F.col("__stayed"), F.col("Value")]
    sides = [F.struct(*[c.alias(name) for c, name in zip(side, ["target", *steps])]) for side in (as_previous, as_current)]
    found = measured.select(*series, F.inline(F.array(*sides))).where(F.col("target").isNotNull())
    found = found.groupBy(F.col("target").alias(SNAPSHOT_ID), *series).agg(*[F.max(step).alias(step) for step in steps])
    absent = F.when(F.col("Metric_Key") == metrics.COUNT_METRIC, F.lit(0.0))
    return found.select(SNAPSHOT_ID, *series, *[F.coalesce(F.col(step), absent).alias(step) for step in steps])
