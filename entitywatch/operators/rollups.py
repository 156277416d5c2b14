"""Roll-ups and breakdowns of entity counts: type paths, tags by type, tag pairs.

All of them aggregate first and expand afterwards, so the expansion (type
path ancestors, tag pairs) works on aggregated rows or on one entity's own
distinct tags, never on a whole group of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.sources.tables import SNAPSHOT_ID


def _pieces(path: Column) -> Column:
    return F.filter(F.split(path, "/", -1), lambda p: p != "")


def ancestor_paths(path: Column) -> Column:
    """``/A/B`` gives ``[{path: /A, depth: 1}, {path: /A/B, depth: 2}]``; empty pieces are ignored."""
    pieces = _pieces(path)
    depths = F.when(F.size(pieces) > 0, F.sequence(F.lit(1), F.size(pieces))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        depths,
        lambda k: F.struct(
            F.concat(F.lit("/"), F.array_join(F.slice(pieces, 1, k), "/")).alias("path"),
            k.alias("depth"),
        ),
    )


def covering_prefixes(path: Column) -> Column:
    """The path itself and every prefix that ends just before a '/': the paths that cover it.

    A path P covers type T when T equals P or T starts with P followed by
    '/'; those P are exactly these prefixes of T, so covering becomes an
    equi-join.
    """
    cuts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(path), F.lit(1))), lambda i: F.substring(path, i, 1) == "/")
    before_slash = F.transform(cuts, lambda i: F.substring(path, F.lit(1), i - 1))
    return F.array_union(F.array(path), before_slash)


def type_path_rollup(type_counts: DataFrame) -> DataFrame:
    """``snapshot_id, type_path, depth, own, entities`` from per-type ``rows`` counts."""
    ancestors = (
        type_counts.select(SNAPSHOT_ID, F.explode(ancestor_paths(F.col("entityType"))).alias("a"))
        .select(SNAPSHOT_ID, F.col("a.path").alias("type_path"), F.col("a.depth").alias("depth"))
        .distinct()
    )
    covered = type_counts.select(
        SNAPSHOT_ID, "entityType", "rows", F.explode(covering_prefixes(F.col("entityType"))).alias("type_path")
    )
    joined = ancestors.join(covered, [SNAPSHOT_ID, "type_path"], "left")
    return joined.groupBy(SNAPSHOT_ID, "type_path", "depth").agg(
        F.coalesce(F.sum(F.when(F.col("entityType") == F.col("type_path"), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("own"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("entities"),
    )


def type_tag_counts(entities: DataFrame) -> DataFrame:
    """``snapshot_id, entityType, tag, occurrences, entities`` over parsed tag items ('' included).

    Counted per id first, so a tag held by a third of all rows is combined
    map-side before the by-tag shuffle.
    """
    items = entities.select(SNAPSHOT_ID, "entityType", F.col("Key").alias("id"), F.explode("tags").alias("tag"))
    per_id = items.groupBy(SNAPSHOT_ID, "entityType", "tag", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(SNAPSHOT_ID, "entityType", "tag").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("entities")
    )


def tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """``snapshot_id, tag_a, tag_b, entities`` for tag pairs (tag_a < tag_b) held by the same id.

    ``tag_sets`` has distinct ``snapshot_id, id, tag``. Each id's own tag set
    is gathered and its pairs are generated inside the row, then counted.
    """
    per_id = tag_sets.groupBy(SNAPSHOT_ID, "id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    pairs = F.flatten(
        F.transform(
            F.col("tags"),
            lambda a: F.transform(F.filter(F.col("tags"), lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    exploded = per_id.select(SNAPSHOT_ID, F.inline(pairs))
    return exploded.groupBy(SNAPSHOT_ID, "tag_a", "tag_b").agg(F.count(F.lit(1)).cast("bigint").alias("entities"))
