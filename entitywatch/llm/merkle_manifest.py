"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Every row is a leaf: SHA-256 over its columns. The leaves of a group ascend by
``doc_id``; runs of ``FANOUT`` neighbours are hashed into one parent, level by
level, until one node is left, the group's subroot. The subroots, ordered by
group, are hashed in the same way into the root.

Each level is one slot pivot: a conditional aggregate for each of the slots
puts the children of a parent side by side. All slot columns together are what
the parent hashes; without its own column, they are a child's siblings. Levels
are written to the shared folder and read again on the way back down, where
every node hands its children the siblings met so far.

NULL and '' differ in a leaf, and NULL is a group of its own, before all
others. Rows with equal ids are ordered by their leaves; equal rows are leaves
of their own. A table without rows gives no rows. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.operators.numbering import with_positions
from entitywatch.session import run_dir

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = [f"slot{k}" for k in range(FANOUT)]
_STEP = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """The leaf of a row: every value with its length in bytes before it, NULL as '-'."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return digest(*[F.coalesce(s, F.lit("-")) for s in sized])


def altered_leaf(columns: Sequence[str]) -> Column:
    """The leaf of a row whose text was changed to lower case (A-Z alone)."""
    lowered = F.translate("text", UPPER, LOWER)
    return leaf_digest(*[lowered if c == "text" else F.col(c) for c in columns])


def pivot_slots(nodes: DataFrame) -> DataFrame:
    """Parents of ``tree, position, width, node``: the children in slot columns, and the parent's own digest.

    ``width`` counts the nodes of the tree on that level. ``node`` is a struct
    whose field ``digest`` is hashed; its other fields travel along.
    """
    place = F.col("position") % FANOUT
    slots = [F.max(F.when(place == k, F.col("node"))).alias(name) for k, name in enumerate(SLOTS)]
    parents = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(F.max("width").alias("width"), *slots)
    own = digest(*[F.coalesce(F.col(f"{name}.digest"), F.lit("")) for name in SLOTS])
    return parents.withColumns({"width": F.ceil(F.col("width") / FANOUT), "digest": own})


def children(parents: DataFrame) -> DataFrame:
    """The children of pivoted parents: ``tree, position, node`` and their way to the root.

    ``way`` holds, for every level above a node, the siblings before and after
    it; the parents bring theirs in a column of that name.
    """
    texts = [F.coalesce(F.col(f"{name}.digest"), F.lit("")) for name in SLOTS]
    each = [
        F.struct(
            (F.col("position") * FANOUT + k).alias("position"),
            F.col(name).alias("node"),
            F.struct(F.concat(F.lit(""), *texts[:k]).alias("before"), F.concat(F.lit(""), *texts[k + 1 :]).alias("after")).alias("step"),
        )
        for k, name in enumerate(SLOTS)
    ]
    placed = parents.select("tree", "way", F.explode(F.array(*each)).alias("child")).where(F.col("child.node").isNotNull())
    return placed.select("tree", "child.position", "child.node", F.concat(F.array("child.step"), F.col("way")).alias("way"))


class Forest:
    """Trees over ``tree, position, width, node``, folded level by level and stored under ``folder``."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.spark, self.folder, self.heights = leaves.sparkSession, folder, 0
        self.leaves = leaves
        widest = leaves.agg(F.max("width")).first()[0] or 0
        level = leaves
        while widest > 1:
            parents = pivot_slots(level.where(F.col("width") > 1))
            parents.write.parquet(f"{folder}/{self.heights}")
            level = self.level(self.heights).select("tree", "position", "width", F.struct("digest").alias("node"))
            widest, self.heights = -(-widest // FANOUT), self.heights + 1

    def level(self, height: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{height}")

    def roots(self) -> DataFrame:
        """``tree, digest`` of the node that is left of each tree."""
        found = self.leaves.where("width = 1").select("tree", "node.digest")
        for height in range(self.heights):
            found = found.unionByName(self.level(height).where("width = 1").select("tree", "digest"))
        return found

    def ways(self, above: DataFrame) -> DataFrame:
        """Every leaf as ``tree, node, way``; ``above`` has ``tree`` and the ``way`` from its root on."""
        known = None
        for height in reversed(range(self.heights)):
            parents = self.level(height)
            tops = parents.where("width = 1").join(above, "tree")
            if known is not None:
                inner = parents.where("width > 1").join(known.select("tree", "position", "way"), ["tree", "position"])
                tops = tops.unionByName(inner.select(*tops.columns))
            known = children(tops)
        single = self.leaves.where("width = 1").join(above, "tree").select("tree", "node", "way")
        return single if known is None else single.unionByName(known.select("tree", "node", "way"))


def merkle_manifest(docs: DataFrame, altered: Column | None = None, columns: Sequence[str] = LEAF_COLUMNS, group: str = "lang") -> DataFrame:
    """``doc_id, leaf, subroot, root, siblings, folded_root, verified`` for every row.

    ``siblings`` is the proof: the digests beside the way from the leaf to the
    root, in order. ``folded_root`` is what the proof and the row give
    together; rows for which ``altered`` holds are read with their text in
    lower case, as a check that changes are noticed.
    """
    altered = F.lit(False) if altered is None else altered
    folder = run_dir(docs.sparkSession, "manifest")
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        "doc_id",
        leaf_digest(*map(F.col, columns)).alias("leaf"),
        F.when(altered, altered_leaf(columns)).alias("altered_leaf"),
    )
    placed = with_positions(rows, ["tree"], ["doc_id", "leaf"])
    widths = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    node = F.struct(F.col("leaf").alias("digest"), "doc_id", "altered_leaf")
    groups = Forest(placed.join(widths, "tree").select("tree", "position", "width", node.alias("node")), f"{folder}/rows")

    subroots = with_positions(groups.roots(), [], ["tree"])
    count = subroots.count()
    node = F.struct("digest", F.col("tree").alias("of"))
    top = Forest(subroots.select(F.lit("").alias("tree"), "position", F.lit(count).alias("width"), node.alias("node")), f"{folder}/groups")
    start = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_STEP).alias("way"))
    above = top.ways(start).join(top.roots().select("tree", F.col("digest").alias("root")), "tree")
    above.select(F.col("node.of").alias("tree"), F.col("node.digest").alias("subroot"), "root", "way").write.parquet(f"{folder}/above")
    above = docs.sparkSession.read.parquet(f"{folder}/above")  # one row for each group

    found = groups.ways(above.select("tree", "way")).join(above.select("tree", "subroot", "root"), "tree")
    folded = F.aggregate("way", F.coalesce("node.altered_leaf", "node.digest"), lambda own, step: digest(step["before"], own, step["after"]))
    siblings = F.array_join(F.transform("way", lambda step: F.concat(step["before"], step["after"])), "")
    out = found.select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", siblings.alias("siblings"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
