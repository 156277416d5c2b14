"""Entity codes and their source systems, shared codes and duplicate clusters.

A code reads ``<type>#<origin>:<local id>``. Entities that share a code are
duplicate candidates; chains of shared codes form clusters, found as
connected components with the large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Every star is a join and two aggregations over the edge list; the graph
never passes through the driver or a single task, and the edges after each
star are checkpointed to the shared folder. So plans stay short, which keeps
the driver small, and a lost executor only recomputes one star.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.lists import code_local_id, code_origin, parse_list_text
from entitywatch.sources.tables import SNAPSHOT_ID

#: A hub has more than one in so many of all edges: at most twice as many nodes can be hubs.
HUB_SHARE = 1000


def code_items(raw: DataFrame, *keep: str) -> DataFrame:
    """``*keep, code, origin`` for every non-empty code item (origin NULL when the code has no origin)."""
    items = raw.select(*keep, F.explode(parse_list_text(F.col("codes"))).alias("code"))
    return items.where(F.col("code") != "").withColumn("origin", code_origin(F.col("code")))


def dim_origins(raw: DataFrame) -> DataFrame:
    """One row per origin named in any code: ``Key`` and its distinct code items."""
    codes = code_items(raw).where(F.col("origin").isNotNull()).select("origin", "code").distinct()
    return codes.groupBy(F.col("origin").alias("Key")).agg(F.count(F.lit(1)).cast("bigint").alias("codes"))


def origin_counts(raw: DataFrame) -> DataFrame:
    """Distinct ids and distinct codes per (snapshot, origin)."""
    codes = code_items(raw, SNAPSHOT_ID, "id").where(F.col("origin").isNotNull())
    return codes.groupBy(SNAPSHOT_ID, "origin").agg(
        F.count_distinct("id").cast("bigint").alias("entities"),
        F.count_distinct("code").cast("bigint").alias("codes"),
    )


def multi_origin_entities(raw_of_snapshot: DataFrame) -> DataFrame:
    """Ids whose codes name at least two distinct origins, with those origins sorted."""
    pairs = code_items(raw_of_snapshot, "id").where(F.col("origin").isNotNull()).select("id", "origin").distinct()
    per_id = pairs.groupBy("id").agg(F.array_sort(F.collect_list("origin")).alias("origins"))
    return per_id.where(F.size("origins") >= 2)


def shared_codes(raw_of_snapshot: DataFrame) -> DataFrame:
    """Code items carried by at least two distinct ids, with those ids sorted."""
    pairs = code_items(raw_of_snapshot, "id").select("code", "id").distinct()
    per_code = pairs.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return per_code.where(F.size("ids") >= 2)


def code_star_edges(raw_of_snapshot: DataFrame) -> DataFrame:
    """Edges ``src > dst`` linking every id of a code to the smallest id of that code.

    A star per code instead of all pairs: the same components with one edge
    per (code, id).
    """
    pairs = code_items(raw_of_snapshot, "id").select("code", "id").distinct()
    smallest = pairs.groupBy("code").agg(F.min("id").alias("dst"))
    edges = pairs.join(smallest, "code").where(F.col("id") != F.col("dst"))
    return edges.select(F.col("id").alias("src"), "dst").distinct()


def _with_least(edges: DataFrame, key: str, least: Column, many: int) -> DataFrame:
    """Edges with ``m``, the ``least`` over all edges of their ``key``.

    The edges of a hub stay where they are: its one row is sent to all tasks,
    and only edges of nodes with at most ``many`` edges are shuffled.
    """
    found = edges.groupBy(key).agg(least.alias("m"), F.count(F.lit(1)).alias("__edges"))
    hubs = F.broadcast(found.where(F.col("__edges") > many).drop("__edges"))
    others = found.where(F.col("__edges") <= many).drop("__edges")
    return edges.join(hubs, key).unionByName(edges.join(hubs, key, "left_anti").join(others, key))


def _rows_of(edges: DataFrame, names: tuple[str, str], *pairs: tuple[Column, Column]) -> DataFrame:
    """A row for each of the ``pairs`` of every edge, from one pass over the edges."""
    rows = [F.struct(*(value.alias(name) for name, value in zip(names, pair))) for pair in pairs]
    return edges.select(F.inline(F.array(*rows)))


def _large_star(edges: DataFrame, many: int) -> DataFrame:
    both = _rows_of(edges, ("src", "dst"), (F.col("src"), F.col("dst")), (F.col("dst"), F.col("src")))
    out = _with_least(both, "src", F.least(F.min("dst"), F.col("src")), many).where(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame, many: int) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small"))
    joined = _with_least(oriented, "big", F.min("small"), many)
    out = _rows_of(joined, ("src", "dst"), (F.col("small"), F.col("m")), (F.col("big"), F.col("m")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _edges_left(edges: DataFrame) -> int:
    """Number of edges; 0 once every node has a single parent and no parent has a parent of its own."""
    ends = _rows_of(edges, ("node", "parent"), (F.col("src"), F.col("dst")), (F.col("dst"), F.lit(None)))
    nodes = ends.groupBy("node").agg(
        F.min("parent").alias("least"),
        F.max("parent").alias("greatest"),
        F.count_if(F.col("parent").isNull()).alias("children"),
    )
    unsettled = F.col("least").isNotNull() & ((F.col("least") < F.col("greatest")) | (F.col("children") > 0))
    found = nodes.agg(F.sum("children").alias("edges"), F.bool_or(unsettled).alias("unsettled")).first()
    return found["edges"] if found["unsettled"] else 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected edge list; component = smallest node.

    Alternates large-star and small-star rounds until the edges form stars
    around each component's smallest node. Each star is checkpointed
    (reliable checkpoint under ``spark.checkpoint.dir``). A node is a hub when
    it has more than one in ``HUB_SHARE`` of all edges, so hubs are few.
    """
    current = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct().checkpoint()
    while left := _edges_left(current):
        many = left // HUB_SHARE + HUB_SHARE
        current = _small_star(_large_star(current, many).checkpoint(), many).checkpoint()
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)


def duplicate_clusters(raw_of_snapshot: DataFrame) -> DataFrame:
    """Ids linked directly or through chains of shared codes: ``id, cluster_id, cluster_size``."""
    components = connected_components(code_star_edges(raw_of_snapshot))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def origins_by_type(raw: DataFrame) -> DataFrame:
    """Distinct ids and codes per (snapshot, entity type, origin); NULL type is a group of its own."""
    codes = code_items(raw, SNAPSHOT_ID, "id", "entityType").where(F.col("origin").isNotNull())
    return codes.groupBy(SNAPSHOT_ID, "entityType", "origin").agg(
        F.count_distinct("id").cast("bigint").alias("entities"),
        F.count_distinct("code").cast("bigint").alias("codes"),
    )


def source_records(raw: DataFrame, current_ids: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per code with an origin: ``code, origin, local_id, first_seen, last_seen, golden_key``.

    ``golden_key`` is the record that the code's carriers in its last snapshot
    belong to today: the smallest id of their cluster, or their own; the least
    of several, NULL if all of them have left. ``current_ids`` has the ``id``s
    of the latest snapshot, ``clusters`` their ``cluster_id`` where they have
    duplicates.
    """
    carried = code_items(raw, SNAPSHOT_ID, "id").where(F.col("origin").isNotNull())
    seen = carried.groupBy("code", "origin", "id").agg(F.min(SNAPSHOT_ID).alias("first"), F.max(SNAPSHOT_ID).alias("last"))
    golden = current_ids.join(clusters.select("id", "cluster_id"), "id", "left").select("id", F.coalesce("cluster_id", "id").alias("golden"))
    # the carriers of the last snapshot are the greatest rows; among them the smallest record is wanted
    at = seen.join(golden, "id", "left").groupBy("code", "origin", "last").agg(F.min("first").alias("first"), F.min("golden").alias("golden"))
    latest = F.max(F.struct("last", "golden"))
    return at.groupBy("code", "origin").agg(F.min("first").alias("first_seen"), latest.alias("latest")).select(
        "code",
        "origin",
        code_local_id(F.col("code")).alias("local_id"),
        "first_seen",
        F.col("latest.last").alias("last_seen"),
        F.col("latest.golden").alias("golden_key"),
    )


def deleted_ids(raw: DataFrame, current_ids: DataFrame) -> DataFrame:
    """``id`` of every entity that was deleted: no id of its group is among the ``current_ids``.

    A group is made up of ids that ever carried the same code, directly or
    through others; ids of a group that lives on were merged, not deleted.
    """
    groups = connected_components(code_star_edges(raw)).select(F.col("node").alias("id"), F.col("component").alias("group"))
    ids = raw.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"))
    alive = ids.join(current_ids, "id", "left_semi").select("group").distinct()
    return ids.join(alive, "group", "left_anti").select("id")
