"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration. Only aggregations with map-side combine and joins that
support skew splitting are used, so a node with a third of all edges does not overload one task.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from rosterline.functions.text import with_default
from rosterline.operators.joins import join_skewed
from rosterline.operators.reshape import explode_rows, union_all
from rosterline.sources.scratch import (
    Store,
    materialize,
    materialize_counting,
    working_tables,
)

# Early iterations elect the smallest node ID, which resolves most small components immediately.
# Later ones use hash-based priorities, which shrink a chain by a constant factor for any IDs.
PASSES_ORDERED_BY_NODE = 3


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to a single-column DataFrame of distinct nodes.

    ``edges`` has the columns ``a`` and ``b``. Each cluster is a connected component, identified by
    its smallest node.
    """
    [node_col] = nodes.columns
    with working_tables(edges.sparkSession) as store:
        leaders = materialize(_find_component_leaders(edges, store))
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    labelled = join_skewed(leaders, components, "leader").withColumnRenamed(
        "node", node_col
    )
    return nodes.join(labelled, node_col, "left").select(
        node_col,
        coalesce("cluster_id", node_col).alias("cluster_id"),
        with_default("cluster_size", default=1).alias("cluster_size"),
    )


def _find_component_leaders(edges: DataFrame, store: Store) -> DataFrame:
    """Return a (node, leader) row for each connected node, with one leader per component.

    In each iteration, every node elects a leader from itself and its neighbours, and edges are
    contracted onto the leaders. Resolved components have no edges, so later iterations skip them.
    """
    leader_maps = []
    for iteration in count():
        normalized = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").filter(
            "a <> b"
        )
        edges, counts = materialize_counting(
            normalized.distinct(), store, links=lit(True)
        )
        if not counts["links"]:
            break
        leader_maps.append(store(_pick_leaders(edges, iteration)))
        for endpoint in ("a", "b"):
            joined = join_skewed(
                edges, leader_maps[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, col("leader")).select("a", "b")

    leaders = edges.toDF("node", "leader")
    for leader_map in reversed(leader_maps):
        composed = join_skewed(
            leader_map, leaders.toDF("leader", "onward"), "leader", "left"
        )
        leaders = composed.select("node", coalesce("onward", "leader").alias("leader"))
    return leaders


def _pick_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def get_priority(endpoint: str) -> Column:
        rank = (
            lit(0)
            if iteration < PASSES_ORDERED_BY_NODE
            else xxhash64(lit(iteration), endpoint)
        )
        return struct(rank.alias("lot"), col(endpoint).alias("node"))

    min_priority = least(get_priority("a"), get_priority("b")).alias("ticket")
    candidates = edges.select(
        min_priority, explode_rows([{"node": col("a")}, {"node": col("b")}])
    )
    return candidates.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers, one per node, to the terminal node of each chain.

    Returns ``node``, the terminal ``target`` and ``hops``; the last two are null if the path enters
    a cycle. Pointer jumping doubles the distance covered in each iteration. If an iteration resolves
    no paths, the rest cannot resolve: any longer terminating path has a suffix that would have.
    """
    pointers = materialize(pointers)
    non_terminal = pointers.select(
        col("node").alias("target"), lit(False).alias("ended")
    )
    paths = join_skewed(pointers, non_terminal, "target", "left").select(
        "node",
        "target",
        lit(1).cast("long").alias("hops"),
        with_default("ended", default=True).alias("ended"),
    )
    is_resolved = col("ended")
    resolved: list[DataFrame] = []
    while True:
        paths, counts = materialize_counting(
            paths, ended=is_resolved, open=~is_resolved
        )
        resolved.append(paths.filter(is_resolved))
        unresolved = paths.filter(~is_resolved)
        if not counts["ended"] or not counts["open"]:
            return union_all([*resolved, unresolved.select("node")]).drop("ended")
        suffixes = union_all([*resolved, unresolved]).toDF(
            "target", "beyond", "more", "ended"
        )
        paths = join_skewed(unresolved.drop("ended"), suffixes, "target").selectExpr(
            "node", "beyond AS target", "hops + more AS hops", "ended"
        )
