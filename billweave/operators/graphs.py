"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to the shared folder, which truncates the lineage and limits
recomputation after an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit, when

from billweave.operators.joins import salted_join, with_group_totals
from billweave.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label nodes with the minimum node id in their connected component.

    ``edge_list`` has two non-null columns. The result has ``node`` and ``component`` for every
    connected node except the minimum of each component.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The number of edges never grows.
    """
    a, b = edge_list.columns
    edges = edge_list.filter(col(a) != col(b)).select(
        greatest(a, b).alias("node"),
        least(a, b).alias("peer"),
        lit(True).alias("moved"),
    )
    edges = materialize(edges.distinct())
    while not edges.filter("moved").isEmpty():
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select("node", col("peer").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    node, peer = col("node"), col("peer")
    symmetric = edges.select(node, peer).union(edges.select(peer, node))
    with_min = with_group_totals(
        symmetric, ["node"], F.min(peer).alias("least"), spread_by="peer"
    )
    return _distinct_edges(
        with_min.filter(peer > node).select(
            peer.alias("node"),
            least(node, "least").alias("peer"),
            (col("least") < node).alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = col("node")
    peer = col("peer")
    min_peer = col("least")
    with_min = with_group_totals(
        edges, ["node"], F.min(peer).alias("least"), spread_by="peer"
    )
    return _distinct_edges(
        with_min.select(
            when(peer == min_peer, node).otherwise(peer).alias("node"),
            min_peer.alias("peer"),
            (col("moved") | (peer != min_peer)).alias("moved"),
        )
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "peer").agg(bool_or("moved").alias("moved"))


def find_roots(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Find each node's root by following ``parent_col`` until it is null or matches no node.

    ``nodes`` has one row per node. The result has the node, its ``root_id`` and its ``depth``,
    both null if the path leads to a cycle. Pointer jumping doubles the distance each iteration.
    """
    parents = nodes.select(col(id_col).alias(parent_col), lit(True).alias("_known"))
    is_root = col("_known").isNull()
    paths = materialize(
        nodes.join(parents, parent_col, "left").select(
            id_col,
            when(is_root, col(id_col)).otherwise(col(parent_col)).alias("reached"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("done"),
            is_root.alias("just_done"),
        )
    )
    # If an iteration resolves no new paths, all remaining paths lead to cycles.
    while all(paths.agg(bool_or("just_done"), bool_or(~col("done"))).first()):
        pending = paths.filter(~col("done")).select(
            id_col, col("reached").alias("_at"), "depth"
        )
        ancestors = paths.withColumnsRenamed({id_col: "_at", "depth": "_further"})
        extended = salted_join(pending, ancestors, "_at", spread_by=id_col).select(
            id_col,
            "reached",
            (col("depth") + col("_further")).alias("depth"),
            "done",
            col("done").alias("just_done"),
        )
        resolved = paths.filter("done").withColumn("just_done", lit(False))
        paths = materialize(resolved.unionByName(extended))
    return paths.select(
        id_col,
        when(col("done"), col("reached")).alias("root_id"),
        when(col("done"), col("depth")).cast("int").alias("depth"),
    )
