"""Tree and graph algorithms whose iteration count grows logarithmically with depth."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import materialize_lookup, aggregate_for_skew_join
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize


def build_ancestor_paths(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's ``path``: an array of row structs from the node itself up to its root.

    Traversal stops at a null, missing or already visited parent, so cycles are safe. Each
    iteration appends the next ancestor's path, doubling the length (pointer jumping).
    """
    paths = nodes.select(
        key, F.array(F.struct("*")).alias("path"), F.col(parent).alias("_next")
    )
    while True:
        ancestor_paths = paths.toDF("_next", "_path_above", "_next_above")
        path = F.array_distinct(F.concat("path", F.coalesce("_path_above", F.array())))
        unvisited = F.when(
            ~F.array_contains(path[key], F.col("_next_above")), F.col("_next_above")
        )
        joined = paths.join(ancestor_paths, "_next", "left")
        paths = materialize(
            joined.select(key, path.alias("path"), unvisited.alias("_next"))
        )
        if paths.where(F.col("_next").isNotNull()).isEmpty():
            return paths.drop("_next")


def count_distinct_per_subtree(
    df: DataFrame, lineage: DataFrame, node: str, key: str
) -> DataFrame:
    """Return the exact ``count`` of distinct keys in each non-empty ``ancestor`` subtree.

    ``lineage`` is a closure table pairing each node with itself and its ancestors (integer ids).
    Ancestor sets are encoded as 64-bit masks to avoid duplicating each row for every ancestor.
    """
    bit = F.expr("shiftleft(1L, int(ancestor & 63))")
    words = lineage.groupBy(node, F.shiftright("ancestor", 6).alias("word"))
    masks = materialize_lookup(words.agg(F.bit_or(bit).alias("bits")))
    key_masks = (
        df.join(masks, node).groupBy(key, "word").agg(F.bit_or("bits").alias("bits"))
    )
    counts = F.array(
        *[F.sum(F.getbit("bits", F.lit(position))) for position in range(64)]
    )
    return (
        key_masks.groupBy("word")
        .agg(F.posexplode(counts).alias("position", "count"))
        .where(F.col("count") > 0)
        .select((F.shiftleft("word", 6) + F.col("position")).alias("ancestor"), "count")
    )


def _with_min_neighbour(edges: DataFrame, nodes: int) -> DataFrame:
    minimums = aggregate_for_skew_join(
        edges, ["node"], F.least(F.min("neighbour"), "node").alias("least")
    )
    return join_lookup(
        edges, minimums, "node", salt_by="neighbour", how="inner", row_count=nodes
    )


def _large_star(edges: DataFrame, nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.union(edges.select("neighbour", "node"))
    larger = _with_min_neighbour(bidirectional, nodes).where(
        F.col("neighbour") > F.col("node")
    )
    return larger.select("neighbour", "least").toDF("node", "neighbour").distinct()


def _small_star(edges: DataFrame, nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min = F.col("neighbour") == F.col("least")
    source = F.when(is_min, F.col("node")).otherwise(F.col("neighbour"))
    new_edges = _with_min_neighbour(edges, nodes).select(source, "least")
    return new_edges.toDF("node", "neighbour").distinct()


def _count_nodes_unless_converged(edges: DataFrame) -> int:
    """Return the node count, or 0 once every non-root node points only to a single root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    is_unconverged = (F.col("side") == 0) & (F.col("edges") > 1)
    return degrees.agg(
        F.when(F.bool_or(is_unconverged), F.count("*")).otherwise(0)
    ).first()[0]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component``, the minimum node in its component. The minimum nodes
    themselves are omitted. Uses the algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the edge count.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("neighbour")
    )
    edges = materialize(edges.where(F.col("node") != F.col("neighbour")).distinct())
    steps = cycle([_large_star, _small_star])
    while node_count := _count_nodes_unless_converged(edges):
        edges = materialize(next(steps)(edges, node_count))
    return edges.toDF("node", "component")


def link_by_shared_values(df: DataFrame, key: str) -> DataFrame:
    """Build edges between keys that match on all other columns, ignoring rows with nulls.

    Each key is linked only to the minimum key in its group. This gives the same connectivity as
    linking all pairs, with one edge per row.
    """
    match_key = F.struct(*[name for name in df.columns if name != key])
    df = df.dropna().select(key, match_key.alias("_value"))
    groups = df.groupBy("_value").agg(
        F.min(key).alias("_least"), F.count("*").alias("_size")
    )
    groups = materialize(groups.where(F.col("_size") > 1))
    return join_lookup(df, groups, "_value", salt_by=key, how="inner").select(
        key, "_least"
    )
