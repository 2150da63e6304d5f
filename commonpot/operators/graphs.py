"""Iterative graph algorithms with no depth limit: connected components and shortest paths.

Both run until convergence, in a number of iterations logarithmic in the longest path, and
checkpoint each iteration to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.operators.scaling import prepare_lookup, checkpoint_to_parquet


def with_connected_component(
    nodes: DataFrame, node_col: str, raw_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: the minimum node id in each node's connected component.

    `raw_edges` has two columns of node ids and is treated as undirected. The graph is contracted
    into stars by alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). No step materializes a node's adjacency list.
    """
    src_col, dst_col = raw_edges.columns
    edges = checkpoint_to_parquet(
        raw_edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)))
    components = edges.toDF(node_col, output_col)
    return nodes.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_get_min_neighbours(edges), "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def compute_shortest_paths(edges: DataFrame, graph_col: str) -> DataFrame:
    """Compute the minimum `hops` from each `origin` to every other reachable `target`.

    `edges` is directed and has the columns `graph_col`, `origin` and `target`; each value of
    `graph_col` is a separate graph. Uses path doubling: once all paths up to length k are known,
    every longer path up to 2k starts with one of exactly length k, so only those are extended.
    """
    paths = checkpoint_to_parquet(
        edges.where(F.col("origin") != F.col("target"))
        .select(graph_col, "origin", "target", F.lit(1).alias("hops"))
        .distinct()
    )
    depth = 1
    while not (frontier := paths.where(F.col("hops") == depth)).isEmpty():
        extended_paths = (
            frontier.select(graph_col, "origin", F.col("target").alias("via"))
            .join(paths.withColumnRenamed("origin", "via"), [graph_col, "via"])
            .where(F.col("origin") != F.col("target"))
            .select(
                graph_col, "origin", "target", (F.col("hops") + depth).alias("hops")
            )
        )
        paths = checkpoint_to_parquet(
            paths.unionByName(extended_paths)
            .groupBy(graph_col, "origin", "target")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2
    return paths
