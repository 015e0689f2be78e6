"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and the number of iterations grows with the logarithm of a
component's size rather than with its diameter. Neighbours are aggregated with ``min`` and joined
back, so the adjacency list of a high-degree node is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with two columns of the same orderable type.

    Returns ``node``, ``component`` (the component's minimum node) and ``size`` for every node that is
    connected to another node.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    parent_edges = checkpoint_to_parquet(parent_edges.distinct())
    while not _has_converged(parent_edges):
        parent_edges = checkpoint_to_parquet(_small_star(_large_star(parent_edges)))

    sizes = parent_edges.groupBy("parent").agg((count("*") + 1).alias("size"))
    members = lookup_join(parent_edges, sizes, ["parent"]).unionByName(
        sizes.withColumn("node", col("parent"))
    )
    return members.select("node", col("parent").alias("component"), "size")


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = lookup_join(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined = lookup_join(edges, _get_min_parents(edges, "node"), ["node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("tangled")
    )
    return node_status.filter("tangled").isEmpty()
