"""Weighted PageRank with a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``score`` of every ``node`` in ``edges`` (``source``, ``target`` and a positive ``weight``).

    Scores start uniform and sum to 1. Dangling-node mass and teleport mass are both redistributed uniformly,
    and together equal 1 minus the mass propagated along edges. This is computed as one scalar per
    iteration, which avoids a hot join key representing all nodes.
    """
    transitions = checkpoint_to_parquet(
        compute_transition_probabilities(checkpoint_to_parquet(edges))
    )
    scores = checkpoint_to_parquet(transitions.select("node").distinct()).withColumn(
        "score", lit(0.0)
    )
    for _ in range(iterations):
        contribs = transitions.join(
            _redistribute_dangling_mass(scores), "node"
        ).groupBy(col("target").alias("node"))
        scores = checkpoint_to_parquet(
            contribs.agg(F.sum(damping * col("share") * col("score")).alias("score"))
        )
    return _redistribute_dangling_mass(scores)


def compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Every node gets a zero-probability self-loop so that nodes without incoming edges are not dropped.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    edges_with_outflow = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    )
    transitions = edges_with_outflow.selectExpr(
        "node", "target", "weight / outflow AS share"
    )
    return transitions.union(nodes.selectExpr("node", "node", "0"))


def _redistribute_dangling_mass(scores: DataFrame) -> DataFrame:
    """Distribute the dangling and teleport mass uniformly so that scores sum to 1."""
    residual_per_node = scores.agg(try_divide(1 - F.sum("score"), count("*"))).scalar()
    return scores.withColumn("score", col("score") + residual_per_node)
