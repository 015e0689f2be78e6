"""Approximate maximum inner product search using a small number of Gaussian random projections.

Implements Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under m Gaussian projections, a squared distance is multiplied by a
chi-square variable with m degrees of freedom. Candidates are verified in order of projected distance. The search
stops once any vector closer than the k-th best would have been seen with the requested confidence.

Inner product search is reduced to distance search by adding a coordinate that equalizes the norms within a shard.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from farelake.llm.kd_tree import KdTree, NeighbourSearch
from farelake.session import repartition_for_fanout

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Squared distances on the unit sphere below this are rounding noise.
_EPSILON = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.95,
    projections: int = 12,
    shard_rows: int = 16384,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties go to the smaller id.
    Each true neighbour is found with a probability of at least ``confidence``.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has null or non-finite values. Only
    vectors of the same dimension are compared. Duplicate ids keep the lexicographically greatest vector.
    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries. Both are hash-partitioned by id, so
    duplicate vectors do not cause skew.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    index_df = _prepare_vectors(vectors).withColumns(
        {
            "shard": _partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = _prepare_vectors(queries).withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _partition_id(num_blocks),
        }
    )

    group_keys = ["width", "shard", "block"]
    search = partial(
        _search_cell, k, projections, chi_square_quantile(confidence, projections), seed
    )
    cogrouped = (
        repartition_for_fanout(index_df, *group_keys)
        .groupBy(*group_keys)
        .cogroup(repartition_for_fanout(query_df, *group_keys).groupBy(*group_keys))
    )
    hits = cogrouped.applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection on the CDF's series expansion."""
    low, high = 0.0, 2.0 * dof + 100
    shapes = [dof / 2 + term for term in range(2 * dof + 200)]
    for _ in range(60):
        half_mid = (low + high) / 4
        cdf = sum(
            math.exp(shape * math.log(half_mid) - half_mid - math.lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class ProjectedIndex:
    """Search index over one shard's vectors, backed by a kd-tree of their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        self._radius = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        self._directions = np.random.default_rng(seed).standard_normal(
            (projections, unit_vectors.shape[1])
        )
        # Unlike matmul, einsum gives identical results for identical rows, so duplicate vectors stay tied.
        self._tree = KdTree(
            np.einsum("ij,kj->ik", unit_vectors, self._directions).astype(np.float32)
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` vectors found, and the number of candidates verified."""
        norm = math.hypot(*query)
        projected = (self._directions[:, :-1] @ (query / norm)).astype(np.float32)
        neighbours = NeighbourSearch(self._tree, projected)
        stop_distance = np.inf
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        num_verified = 0
        while neighbours.reach < stop_distance:
            rows = neighbours.take(max(16 * k, 3 * num_verified), stop_distance)
            batch_scores = np.vecdot(self._vectors.take(rows, axis=0), query)
            num_verified += len(rows)
            candidates = np.flatnonzero(
                batch_scores >= (scores[-1] if len(top_rows) == k else -np.inf)
            )
            candidates = candidates[self._ids[rows[candidates]] != query_id]
            top_rows = np.concatenate([top_rows, rows[candidates]])
            scores = np.concatenate([scores, batch_scores[candidates]])
            order = np.lexsort((self._ids[top_rows], -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            if len(top_rows) == k:
                stop_distance = float(
                    quantile * (2 - 2 * scores[-1] / norm / self._radius + _EPSILON)
                )
        return (
            self._ids[top_rows],
            np.cumsum(self._vectors[top_rows] * query, axis=1)[:, -1],
            num_verified,
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("width", size("embedding"))
    )


def _partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_cell(
    k: int,
    projections: int,
    quantile: float,
    seed: int,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    if not len(shard) or not len(block):
        return _HIT_SCHEMA.empty_table()
    index = ProjectedIndex(*_to_ids_and_matrix(shard), projections, seed)
    query_ids, queries = _to_ids_and_matrix(block)
    ids, scores, _ = zip(
        *(index.search(*query, k, quantile) for query in zip(query_ids, queries))
    )
    hit_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    return pa.table(
        [hit_query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HIT_SCHEMA
    )
