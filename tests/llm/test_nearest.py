"""Tests for approximate nearest neighbour search against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelake.llm.kd_tree import KdTree, NeighbourSearch
from farelake.llm.nearest import ProjectedIndex, chi_square_quantile, nearest_neighbours
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import recall_at_k
from tests.llm.corpora import with_clashing_columns


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_is_at_least_90_percent(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 48))
    vectors *= (
        np.exp(spread_of_lengths * rng.standard_normal((2000, 1)))
        / np.linalg.norm(vectors, axis=1)[:, None]
    )
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        shard_rows=1000,
        block_rows=40,
    )
    assert recall_at_k(collect_rows(result_df), vectors, 20) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (2, [-4.0, 1.0]),
        (3, [9.0, 9.0, 9.0]),
        (None, [5.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            *valid_vector_rows,
            *((100 + n, [2.0, 1.0]) for n in range(300)),
        ],
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (1, 3, 101) OR vec_id BETWEEN 10 AND 20"),
        k=2,
    )
    assert_same_rows(
        result_df,
        [(1, 1, 100, 2.0), (1, 2, 101, 2.0), (101, 1, 100, 5.0), (101, 2, 102, 5.0)],
    )

    subset_df = embeddings_df.filter("vec_id < 100")
    assert_same_rows(
        nearest_neighbours(subset_df, subset_df), [(1, 1, 2, -3.0), (2, 1, 1, -3.0)]
    )
    assert (
        nearest_neighbours(subset_df.limit(0), subset_df).collect()
        == nearest_neighbours(subset_df, subset_df.limit(0)).collect()
        == []
    )


def test_search_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 50, axis=0
    ) + 0.1 * rng.standard_normal((5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    index = ProjectedIndex(np.arange(5000), vectors, 12, seed=0)
    ids, _, verified_count = index.search(
        0, vectors[0], 10, chi_square_quantile(0.95, 12)
    )
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:11].tolist()
    assert verified_count < 250


def test_kd_tree_returns_all_points_in_batches_of_increasing_distance():
    points = np.random.default_rng(3).integers(0, 9, (1500, 4)).astype(np.float32)
    squared_distances = ((points - points[0]) ** 2).sum(axis=1)
    search = NeighbourSearch(KdTree(points), points[0])
    seen = []
    for count, limit in [
        (5, math.inf),
        (1000, 9.0),
        (200, math.inf),
        (1, 99.0),
        (5000, math.inf),
    ]:
        indices = search.take(count, limit)
        seen += indices.tolist()
        assert len(indices) >= count or search.reach == limit
        assert (
            sorted(seen) == np.flatnonzero(squared_distances <= search.reach).tolist()
        )
    assert len(seen) == 1500


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, dof) for dof in (1, 6, 12)]
    assert quantiles == pytest.approx([3.841, 12.592, 21.026], abs=1e-3)
