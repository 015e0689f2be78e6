"""An R-tree over count vectors for pruning candidates in set similarity search.

Tokens are hashed into buckets, and each set is represented by its per-bucket counts, as in Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search" (2020). The overlap of two sets is at most the sum
of their element-wise minima, and a bounding box's upper corner gives that bound for every point it contains.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from farelake.llm.arrays import bounds_to_row_indices
from farelake.llm.shingles import ShingleSets

_FANOUT = 16


def count_vectors(sets: ShingleSets) -> np.ndarray:
    """Return one count vector per set. The overlap bound needs about one bucket per token in a set to be selective."""
    num_sets = len(sets.sizes)
    num_buckets = 1 << max(len(sets.tokens) // num_sets, 8).bit_length()
    flat_idx = (
        bounds_to_row_indices(sets.bounds) * num_buckets
        + (sets.tokens >> np.uint64(32)).astype(np.int64) % num_buckets
    )
    counts = np.bincount(flat_idx, minlength=num_sets * num_buckets).reshape(
        num_sets, num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


class _TreeLevel(NamedTuple):
    """Bounding boxes at one tree level: their upper corners and minimum and maximum set sizes."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree in which node i covers nodes (or points) ``16 i`` to ``16 i + 15`` of the level below."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        """Index the given rows of ``points``."""
        self._rows = (
            rows[_sort_tile_order(points[rows])] if len(rows) > _FANOUT else rows
        )
        sizes = points[self._rows].sum(axis=1, dtype=np.int64)
        self._levels = [_TreeLevel(points[self._rows], sizes, sizes)]
        while len((children := self._levels[-1]).corners) > _FANOUT:
            starts = np.arange(0, len(children.corners), _FANOUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            self._levels.append(
                _TreeLevel(
                    *(
                        ufunc.reduceat(values, starts)
                        for ufunc, values in zip(reducers, children)
                    )
                )
            )

    def search(
        self, query: np.ndarray, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible rows whose Jaccard similarity to the set represented by ``query`` may meet the threshold."""
        size = query.sum(dtype=np.int64)
        nodes = np.zeros(1, np.int64)
        for level in reversed(self._levels):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(level.corners)]
            if level is self._levels[0]:
                nodes = nodes[is_eligible[self._rows[nodes]]]
            nodes = nodes[
                meets_threshold(
                    np.minimum(size, level.largest[nodes]),
                    size,
                    level.smallest[nodes],
                    threshold,
                )
            ]
            max_overlaps = np.minimum(level.corners[nodes], query).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[
                meets_threshold(max_overlaps, size, level.smallest[nodes], threshold)
            ]
        return self._rows[nodes]


def meets_threshold(
    overlaps: np.ndarray, size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check Jaccard similarity against the threshold, given overlaps and lower bounds on the other sets' sizes."""
    union_sizes = size + np.maximum(other_sizes - overlaps, 0)
    return threshold.denominator * overlaps >= threshold.numerator * union_sizes


def _sort_tile_order(points: np.ndarray) -> np.ndarray:
    """Return the sort-tile-recursive order: split into slabs by set size, then sort each by the widest dimension."""
    size_order = np.argsort(points.sum(axis=1), kind="stable")
    slab_ids = np.arange(len(points)) // (
        _FANOUT * round((len(points) / _FANOUT) ** 0.5)
    )
    return size_order[
        np.lexsort((points[size_order, np.ptp(points, axis=0).argmax()], slab_ids))
    ]
