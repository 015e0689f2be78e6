"""A kd-tree with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LEAF_POINTS = 128


class KdTree:
    """A kd-tree built by median splits on the widest dimension, with at most ``_LEAF_POINTS`` points per leaf.

    Leaves are stored as equal-sized, column-major blocks. Padding slots have row index -1 and infinite coordinates.
    """

    def __init__(self, points: np.ndarray):
        leaves = list(_split(points, np.arange(len(points))))
        self.lows, self.highs = (
            np.array([reducer(points[leaf], axis=0) for leaf in leaves])
            for reducer in (np.min, np.max)
        )
        block_size = max(map(len, leaves))
        self.rows = np.array(
            [
                np.pad(leaf, (0, block_size - len(leaf)), constant_values=-1)
                for leaf in leaves
            ]
        )
        self.blocks = (
            np.pad(points, ((0, 1), (0, 0)), constant_values=np.inf)[self.rows]
            .transpose(0, 2, 1)
            .copy()
        )


class NeighbourSearch:
    """A best-first search that scans leaves lazily, in order of bounding-box distance from the query.

    Invariant: the points returned so far are exactly those within squared distance ``reach``.
    """

    def __init__(self, tree: KdTree, query: np.ndarray):
        self._tree = tree
        self._query = query[:, None]
        self.reach = -np.inf
        box_distances = np.square(np.clip(query, tree.lows, tree.highs) - query).sum(
            axis=1
        )
        self._leaves = np.argsort(box_distances)
        self._gaps = box_distances[self._leaves]
        self._opened = 0
        self._handed_out = 0
        self._rows = np.empty_like(tree.rows)
        self._distances = np.empty(tree.rows.shape, query.dtype)

    def take(self, count: int, max_sq_dist: float) -> np.ndarray:
        """Return row indices of the next ``count`` neighbours, plus ties, within squared distance ``max_sq_dist``."""
        last_rank = self._handed_out + count - 1
        sq_radius = min(max_sq_dist, float(np.finfo(self._query.dtype).max))
        self._open(
            min(
                np.searchsorted(self._gaps, sq_radius, "right"),
                2 * last_rank // self._rows.shape[1] + 2,
            )
        )
        sq_radius = self._distance_at(last_rank, sq_radius)
        if self._open(np.searchsorted(self._gaps, sq_radius, "right")):
            sq_radius = self._distance_at(last_rank, sq_radius)
        distances = self._distances[: self._opened]
        rows = self._rows.take(
            np.flatnonzero((distances > self.reach) & (distances <= sq_radius))
        )
        self._handed_out += len(rows)
        self.reach = max_sq_dist if len(rows) < count else sq_radius
        return rows

    def _distance_at(self, rank: int, max_sq_dist: float) -> float:
        distances = self._distances[: self._opened].ravel()
        return (
            min(float(np.partition(distances, rank)[rank]), max_sq_dist)
            if rank < len(distances)
            else max_sq_dist
        )

    def _open(self, num_leaves: int) -> bool:
        if num_leaves <= self._opened:
            return False
        new_leaves, self._opened = slice(self._opened, num_leaves), num_leaves
        deltas = self._tree.blocks.take(self._leaves[new_leaves], axis=0)
        deltas -= self._query
        np.square(deltas, out=deltas).sum(axis=1, out=self._distances[new_leaves])
        self._rows[new_leaves] = self._tree.rows[self._leaves[new_leaves]]
        return True


def _split(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    if len(rows) <= _LEAF_POINTS:
        yield rows
        return
    node_points, mid = points[rows], len(rows) // 2
    rows = rows[
        np.argpartition(node_points[:, np.ptp(node_points, axis=0).argmax()], mid)
    ]
    yield from _split(points, rows[:mid])
    yield from _split(points, rows[mid:])
