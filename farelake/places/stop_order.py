"""Putting the stops of one route in order. This runs inside a task, in memory that is linear in their number."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np

# How much the candidate paths shun pairs of stops that vehicles rarely hop between; 0 goes by the map alone.
_HOP_WEIGHTS = (0, 0.5, 1)

# How many stops are tried as the start of a path, and how many costs are remembered between uses.
_NUM_STARTS = 32
_MAX_CACHED_COSTS = 1 << 22

# The costs from a stop to all stops, and last to one more place that is free to reach from everywhere.
CostFunction = Callable[[int], np.ndarray]


def best_order(
    latitudes: np.ndarray, longitudes: np.ndarray, ends: np.ndarray, hops: np.ndarray
) -> np.ndarray:
    """The stops' indices in route order, from the end with the lower index.

    ``hops[i]`` counts the moves from stop ``ends[0, i]`` to stop ``ends[1, i]``. The shortest path on the map cuts
    across where a route doubles back, while the hops alone skip quiet stops. So paths are drawn for several blends
    of the two, and that one is taken along which vehicles would have driven least: once each way, and for every
    hop that was seen.
    """
    size = len(latitudes)
    places = latitudes + 1j * longitudes * np.cos(np.radians(latitudes.mean()))

    def links(stop: int) -> np.ndarray:
        side, hop = np.nonzero(ends == stop)
        return np.bincount(ends[1 - side, hop], hops[hop], size)

    strongest = np.array([links(stop).max() for stop in range(size)])

    def costs(weight: float, stop: int) -> np.ndarray:
        if stop == size:
            return np.zeros(size + 1)
        rarity = (np.minimum(strongest, strongest[stop]) + 1) / (links(stop) + 1)
        return np.append(np.abs(places - places[stop]) * rarity**weight, 0)

    def driven(path: np.ndarray) -> float:
        along = np.append(0, np.abs(np.diff(places[path])).cumsum())[path.argsort()]
        return 2 * along.max() + hops @ np.abs(along[ends[0]] - along[ends[1]])

    blends = (
        lru_cache(_MAX_CACHED_COSTS // size)(partial(costs, weight))
        for weight in _HOP_WEIGHTS
    )
    path = min((_find_short_path(blend, size) for blend in blends), key=driven)
    return path if path[0] <= path[-1] else path[::-1]


def _find_short_path(costs: CostFunction, size: int) -> np.ndarray:
    """The cheapest nearest-neighbour path, improved by 2-opt until reversing no part of it helps."""
    starts = np.unique(np.linspace(0, size - 1, _NUM_STARTS).astype(int))
    tour, legs = min(
        (_build_greedy_tour(costs, size, start) for start in starts),
        key=lambda found: found[1].sum(),
    )
    is_improving = True
    while is_improving:
        is_improving = False
        for first in range(size - 1):
            to_tails = costs(tour[first])[tour[:-1]]
            to_heads = costs(tour[first + 1])[tour[1:]]
            gains = legs[first] + legs - to_tails - to_heads
            last = first + 2 + gains[first + 2 :].argmax()
            if gains[last] > 1e-9 * legs.sum():
                tour[first + 1 : last + 1] = tour[last:first:-1].copy()
                legs[first : last + 1] = [
                    to_tails[last],
                    *legs[last - 1 : first : -1],
                    to_heads[last],
                ]
                is_improving = True
    return tour[1:-1]


def _build_greedy_tour(
    costs: CostFunction, size: int, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """A path that always goes on to the cheapest new stop, closed through the free place, and its legs' costs."""
    tour = [size, start]
    legs = [0.0]
    barred = np.zeros(size + 1)
    for _ in range(size - 1):
        barred[tour[-2:]] = np.inf
        onward = costs(tour[-1]) + barred
        tour.append(onward.argmin())
        legs.append(onward[tour[-1]])
    return np.array([*tour, size]), np.array([*legs, 0.0])
