"""Vectorized application of ranked byte-pair encoding (BPE) merges to a batch of words."""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pandas as pd

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 64

# Marks positions in a token array that have been merged into the preceding token.
MERGED_SENTINEL = -1


class MergeTable:
    """BPE merge rules for a vocabulary, built from (left, right, merged) token id rows ordered by rank."""

    def __init__(self, rows: np.ndarray):
        self._pairs = pd.Index(_pair_keys(rows[:, 0], rows[:, 1]))
        self._results = rows[:, 2]
        self._rank_by_pair = dict(zip(self._pairs.tolist(), range(len(rows))))

    def apply(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        """Apply the merges in place. ``tokens`` has one id per byte; a merged token is stored at its first byte.

        Each short word has a row in ``token_starts`` and a row in ``ranks``, with one rank per adjacent token pair.
        Each step merges the leftmost lowest-ranked pair in every row and recomputes the two neighbouring ranks.
        This shrinks all rows by one, so words that are one byte shorter can be appended for the next step.
        """
        starts, lengths = bounds[:-1], np.diff(bounds)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            self._merge_long_word(tokens[bounds[word_idx] : bounds[word_idx + 1]])

        max_width = min(lengths.max(initial=1), SHORT_WORD_BYTES)
        token_starts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_starts = (starts[lengths == width][:, None] + np.arange(width)).astype(
                np.int32
            )
            token_starts = np.concatenate([token_starts, new_starts])
            ranks = np.concatenate(
                [
                    ranks,
                    self._ranks(tokens[new_starts[:, :-1]], tokens[new_starts[:, 1:]]),
                ]
            )
            token_starts, ranks = self._step(tokens, token_starts, ranks)

    def _step(
        self, tokens: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cols = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(cols)), cols]
        active = np.flatnonzero(min_ranks < len(self._results))
        starts = starts[active]
        ranks = ranks[active]
        cols = cols[active]
        rows = np.arange(len(active))
        tokens[starts[rows, cols]], tokens[starts[rows, cols + 1]] = (
            self._results[min_ranks[active]],
            MERGED_SENTINEL,
        )
        starts = _drop_cell_per_row(starts, cols + 1)
        ranks = _drop_cell_per_row(ranks, cols)
        for pair_idx in (cols - 1, cols):
            in_bounds = (0 <= pair_idx) & (pair_idx < ranks.shape[1])
            row = rows[in_bounds]
            pair_idx = pair_idx[in_bounds]
            ranks[row, pair_idx] = self._ranks(
                tokens[starts[row, pair_idx]], tokens[starts[row, pair_idx + 1]]
            )
        return starts, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Ranks are unsigned so that -1 (no merge rule) sorts last."""
        return (
            self._pairs.get_indexer(_pair_keys(left, right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_long_word(self, word: np.ndarray) -> None:
        """Merge one word in O(n log n). Heap entries are ``rank * size + start``; stale entries are skipped."""
        size, tokens = len(word), array("i", word)
        next_pos = array("i", range(1, size + 1))
        prev_pos = array("i", range(-1, size))

        def make_heap_entry(start: int) -> int | None:
            if start < 0 or next_pos[start] == size:
                return None
            rank = self._rank_by_pair.get(tokens[start] << 32 | tokens[next_pos[start]])
            return None if rank is None else rank * size + start

        heap = sorted(
            entry for entry in map(make_heap_entry, range(size)) if entry is not None
        )
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if make_heap_entry(start) == rank * size + start:
                right_pos = next_pos[start]
                tokens[start], tokens[right_pos] = self._results[rank], MERGED_SENTINEL
                next_pos[start], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    start,
                )
                for entry in (make_heap_entry(prev_pos[start]), make_heap_entry(start)):
                    if entry is not None:
                        heapq.heappush(heap, entry)
        word[:] = tokens


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with element ``columns[i]`` removed from each row i."""
    num_rows, width = matrix.shape
    return np.delete(matrix.ravel(), np.arange(num_rows) * width + columns).reshape(
        num_rows, width - 1
    )
