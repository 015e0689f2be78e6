"""Represent texts as sets of 64-bit word shingle hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import (
    lengths_to_bounds,
    gram_hashes,
    bounds_to_row_indices,
    concat_ranges,
    run_starts,
)
from farelake.llm.texts import TokenizedTexts


@dataclass(frozen=True)
class ShingleSets:
    """One sorted shingle set per text, where set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter, non-blank text yields one shingle."""
        words = TokenizedTexts.of(texts, lower=True)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        return cls.from_rows(
            gram_hashes(padded, width)[concat_ranges(starts, counts)],
            lengths_to_bounds(counts),
        )

    @classmethod
    def from_rows(cls, tokens: np.ndarray, bounds: np.ndarray) -> ShingleSets:
        """Sort each row of ``tokens`` in place and return the deduplicated sets."""
        for start, end in pairwise(bounds.tolist()):
            tokens[start:end].sort()
        unique_indices = run_starts(tokens, bounds_to_row_indices(bounds))
        return cls(tokens[unique_indices], np.searchsorted(unique_indices, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.tokens[self.bounds[row] : self.bounds[row + 1]]

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``row`` with each of ``other_rows``. All sets must be non-empty."""
        row_tokens = self[row]
        sizes = self.bounds[other_rows + 1] - self.bounds[other_rows]
        other_tokens = self.tokens[concat_ranges(self.bounds[other_rows], sizes)]
        is_common = (
            row_tokens.take(np.searchsorted(row_tokens, other_tokens), mode="clip")
            == other_tokens
        )
        return np.add.reduceat(is_common, lengths_to_bounds(sizes)[:-1], dtype=np.int64)
