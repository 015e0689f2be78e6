"""Shared helpers for the two passage deduplicators: a lossless prefilter, and joining spans back to their texts.

The prefilter uses winnowing (Schleimer, Wilkerson and Aiken, 2003). Each window of symbols is anchored at the n-gram
inside it with the minimum hash. That depends only on the window, so equal windows have equal anchors at equal
offsets, and a window whose anchor is unique in the corpus cannot be a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from farelake.llm.arrays import list_array, merge_spans, run_starts
from farelake.llm.texts import DOCUMENT_KEY
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet

# Number of windows processed per block, which keeps the working set in the CPU cache for texts of any length.
_BLOCK_WINDOWS = 1 << 15

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchoredSegments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each covers ``[starts, ends)`` of the flattened input."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_places: np.ndarray
    anchors: np.ndarray


def winnow(
    symbols: np.ndarray,
    bounds: np.ndarray,
    width: int,
    gram_size: int,
    hash_grams: Callable,
) -> AnchoredSegments:
    """Assign every window of ``width`` symbols that lies within one row to exactly one segment.

    ``hash_grams(symbols, gram_size)`` must return a 64-bit hash of every ``gram_size`` consecutive symbols.
    """
    block_results = [(np.empty(0, np.int64),) * len(AnchoredSegments._fields)]
    row_boundaries = np.concatenate([bounds, bounds - width + 1])
    for offset in range(0, len(symbols) - width + 1, _BLOCK_WINDOWS):
        hashes = hash_grams(
            symbols[offset : offset + _BLOCK_WINDOWS + width - 1], gram_size
        )
        minima = _sliding_minima(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            width - gram_size + 1,
        )
        splits = np.union1d(
            run_starts(minima), np.clip(row_boundaries - offset, 0, len(minima))
        )
        rows = np.searchsorted(bounds, splits[:-1] + offset, "right") - 1
        within_row = splits[:-1] + offset + width <= bounds[rows + 1]
        starts = splits[:-1][within_row]
        stops = splits[1:][within_row]
        positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
        anchors = hashes[positions].view(np.int64)
        block_results.append(
            (
                rows[within_row],
                starts + offset,
                stops + offset + width - 1,
                positions + offset,
                anchors,
            )
        )
    return AnchoredSegments(*map(np.concatenate, zip(*block_results)))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect (``start``, ``end``) rows by document key and left-join them as ``spans``; null if a text has none."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return lookup_join(texts, checkpoint_to_parquet(spans_by_doc), DOCUMENT_KEY, "left")


class RemovalSpans:
    """Each row's ``spans`` merged into maximal runs, over a flat symbol array with row offsets ``bounds``."""

    def __init__(self, spans: pa.Array, bounds: np.ndarray):
        # Pad each row by one position so that spans from adjacent rows are not merged.
        padded_bounds = bounds + np.arange(len(bounds))
        offsets = padded_bounds[pc.list_parent_indices(spans).to_numpy()]
        flat_spans = spans.flatten()
        starts, ends = merge_spans(
            *(flat_spans.field(name).to_numpy() + offsets for name in ("start", "end"))
        )
        rows = np.searchsorted(padded_bounds, starts, "right") - 1
        runs = pa.StructArray.from_arrays(
            [starts - padded_bounds[rows], ends - padded_bounds[rows]], ["start", "end"]
        )
        self.runs = list_array(runs, np.searchsorted(starts, padded_bounds))
        self.removed = np.bincount(rows, ends - starts, len(spans)).astype(np.int64)
        self.kept_bounds = bounds - np.append(0, np.cumsum(self.removed))
        self._edges = np.concatenate(
            [[0], np.column_stack([starts - rows, ends - rows]).ravel(), bounds[-1:]]
        )

    def kept(self, symbols: np.ndarray) -> np.ndarray:
        """Return the symbols outside the removed runs. ``kept_bounds`` holds their row offsets."""
        lengths = np.diff(self._edges)
        return symbols[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
