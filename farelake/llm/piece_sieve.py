"""A lossless, single-shuffle prefilter that finds the text segments whose suffixes need ranking.

Equal strings have the same anchor at the same offset, so bucketing by anchor co-locates all segments that could share
one. There is a segment every few dozen bytes, so they are packed into one row per batch and bucket for the shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from farelake.llm.arrays import (
    binary_array,
    combine_hashes,
    flatten_bytes,
    gram_hashes,
    run_starts,
)
from farelake.llm.passages import winnow
from farelake.llm.texts import arrow_schema, map_arrow_batches
from farelake.session import repartition_for_fanout

# Target bytes of input text per bucket.
_BUCKET_BYTES = 8 << 20

# An anchor is hot if its distinct segment count in a batch exceeds both this and the batch's average bucket size.
_MIN_HOT_ANCHOR_COUNT = 16

# A core's checksum is the sum of its bytes' weights.
_BYTE_WEIGHTS = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

_CANDIDATE_SCHEMA = "doc_id long, text_hash int, start int, end int, anchor_offset int, copies int, is_contested boolean"


class AnchorGrid(NamedTuple):
    """Fixed-size cells aligned to the anchor of each ``width``-byte string. Its core starts at its first cell."""

    width: int
    cell_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return max(self.width // 4, 1)

    @property
    def core_cells(self) -> int:
        return (self.width - self.cell_bytes + 1) // self.cell_bytes


def find_candidate_segments(texts: DataFrame, grid: AnchorGrid) -> DataFrame:
    """Return the segments of keyed texts that contain, or may contain, a duplicate substring.

    ``copies`` is 2 if the whole segment has an exact duplicate, else 1. ``is_contested`` is set if it may share a core
    with another segment and either has no exact duplicate. That check uses one representative of each set of
    duplicates in a bucket.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _BUCKET_BYTES,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = map_arrow_batches(
        texts, partial(_partition_segments, grid, buckets), "bucket long, pieces binary"
    )
    schema = arrow_schema(_CANDIDATE_SCHEMA)

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        packed, _ = flatten_bytes(bucket["pieces"].combine_chunks())
        return pa.table(
            _filter_candidates(packed.view(_segment_dtype(grid))), schema=schema
        )

    return (
        repartition_for_fanout(bucketed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, _CANDIDATE_SCHEMA)
    )


def _segment_dtype(grid: AnchorGrid) -> np.dtype:
    """Return the structured dtype of a packed segment.

    ``cores[i]`` is the checksum of the core that starts i cells before the anchor, or 0 if there is none.
    """
    return np.dtype(
        [
            *((name, "<i8") for name in ("anchor", "content", "doc_id")),
            *((name, "<i4") for name in ("text_hash", "start", "end", "anchor_offset")),
            *((name, "?") for name in ("lacks_id", "is_copy", "is_crowded")),
            (
                "cores",
                "<u4",
                ((grid.width - grid.anchor_bytes) // grid.cell_bytes + 1,),
            ),
        ]
    )


def _extract_segments(grid: AnchorGrid, part: pa.RecordBatch) -> np.ndarray:
    data, bounds = flatten_bytes(part["text"])
    rows, starts, ends, anchor_positions, anchors = winnow(
        data, bounds, grid.width, grid.anchor_bytes, _hash_byte_grams
    )
    view = data.data
    content_hashes = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]

    segments = np.zeros(len(rows), _segment_dtype(grid))
    segments["anchor"], segments["content"] = anchors, np.array(
        content_hashes, np.uint64
    ).view(np.int64)
    segments["doc_id"] = part["doc_id"].fill_null(0).to_numpy()[rows]
    segments["lacks_id"] = part["doc_id"].is_null().to_numpy(zero_copy_only=False)[rows]
    segments["text_hash"], segments["anchor_offset"] = (
        part["text_hash"].to_numpy()[rows],
        anchor_positions - starts,
    )
    segments["start"], segments["end"] = starts - bounds[rows], ends - bounds[rows]

    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(_BYTE_WEIGHTS[data], dtype=np.uint32, out=prefix_sums[1:])
    min_offsets, max_offsets = (
        (anchor_positions - start) // grid.cell_bytes
        for start in (ends - grid.width, starts)
    )
    for cell_offset, checksums in enumerate(segments["cores"].T):
        segment_idx = np.flatnonzero(
            (min_offsets <= cell_offset) & (cell_offset <= max_offsets)
        )
        core_starts = anchor_positions[segment_idx] - cell_offset * grid.cell_bytes
        checksums[segment_idx] = (
            prefix_sums[core_starts + grid.core_cells * grid.cell_bytes]
            - prefix_sums[core_starts]
        ) | 1
    return segments


def _hash_byte_grams(data: np.ndarray, gram: int) -> np.ndarray:
    if gram <= 8:
        return gram_hashes(data.astype(np.uint64), gram)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return gram_hashes(uint64_windows.copy(), gram, covered=8)


def _partition_segments(grid: AnchorGrid, buckets: int, part: pa.RecordBatch) -> list:
    """Pack a batch's segments by bucket, avoiding skew from frequent passages.

    Extra duplicates within the batch are already resolved and can go to any bucket. Segments with a hot anchor are
    all contested and are partitioned by content hash; one stays in the anchor's bucket to flag the anchor as hot.
    """
    segments = _extract_segments(grid, part)
    content_groups, unique_idx, counts = _group_by_hash(
        segments["content"], segments["anchor"]
    )
    segments["is_copy"] = counts[content_groups] > 1
    anchor_groups, marker_idx, distinct_counts = _group_by_hash(
        segments["anchor"][unique_idx]
    )
    route_by_content = distinct_counts[anchor_groups] > max(
        len(segments) // buckets, _MIN_HOT_ANCHOR_COUNT
    )
    segments["is_crowded"][unique_idx] = route_by_content
    route_by_content[marker_idx] = False

    bucket_ids = segments["text_hash"].astype(np.int64) % buckets
    bucket_ids[unique_idx] = (
        np.where(
            route_by_content,
            segments["content"][unique_idx],
            segments["anchor"][unique_idx],
        )
        % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_starts = run_starts(bucket_ids[order])
    packed = binary_array(
        segments.take(order).view(np.uint8),
        np.append(bucket_starts, len(order)) * segments.itemsize,
    )
    return [bucket_ids[order[bucket_starts]], packed]


def _filter_candidates(segments: np.ndarray) -> list:
    content_groups, unique_idx, counts = _group_by_hash(
        segments["content"], segments["anchor"]
    )
    is_duplicate = segments["is_copy"] | (counts[content_groups] > 1)
    anchors = segments["anchor"][unique_idx]
    is_contested = np.zeros(len(segments), bool)
    is_contested[unique_idx] = np.isin(
        anchors, segments["anchor"][segments["is_crowded"]]
    )

    anchor_groups, _, distinct_counts = _group_by_hash(anchors)
    shared_anchor_idx = unique_idx[distinct_counts[anchor_groups] > 1]
    rows, cell_offsets = np.nonzero(segments["cores"][shared_anchor_idx])
    segment_idx = shared_anchor_idx[rows]
    core_keys = (
        cell_offsets << 32 | segments["cores"][segment_idx, cell_offsets]
    ).view(np.uint64)
    core_groups, _, core_counts = _group_by_hash(
        combine_hashes(segments["anchor"][segment_idx].view(np.uint64), core_keys)
    )
    is_unresolved = (core_counts > 1) & (
        np.bincount(core_groups[~is_duplicate[segment_idx]], minlength=len(core_counts))
        > 0
    )
    is_contested[segment_idx[is_unresolved[core_groups]]] = True

    candidate_idx = np.flatnonzero(is_duplicate | is_contested)
    doc_ids = pa.array(
        segments["doc_id"][candidate_idx], mask=segments["lacks_id"][candidate_idx]
    )
    location_columns = (
        segments[name][candidate_idx]
        for name in ("text_hash", "start", "end", "anchor_offset")
    )
    return [
        doc_ids,
        *location_columns,
        is_duplicate[candidate_idx].astype(np.int32) + 1,
        is_contested[candidate_idx],
    ]


def _group_by_hash(
    hashes: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's group id, and each group's first row index and size.

    Rows in a group have the same hash and ``extra_keys``.
    """
    order = np.argsort(hashes)
    group_starts = run_starts(*(column[order] for column in (hashes, *extra_keys)))
    sizes = np.diff(group_starts, append=len(order))
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(np.arange(len(group_starts)), sizes)
    return group_ids, np.minimum.reduceat(order, group_starts), sizes
