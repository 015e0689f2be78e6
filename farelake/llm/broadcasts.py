"""Bounded-size table summaries that can be broadcast regardless of the table's size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    expr,
    floor,
    getbit,
    lit,
    log2,
)

# Counts are grouped into log-scale buckets, with this many buckets per power of two.
_BUCKETS_PER_DOUBLING = 8

# The Bloom filter uses one 64-bit word per four ids, capped at 16 MB.
_MAX_FILTER_WORDS = 1 << 21


def select_most_frequent(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest positive ``count_col``, keeping only whole buckets.

    ``df`` is scanned twice, and only the bucket sizes are collected to the driver.
    """
    bucket = floor(_BUCKETS_PER_DOUBLING * log2(count_col))
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        max_rows -= bucket_size
        if max_rows < 0:
            return df.filter(bucket > bucket_id)
    return df


def filter_by_doc_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` appears in ``ids_df``, which is scanned several times.

    A single-hash Bloom filter drops most non-matching rows before the semi join to avoid shuffling their text.
    """
    num_words = min(ids_df.count() // 4 + 1, _MAX_FILTER_WORDS)
    word_idx = expr(f"pmod(shiftright(xxhash64(doc_id), 6), {num_words})")
    bit_idx = expr("int(xxhash64(doc_id) & 63)")
    masks_df = ids_df.groupBy(word_idx).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    )
    word_indices, masks = (column.to_numpy() for column in masks_df.toArrow().columns)
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_indices] = masks
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def lookup_masks(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bitmap.value[indices.to_numpy()])

    return df.filter(
        getbit(arrow_udf(lookup_masks, "long")(word_idx), bit_idx) == 1
    ).join(ids_df, "doc_id", "left_semi")
