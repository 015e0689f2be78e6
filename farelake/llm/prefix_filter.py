"""Prefix filtering that groups similar shingle sets into candidate cells with no false negatives.

Shingles are sorted in a global order, rarest first. A set's signatures are its gaps: pairs of shingles that are
adjacent in that set. Each shingle found in only one of two sets breaks at most one gap between their shared shingles,
so similar sets share several signatures in their prefixes. Unlike a single shingle, a gap is almost never shared by
chance, however large the corpus.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from farelake.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    list_array,
    concat_ranges,
    run_starts,
)
from farelake.llm.broadcasts import select_most_frequent
from farelake.llm.shingles import ShingleSets
from farelake.llm.texts import map_arrow_batches
from farelake.session import checkpoint_to_parquet

# Prefixes are long enough for similar sets to share this many signatures; one shared passage rarely yields as many.
_MIN_SHARED_SIGNATURES = 8

# Maximum number of frequent shingles to broadcast and sort last. The ordering does not affect the result.
_MAX_FREQUENT_SHINGLES = 1 << 18

# Sentinel inserted before a set's first shingle and after its last.
_BOUNDARY_FLAG = np.uint64(1 << 63)

_SET_SCHEMA = "doc_id long, n_shingles long, digest binary"


def sketch_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id``, ``n_shingles`` and the shingle set ``digest``, both per input row and per distinct set.

    Each distinct set has its minimum id, its ``signatures``, and ``witnesses``, the number of signatures it is
    guaranteed to share with any similar set. The distinct sets exclude empty sets and rows with a null id.
    """
    schema = f"{_SET_SCHEMA}, recurring array<struct<token: long, holders: long>>"
    summaries = checkpoint_to_parquet(
        map_arrow_batches(texts, partial(_summarize_shingles, width), schema)
    )
    doc_freqs = (
        summaries.select(inline("recurring"))
        .groupBy("token")
        .agg(F.sum("holders").alias("holders"))
    )
    frequent = select_most_frequent(
        doc_freqs, "holders", _MAX_FREQUENT_SHINGLES
    ).toArrow()
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    schema = f"{_SET_SCHEMA}, signatures array<long>, witnesses int"
    signatures_df = map_arrow_batches(
        texts.dropna(subset="doc_id"),
        partial(_compute_signatures, width, threshold, frequent_broadcast),
        schema,
    )
    first_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signatures", "witnesses")
    ]
    distinct_sets = (
        signatures_df.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
    )
    return summaries.drop("recurring"), checkpoint_to_parquet(distinct_sets)


def build_candidate_cells(sets: DataFrame) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``n_shingles`` rows such that any two similar sets share a cell.

    A signature's cell is the minimum id that has it, so near-duplicates share a few cells, not one per signature.
    """
    postings = sets.select(
        "doc_id", posexplode("signatures").alias("place", "signature")
    )
    signature_cells = postings.groupBy("signature").agg(
        F.min("doc_id").alias("cell"), count("*").alias("holders")
    )
    shared_postings = postings.join(
        checkpoint_to_parquet(signature_cells.where("holders > 1").drop("holders")),
        "signature",
    )
    cells_by_doc = shared_postings.groupBy("doc_id").agg(
        sort_array(collect_list(struct("place", "cell")))["cell"].alias("cells")
    )

    doc_stats = sets.groupBy("doc_id").agg(
        F.min("witnesses").alias("witnesses"), F.sum("n_shingles").alias("n_shingles")
    )
    # At least witnesses - 1 shared signatures follow the first one two similar sets share, so the tail can be dropped.
    prefix_cells = F.slice(
        "cells", 1, greatest(size("cells") - col("witnesses") + 1, lit(0))
    )
    return cells_by_doc.join(doc_stats, "doc_id").select(
        explode(array_distinct(prefix_cells)).alias("cell"), "doc_id", "n_shingles"
    )


def _fingerprint_sets(part: pa.RecordBatch, sets: ShingleSets) -> list:
    return [
        part["doc_id"],
        sets.sizes,
        [xxhash.xxh3_128_digest(sets[row]) for row in range(len(part))],
    ]


def _summarize_shingles(width: int, part: pa.RecordBatch) -> list:
    """Fingerprint each text and list, on the first row, the shingles found in at least three texts of the batch.

    A globally frequent shingle is likely to reach that count within a batch.
    """
    sets = ShingleSets.of(part["text"], width)
    tokens = np.sort(sets.tokens).view(np.int64)
    starts = run_starts(tokens)
    doc_freqs = np.diff(starts, append=len(tokens))
    recurring = pa.StructArray.from_arrays(
        [tokens[starts[doc_freqs > 2]], doc_freqs[doc_freqs > 2]], ["token", "holders"]
    )
    return [
        *_fingerprint_sets(part, sets),
        list_array(recurring, [0] + [len(recurring)] * len(part)),
    ]


def _compute_signatures(
    width: int, threshold: Fraction, frequent: Broadcast, part: pa.RecordBatch
) -> list:
    sets, (tokens, doc_freqs) = ShingleSets.of(part["text"], width), frequent.value
    freq_bits = np.append(np.log2(doc_freqs).clip(1, 31), 0).astype(
        np.uint64
    ) << np.uint64(58)
    sort_keys = freq_bits[
        pd.Index(tokens).get_indexer(sets.tokens.view(np.int64))
    ] | sets.tokens >> np.uint64(6)
    signatures, bounds, min_shared = gap_signatures(
        ShingleSets.from_rows(sort_keys, sets.bounds), threshold
    )
    return [
        *_fingerprint_sets(part, sets),
        list_array(signatures.view(np.int64), bounds),
        min_shared.astype(np.int32),
    ]


def gap_signatures(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed gaps in each set's prefix, their offsets per set, and how many a similar set must share.

    A shingle missing from the other set takes up a position and breaks a gap; one found only in the other set breaks
    a gap. For thresholds of at least 0.5, these add up to at most ``2 (1 - threshold)`` times the set's size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlaps = -(-sets.sizes * numerator // denominator)
    min_shared_gaps = (
        min_overlaps + 1 - min_overlaps * (denominator - numerator) // numerator
    )
    lengths = np.minimum(
        2 * sets.sizes * (denominator - numerator) // denominator
        + _MIN_SHARED_SIGNATURES,
        sets.sizes + 1,
    )
    padded = np.insert(sets.tokens, sets.bounds, _BOUNDARY_FLAG)
    positions = concat_ranges(sets.bounds[:-1] + np.arange(len(lengths)), lengths)
    return (
        combine_hashes(padded[positions], padded[positions + 1]),
        lengths_to_bounds(lengths),
        np.minimum(min_shared_gaps, _MIN_SHARED_SIGNATURES),
    )
