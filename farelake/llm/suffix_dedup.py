"""Exact substring deduplication, using distributed prefix doubling to rank suffixes.

Ranking every byte of a corpus would shuffle many times its size, so three lossless steps prune the positions:

- Segments with a unique combination of anchor and core checksum cannot repeat and are filtered out.
- Identical segments are ranked once, weighted by their occurrence count.
- Equal strings have their anchors at equal offsets, so only suffixes on a grid aligned to each anchor need ranking.
  A string then consists of a core of whole grid cells, which is ranked, and a short margin on either side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from farelake.llm.arrays import binary_array, flatten_bytes
from farelake.llm.passages import RemovalSpans, with_spans
from farelake.llm.piece_sieve import AnchorGrid, find_candidate_segments
from farelake.llm.texts import DOCUMENT_KEY, select_keyed_text_rows, map_arrow_batches
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet, repartition_for_fanout

# Number of grid cells in the shortest removable substring.
_GRID_CELLS = 8

_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans``, and the ``kept`` bytes, which may end mid-character. Null text is treated as empty. Each row is a
    separate document regardless of its id, so duplicate rows match each other. Other columns are ignored.

    Duplicate segments, and equal margins around the same core, are detected by 64-bit hashes.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_text_rows(docs)
    grid = AnchorGrid(min_bytes, max(min_bytes // _GRID_CELLS, 1))
    segments = checkpoint_to_parquet(find_candidate_segments(texts, grid))
    repeated_spans = checkpoint_to_parquet(
        _find_repeated_spans(
            _with_bytes(texts, segments.filter("is_contested"), grid.cell_bytes), grid
        )
    )
    # A document's segments are spread across all buckets, so collecting them before the shuffle would not help.
    spans = repartition_for_fanout(
        segments.filter("copies > 1")
        .select(*_SPAN_COLUMNS)
        .unionByName(repeated_spans),
        *DOCUMENT_KEY,
    )

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_arrow_batches(with_spans(texts, spans), _remove_byte_spans, schema)


def rank_suffixes(cells: DataFrame, length: int) -> DataFrame:
    """Rank the suffixes of a set of sequences by their first ``length`` symbols, using prefix doubling.

    ``cells`` has one row per symbol: the sequence id ``piece``, a unique ``position`` that is consecutive within a
    sequence, the sequence's ``copies``, and the symbol as ``rank``. Each iteration pairs a position's rank with the
    rank at an offset ahead, and gives equal pairs their minimum position as the new rank. Suffixes are dropped as
    soon as they are unique, and the offset grows until none remain or ``length`` is covered.
    Returns the rows of the repeated prefixes, which are equal if and only if their ranks are.
    """
    ranked = _rerank(cells, ["rank"])
    prefix_length = 1
    window = Window.partitionBy("piece").orderBy("position")
    while prefix_length < length and not ranked.isEmpty():
        offset = min(prefix_length, length - prefix_length)
        # Every substring of a repeated prefix also repeats, so no position in between can have been dropped.
        is_contiguous = (
            lead("position", offset).over(window) == col("position") + offset
        )
        pairs = ranked.withColumn(
            "next_rank", when(is_contiguous, lead("rank", offset).over(window))
        )
        ranked = _rerank(pairs.dropna(subset="next_rank"), ["rank", "next_rank"])
        prefix_length = prefix_length + offset
    return ranked


def _rerank(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rerank by ``key`` and drop unique keys. Unlike a window, an aggregate and join lets Spark split skewed keys."""
    key_stats = rows.groupBy(*key).agg(
        F.min("position").alias("least"), F.sum("copies").alias("total")
    )
    joined = lookup_join(
        rows, key_stats.filter("total > 1").drop("total").hint("shuffle_hash"), key
    )
    return checkpoint_to_parquet(
        joined.select("piece", "position", "copies", col("least").alias("rank"))
    )


def _with_bytes(texts: DataFrame, segments: DataFrame, cell_bytes: int) -> DataFrame:
    """Return the segments with their ``bytes``, a unique id, and the offset of their first cell as ``grid``."""
    grid_offset = (col("anchor_offset") % cell_bytes).alias("grid")
    segments_by_doc = segments.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end", "copies", grid_offset)).alias("wanted")
    )
    matched_docs = lookup_join(texts, segments_by_doc, DOCUMENT_KEY).withColumn(
        "data", col("text").cast("binary")
    )

    def add_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes",
            substring("data", segment["start"] + 1, segment["end"] - segment["start"]),
        )

    extracted = matched_docs.select(
        *DOCUMENT_KEY, inline(transform("wanted", add_bytes))
    )
    return checkpoint_to_parquet(
        extracted.withColumn("piece", monotonically_increasing_id())
    )


def _find_repeated_spans(segments: DataFrame, grid: AnchorGrid) -> DataFrame:
    """Return the spans of repeated substrings in segments that have no exact duplicate."""
    width = grid.width
    cell_bytes = grid.cell_bytes
    core_cells = grid.core_cells
    core_bytes = core_cells * cell_bytes
    position_stride = 2 * width // cell_bytes + 1
    margin_bytes = width - core_bytes

    offsets = sequence("grid", F.length("bytes") - cell_bytes, lit(cell_bytes))
    cells = segments.select("*", posexplode(offsets).alias("cell", "offset")).select(
        "piece",
        (col("piece") * position_stride + col("cell")).alias("position"),
        "copies",
        substring("bytes", col("offset") + 1, cell_bytes).alias("rank"),
    )
    cores = rank_suffixes(cells, core_cells).drop("copies").join(segments, "piece")

    offset = (col("grid") + col("position") % position_stride * cell_bytes).cast("int")
    lookback = least(offset, lit(cell_bytes - 1))
    cores = cores.select(
        *DOCUMENT_KEY,
        "position",
        "rank",
        "copies",
        (col("start") + offset).alias("core_start"),
        substring("bytes", offset - lookback + 1, lookback).alias("before"),
        substring("bytes", offset + core_bytes + 1, margin_bytes).alias("after"),
    )
    cores = checkpoint_to_parquet(
        cores.filter(F.length("before") + F.length("after") >= margin_bytes)
    )

    # A substring around a core is identified by its head length: the number of its bytes that precede the core.
    head_lengths = sequence(margin_bytes - F.length("after"), F.length("before"))
    single_copy_cores = cores.filter("copies = 1").join(
        _find_unique_heads(cores, head_lengths, margin_bytes), "position", "left"
    )
    single_copy_cores = single_copy_cores.withColumn(
        "heads", array_except(head_lengths, coalesce("unique_heads", array()))
    )
    return single_copy_cores.filter(size("heads") > 0).select(
        *DOCUMENT_KEY,
        (col("core_start") - array_max("heads")).alias("start"),
        (col("core_start") - array_min("heads") + width).alias("end"),
    )


def _find_unique_heads(
    cores: DataFrame, head_lengths: Column, margin_bytes: int
) -> DataFrame:
    """Group by core and margin and return, per ``position``, the head lengths of substrings that occur only there."""
    aggregates = [F.sum("copies").alias("copies"), F.min("position").alias("position")]
    contexts = cores.groupBy("rank", "before", "after").agg(*aggregates)
    contexts = lookup_join(
        contexts, contexts.filter("copies = 1").select("rank").distinct(), ["rank"]
    )
    margin = substring(
        concat("before", "after"), F.length("before") - col("head") + 1, margin_bytes
    )
    substrings = (
        contexts.withColumn("head", explode(head_lengths))
        .groupBy("rank", "head", xxhash64(margin))
        .agg(*aggregates)
    )
    return (
        substrings.filter("copies = 1")
        .groupBy("position")
        .agg(collect_list("head").alias("unique_heads"))
    )


def _remove_byte_spans(part: pa.RecordBatch) -> list:
    data, bounds = flatten_bytes(part["text"])
    removal = RemovalSpans(part["spans"], bounds)
    kept_bytes = binary_array(removal.kept(data), removal.kept_bounds)
    return [part["doc_id"], np.diff(bounds), removal.removed, removal.runs, kept_bytes]
