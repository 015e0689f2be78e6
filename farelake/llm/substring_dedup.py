"""Remove passages that appear in an earlier document, using a suffix automaton per reference shard.

Probing every shard with every document would be quadratic. Instead, segments that cannot be duplicates are
filtered out and the rest are partitioned by anchor, so identical windows always land in the same shard. Hashes
are used only for routing: the automata decide what to remove by comparing the actual words.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from farelake.llm.arrays import (
    lengths_to_bounds,
    gram_hashes,
    list_array,
    concat_ranges,
    run_starts,
)
from farelake.llm.automaton import Automaton, build_automaton
from farelake.llm.passages import RemovalSpans, winnow, with_spans
from farelake.llm.texts import (
    DOCUMENT_KEY,
    TokenizedTexts,
    arrow_schema,
    select_keyed_text_rows,
    map_arrow_batches,
    iter_slices,
)
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet, repartition_for_fanout

# An anchor with more segments than this is a hot key: its windows are routed individually by their own hashes.
_HOT_ANCHOR_THRESHOLD = 16

# Anchors share a shard if they first occur in the same block of this many words in one document.
_GROUP_WORDS = 4096

# Probe words per task (one salt bucket, or ``lane``), as an approximate multiple of the shard size.
_LANE_FACTOR = 8

_SPAN_SCHEMA = "doc_id long, text_hash int, start int, end int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long"
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, home long, is_reference boolean, text string"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also appear in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word
    offsets, and ``text``, the remaining words joined by spaces. Matching uses the original input, so the first
    document keeps its copy, and repeats within a document are retained. Null or blank text has no words. Rows with
    the same id are not compared, and rows with a null id are excluded from matching. Other columns are ignored.

    Each shard has about ``shard_words`` words. The automata with the most probe words are broadcast, up to
    ``broadcast_bytes`` in total; the rest are replicated only to the tasks that probe them.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_keyed_text_rows(docs)
    passages = _build_candidate_passages(
        texts.filter(col("doc_id").isNotNull()), min_words
    )
    n_reference_words = (
        passages.filter("is_reference").agg(F.sum(_span_length())).first()[0] or 0
    )
    passages = passages.withColumn(
        "shard", pmod("home", lit(n_reference_words // shard_words + 1))
    )

    references = (
        passages.filter("is_reference")
        .groupBy("shard", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    automata = (
        repartition_for_fanout(references, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard long, automaton binary")
    )
    probes = passages.filter("NOT is_reference").select(
        "shard", *DOCUMENT_KEY, "start", "end", "text"
    )
    spans = _probe_automata(
        probes,
        checkpoint_to_parquet(automata),
        min_words,
        _LANE_FACTOR * shard_words,
        broadcast_bytes,
    )

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return map_arrow_batches(with_spans(texts, spans), _remove_word_spans, schema)


def _span_length() -> Column:
    return col("end") - col("start")


def _build_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate originals (references) and duplicates (probes), each with its shard key ``home``."""
    segments = checkpoint_to_parquet(
        map_arrow_batches(
            texts, partial(_extract_anchored_segments, width), _SEGMENT_SCHEMA
        )
    )
    candidate_docs = checkpoint_to_parquet(
        lookup_join(texts, _route_segments(segments, whole_windows=False), DOCUMENT_KEY)
    )

    hot_segments = candidate_docs.withColumn(
        "pieces", F.filter("pieces", lambda segment: segment["is_crowded"])
    )
    windows = map_arrow_batches(
        hot_segments.filter(size("pieces") > 0),
        partial(_hash_windows, width),
        _SEGMENT_SCHEMA,
    )
    rerouted = _route_segments(
        checkpoint_to_parquet(windows), whole_windows=True
    ).withColumnRenamed("pieces", "windows")
    cold_segments = F.filter("pieces", lambda segment: ~segment["is_crowded"])
    routed = lookup_join(candidate_docs, rerouted, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "text",
        concat(cold_segments, coalesce("windows", array())).alias("pieces"),
    )
    return checkpoint_to_parquet(
        map_arrow_batches(routed, _merge_segments, _PASSAGE_SCHEMA)
    )


def _route_segments(segments: DataFrame, whole_windows: bool) -> DataFrame:
    """Collect into ``pieces`` each document's segments whose anchors also occur in other documents.

    An anchor's shard key (``home``) derives from its first document, which colocates a copied passage's segments.
    If anchors are hashes of ``whole_windows``, that document is the only reference needed for all later copies.
    """
    anchors = segments.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        xxhash64(F.min("doc_id"), floor(F.min("start") / _GROUP_WORDS)).alias("home"),
        ((count("*") > _HOT_ANCHOR_THRESHOLD) & lit(not whole_windows)).alias(
            "is_crowded"
        ),
    )
    is_probe = col("doc_id") > col("first_doc")
    is_reference = ~is_probe if whole_windows else col("doc_id") < col("last_doc")
    roles = [is_reference.alias("is_reference"), is_probe.alias("is_probe")]
    shared_segments = lookup_join(
        segments, anchors.filter("first_doc < last_doc"), ["anchor"]
    )
    segment = struct("start", "end", "home", "is_crowded", *roles)
    return shared_segments.groupBy(*DOCUMENT_KEY).agg(
        collect_set(segment).alias("pieces")
    )


def _span_columns(
    part: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    return [
        *(part[name].take(rows) for name in DOCUMENT_KEY),
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]


def _flatten_segments(part: pa.RecordBatch, *fields: str) -> list[np.ndarray]:
    """Flatten the ``pieces`` column into each segment's parent row index and the requested fields."""
    segments = part["pieces"].flatten()
    columns = [pc.list_parent_indices(part["pieces"]), *map(segments.field, fields)]
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def _extract_anchored_segments(width: int, part: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(part["text"])
    segments = winnow(
        words.hashes(), words.bounds, width, max(2 * width // 5, 1), gram_hashes
    )
    row_offsets = words.bounds[segments.rows]
    return [
        *_span_columns(
            part,
            segments.rows,
            segments.starts - row_offsets,
            segments.ends - row_offsets,
        ),
        segments.anchors,
    ]


def _hash_windows(width: int, part: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(part["text"])
    rows, starts, ends = _flatten_segments(part, "start", "end")
    counts = ends - starts - width + 1
    rows = np.repeat(rows, counts)
    starts = concat_ranges(starts, counts)
    hashes = gram_hashes(words.hashes(), width)[words.bounds[rows] + starts]
    return [*_span_columns(part, rows, starts, starts + width), hashes.view(np.int64)]


def _merge_segments(part: pa.RecordBatch) -> list:
    """Merge overlapping segments with the same document, shard key and role into passages, and attach their text."""
    *columns, is_reference, is_probe = _flatten_segments(
        part, "home", "start", "end", "is_reference", "is_probe"
    )
    indices = np.concatenate([np.flatnonzero(is_reference), np.flatnonzero(is_probe)])
    columns = [
        np.arange(len(indices)) < is_reference.sum(),
        *(column[indices] for column in columns),
    ]
    order = np.lexsort(columns[::-1])
    roles, rows, shard_keys, starts, ends = (column[order] for column in columns)
    group_starts = np.union1d(
        run_starts(roles, rows, shard_keys), np.flatnonzero(starts[1:] > ends[:-1]) + 1
    )
    rows = rows[group_starts]
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)

    words = TokenizedTexts.of(part["text"])
    codes = words.codes[concat_ranges(words.bounds[rows] + starts, ends - starts)]
    texts = _decode_words(words, codes, lengths_to_bounds(ends - starts))
    return [
        *_span_columns(part, rows, starts, ends),
        shard_keys[group_starts],
        roles[group_starts],
        texts,
    ]


def _decode_words(
    words: TokenizedTexts, codes: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    return pc.binary_join(list_array(words.distinct.take(codes), bounds), " ")


def _build_shard(references: pa.Table) -> pa.Table:
    serialized = build_automaton(
        references["text"].combine_chunks(), references["doc_id"].to_numpy()
    )
    return pa.table({"shard": references["shard"][:1], "automaton": [serialized]})


def _probe_automata(
    probes: DataFrame,
    automata: DataFrame,
    width: int,
    words_per_task: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Find maximal matches of at least ``width`` words between each probe passage and its shard's automaton."""
    shard_loads = checkpoint_to_parquet(
        probes.groupBy("shard").agg(F.sum(_span_length()).alias("words"))
    )
    max_automaton_bytes = (
        automata.agg(F.max(length("automaton"))).first()[0] or broadcast_bytes + 1
    )
    hot_shards = [
        row.shard
        for row in shard_loads.orderBy(desc("words"), "shard").take(
            broadcast_bytes // max_automaton_bytes
        )
    ]
    is_broadcast = col("shard").isin(hot_shards)
    broadcast_automata = probes.sparkSession.sparkContext.broadcast(
        dict(automata.filter(is_broadcast).collect())
    )

    def probe_partition(batches):
        load_automaton = lru_cache(1)(
            lambda shard: Automaton(broadcast_automata.value[shard])
        )
        for part in iter_slices(batches):
            shards = part["shard"].to_numpy()
            for start, end in pairwise([*run_starts(shards), len(part)]):
                yield _find_matches(
                    load_automaton(shards[start]), part[start:end], width
                )

    def probe_cogroup(passages: pa.Table, replica: pa.Table) -> pa.Table:
        automaton = Automaton(replica["automaton"][0].as_py())
        matches = [
            _find_matches(automaton, part, width)
            for part in iter_slices(passages.to_batches())
        ]
        return pa.Table.from_batches(matches, schema)

    schema = arrow_schema(_SPAN_SCHEMA)
    salt_counts = shard_loads.filter(~is_broadcast).select(
        "shard", ceil(col("words") / words_per_task).alias("lanes")
    )
    salted_probes = lookup_join(probes.filter(~is_broadcast), salt_counts, ["shard"])
    salted_probes = salted_probes.withColumn(
        "lane", pmod(xxhash64("doc_id", "start"), "lanes")
    )
    replicas = automata.join(salt_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    keyed_dfs = (
        df.withColumn("task", struct("shard", "lane")).drop("shard", "lanes")
        for df in (salted_probes, replicas)
    )
    salted_probes, replicas = (
        repartition_for_fanout(df, "task").groupBy("task") for df in keyed_dfs
    )
    map_side_matches = (
        probes.filter(is_broadcast)
        .sortWithinPartitions("shard")
        .mapInArrow(probe_partition, _SPAN_SCHEMA)
    )
    return map_side_matches.unionByName(
        salted_probes.cogroup(replicas).applyInArrow(probe_cogroup, _SPAN_SCHEMA)
    )


def _find_matches(
    automaton: Automaton, passages: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    words = TokenizedTexts.of(passages["text"])
    lengths = automaton.matching_statistics(words, passages["doc_id"].to_numpy())
    last_indices = np.flatnonzero(
        (lengths >= width) & (np.append(lengths[1:], 0) <= lengths)
    )
    rows = np.searchsorted(words.bounds, last_indices, "right") - 1
    ends = last_indices + 1 - words.bounds[rows] + passages["start"].to_numpy()[rows]
    return pa.record_batch(
        _span_columns(passages, rows, ends - lengths[last_indices], ends),
        [*DOCUMENT_KEY, "start", "end"],
    )


def _remove_word_spans(part: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(part["text"])
    removal = RemovalSpans(part["spans"], words.bounds)
    deduped_texts = _decode_words(words, removal.kept(words.codes), removal.kept_bounds)
    return [part["doc_id"], words.lengths, removal.removed, removal.runs, deduped_texts]
