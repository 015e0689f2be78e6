"""Inverted index shards and exact BM25 search using block-max WAND.

Pruning follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with arrays instead
of cursors, since queries are whole documents with hundreds of terms. Every posting list stores its maximum impact;
long lists also store it per block of documents, and medium lists per document. A document is a pivot, and is scored
against those lists, only while the sum of these upper bounds reaches the current k-th best score. That threshold
rises as pivots are scored. The bounds are summed for many queries at once by matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    bounds_to_row_indices,
    run_starts,
)
from farelake.llm.texts import TokenizedTexts, hash_strings

SHARD_COLUMNS = "doc_ids array<long>, lengths array<long>, terms array<long>, holders array<int>, postings binary, counts binary"

# Term scores are quantized to integer multiples of this unit. Integer sums are order-independent,
# so identical documents tie exactly, even across shards.
SCORE_UNIT = 2.0**-32

_BLOCK_DOCS = 8

# A posting list is long or medium if it contains more than the corresponding fraction of a shard's documents.
_LONG_LIST_FRACTION = 0.2
_MEDIUM_LIST_FRACTION = 0.06

# Size limits for the dense table of long and medium lists. Lists that do not fit are read in full, like short ones.
_TABLE_LISTS = 512
_TABLE_CELLS = 1 << 22

# Upper bounds are computed in batches, limited by both the query count and the number of query-document pairs.
_BATCH_QUERIES = 128
_BATCH_CELLS = 1 << 20

# Upper bounds are summed in float32, so inflate them by more than the worst-case rounding error over the table's lists.
_BOUND_FACTOR = 1.0001

_POSTING_DTYPE = np.dtype([("doc", np.intp), ("units", float)])


class Hits(NamedTuple):
    """Document ids and their scores in ``SCORE_UNIT``, sorted by descending score."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)


class TermFrequencies(NamedTuple):
    """Term frequencies for a batch of documents; ``docs`` and ``codes`` index into ``doc_ids`` and ``terms``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def count_terms(batch: pa.RecordBatch) -> TermFrequencies:
    """Count the terms in each document after lowercasing A-Z. A term is a word's 64-bit hash."""
    tokens = TokenizedTexts.of(batch["text"], lower=True)
    pairs = np.sort(bounds_to_row_indices(tokens.bounds) << 32 | tokens.codes)
    starts = run_starts(pairs)
    postings = (pairs[starts] >> 32, pairs[starts], np.diff(starts, append=len(pairs)))
    terms = hash_strings(tokens.distinct).view(np.int64)
    return TermFrequencies(
        batch["doc_id"].to_numpy().copy(),
        tokens.lengths,
        terms,
        *(column.astype(np.int32) for column in postings),
    )


def build_shards(
    batches: Iterable[pa.RecordBatch], postings_per_shard: int
) -> Iterator[list[pa.Array]]:
    """Index document batches into rows of ``SHARD_COLUMNS``, flushing each shard once it has enough postings."""
    term_freqs = []
    for batch in batches:
        term_freqs.append(count_terms(batch))
        if (
            sum(len(tf.docs) + len(tf.doc_ids) for tf in term_freqs)
            >= postings_per_shard
        ):
            yield _build_inverted_index(term_freqs)
            term_freqs = []
    if term_freqs:
        yield _build_inverted_index(term_freqs)


def _build_inverted_index(term_freqs: list[TermFrequencies]) -> list[pa.Array]:
    doc_ids, lengths, terms, docs, codes, counts = map(np.concatenate, zip(*term_freqs))
    posting_counts = [len(tf.docs) for tf in term_freqs]
    docs += np.repeat(
        lengths_to_bounds([len(tf.doc_ids) for tf in term_freqs])[:-1].astype(np.int32),
        posting_counts,
    )
    codes += np.repeat(
        lengths_to_bounds([len(tf.terms) for tf in term_freqs])[:-1].astype(np.int32),
        posting_counts,
    )
    terms, merged_codes = np.unique(terms, return_inverse=True)
    codes = merged_codes[codes]

    # Block bounds are tighter for similar documents, so order documents by most frequent term and length.
    top_terms = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(top_terms, docs, counts.astype(np.int64) << 32 | codes)
    doc_order = np.lexsort((lengths, top_terms.astype(np.int32)))
    docs = np.argsort(doc_order).astype(np.int32)[docs]
    posting_order = np.argsort(codes << 32 | docs)
    list_columns = [
        doc_ids[doc_order],
        lengths[doc_order],
        terms,
        np.bincount(codes).astype(np.int32),
    ]
    packed_columns = [
        pa.array([_pack(column[posting_order])]) for column in (docs, counts)
    ]
    return [
        *(list_array(values, [0, len(values)]) for values in list_columns),
        *packed_columns,
    ]


def _pack(values: np.ndarray) -> bytes:
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).tobytes()


def _unpack(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"<u{data.size // count if count else 1}")


class Shard:
    """A row of ``SHARD_COLUMNS`` with precomputed impacts, the query-independent part of BM25."""

    def __init__(
        self, row: dict[str, pa.Scalar], avg_doc_length: float, k1: float, b: float
    ):
        self._doc_ids, lengths, self._terms, self._holders = (
            row[name].values.to_numpy()
            for name in ("doc_ids", "lengths", "terms", "holders")
        )
        self._starts = lengths_to_bounds(self._holders)
        self._postings, counts = (
            _unpack(row[name], self._starts[-1]) for name in ("postings", "counts")
        )
        length_norms = np.maximum(
            k1 * (1 - b + b * lengths / avg_doc_length), np.finfo(float).tiny
        )
        self._impacts = length_norms.take(self._postings)
        self._impacts += counts
        np.divide(counts * (k1 + 1.0), self._impacts, out=self._impacts)
        self.pivots_scored = 0

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not in this shard."""
        list_ids = np.searchsorted(self._terms, terms, "right") - 1
        return (
            np.where(self._terms[list_ids] == terms, list_ids, -1)
            if len(self._terms)
            else list_ids
        )

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, top_hits: Hits
    ) -> Hits:
        """Return the top ``k`` of this shard's matches and ``top_hits``, which sets the initial pruning threshold."""
        return self.search_all(
            list_ids, weights, [np.arange(len(list_ids))], k, [top_hits]
        )[0]

    def search_all(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        queries: list[np.ndarray],
        k: int,
        top_hits: list[Hits],
    ) -> list[Hits]:
        """Run ``search`` for queries given as indices into ``list_ids`` and ``weights``.

        This is fastest when similar queries are adjacent.
        """
        list_weights = np.zeros(len(self._terms))
        list_weights[list_ids[list_ids >= 0]] = weights[list_ids >= 0] / SCORE_UNIT
        weighted = _WeightedPostingLists(
            self._starts,
            self._postings,
            self._impacts,
            list_weights,
            len(self._doc_ids),
        )
        results = []
        batch_size = max(min(_BATCH_QUERIES, _BATCH_CELLS // len(self._doc_ids)), 1)
        for start in range(0, len(queries), batch_size):
            batch = [
                query_lists[query_lists >= 0]
                for query_lists in map(
                    list_ids.take, queries[start : start + batch_size]
                )
            ]
            for query_lists, query_mask, table_bounds, hits in zip(
                batch,
                *weighted.table_bounds(batch),
                top_hits[start : start + batch_size],
            ):
                if weighted.maxima.take(query_lists).sum() >= _threshold(hits, k):
                    hits = self._score_pivots(
                        weighted,
                        query_mask,
                        weighted.read_short_lists(query_lists),
                        table_bounds,
                        k,
                        hits,
                    )
                results.append(hits)
        return results

    def _score_pivots(
        self,
        weighted: _WeightedPostingLists,
        query_mask: np.ndarray,
        partial_scores: np.ndarray,
        table_bounds: np.ndarray,
        k: int,
        top_hits: Hits,
    ) -> Hits:
        upper_bounds = partial_scores + table_bounds
        pivots = np.flatnonzero(upper_bounds >= _threshold(top_hits, k))
        batch_size = 2 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            docs = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 4 * batch_size
            scores = partial_scores[docs] + weighted.table[docs] @ query_mask
            if scores.max() >= _threshold(top_hits, k):
                top_hits = _merge_top_k(
                    top_hits,
                    self._doc_ids.take(weighted.stored_numbers[docs], mode="clip"),
                    scores,
                    k,
                )
                pivots = pivots[upper_bounds[pivots] >= _threshold(top_hits, k)]
            self.pivots_scored += len(docs)
        return top_hits


class _WeightedPostingLists:
    """A shard's posting lists with each posting's quantized score contribution, shared by all queries.

    Documents are renumbered by their offset within a block, so that block bounds can be added as whole rows.
    The last block is padded with empty documents.
    """

    def __init__(
        self,
        starts: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        weights: np.ndarray,
        num_docs: int,
    ):
        doc_freqs = np.diff(starts)
        num_blocks = -(-num_docs // _BLOCK_DOCS)
        self.stored_numbers = (
            np.arange(num_blocks * _BLOCK_DOCS)
            .reshape(num_blocks, _BLOCK_DOCS)
            .T.ravel()
        )
        postings = np.empty(len(docs), _POSTING_DTYPE)
        postings["doc"] = np.argsort(self.stored_numbers)[docs]
        np.rint(
            np.multiply(impacts, np.repeat(weights, doc_freqs), out=postings["units"]),
            out=postings["units"],
        )
        self.maxima = np.maximum.reduceat(postings["units"], starts[:-1])

        dense_list_ids = np.flatnonzero(
            (doc_freqs > _MEDIUM_LIST_FRACTION * num_docs) & (weights > 0)
        )
        dense_list_ids = dense_list_ids[np.argsort(-doc_freqs[dense_list_ids])][
            : min(_TABLE_LISTS, _TABLE_CELLS // num_docs)
        ]
        self._columns = np.full(len(doc_freqs), -1, np.int16)
        self._columns[dense_list_ids] = np.arange(len(dense_list_ids))
        self.table = np.zeros((num_blocks * _BLOCK_DOCS, len(dense_list_ids)))
        approx_scores = np.zeros(self.table.shape[::-1], np.float32)
        for column, list_id in enumerate(dense_list_ids):
            posting_list = postings[starts[list_id] : starts[list_id + 1]]
            self.table[posting_list["doc"], column] = approx_scores[
                column, posting_list["doc"]
            ] = posting_list["units"]
        num_long = np.count_nonzero(
            doc_freqs[dense_list_ids] > _LONG_LIST_FRACTION * num_docs
        )
        self._block_maxima = (
            approx_scores[:num_long]
            .reshape(num_long, _BLOCK_DOCS, num_blocks)
            .max(axis=1)
        )
        self._middling = approx_scores[num_long:]

        # Store lists as byte strings so that each is fetched in a single copy rather than posting by posting.
        short_list_ids = np.flatnonzero((self._columns < 0) & (weights != 0))
        packed = binary_array(postings.view(np.uint8), starts * _POSTING_DTYPE.itemsize)
        self._short_lists = np.full(len(doc_freqs), b"", object)
        self._short_lists[short_list_ids] = packed.take(short_list_ids).to_numpy(
            zero_copy_only=False
        )

    def table_bounds(self, queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's 0/1 mask of ``table`` columns and a per-document upper bound on their contribution."""
        query_masks = np.zeros((len(queries), self.table.shape[1] + 1))
        for mask, list_ids in zip(query_masks, queries):
            mask[self._columns.take(list_ids)] = 1
        query_masks = query_masks[:, :-1]
        long_masks, medium_masks = np.hsplit(
            (query_masks * _BOUND_FACTOR).astype(np.float32), [len(self._block_maxima)]
        )
        used_columns = np.flatnonzero(medium_masks.any(axis=0))
        upper_bounds = (
            medium_masks[:, used_columns] @ self._middling[used_columns]
        ).reshape(len(queries), _BLOCK_DOCS, -1)
        upper_bounds += (long_masks @ self._block_maxima)[:, None]
        return query_masks, upper_bounds.reshape(len(queries), -1)

    def read_short_lists(self, list_ids: np.ndarray) -> np.ndarray:
        """Return each document's exact partial score from the given lists that are not in ``table``."""
        postings = np.frombuffer(
            b"".join(self._short_lists.take(list_ids).tolist()), _POSTING_DTYPE
        )
        partial_scores = np.zeros(len(self.table))
        # A dtype pickled with the task is a copy of NumPy's built-in one and would miss the fast path of ``at``.
        np.add.at(partial_scores, postings["doc"], postings["units"].view(np.float64))
        return partial_scores


def _threshold(top_hits: Hits, k: int) -> float:
    """Return the minimum score that can still enter the top ``k``. Ties go to the smaller document id."""
    return top_hits.scores[-1] if len(top_hits.scores) == k else 1.0


def _merge_top_k(
    top_hits: Hits, doc_ids: np.ndarray, scores: np.ndarray, k: int
) -> Hits:
    is_candidate = scores >= _threshold(top_hits, k)
    doc_ids = np.concatenate([top_hits.doc_ids, doc_ids[is_candidate]])
    scores = np.concatenate([top_hits.scores, scores[is_candidate]])
    order = np.lexsort((doc_ids, -scores))[:k]
    return Hits(doc_ids[order], scores[order])
