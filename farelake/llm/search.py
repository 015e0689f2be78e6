"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partitions, without a shuffle. All shards score with corpus-wide
statistics, so merging their hits gives the global top k. Queries are broadcast to the shards in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from farelake.llm.arrays import lengths_to_bounds, list_array, run_starts
from farelake.llm.texts import (
    arrow_schema,
    map_arrow_batches,
    iter_slices,
    select_text_rows,
)
from farelake.llm.wand import (
    SCORE_UNIT,
    SHARD_COLUMNS,
    Hits,
    Shard,
    build_shards,
    count_terms,
)
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet

# ``cost`` is the negated score, so an ascending sort puts the best hit first and breaks ties by the smaller id.
_HIT_LIST_SCHEMA = "query_id long, hits array<struct<cost: double, doc_id: long>>"

# Pre-aggregate hits into this many groups per query, so no single aggregation collects a list from every task.
_MERGE_GROUPS = 512

# A task searches up to about this many shards sequentially, so hits from earlier shards can prune later ones.
_SHARDS_PER_TASK = 12

# Fewer tasks than this would leave cores idle while stragglers finish.
_TASKS_PER_CORE = 4


class SearchIndex:
    """An inverted index of the documents' ASCII-lowercased words, stored in the shared directory.

    Rows with a null id are dropped. Null or blank text counts as a document but never matches. Duplicate rows are
    indexed as separate documents, and other columns are ignored. Each shard has about ``shard_postings`` postings.
    """

    def __init__(self, docs: DataFrame, shard_postings: int = 3_000_000):
        schema = arrow_schema(SHARD_COLUMNS)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in build_shards(iter_slices(batches), shard_postings):
                yield pa.record_batch(shard, schema=schema)

        self._shards = checkpoint_to_parquet(
            _select_docs_with_id(docs).mapInArrow(index_partition, SHARD_COLUMNS)
        )
        doc_lengths = self._shards.select(explode("lengths").alias("length"))
        self._documents, self._mean_length = doc_lengths.agg(
            count("*"), avg("length")
        ).first()
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            _TASKS_PER_CORE * n_cores, self._shards.count() // _SHARDS_PER_TASK
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 2_000_000,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

        A query consists of the distinct terms in the full ``text`` of all rows sharing a ``doc_id``. A term in n of
        N documents has IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``. A hit must share a term with the query, and
        queries with no terms or a null id return no hits. Ties are broken by the smaller id.
        Queries are broadcast in blocks of about ``block_terms`` terms, and each block scans the index once.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_terms = map_arrow_batches(
            _select_docs_with_id(queries), _query_terms, "query_id long, term long"
        ).distinct()
        index_terms = self._shards.select(
            inline(arrays_zip("terms", "holders")).alias("term", "holders")
        )
        doc_freq = F.sum("holders")
        idf = log1p((self._documents - doc_freq + 0.5) / (doc_freq + 0.5))
        weighted_terms = checkpoint_to_parquet(
            lookup_join(
                query_terms,
                index_terms.groupBy("term").agg(idf.alias("weight")),
                ["term"],
            )
        )

        n_blocks = weighted_terms.count() // block_terms + 1
        block_hits = [
            self._search_block(
                weighted_terms.filter(
                    pmod(xxhash64("query_id"), lit(n_blocks)) == block
                ),
                k,
                k1,
                b,
            )
            for block in range(n_blocks)
        ]
        ranked = reduce(DataFrame.union, block_hits).select(
            "query_id", posexplode("hits").alias("place", "hit")
        )
        return ranked.selectExpr(
            "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score"
        )

    def _search_block(
        self, weighted_terms: DataFrame, k: int, k1: float, b: float
    ) -> DataFrame:
        table = (
            weighted_terms.select("query_id", "term", "weight")
            .toArrow()
            .sort_by("query_id")
        )
        row_query_ids, terms, weights = (column.to_numpy() for column in table.columns)
        starts, (terms, first_indices, codes) = run_starts(row_query_ids), np.unique(
            terms, return_index=True, return_inverse=True
        )
        block = (
            row_query_ids[starts],
            np.append(starts, len(row_query_ids)),
            terms,
            codes.astype(np.int32),
            weights[first_indices],
        )
        broadcast_block = weighted_terms.sparkSession.sparkContext.broadcast(block)
        schema = arrow_schema(_HIT_LIST_SCHEMA)
        mean_length = self._mean_length or 1.0

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, bounds, terms, codes, weights = broadcast_block.value
            # Queries with the same most frequent term tend to share a language and read the same posting lists.
            order = np.argsort(np.minimum.reduceat(weights[codes], bounds[:-1]))
            query_ids = query_ids[order]
            queries = [codes[bounds[i] : bounds[i + 1]] for i in order]
            top_hits = [Hits()] * len(queries)
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard = Shard(row, mean_length, k1, b)
                top_hits = shard.search_all(
                    shard.lists_of(terms), weights, queries, k, top_hits
                )
            counts = [len(hits.scores) for hits in top_hits]
            if any(counts):
                doc_ids, scores = map(np.concatenate, zip(*top_hits))
                hits = pa.StructArray.from_arrays(
                    [-scores * SCORE_UNIT, doc_ids], ["cost", "doc_id"]
                )
                yield pa.record_batch(
                    [query_ids, list_array(hits, lengths_to_bounds(counts))],
                    schema=schema,
                )

        partition_hits = self._shards.coalesce(self._tasks).mapInArrow(
            search_partition, _HIT_LIST_SCHEMA
        )
        group_hits = partition_hits.groupBy(
            "query_id", pmod(F.hash("hits"), lit(_MERGE_GROUPS))
        ).agg(_top_k_hits(k))
        merged_hits = checkpoint_to_parquet(
            group_hits.groupBy("query_id").agg(_top_k_hits(k))
        )
        broadcast_block.destroy()
        return merged_hits


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    return select_text_rows(docs).filter(col("doc_id").isNotNull())


def _query_terms(part: pa.RecordBatch) -> list:
    term_counts = count_terms(part)
    return [term_counts.doc_ids[term_counts.docs], term_counts.terms[term_counts.codes]]


def _top_k_hits(k: int) -> Column:
    return F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
