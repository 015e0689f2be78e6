"""Tests for BM25 search against brute-force scoring of every document."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm.search import SearchIndex
from farelake.llm.wand import Hits, Shard, build_shards, count_terms
from tests.comparison import collect_rows
from tests.llm.brute_force import top_k_by_bm25
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


def assert_same_hits(actual, expected: list[tuple]) -> None:
    actual = sorted(collect_rows(actual))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-6
    )


@pytest.mark.parametrize(
    "k, shard_postings, block_terms", [(10, 3_000_000, 2_000_000), (3, 1, 3_000)]
)
def test_hits_match_brute_force(spark, configure, k, shard_postings, block_terms):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "60"})
    rng = random.Random(5)
    texts = [generate_words(rng, rng.randrange(1, 200)) for _ in range(500)]
    texts += [
        *[texts[0]] * 30,
        *(apply_random_edits(rng, texts[20], 1) for _ in range(15)),
        generate_words(rng, 50_000),
    ]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    queries = [
        *rows[:545:20],
        rows[545],
        *EDGE_CASE_ROWS,
        (8000, "no such words"),
        (8001, "W1"),
    ]
    index = SearchIndex(create_documents_df(spark, rows), shard_postings)
    result_df = index.search(
        create_documents_df(spark, queries), k, block_terms=block_terms
    )
    assert_same_hits(result_df, top_k_by_bm25(rows, queries, k))


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, queries):
    assert (
        SearchIndex(create_documents_df(spark, rows))
        .search(create_documents_df(spark, queries))
        .collect()
        == []
    )


def test_wand_prunes_most_documents():
    rng = random.Random(6)
    batch = pa.record_batch(
        {
            "doc_id": range(3000),
            "text": [" ".join(generate_words(rng, 80, 50_000)) for _ in range(3000)],
        }
    )
    shard_columns = next(build_shards([batch], 10**9))
    shard_row = dict(
        zip(
            ["doc_ids", "lengths", "terms", "holders", "postings", "counts"],
            (column[0] for column in shard_columns),
        )
    )
    shard = Shard(shard_row, 80.0, 1.2, 0.75)
    posting_list_ids = shard.lists_of(count_terms(batch[:1]).terms)
    hits = shard.search(
        posting_list_ids,
        np.log(3001 / shard_row["holders"].values.to_numpy()[posting_list_ids]),
        10,
        Hits(),
    )
    assert hits.doc_ids[0] == 0
    assert shard.pivots_scored < 1000


def test_batched_search_matches_brute_force():
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(1, 120))))
        for doc_id in range(301)
    ]
    batch = pa.record_batch(list(map(list, zip(*rows))), names=["doc_id", "text"])
    term_counts = count_terms(batch)
    shard_columns = next(build_shards([batch], 10**9))
    shard_row = dict(
        zip(
            ["doc_ids", "lengths", "terms", "holders", "postings", "counts"],
            (column[0] for column in shard_columns),
        )
    )
    shard = Shard(shard_row, term_counts.lengths.mean(), 1.2, 0.75)
    doc_freqs = np.bincount(term_counts.codes)
    idf = np.log1p((len(rows) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    queries = [term_counts.codes[term_counts.docs == doc_id] for doc_id in range(150)]
    actual = shard.search_all(
        shard.lists_of(term_counts.terms), idf, queries, 5, [Hits()] * len(queries)
    )
    expected = top_k_by_bm25(rows, rows[:150], 5)
    assert [doc_id for hits in actual for doc_id in hits.doc_ids] == [
        hit[2] for hit in expected
    ]
    assert shard.pivots_scored < len(queries) * len(rows) / 3
