"""Tests for the predefined queries on the smallest dataset: schema checks and comparisons with brute-force results."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.recipe import BPE_FILE, tokenizer_file
from farelake.llm.secret_scan import BASE_RULES
from tests.comparison import assert_same_rows, collect_rows
from tests.conftest import dataset_dir
from tests.llm import brute_force


@pytest.fixture(scope="module")
def data_dir():
    return dataset_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def rows(docs):
    return [(doc["doc_id"], doc["text"]) for doc in docs]


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def format_schema(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def test_substring_dedup(spark, data_dir, rows):
    result_df = queries.substring_dedup(spark, data_dir)
    expected = brute_force.remove_duplicate_passages(rows, 50)
    assert (
        format_schema(result_df)
        == "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )
    assert_same_rows(
        result_df,
        [(*stats, sha256_hex(deduplicated)) for *stats, _, deduplicated in expected],
    )


def test_suffix_dedup(spark, data_dir, rows):
    result_df = queries.suffix_dedup(spark, data_dir)
    expected = brute_force.without_repeated_bytes(rows, 200)
    assert (
        format_schema(result_df)
        == "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    assert_same_rows(
        result_df,
        [
            (*stats, len(spans), sha256_hex(deduplicated))
            for *stats, spans, deduplicated in expected
        ],
    )


def test_jaccard_classes(spark, data_dir, rows):
    result_df = queries.jaccard_classes(spark, data_dir)
    assert (
        format_schema(result_df)
        == "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    assert_same_rows(result_df, brute_force.cluster_near_duplicates(rows))


def test_bm25_search(spark, data_dir, rows):
    expected = brute_force.top_k_by_bm25(
        rows, [row for row in rows if row[0] % 50 == 0], 10
    )
    assert_same_rows(queries.bm25_search(spark, data_dir), expected)


def test_projected_neighbours(spark, data_dir):
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result_df = queries.projected_neighbours(spark, data_dir)
    assert (
        format_schema(result_df)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    assert brute_force.recall_at_k(collect_rows(result_df), vectors, 20) >= 0.9


def test_curriculum_mix(spark, data_dir, docs):
    result_df = queries.curriculum_mix(spark, data_dir)
    assert format_schema(result_df).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    mix_rows = result_df.collect()
    source_by_doc = {doc["doc_id"]: doc["source"] for doc in docs}
    sampled_sizes = Counter()
    target_sizes = {source_by_doc[row.doc_id]: row.target for row in mix_rows}
    for row in mix_rows:
        sampled_sizes[source_by_doc[row.doc_id]] += row.taken
    assert sum(target_sizes.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )
    assert dict(sampled_sizes) == pytest.approx(
        target_sizes, abs=max(row.size for row in mix_rows) / 2
    )


def test_bpe_round_trip(spark, data_dir, rows):
    result_df = queries.bpe_round_trip(spark, data_dir)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    assert (
        format_schema(result_df)
        == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    encoded = [
        (doc_id, np.array(reference_tokenizer.encode(text).ids, "<u4"), text)
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df,
        [
            (doc_id, len(ids), sha256_hex(ids.tobytes()), sha256_hex(text))
            for doc_id, ids, text in encoded
        ],
    )


def test_lattice_likelihood(spark, data_dir, rows):
    result_df = queries.lattice_likelihood(spark, data_dir)
    schema_prefix = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    assert (
        format_schema(result_df) == f"{schema_prefix}, base_score double, score double"
    )
    expected = brute_force.compute_unigram_stats(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(result_df.filter("score < 0").drop("score"), expected)


def test_secret_scan(spark, data_dir, rows):
    def format_spans(spans: list[dict]) -> str:
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        base_spans = brute_force.secrets_in(text, BASE_RULES)
        counts = [
            sum(span["kind"] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            sha256_hex(format_spans(base_spans)),
            format_spans(brute_force.secrets_in(text)),
        )

    result_df = queries.secret_scan(spark, data_dir)
    schema_prefix = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint"
    assert (
        format_schema(result_df) == f"{schema_prefix}, base_sha256 string, spans string"
    )
    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


def test_ordinal_quality(spark, data_dir, rows):
    keep_by_doc = {
        row.doc_id: row.keep
        for row in queries.ordinal_quality(spark, data_dir).collect()
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert len(keep_by_doc) == len(rows)
    assert (
        np.mean(
            [
                keep_by_doc[row["doc_id"]] == (row["quality"] > row["toxic"])
                for row in labels
            ]
        )
        > 0.95
    )
