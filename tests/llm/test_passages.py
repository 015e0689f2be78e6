"""Tests for word- and byte-level passage deduplication against brute-force sliding-window implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import suffix_dedup
from farelake.llm.arrays import lengths_to_bounds, gram_hashes
from farelake.llm.automaton import Automaton, build_automaton
from farelake.llm.passages import winnow
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.llm.texts import TokenizedTexts
from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_duplicate_passages, without_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    original = generate_words(rng, 400)
    passage = generate_words(rng, 70)
    long_text = generate_words(rng, 40_000)
    texts = [
        original,
        original,
        long_text,
        long_text[32_700:32_900],
        long_text[:49],
        long_text[100:150],
        ["la"] * 300,
        ["la"] * 120,
    ]
    texts += [
        apply_random_edits(rng, original, edit_count) for edit_count in (1, 2, 3, 5, 9)
    ]
    texts += [
        generate_words(rng, rng.randrange(40))
        + passage
        + generate_words(rng, rng.randrange(40))
        for _ in range(40)
    ]
    texts += [
        generate_words(rng, 30) + passage[10:50] + generate_words(rng, 30)
        for _ in range(20)
    ]
    texts += [
        2 * generate_words(rng, 80),
        *(rng.choices("ab", k=60) for _ in range(20)),
    ]
    rng.shuffle(texts)
    extra_edge_cases = [
        (7000, "\n\t ".join(original)),
        (None, " ".join(passage)),
        *2 * [(7001, " ".join(generate_words(rng, 90)))],
    ]
    return [*enumerate(map(" ".join, texts)), *extra_edge_cases, *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "width, options",
    [
        (50, {}),
        (7, {"shard_words": 300, "broadcast_bytes": 60_000}),
        (1, {"broadcast_bytes": 0}),
    ],
)
def test_removes_passages_seen_in_earlier_documents(spark, rows, width, options):
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, **options
    )
    assert_same_rows(result_df, remove_duplicate_passages(rows, width))


@pytest.mark.parametrize("width", [200, 43, 9])
def test_removes_all_occurrences_of_repeated_bytes(spark, rows, width):
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows), width),
        without_repeated_bytes(rows, width),
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    text = " ".join(generate_words(random.Random(2), 400)).replace("é", "e")
    rows = [
        (1, text),
        (2, f"#{text[:199]}#"),
        (3, f"#{text[300:500]}#"),
        (4, text[700:820]),
        (5, text[820:950]),
    ]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows).orderBy("doc_id").coalesce(1)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_removed"),
        [(1, 200), (2, 0), (3, 200), (4, 0), (5, 0)],
    )


def test_skips_suffix_ranking_for_texts_sharing_only_a_short_line(spark, monkeypatch):
    rng = random.Random(3)
    row_counts = []
    original_rank_suffixes = suffix_dedup.rank_suffixes

    def rank_suffixes_spy(df, length):
        row_counts.append(df.count())
        return original_rank_suffixes(df, length)

    monkeypatch.setattr(suffix_dedup, "rank_suffixes", rank_suffixes_spy)
    lines = [rng.randbytes(70).hex() for _ in range(20)]
    texts = [
        rng.randbytes(150).hex() + line + rng.randbytes(150).hex() for line in lines * 3
    ]
    assert (
        remove_repeated_bytes(create_documents_df(spark, list(enumerate(texts))))
        .filter("n_removed > 0")
        .isEmpty()
    )
    assert row_counts == [0]


def test_detects_repeated_passage_across_skewed_partitions(spark):
    rng = random.Random(4)
    passage = rng.randbytes(100).hex()
    rows = [
        (doc_id, rng.randbytes(80).hex() + passage + rng.randbytes(80).hex())
        for doc_id in range(203)
    ]
    docs = (
        create_documents_df(spark, rows[:200])
        .coalesce(1)
        .union(create_documents_df(spark, rows[200:]).repartition(3))
    )
    assert_same_rows(remove_repeated_bytes(docs), without_repeated_bytes(rows, 200))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), st.text("abc", max_size=12)), min_size=1),
    st.text("abcd"),
)
def test_matching_statistics_return_longest_matches_in_earlier_texts(references, query):
    ids, texts = zip(*references)
    automaton = Automaton(
        build_automaton(pa.array(map(" ".join, texts), pa.string()), np.array(ids))
    )
    earlier_texts = ["", *(text for doc_id, text in references if doc_id < 1)]
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(query[start:end] in text for text in earlier_texts)
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        automaton.matching_statistics(
            TokenizedTexts.of(pa.array([" ".join(query)])), np.array([1])
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=30), max_size=6), st.integers(2, 8)
)
def test_winnowing_covers_each_window_once_with_consistent_anchors(texts, width):
    symbols = np.array(sum(texts, []), np.uint64)
    bounds = lengths_to_bounds([len(text) for text in texts])
    anchors_by_window, starts = {}, []
    for _, span_start, span_end, anchor_pos, anchor_hash in zip(
        *winnow(symbols, bounds, width, 2, gram_hashes)
    ):
        for start in range(span_start, span_end - width + 1):
            starts.append(start)
            window = tuple(symbols[start : start + width])
            assert anchors_by_window.setdefault(
                window, (anchor_hash, anchor_pos - start)
            ) == (anchor_hash, anchor_pos - start)
    assert starts == [
        start
        for text_start, text_end in zip(bounds, bounds[1:])
        for start in range(text_start, text_end - width + 1)
    ]
