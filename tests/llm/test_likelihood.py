"""Tests for lattice scoring, using brute-force segmentation and held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelake.llm.lattice import Lattice, SubwordModel
from farelake.llm.likelihood import score_likelihood
from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_unigram_stats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    split_words,
)

SINGLE_BYTE_SCORES = {bytes([byte]): -9.0 for byte in range(256)}
SCORES = SINGLE_BYTE_SCORES | {
    b" w": -1.0,
    b" w1": -2.5,
    b"1": -2.0,
    b"12": -3.0,
    b"2": -2.2,
    b"w": -4.0,
    "é".encode(): -3.0,
}
MODEL = SubwordModel.from_scores(SCORES)
TOKEN_PROBABILITIES = dict(zip(SCORES, np.exp(MODEL.scores)))


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [
        data[:length]
        for length in range(1, min(len(data), 3) + 1)
        if data[:length] in SCORES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :])
    ] or [[]]


def chance_of(pieces: list[bytes]) -> float:
    return math.prod(TOKEN_PROBABILITIES[piece] for piece in pieces)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [
        *((doc_id, " ".join(generate_words(rng, 40))) for doc_id in range(100)),
        (100, "w12 " * 100_000),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("broadcast_words", [0, 20, 100_000])
def test_scores_sum_over_all_segmentations(spark, rows, broadcast_words):
    def expected_score(text: str | None) -> float:
        counts = Counter(split_words(text, lower=True))
        marginals = {
            word: sum(map(chance_of, enumerate_segmentations(f" {word}".encode())))
            for word in counts
        }
        return math.log10(0.001) + sum(
            count * math.log10(marginals[word]) for word, count in counts.items()
        )

    result_df = score_likelihood(
        create_documents_df(spark, rows),
        MODEL,
        col("doc_id").between(80, 9005),
        0,
        broadcast_words,
    )
    unigram_stats = compute_unigram_stats(
        rows, lambda doc_id: doc_id is not None and 80 <= doc_id <= 9005
    )
    assert_same_rows(
        result_df,
        [(*row, expected_score(text)) for row, (_, text) in zip(unigram_stats, rows)],
    )


def test_fitting_increases_held_out_likelihood(spark, rows):
    scored_dfs = [
        score_likelihood(
            create_documents_df(spark, rows[:100]), MODEL, col("doc_id") > 80, passes
        )
        for passes in (0, 2)
    ]
    initial_score, fitted_score = (
        df.filter("held_out").agg(F.sum("score")).first()[0] for df in scored_dfs
    )
    assert initial_score < fitted_score < 0


def test_expected_counts_are_weighted_by_segmentation_probability():
    expected = Counter()
    for word, count in [("w1212", 3), ("é2", 2)]:
        segmentations = enumerate_segmentations(f" {word}".encode())
        for pieces in segmentations:
            for piece in pieces:
                expected[piece] += (
                    count * chance_of(pieces) / sum(map(chance_of, segmentations))
                )
    actual = Lattice(MODEL, pa.array(["w1212", "é2"])).expected_counts(np.array([3, 2]))
    assert actual[:-1].tolist() == pytest.approx([expected[piece] for piece in SCORES])


def test_very_long_word_does_not_underflow():
    (log_marginal,) = Lattice(MODEL, pa.array(["z" * 20_000])).log_marginals()
    assert log_marginal == pytest.approx(20_001 * math.log(TOKEN_PROBABILITIES[b"z"]))


def test_handles_empty_training_set_and_empty_corpus(spark):
    result_df = score_likelihood(
        create_documents_df(spark, [(1, "w1")]), MODEL, lit(True)
    )
    assert_same_rows(result_df.drop("score"), [(1, True, 2, 0, 0, 0.0)])
    assert score_likelihood(create_documents_df(spark, []), MODEL).collect() == []
