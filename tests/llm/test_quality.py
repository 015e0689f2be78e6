"""Tests for the quality grader on held-out documents. All low-quality and toxic text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm.ordinal import (
    SparseRows,
    calibrate,
    fit_ordinal,
    approximate_loo_scores,
)
from farelake.llm.quality import (
    grade_documents,
    extract_hashed_features,
    ratings_from_flags,
    select_documents,
    train_grader,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    generate_graded_text,
)


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    rows = [(doc_id, generate_graded_text(rng, doc_id % 3)) for doc_id in range(600)]
    return create_documents_df(
        spark, [*rows, (602, " ".join(generate_words(rng, 100_000))), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_ratings = [
        (None, 1),
        (5, None),
        (5, 2),
        (123_456, 0),
        (9001, 0),
        (9006, 2),
    ]
    return train_grader(
        docs,
        create_ratings_df(
            spark,
            [*((doc_id, doc_id % 3) for doc_id in range(300)), *edge_case_ratings],
        ),
    )


def test_predicts_grades_of_held_out_documents(docs, model):
    graded_rows = (
        grade_documents(docs, model, min_grade=2)
        .filter("doc_id BETWEEN 300 AND 602")
        .collect()
    )
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 3 for row in graded_rows])
        > 0.97
    )
    assert np.mean([row.keep == (row.doc_id % 3 == 2) for row in graded_rows]) > 0.97
    assert model.thresholds[0] < model.thresholds[1]


def test_learns_to_detect_repetition_and_sparse_toxicity_from_few_ratings(spark):
    rng = random.Random(13)

    def generate_text(grade: int) -> str:
        words = generate_words(rng, rng.randrange(100, 300), vocabulary=20_000)
        toxic_words = [
            f"{rng.choice(['grump', 'snark', 'blerg'])}{rng.randrange(1000)}"
            for _ in range(2)
        ]
        return " ".join([words[:40] * 5, words + toxic_words, words][grade])

    grades = [min(doc_id % 6, 2) for doc_id in range(1200)]
    docs = create_documents_df(spark, list(enumerate(map(generate_text, grades))))
    model = train_grader(docs, create_ratings_df(spark, list(enumerate(grades[:300]))))
    graded_rows = grade_documents(
        docs.filter("doc_id >= 300"), model, min_grade=2
    ).collect()
    keep_rates = [
        np.mean([row.keep for row in graded_rows if grades[row.doc_id] == grade])
        for grade in range(3)
    ]
    assert keep_rates == pytest.approx([0, 0, 1], abs=0.02)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b c " * 9, "", "a", "b c", "a b", "c a b c", " ", "d d d d d d d d"]
    batched = extract_hashed_features(pa.array(texts))
    for text, row_slice in zip(
        texts, map(slice, batched.bounds[:-1], batched.bounds[1:])
    ):
        single = extract_hashed_features(pa.array([text]))
        assert [*single.columns, *single.values] == [
            *batched.columns[row_slice],
            *batched.values[row_slice],
        ]


def test_grades_every_row_and_selects_by_keep_flag(docs, model):
    graded_df = grade_documents(docs, model, min_grade=2)
    assert_same_rows(graded_df.select("doc_id"), docs.select("doc_id"))
    assert_same_rows(
        graded_df.filter("doc_id BETWEEN 9001 AND 9003").drop("doc_id"),
        [(0.0, 0.0, False)] * 3,
    )

    selected_df = select_documents(docs, model, min_grade=2)
    assert selected_df.columns == docs.columns
    assert_same_rows(
        selected_df.select("doc_id"), graded_df.filter("keep").select("doc_id")
    )
    assert grade_documents(docs.limit(0), model, min_grade=2).collect() == []


def test_model_with_fewer_than_two_grades_rejects_no_text(spark, docs):
    ratings_df = create_ratings_df(spark, [(2, 2)])
    single_doc_df = docs.filter("doc_id = 0")
    assert_same_rows(
        grade_documents(single_doc_df, train_grader(docs, ratings_df), 2),
        [(0, 2.0, 1.0, True)],
    )
    for untrained_model in (
        train_grader(docs.limit(0), ratings_df),
        train_grader(docs, ratings_df, max_values=3),
    ):
        assert_same_rows(
            grade_documents(single_doc_df, untrained_model, 2), [(0, None, None, True)]
        )


def test_maps_flags_to_ordinal_grades(spark):
    flags = [(1, 0, 0), (2, 0, None), (3, 1, 1), (4, 1, 0), (5, 1, None), (6, None, 0)]
    ratings_df = ratings_from_flags(
        spark.createDataFrame(flags, "doc_id long, quality int, toxic int")
    )
    assert_same_rows(ratings_df, [(1, 0), (2, 0), (3, 1), (4, 2), (5, None), (6, None)])


def test_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(12)
    values = rng.standard_normal((20_000, 2))
    ratings = np.searchsorted(
        [-1.0, 0.5, 2.0], values @ [1.5, -0.7] + rng.logistic(size=20_000)
    )
    features = SparseRows(
        np.tile([0, 1], 20_000), values.ravel(), np.arange(0, 40_001, 2)
    )
    model = fit_ordinal(features, ratings, np.ones(2), steps=100)
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [1.5, -0.7, -1.0, 0.5, 2.0], abs=0.07
    )
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1.0)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("grades", [2, 3, 5])
def test_regression_stays_finite_on_separable_data_with_weak_prior(grades):
    ratings = np.arange(600) % grades
    features = SparseRows(ratings, np.ones(600), np.arange(601))
    model = fit_ordinal(features, ratings, np.full(grades, 1e4), steps=100)
    assert model.probabilities(features)[np.arange(600), ratings].min() > 0.99


def test_multi_block_sparse_products_match_dense_products():
    rng = np.random.default_rng(14)
    dense = (
        rng.standard_normal((9, 100_000))
        * np.array([0, 1, 1, 0, 0, 1, 1, 0, 0])[:, None]
    )
    dense[5, 10:] = 0
    row_indices, col_indices = np.nonzero(dense)
    sparse = SparseRows(
        col_indices.astype(np.int32),
        dense[row_indices, col_indices],
        np.searchsorted(row_indices, np.arange(10)),
    )
    weights = rng.standard_normal(100_000)
    factors = rng.standard_normal(9)
    np.testing.assert_allclose(sparse.times(weights), dense @ weights)
    np.testing.assert_allclose(
        sparse.transposed_times(factors, 100_000), factors @ dense, atol=1e-12
    )


def test_approximate_leave_one_out_scores_are_close_to_exact_refits():
    rng = np.random.default_rng(15)
    prior_scales = np.full(10, 2.0)
    columns = np.arange(60) % 10
    ratings = rng.integers(3, size=60)

    def one_hot_encode(indices: np.ndarray) -> SparseRows:
        return SparseRows(indices, np.ones(len(indices)), np.arange(len(indices) + 1))

    def compute_loo_margin(row: int) -> float:
        refitted = fit_ordinal(
            one_hot_encode(np.delete(columns, row)),
            np.delete(ratings, row),
            prior_scales,
            steps=100,
        )
        return refitted.weights[columns[row]] - refitted.thresholds.mean()

    model = fit_ordinal(one_hot_encode(columns), ratings, prior_scales, steps=100)
    exact_scores = (
        np.array([compute_loo_margin(row) for row in range(60)])
        + model.thresholds.mean()
    )
    error = np.abs(
        approximate_loo_scores(model, one_hot_encode(columns), ratings, prior_scales)
        - exact_scores
    ).mean()
    assert error < 0.2 * np.abs(model.weights[columns] - exact_scores).mean()


def test_calibration_recovers_minority_grade_rate_on_unseen_rows():
    rng, n_rows = np.random.default_rng(16), 4000
    signals = rng.standard_normal(n_rows)
    ratings = (2 * signals + rng.logistic(size=n_rows) > -3).astype(float)
    # Each training row also has a unique feature, which lets the model overfit by memorising its grade.
    columns = np.column_stack([np.zeros(n_rows, int), 1 + np.arange(n_rows)]).ravel()
    train_features = SparseRows(
        columns,
        np.column_stack([signals, np.ones(n_rows)]).ravel(),
        2 * np.arange(n_rows + 1),
    )
    test_features = SparseRows(np.zeros(n_rows, int), signals, np.arange(n_rows + 1))
    prior_scales = np.full(n_rows + 1, 5.0)
    model = fit_ordinal(train_features, ratings, prior_scales, steps=200)
    calibrated = calibrate(model, train_features, ratings, prior_scales)
    minority_rate = np.mean(ratings == 0)
    assert model.probabilities(test_features)[:, 0].mean() < 0.8 * minority_rate
    assert calibrated.probabilities(test_features)[:, 0].mean() == pytest.approx(
        minority_rate, rel=0.05
    )
