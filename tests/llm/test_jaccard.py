"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.arrays import lengths_to_bounds
from farelake.llm.count_tree import CountTree, count_vectors
from farelake.llm.jaccard import JaccardJoin, drop_near_duplicates
from farelake.llm.prefix_filter import gap_signatures
from farelake.llm.shingles import ShingleSets
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    cluster_near_duplicates,
    find_similar_pairs,
    get_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    cluster_base = generate_words(rng, 200)
    shared_passage = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(120)),
    ]
    texts += [
        generate_words(rng, rng.randrange(30)) + shared_passage for _ in range(40)
    ]
    for length in (2, 4, 5, 8, 9, 14, 30, 30_000):
        text = generate_words(rng, length)
        texts += [
            text,
            [word.upper().replace("É", "é") for word in text],
            [*text, "tail"],
            apply_random_edits(rng, text, 1),
        ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "width, percent, chunk_shingles",
    [(5, 80, 500_000), (5, 80, 5_000), (2, 55, 20_000)],
)
def test_clusters_and_pairs_match_brute_force(
    spark, rows, width, percent, chunk_shingles
):
    join = JaccardJoin(
        create_documents_df(spark, rows), width, percent / 100, chunk_shingles
    )
    assert_same_rows(
        join.classes().drop("representative"),
        cluster_near_duplicates(rows, width, percent),
    )

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    representatives = {
        get_shingles(text, width): doc_id for doc_id, text in rows_with_id
    }
    assert_same_rows(
        join.pairs(),
        find_similar_pairs([row[::-1] for row in representatives.items()], percent),
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = "a b c d e f g h"
    variants = [
        (5, f"{text} i"),
        (3, text),
        (3, text),
        (4, text.upper()),
        (6, f"{text} x y z"),
    ]
    docs = create_documents_df(spark, [*variants, (7, None), (8, None), (None, text)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(3,), (6,), (7,), (8,), (None,)])


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []


def test_count_tree_prunes_dissimilar_sets_of_equal_size():
    rng = random.Random(4)
    texts = [generate_words(rng, 300) for _ in range(400)]
    vectors = count_vectors(
        ShingleSets.of(
            pa.array(map(" ".join, [*texts, apply_random_edits(rng, texts[17], 3)])), 5
        )
    )
    tree = CountTree(vectors, np.arange(400))
    assert tree.search(vectors[400], Fraction(4, 5), np.ones(401, bool)).tolist() == [
        17
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(["=", "a=", "b=", "=a", "=b"]), min_size=1, max_size=40),
    st.integers(0, 150),
)
def test_sets_at_exact_threshold_share_required_signatures(
    prefix, common_suffix_length
):
    """Each label marks a shingle in one set (a, b) or both (=). Differences come first, the prefix filter's worst case."""
    labels = "".join(prefix) + "=" * common_suffix_length
    left, right = (
        [token for token, label in enumerate(labels) if label in set_labels]
        for set_labels in ("=a", "=b")
    )
    shingle_sets = ShingleSets(
        np.array(left + right, np.uint64), lengths_to_bounds([len(left), len(right)])
    )
    signatures, bounds, required_matches = gap_signatures(
        shingle_sets, Fraction(labels.count("="), len(labels))
    )
    assert (
        len(np.intersect1d(signatures[: bounds[1]], signatures[bounds[1] :]))
        >= required_matches.max()
        >= 1
    )
