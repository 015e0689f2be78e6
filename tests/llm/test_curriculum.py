"""Test source mixing against hand-computed targets and the integral of the schedule."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from farelake.llm.curriculum import mix_documents, plan_mix, build_ramp_schedule
from farelake.session import checkpoint_to_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, split_words
from tests.plans import get_query_plan, get_shuffled_columns


def create_schedule_df(spark, knots):
    return spark.createDataFrame(knots, "source string, progress double, weight double")


def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"B": 100, "a": 900, "b": 4000, "é": 3000, None: 2000}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = create_documents_df(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )
    plan = plan_mix(
        docs, build_ramp_schedule(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    ).collect()

    # Every source except "b" hits the two-epoch cap, so "b" gets the rest of the 15,000-word budget.
    targets = {"B": 200, "a": 1800, "b": 3000, "é": 6000, None: 4000}
    sampled_words = Counter()
    for row in plan:
        source = sources[row.document.doc_id]
        assert (row.size, row.source_size, row.target) == (
            10,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert len(row.positions) <= 2
        sampled_words[source] += row.size * len(row.positions)
    assert sampled_words == targets


def test_source_sampling_follows_schedule_weights(spark):
    docs = create_documents_df(
        spark,
        [(doc_id, "word", "early" if doc_id % 2 else "late") for doc_id in range(2000)],
    )
    ramp_down = [
        ("early", 0.0, 2.0),
        ("early", 1.0, 0.0),
        ("early", None, 9.0),
        ("absent", 0.0, 1.0),
    ]
    ramp_up = [
        ("late", 0.0, 0.0),
        ("late", 0.5, 0.0),
        ("late", 0.5, 1.0),
        ("late", 1.0, 3.0),
    ]
    plan = plan_mix(docs, create_schedule_df(spark, ramp_down + ramp_up)).collect()
    for progress, expected in [
        (0.25, [0, 437.5]),
        (0.5, [0, 750]),
        (0.75, [375, 937.5]),
        (1.0, [1000, 1000]),
    ]:
        sample_counts = Counter(
            row.document.doc_id % 2 for row in plan if row.positions[0] <= progress
        )
        assert [sample_counts[0], sample_counts[1]] == pytest.approx(expected, abs=1)


def test_mix_follows_plan_order_regardless_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, "w " * rng.randrange(50), rng.choice(["a", "a", "b", "unlisted"]))
        for doc_id in range(300)
    ]
    rows += [(300, "w " * 100_000, "b"), *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, rows)
    schedule = create_schedule_df(
        spark,
        [
            (source, float(progress), 1.0 + progress)
            for source in ("a", "b", None)
            for progress in (0, 1)
        ],
    )
    plan = plan_mix(
        docs, schedule, 1.5, 2, carry=["doc_id", "text", "source"]
    ).collect()

    assert Counter(tuple(row.document) for row in plan) == Counter(
        tuple([*row, None][:3]) for row in rows
    )
    assert all(row.size == len(split_words(row.document.text)) for row in plan)
    assert not any(
        row.positions
        for row in plan
        if row.size == 0 or row.document.source == "unlisted"
    )
    for source in ("a", "b", None):
        source_rows = [row for row in plan if row.document.source == source]
        sampled_words = sum(row.size * len(row.positions) for row in source_rows)
        assert (
            abs(sampled_words - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )

    mixed = mix_documents(docs.repartition(7), schedule, 1.5, 2)
    expected_order = sorted(
        ((pos, row.document.doc_id) for row in plan for pos in row.positions),
        key=lambda pair: pair[0],
    )
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, build_ramp_schedule(docs, (5, 2, 1)))
    assert [tuple(row)[1:] for row in plan.collect()] == [(0, 0, 0.0, [])] * len(rows)


def test_mix_shuffles_documents_twice_and_uses_no_python_udfs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = checkpoint_to_parquet(create_documents_df(spark, EDGE_CASE_ROWS))
    plan = get_query_plan(mix_documents(docs, build_ramp_schedule(docs, (5, 2, 1))))
    assert sum("document" in columns for columns in get_shuffled_columns(plan)) == 2
    assert "Python" not in plan and "Arrow" not in plan
