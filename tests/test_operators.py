"""Tests comparing the reusable operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations_with_replacement, pairwise

import pytest
from pyspark.sql.functions import col, expr

from farelake.operators import overlap
from farelake.operators.components import connected_components
from farelake.operators.joins import lookup_join, get_new_rows
from farelake.operators.neighbours import pair_consecutive_rows, asof_join
from farelake.operators.pagerank import pagerank
from farelake.operators.quality import NotNegative, NotNull, Recency, Unique, run_checks
from farelake.operators.skew import find_hot_keys
from tests.comparison import assert_same_rows
from tests.rows import create_df, jan

KEY_VALUE_COLUMNS = {"key": "string", "value": "int"}


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("cyclic", [False, True])
@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_pair_consecutive_rows(spark, chance, cyclic, with_hot_keys):
    keys = (
        [f"k{i}" for i in range(300)]
        + [None]
        + ["hot", "warm", "hot"] * 60 * with_hot_keys
    )
    rows = [(chance.choice(keys), chance.randrange(-200, 200)) for _ in range(1500)]
    rows += rows[:200]
    expected = []
    for key in set(keys):
        values = sorted({value for row_key, value in rows if row_key == key})
        pairs = pairwise(values[-1:] + values if cyclic else values)
        expected += [
            (key, value, previous)
            for previous, value in pairs
            if (value + previous) % 3
        ]

    df = create_df(spark, KEY_VALUE_COLUMNS, rows)
    predicate = expr("(value + previous.value) % 3 != 0")
    pairs_df = pair_consecutive_rows(
        df, ["key"], ["value"], where=predicate, cyclic=cyclic, stretch_rows=8
    )

    assert find_hot_keys(df, "key") == (["hot", "warm"] if with_hot_keys else [])
    assert_same_rows(
        pairs_df.select("key", "value", col("previous.value").alias("before")), expected
    )


def test_empty_dataframe_has_no_hot_keys(spark):
    assert find_hot_keys(create_df(spark, KEY_VALUE_COLUMNS, []), "key") == []


def test_asof_join_matches_latest_event_within_tolerance(spark, chance):
    def make_random_rows(count):
        start = datetime(1969, 12, 31, 12)
        return [
            (chance.choice("ab"), start + timedelta(minutes=chance.randrange(1500)))
            for _ in range(count)
        ]

    probes, events, tolerance = (
        make_random_rows(400),
        make_random_rows(150),
        timedelta(minutes=15),
    )
    expected = [
        (
            key,
            time,
            max(
                (
                    event_time
                    for event_key, event_time in events
                    if event_key == key and time - tolerance <= event_time <= time
                ),
                default=None,
            ),
        )
        for key, time in set(probes)
    ]
    probes, events = (
        create_df(spark, {"key": "string", "time": "timestamp_ntz"}, rows)
        for rows in (probes, events)
    )
    assert_same_rows(
        asof_join(probes, events, ["key"], "time", tolerance, "found"), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [*pairwise(chain), *((399, leaf) for leaf in range(300, 399)), (500, 500)]
    edges += [
        (chance.randrange(600, 700), chance.randrange(600, 700)) for _ in range(60)
    ]
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(create_df(spark, {"one": "int", "other": "int"}, edges)),
        expected,
    )


@pytest.mark.parametrize("dead_ends", [0, 5])
def test_pagerank(spark, chance, dead_ends):
    edges = [
        (node, chance.randrange(20 + dead_ends), chance.randint(1, 9))
        for node in [*range(20)] * 3
    ]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = create_df(
        spark, dict.fromkeys(["source", "target", "weight"], "bigint"), edges
    )
    assert_same_rows(pagerank(edges_df, 7), scores.items())


def test_counts_shared_members_across_blocks(spark, chance, monkeypatch):
    monkeypatch.setattr(overlap, "_BLOCK_GROUPS", 4)
    rows = [(f"g{chance.randrange(11)}", chance.randrange(60)) for _ in range(200)]
    members = defaultdict(set)
    for group, member in rows:
        members[group].add(member)
    pairs = combinations_with_replacement(sorted(members), 2)
    expected = [
        (a, b, len(members[a] & members[b]))
        for a, b in pairs
        if members[a] & members[b]
    ]
    assert_same_rows(
        overlap.count_shared_members(
            create_df(spark, KEY_VALUE_COLUMNS, rows), "key", "value"
        ),
        expected,
    )


def test_joins_are_null_safe(spark):
    df = create_df(
        spark, KEY_VALUE_COLUMNS, [("a", 1), ("a", 1), (None, 1), (None, None)]
    )
    lookup_df = create_df(
        spark, {"key": "string", "name": "string"}, [(None, "nobody")]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]),
        [(None, 1, "nobody"), (None, None, "nobody")],
    )
    assert_same_rows(
        get_new_rows(df, create_df(spark, KEY_VALUE_COLUMNS, [(None, None), ("b", 1)])),
        [("a", 1), (None, 1)],
    )


def test_reports_every_declared_quality_check(spark):
    columns = {"id": "int", "day": "date"}
    checks_by_column = {
        "id": [Unique(), NotNull(), NotNegative()],
        "day": [Recency(days=30)],
    }
    rows = [(-1, jan(1)), (-1, None), (-1, None), (0, None), (None, None), (None, None)]

    def get_failure_counts(rows, today):
        report_df = run_checks(create_df(spark, columns, rows), checks_by_column, today)
        return {row.check_name: row.failing_rows for row in report_df.collect()}

    assert get_failure_counts(rows, jan(31)) == {
        "unique": 1,
        "not_null": 2,
        "not_negative": 3,
        "recency": 0,
    }
    assert get_failure_counts(rows, jan(32))["recency"] == 1
    assert get_failure_counts([], jan(1)) == {
        "unique": 0,
        "not_null": 0,
        "not_negative": 0,
        "recency": 1,
    }
