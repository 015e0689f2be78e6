"""Tests for day-to-day continuity of card state snapshots."""

from __future__ import annotations

import pytest

from farelake import DateRange
from farelake.gold.daily import daily_activity
from farelake.gold.state_audit import check_continuity
from farelake.sources.layouts import CUMULATED_ACTIVITY, DAILY_COLUMNS
from tests.comparison import assert_same_rows, collect_rows
from tests.odd_rows import make_edge_case_state_rows
from tests.rows import (
    make_event,
    create_events_df,
    create_df,
    jan,
    generate_random_events,
    make_state_row,
    create_state_df,
)

PERIOD = DateRange(jan(1), jan(45))
INITIAL_STATE_ROWS = [
    row for row in make_edge_case_state_rows() if row["snapshot_date"] == jan(0)
]


@pytest.fixture(scope="module")
def daily(spark):
    event_with_nulls = make_event(None, card="unknown", amount=None, day=jan(3))
    events = [
        *generate_random_events(1, 150, days=45),
        event_with_nulls,
        make_event(card=None),
        make_event(card="twice", amount=None),
    ]
    return create_df(
        spark,
        DAILY_COLUMNS,
        collect_rows(daily_activity(create_events_df(spark, events))),
    )


def test_continuity_check_detects_each_violation_type(spark):
    previous_amounts = {"steady": [5], "gone": [5], "changed": [5]}
    current_amounts = {
        "steady": [0, 5],
        "new": [5],
        "changed": [0, 6],
        "from nowhere": [5, 5],
    }
    rows = [
        make_state_row(card_id, amounts, "2021-12-30")
        for card_id, amounts in previous_amounts.items()
    ]
    rows += [
        make_state_row(card_id, amounts, "2021-12-31")
        for card_id, amounts in current_amounts.items()
    ]
    assert_same_rows(
        check_continuity(create_state_df(spark, rows)).drop("snapshot_date"),
        [
            ("steady", 1, 0, 0, 0, True),
            ("new", 0, 1, 0, 0, True),
            ("gone", 0, 0, 0, 1, False),
            ("changed", 0, 0, 1, 1, False),
            ("from nowhere", 0, 0, 1, 0, False),
        ],
    )
