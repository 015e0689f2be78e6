"""Example-based tests for edge cases in the reports' business rules."""

from __future__ import annotations

from datetime import date, datetime

from farelake import DateRange
from farelake.events import REFUND, TOP_UP
from farelake.network.capping import FareCap, price_caps
from farelake.network.revenue import trace_tariffs
from farelake.network.settlement import settle_entities
from farelake.places.anchors import find_anchors
from farelake.riders.cards import chain_journeys, follow_top_ups
from farelake.riders.companions import group_companions
from farelake.riders.misuse import find_double_charges
from farelake.silver.audits import find_calendar_gaps, find_clock_faults
from tests.comparison import assert_same_rows
from tests.rows import make_event, create_events_df, jan

JANUARY = DateRange(jan(1), jan(31))


def make_event_at(time_of_day: str, day: int = 3, **fields) -> dict:
    return make_event(f"{jan(day)} {time_of_day}", **fields)


# A duplicate row, an implausible fare amount and an out-of-range timestamp.
DIRTY_EVENTS = [
    make_event_at("08:00"),
    make_event_at("08:05", amount=2**31 - 1),
    make_event("2036-02-07 06:28"),
]


def test_journey_allows_gap_of_exactly_one_hour_and_spans_midnight(spark):
    rows = [
        make_event_at("23:30"),
        make_event_at("00:30", 4, route="R2"),
        make_event_at("00:30", 4, route=None),
        make_event_at("01:30:00.001", 4, amount=None),
    ]
    journeys_df = chain_journeys(create_events_df(spark, rows)).select(
        "journey_no", "boardings", "routes", "amount_spent"
    )
    assert_same_rows(journeys_df, [(1, 3, 2, 300), (2, 1, 1, None)])


def test_double_charge_detection_deduplicates_by_timestamp_keeping_max_amount(spark):
    rows = [
        make_event_at("08:00"),
        make_event_at("08:01", amount=70),
        make_event_at("08:01", amount=90),
        make_event_at("08:02:00.001"),
        make_event_at("08:00:30", amount=0),
    ]
    double_charges_df = find_double_charges(create_events_df(spark, rows)).select(
        "charged_at", "previous_at", "amount"
    )
    assert_same_rows(
        double_charges_df, [(datetime(2022, 1, 3, 8, 1), datetime(2022, 1, 3, 8), 90)]
    )


def test_companion_groups_are_transitive_and_exclude_high_frequency_card(spark):
    rows = [make_event_at("08:00:00", day, card="cash") for day in range(1, 12)]
    for day in range(1, 6):
        rows += [
            make_event_at(f"08:00:{second}", day, card=card)
            for card, second in (("C", 10), ("A", 20), ("B", 30))
        ]
    assert_same_rows(
        group_companions(create_events_df(spark, rows)),
        [(card, "A", 3) for card in "ABC"],
    )


def test_settlement_allocates_integer_amounts_for_plausible_journeys_only(spark):
    shared_journey = [
        make_event_at("08:00", amount=100, entity=1),
        make_event_at("08:20", amount=0, entity=2),
        make_event_at("08:40", amount=None, entity=2),
    ]
    invalid_fare_journey = [
        make_event_at("12:00", amount=2**31 - 1, entity=1),
        make_event_at("12:20", entity=2),
    ]
    overlong_journey = [
        make_event_at(
            f"08:0{minute}", card="cash", amount=minute, entity=1 + minute % 2
        )
        for minute in range(5)
    ]
    settlement_df = settle_entities(
        create_events_df(
            spark, shared_journey + invalid_fare_journey + overlong_journey
        ),
        JANUARY,
    )
    actual_df = settlement_df.select(
        "identidad", "shared_journeys", "overlong_journeys", "balance"
    )
    assert_same_rows(actual_df, [(1, 1, 1, -67), (2, 1, 1, 67)])


def test_settlement_credits_unlinked_fares_to_collecting_entity_and_excludes_dirty_events(
    spark,
):
    journey_rows = [
        make_event_at("08:00", amount=100, entity=1),
        make_event_at("08:20", amount=0, entity=2),
    ]
    unlinked_rows = [
        make_event_at("08:10", card=None, amount=7),
        make_event(None, day=jan(3), amount=20),
    ]
    assert_same_rows(
        settle_entities(
            create_events_df(spark, journey_rows + unlinked_rows + DIRTY_EVENTS),
            JANUARY,
        ),
        [
            (jan(1), 1, 1, 1, 0, 2, 3, 127, 77, -50, 1, 0, 1, 2**31 - 1),
            (jan(1), 2, 1, 1, 0, 0, 1, 0, 50, 50, 0, 0, 0, 0),
            (None, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        ],
    )


def test_caps_apply_daily_before_weekly_and_exclude_shared_cards_and_dirty_events(
    spark,
):
    rows = [make_event_at("08:00", day) for day in range(3, 8)] + [
        make_event_at(f"08:0{minute}", card="busy day") for minute in range(3)
    ]
    rows += [
        make_event_at("08:00", card="cash", counter=counter) for counter in range(21)
    ]
    expected_pricing = (jan(3), 250, 400, 3, 2, 2900, 150, 1, 2100)
    caps = [FareCap(daily=250, weekly=400)]
    assert_same_rows(
        price_caps(create_events_df(spark, rows), JANUARY, caps),
        [(*expected_pricing, 0, 0, 0, 0)],
    )
    assert_same_rows(
        price_caps(create_events_df(spark, rows + DIRTY_EVENTS), JANUARY, caps),
        [
            (*expected_pricing, 1, 0, 1, 2**31 - 1),
            (None, 250, 400, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        ],
    )
    assert (
        price_caps(
            create_events_df(spark, rows), JANUARY, caps, max_personal_travels=21
        )
        .first()
        .forgone
        == 2000
    )


def make_charge_events(amounts_by_day: dict[int, list[int]]) -> list[dict]:
    return [
        make_event_at("08:00", day, amount=amount, counter=counter)
        for day, amounts in amounts_by_day.items()
        for counter, amount in enumerate(amounts, 1)
    ]


def test_tariff_tracks_most_frequent_amount_excluding_dirty_events(spark):
    rows = make_charge_events({2: [100, 100, 120], 3: [100], 5: [120, 120, 100]})
    assert_same_rows(
        trace_tariffs(create_events_df(spark, rows + DIRTY_EVENTS), JANUARY).drop(
            "producto", "tipotransporte"
        ),
        [
            (jan(2), jan(5), 100, 2, 4, None, None, False, 0, 0, 0, 0),
            (jan(5), None, 120, 1, 3, 1.2, 1.5, False, 1, 1, 1, 2**31 - 1),
        ],
    )


def test_outlier_day_below_min_support_does_not_split_tariff_period(spark):
    rows = make_charge_events(
        {1: [70], 2: [100, 100], 3: [100], 4: [70], 5: [100], 6: [120] * 3}
    )
    periods_df = trace_tariffs(create_events_df(spark, rows), JANUARY, min_support=3)
    assert_same_rows(
        periods_df.select(
            "valid_from", "valid_to", "usual_fare", "travels", "is_supported"
        ),
        [(jan(1), jan(6), 100, 6, True), (jan(6), None, 120, 3, True)],
    )


def test_top_ups_are_consumed_fifo_excluding_dirty_events(spark):
    top_ups = [
        make_event_at("07:00", 2, kind=TOP_UP, amount=200),
        make_event_at("07:00", 3, kind=TOP_UP, amount=500),
    ]
    fares = [make_event_at("08:00", day) for day in (1, 2, 3, 4, 5)] + [
        make_event_at("08:05", 3, kind=REFUND)
    ]
    assert_same_rows(
        follow_top_ups(
            create_events_df(spark, top_ups + fares + DIRTY_EVENTS), JANUARY
        ),
        [("A", jan(2), 200, jan(4), 0, 2), ("A", jan(3), 500, None, 400, 2)],
    )


def test_work_anchor_is_last_boarding_of_weekday_with_long_activity_span(spark):
    rows = [make_event_at("07:00", day, lat=10.5, lon=20.5) for day in (1, 3, 4)]
    rows += [
        make_event_at("17:00", 3, lat=11.5, lon=20.5),
        make_event_at("09:00", 4, lat=1.5),
        make_event_at("17:00", 1, lat=1.5),
    ]
    assert_same_rows(
        find_anchors(create_events_df(spark, rows), 1),
        [("A", 2, 10, 20, 2, 11, 20, 1, 111.194926645)],
    )


def test_clock_fault_time_bounds_are_inferred_from_event_counter(spark):
    rows = [
        make_event_at("08:00", counter=1),
        make_event("2000-01-01 00:07", counter=2),
        make_event_at("17:00", counter=3),
    ]
    rows += [make_event("2036-02-07 06:28", counter=5)] * 2
    assert_same_rows(
        find_clock_faults(create_events_df(spark, rows), JANUARY).select(
            "consecutivoevento", "not_before", "not_after"
        ),
        [(2, datetime(2022, 1, 3, 8), datetime(2022, 1, 3, 17)), (5, None, None)],
    )


def test_finds_calendar_gaps_at_period_boundaries_and_for_entity_without_travels(spark):
    rows = [
        make_event_at("08:00", 3),
        make_event_at("08:00", 30),
        make_event(entity=2, kind=TOP_UP),
        make_event(entity=None, day=date(2036, 1, 1)),
    ]
    assert_same_rows(
        find_calendar_gaps(create_events_df(spark, rows), JANUARY),
        [
            (1, jan(1), jan(2), 2),
            (1, jan(4), jan(29), 26),
            (1, jan(31), jan(31), 1),
            (2, jan(1), jan(31), 31),
        ],
    )
