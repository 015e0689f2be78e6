"""Tests for stop inference, passenger loads and headways on a synthetic route with known shape and ridership."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from farelake.places.headways import measure_headways
from farelake.places.onboard import estimate_load
from farelake.places.route_shapes import infer_route_shapes
from tests.comparison import assert_same_rows
from tests.rows import make_event, create_events_df

# A U-shaped route: the distance between its two sides is less than the stop spacing along each side.
STOPS = [
    (-33.4005 + 0.02 * north, -70.6005 + 0.012 * east)
    for east in (0, 1)
    for north in range(4)[:: 1 - 2 * east]
]

# (origin, destination) stop indices of each morning commute. The evening trip is the reverse.
COMMUTES = [(0, 3), (0, 7), (1, 3), (2, 4), (2, 6), (3, 5), (4, 7), (5, 6), (6, 7)]
DAYS = 6


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)

    def make_tap_event(card, stop, departure, stops_passed):
        latitude, longitude = (coord + rng.gauss(0, 0.0001) for coord in STOPS[stop])
        event_time = departure + timedelta(
            minutes=4 * stops_passed, seconds=rng.randrange(20)
        )
        return make_event(event_time, card=f"C{card}", lat=latitude, lon=longitude)

    rows = [
        make_event(lat=0.0, lon=0.0),
        make_event(lat=None),
        make_event(card="stray", lat=12.0),
        make_event(None),
        make_event(route=None),
    ]
    for day in range(3, 3 + DAYS):
        for card, (home, work) in enumerate(COMMUTES):
            rows += [make_tap_event(card, home, datetime(2022, 1, day, 7), home)] * 2
            rows.append(
                make_tap_event(
                    card, work, datetime(2022, 1, day, 17), len(STOPS) - 1 - work
                )
            )
    return create_events_df(spark, rows)


def test_infers_stop_sequence_in_both_directions(events):
    inferred_stops = (
        infer_route_shapes(events).orderBy("direction", "stop_no").collect()
    )
    assert [(row.direction, row.stop_no) for row in inferred_stops] == [
        (direction, stop_no) for direction in (0, 1) for stop_no in range(1, 9)
    ]
    for row, stop in zip(inferred_stops, STOPS + STOPS[::-1]):
        assert (row.latitude, row.longitude) == pytest.approx(stop, abs=0.0002)
    assert inferred_stops[7].km_from_start == pytest.approx(14.46, abs=0.1)
    assert inferred_stops[0].seconds_to_next == pytest.approx(240, abs=20)


def test_estimated_loads_match_known_commutes(events):
    loads_by_run = {}
    rows = estimate_load(events, capacity=4).collect()
    assert sum(row.boarded for row in rows) == 2 * DAYS * len(COMMUTES)
    assert sum(row.unplaced_riders for row in rows) == 5
    for row in (row for row in rows if not row.unplaced_riders):
        assert row.is_crowded == (row.riders_aboard == 5)
        min_stop, max_stop = sorted((row.from_stop, row.to_stop))
        loads = loads_by_run.setdefault((row.direction, row.run_started_at), {})
        loads |= dict.fromkeys(range(min_stop, max_stop), row.riders_aboard)

    expected_loads = {
        stop: sum(home < stop <= work for home, work in COMMUTES)
        for stop in range(1, len(STOPS))
    }
    assert (
        sorted((direction, start.hour) for direction, start in loads_by_run)
        == [(0, 7)] * DAYS + [(1, 17)] * DAYS
    )
    assert list(loads_by_run.values()) == [expected_loads] * 2 * DAYS


def make_vehicle_run_events(
    vehicle, offset_minutes, stops, stop_coords=STOPS, **fields
):
    """Yield tap events for a vehicle run departing `offset_minutes` after 07:00, with four minutes between stops."""
    for stop in stops:
        event_time = datetime(2022, 1, 3, 7) + timedelta(
            minutes=offset_minutes + 4 * stop
        )
        yield make_event(
            event_time,
            **{
                "vehicle": vehicle,
                "lat": stop_coords[stop][0],
                "lon": stop_coords[stop][1],
                **fields,
            },
        )


def test_headways_include_stops_without_boardings_and_three_hour_gaps(spark):
    rows = [
        *make_vehicle_run_events("leader", 0, range(8)),
        *make_vehicle_run_events("follower", 1, [0, 7]),
        *make_vehicle_run_events("next", 20, range(8)),
        make_event(lat=None),
    ]
    rows += [
        *make_vehicle_run_events("after a break", 200, range(8)),
        *make_vehicle_run_events("after another", 380, range(8)),
    ]
    expected_wait = (60**2 + 1140**2) / (2 * 1200)
    three_hourly_rows = [
        ("R1", 0, hour, 8, 10800.0, 5400.0, 0.0, 8, 10800.0) for hour in (10, 13)
    ]
    headways_df = measure_headways(create_events_df(spark, rows * 2))
    assert_same_rows(
        headways_df,
        [("R1", 0, 7, 16, 600.0, expected_wait, 0.5, 0, None), *three_hourly_rows],
    )


def test_boardings_without_valid_gps_or_route_are_assigned_to_nearest_stop_in_time(
    spark,
):
    rows = [
        *make_vehicle_run_events("V1", 0, range(8), card=None),
        *make_vehicle_run_events("V2", 30, range(8), card=None),
    ]
    rows += [
        *make_vehicle_run_events("V1", 1, [2], card="no fix", lat=None),
        *make_vehicle_run_events("V1", -1, [2], card="no route", route=None),
    ]
    rows += [
        *make_vehicle_run_events("V1", 0, [5], card="far off", lat=10.0),
        *make_vehicle_run_events("V1", 200, [0], card="hours later", lat=None),
    ]
    loads_df = estimate_load(create_events_df(spark, rows)).filter(
        "id_transporte = 'V1' AND boarded + unplaced_riders > 0"
    )
    assert_same_rows(
        loads_df.select("from_stop", "boarded", "unplaced_riders"),
        [
            (None, 0, 1),
            *(
                (stop, riders, 0)
                for stop, riders in enumerate([1, 1, 3, 1, 1, 2, 1, 1], 1)
            ),
        ],
    )


def test_winding_route_inference_keeps_low_traffic_stops_and_drops_gps_outliers(spark):
    rng, routes, rows = random.Random(6), {}, []
    for route, stop_count in (("short", 15), ("long", 40), ("very long", 600)):
        heading, stop_coords = 0.0, [(-33.5, -70.6)]
        for _ in range(stop_count - 1):
            heading = 0.8 * heading + rng.gauss(0, 0.4)
            stop_coords.append(
                (
                    stop_coords[-1][0] + 0.006 * math.cos(heading),
                    stop_coords[-1][1] + 0.006 * math.sin(heading),
                )
            )
        routes[route] = stop_coords
        for run_index in range(6000 // stop_count):
            gps_fixes = [
                (lat + rng.gauss(0, 0.0001), lon + rng.gauss(0, 0.0001))
                for lat, lon in stop_coords
            ]
            # Only three runs have boardings at stop 7, and all three report the same GPS outlier at stop 3.
            gps_fixes[3] = (-35.0, -70.6) if run_index < 3 else gps_fixes[3]
            boarding_stops = [
                stop
                for stop in range(stop_count)
                if run_index < 3 or stop != 7 and rng.random() < 0.6
            ]
            rows += make_vehicle_run_events(
                f"{route} {run_index}", 0, boarding_stops, gps_fixes, route=route
            )

    inferred_stops = (
        infer_route_shapes(create_events_df(spark, rows))
        .filter("direction = 0")
        .orderBy("stop_no")
        .collect()
    )
    for route, stop_coords in routes.items():
        inferred_coords = [
            coord
            for row in inferred_stops
            if row.id_ruta == route
            for coord in (row.latitude, row.longitude)
        ]
        assert inferred_coords == pytest.approx(
            [coord for point in stop_coords for coord in point], abs=0.0004
        )
