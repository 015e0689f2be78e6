"""Streaming results match batch results, regardless of event order or where the stream is interrupted."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from farelake.events import EVENT_COLUMNS, REFUND, select_travels
from farelake.gold.daily import daily_activity
from farelake.gold.travels import hourly_travels
from farelake.silver.load import load_landing_folder
from farelake.sources import layouts
from farelake.streaming import cards, ingest, monitors, refunds, vehicles
from farelake.streaming.runner import read_event_stream
from tests.comparison import assert_same_rows
from tests.lakes import list_data_files, reopen_lake, fail_after_renames
from tests.rows import (
    create_arrow_table,
    make_event,
    create_events_df,
    jan,
    write_landing_files,
    generate_random_events,
)

EARLIER_EVENTS = generate_random_events(4, 300, days=2)
LATER_EVENTS = generate_random_events(5, 300, days=3) + EARLIER_EVENTS[:50]


@pytest.fixture
def run(spark, lake, tmp_path):
    """Return a function that streams two files into the lake, failing while committing the first and then restarting."""

    def run_with_restart(start_job, batches=(EARLIER_EVENTS, LATER_EVENTS), renames=2):
        def run_batch(lake, batch_index):
            pq.write_table(
                create_arrow_table(EVENT_COLUMNS, batches[batch_index]),
                tmp_path / f"{batch_index}.parquet",
            )
            start_job(
                lake, read_event_stream(spark, str(tmp_path), files_per_batch=1)
            ).awaitTermination()

        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_batch(fail_after_renames(lake, renames), 0)
        run_batch(reopen_lake(lake), 1)

    return run_with_restart


@pytest.fixture
def events(spark):
    return create_events_df(spark, EARLIER_EVENTS + LATER_EVENTS)


def test_hourly_travels(run, lake, events):
    run(vehicles.start_hourly_travels)
    assert_same_rows(lake.read(layouts.LIVE_HOURLY_TRAVELS), hourly_travels(events))


@pytest.mark.parametrize("renames", [0, 2])
def test_daily_activity(run, lake, events, renames):
    run(cards.start_daily_activity, renames=renames)
    assert_same_rows(lake.read(layouts.LIVE_DAILY_ACTIVITY), daily_activity(events))


def test_event_deduplication(run, lake, events):
    run(ingest.start_event_dedupe)
    assert_same_rows(lake.read(layouts.LIVE_EVENTS), events.distinct())


@pytest.mark.parametrize("renames", [0, 2])
def test_route_load(run, lake, events, renames):
    run(monitors.start_route_load, renames=renames)
    expected_df = (
        select_travels(events, "idrutaestacion")
        .groupBy("idrutaestacion", window("fechahoraevento", "1 hour", "15 minutes"))
        .agg(count("*").alias("travels"), F.sum("montoevento").alias("revenue"))
    )
    assert_same_rows(
        monitors.read_route_load(lake),
        expected_df.select("idrutaestacion", "window.*", "travels", "revenue"),
    )


def test_travel_quality_metrics(run, lake):
    run(
        monitors.start_quality_monitor,
        [
            [make_event(), make_event(vehicle=None, route=None)],
            [make_event(amount=-1, route="")],
        ],
    )
    assert_same_rows(lake.read(layouts.LIVE_QUALITY), [(1, jan(1), 3, 1, 1, 0, 1, 2)])


def test_late_travel_merges_two_sessions_across_midnight(run, lake):
    first, last, isolated = (
        make_event(time)
        for time in ("2022-01-01 22:30", "2022-01-02 01:30", "2022-01-02 03:00:00.001")
    )
    run(
        vehicles.start_vehicle_spells,
        [[first, last, isolated], [make_event("2022-01-02 00:00")]],
    )
    start_time, end_time, isolated_time = (
        row["fechahoraevento"] for row in (first, last, isolated)
    )
    assert_same_rows(
        vehicles.read_vehicle_sessions(lake),
        [
            ("V1", start_time, end_time, 3, 300),
            ("V1", isolated_time, isolated_time, 1, 100),
        ],
    )


def test_refund_is_rematched_to_late_fare_from_previous_day(run, lake):
    refund = make_event("2022-01-02 00:05", kind=REFUND)
    late_fare = make_event("2022-01-01 23:59")
    run(
        refunds.start_refund_matching,
        [
            [refund, {**refund, "montoevento": 7}, make_event("2022-01-01 23:50")],
            [late_fare],
        ],
    )
    matches = lake.read(layouts.LIVE_REFUNDS).select("montoevento", "charged_at")
    assert_same_rows(matches, [(100, late_fare["fechahoraevento"]), (7, None)])


@pytest.mark.parametrize(
    ("start_job", "layout"),
    [
        (cards.start_card_state, layouts.LIVE_CARD_STATE),
        (cards.start_daily_activity, layouts.LIVE_DAILY_ACTIVITY),
        (vehicles.start_hourly_travels, layouts.LIVE_HOURLY_TRAVELS),
        (ingest.start_event_dedupe, layouts.LIVE_EVENTS),
        (refunds.start_refund_matching, layouts.LIVE_REFUNDS),
        (monitors.start_route_load, layouts.LIVE_ROUTE_QUARTERS),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_single_late_event_rewrites_at_most_one_file(
    spark, lake, tmp_path, configure, start_job, layout
):
    configure({"spark.sql.files.maxRecordsPerFile": "50"})
    riders = [
        {"card": f"C{i}", "vehicle": f"V{i}", "route": f"R{i}"} for i in range(1000)
    ]
    initial_events = [
        row
        for rider in riders
        for row in (
            make_event(**rider),
            make_event("2022-01-01 08:10", kind=REFUND, **rider),
        )
    ]
    file_listings = []
    for batch_index, batch in enumerate(
        [initial_events, [make_event("2022-01-01 08:05", **riders[7])]]
    ):
        pq.write_table(
            create_arrow_table(EVENT_COLUMNS, batch),
            tmp_path / f"{batch_index}.parquet",
        )
        start_job(
            lake, read_event_stream(spark, str(tmp_path), files_per_batch=1)
        ).awaitTermination()
        file_listings.append(list_data_files(lake.table(layout)))

    before, after = file_listings
    assert len(before) >= 20 and len(before - after) <= 1
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in after - before) <= 50
