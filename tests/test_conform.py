"""Tests for casting and repairing raw fields. The corrupt values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf

import pytest

from farelake.silver.conform import conform, get_malformed_rows
from farelake.silver.load import load_bronze
from farelake.silver.repair import replay_quarantine
from farelake.sources.layouts import FILE_LEDGER, QUARANTINE, SILVER_EVENTS
from tests import odd_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import create_bronze_df, make_raw_row


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_cast_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def get_conformed_values(spark, rows, column):
    return [
        value
        for (value,) in collect_rows(
            conform(create_bronze_df(spark, rows)).select(column)
        )
    ]


def test_timestamps_are_truncated_to_milliseconds_and_ignore_timezone(spark):
    rows = [
        make_raw_row("2022/03/13 02:30:00.5"),
        make_raw_row("2022/03/31 23:59:59.999999999"),
        make_raw_row(None),
    ]
    expected_timestamps = [
        datetime(2022, 3, 13, 2, 30, 0, 500_000),
        datetime(2022, 3, 31, 23, 59, 59, 999_000),
        None,
    ]
    assert get_conformed_values(spark, rows, "fechahoraevento") == expected_timestamps
    assert get_conformed_values(spark, rows, "fecha_evento") == [
        date(2022, 3, 13),
        date(2022, 3, 31),
        None,
    ]


@pytest.mark.usefixtures("any_cast_mode")
def test_parses_signed_and_padded_numbers(spark):
    amounts = get_conformed_values(
        spark,
        [make_raw_row(amount=text) for text in odd_rows.VALID_INTEGERS],
        "montoevento",
    )
    assert amounts == [7, 0, 7, 7, 7, odd_rows.INT_MAX, odd_rows.INT_MIN]
    latitudes = get_conformed_values(
        spark, [make_raw_row(lat=text) for text in odd_rows.VALID_DECIMALS], "latitude"
    )
    assert latitudes == [None, None, -33.0, -0.5, 0.01, -33.4, 0.0, inf, 0.0]


@pytest.mark.usefixtures("any_cast_mode")
def test_reports_all_malformed_columns(spark):
    cases = [
        *(
            (make_raw_row(text), ["fechahoraevento"])
            for text in odd_rows.INVALID_TIMESTAMPS
        ),
        *(
            (make_raw_row(bus=text, amount=text), ["montoevento", "tipotransporte"])
            for text in odd_rows.INVALID_INTEGERS
        ),
        *(
            (make_raw_row(lon=text), ["longitude"])
            for text in odd_rows.INVALID_DECIMALS
        ),
    ]
    bronze_df = create_bronze_df(spark, [row for row, _ in cases])
    assert conform(bronze_df).isEmpty()
    assert collect_rows(get_malformed_rows(bronze_df).select("bad_columns")) == [
        (bad_columns,) for _, bad_columns in cases
    ]


def test_quarantine_replay_repairs_only_unambiguous_rows(spark, lake):
    repairable_rows = [
        make_raw_row("2022-04-01T08:00:00", card="time"),
        make_raw_row(card="sign", amount="$250", lat="-33,5"),
        make_raw_row(card="missing", amount="NULL"),
    ]
    unrepairable_rows = [
        make_raw_row("01/04/2022 08:00:00.0", amount="$1"),
        make_raw_row(amount="250.5"),
        make_raw_row(amount="4294967295"),
    ]
    load_bronze(lake, create_bronze_df(spark, repairable_rows + unrepairable_rows))

    assert [replay_quarantine(lake), replay_quarantine(lake)] == [2, None]
    assert lake.read(FILE_LEDGER).filter("run_no = 2").first().travel_dates == [
        date(2022, 4, 1)
    ]

    event_time = datetime(2022, 4, 1, 8)
    assert_same_rows(
        lake.read(SILVER_EVENTS).select(
            "serialtarjeta", "fechahoraevento", "montoevento", "latitude"
        ),
        [
            ("time", event_time, 100, -33.45),
            ("sign", event_time, 250, -33.5),
            ("missing", event_time, None, -33.45),
        ],
    )
    assert_same_rows(
        lake.read(QUARANTINE),
        get_malformed_rows(create_bronze_df(spark, unrepairable_rows)),
    )
