"""Tests for the state of gold tables after reruns, late runs and job failures."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from farelake import DateRange, RunOptions
from farelake.gold import travels
from farelake.gold.daily import backfill_daily, load_daily, merge_daily
from farelake.gold.starter import refresh_starter
from farelake.plans.nightly import run_active_users
from farelake.silver.load import load_bronze
from farelake.sources import layouts
from farelake.sources.layouts import CUMULATED_ACTIVITY, DAILY_ACTIVITY, HOURLY_TRAVELS
from tests.comparison import assert_same_rows, collect_rows
from tests.lakes import Stopped, list_data_files, reopen_lake, fail_after_renames
from tests.rows import (
    make_event,
    create_events_df,
    create_df,
    jan,
    make_state_row,
    create_state_df,
)

FIRST_DAYS = DateRange(jan(1), jan(5))


def create_travels_df(spark, *days):
    return create_events_df(spark, [make_event(f"{jan(day)} 08:00") for day in days])


def test_load_writes_no_files_when_target_is_up_to_date(spark, lake):
    events_df = create_travels_df(spark, 1, 31, 32, 40)
    options = RunOptions(today=jan(35))
    runs = travels.catch_up_travels(lake, events_df, options)
    assert [run.dates for run in runs] == [[jan(1), jan(31)], [jan(32)]]
    files_before = list_data_files(lake.table(HOURLY_TRAVELS))
    assert travels.load_travels(lake, events_df, options).dates == []
    assert list_data_files(lake.table(HOURLY_TRAVELS)) == files_before


@pytest.mark.parametrize(("replace", "counts"), [(False, [1, 2]), (True, [2])])
def test_reprocessed_date_is_appended_unless_replace_is_set(
    spark, lake, replace, counts
):
    for events_df in (create_travels_df(spark, 2), create_travels_df(spark, 2, 2)):
        travels.load_travels(
            lake, events_df, RunOptions(reprocess_date=jan(2), replace=replace)
        )
    assert_same_rows(lake.read(HOURLY_TRAVELS).select("cantidad_viajes"), zip(counts))


def test_drop_superseded_loads_only_affects_dates_with_multiple_loads(spark, lake):
    travels.load_travels(
        lake, create_travels_df(spark, 1, 2), RunOptions.for_range(FIRST_DAYS)
    )
    travels.load_travels(
        lake, create_travels_df(spark, 2, 2), RunOptions(reprocess_date=jan(2))
    )
    assert travels.drop_superseded_loads(lake) == {jan(2)}
    assert_same_rows(
        lake.read(HOURLY_TRAVELS).select("fecha_viaje", "cantidad_viajes"),
        [(jan(1), 1), (jan(2), 2)],
    )


def test_audited_publish_routes_failing_rows_to_audit_table(spark, lake):
    rows = [
        make_event(vehicle="fine"),
        make_event(vehicle="owes", amount=-5),
        make_event(vehicle="lost", route=None),
    ]
    travels.publish_audited(lake, create_events_df(spark, rows))
    assert collect_rows(lake.read(HOURLY_TRAVELS).select("id_transporte")) == [
        ("fine",)
    ]
    assert_same_rows(
        lake.read(layouts.HOURLY_TRAVELS_AUDIT).select("id_transporte", "failed_tests"),
        [("owes", ["not_negative_total_recaudado"]), ("lost", ["not_null_id_ruta"])],
    )


def test_daily_load_stalls_on_empty_day_until_backfill(spark, lake):
    events_df = create_travels_df(spark, 1, 3, 4)
    assert [load_daily(lake, events_df, RunOptions()) for _ in range(3)] == [
        jan(1),
        jan(2),
        jan(2),
    ]
    assert backfill_daily(lake, events_df, DateRange(jan(1), jan(3))) == [
        jan(1),
        jan(3),
    ]
    assert load_daily(lake, events_df, RunOptions()) == jan(4)
    assert lake.read(DAILY_ACTIVITY).count() == 3


def test_merge_retry_is_idempotent(spark, lake):
    backfill_daily(lake, create_travels_df(spark, 1, 2), FIRST_DAYS)
    unaffected_files = list_data_files(lake.table(DAILY_ACTIVITY), jan(1))
    with pytest.raises(Stopped):
        merge_daily(
            fail_after_renames(lake, 2).table(DAILY_ACTIVITY),
            create_travels_df(spark, 2, 3),
            "late",
        )
    table = reopen_lake(lake).table(DAILY_ACTIVITY)
    merge_daily(table, create_travels_df(spark, 2, 3), "late")
    assert_same_rows(
        table.read().select("snapshot_date", "num_travels"),
        [(jan(1), 1), (jan(2), 2), (jan(3), 1)],
    )
    assert list_data_files(table, jan(1)) == unaffected_files


def test_failed_daily_load_aborts_nightly_run(spark, lake):
    failing_df = create_travels_df(spark, 1).withColumn(
        "montoevento", raise_error("unreadable").cast("int")
    )
    with pytest.raises(PySparkException, match="unreadable"):
        run_active_users(
            lake,
            failing_df,
            RunOptions(),
            create_state_df(spark, [make_state_row("A", [5])]),
        )
    assert lake.table(CUMULATED_ACTIVITY).dates() == [jan(0)]


def test_nightly_run_can_retire_idle_cards(spark, lake):
    initial_state_df = create_state_df(
        spark,
        [
            make_state_row("A", [5]),
            make_state_row("A", [5]),
            make_state_row("idle", [0] * 30),
            make_state_row(None, [5]),
        ],
    )
    day = run_active_users(
        lake, create_travels_df(spark, 1), RunOptions(), initial_state_df, retire=True
    )
    assert collect_rows(
        lake.read(CUMULATED_ACTIVITY, [day]).select("user_id", "amount_spent_30d")
    ) == [("A", 105)]
    retired_df = lake.read(layouts.RETIRED_STATE).select("user_id", "reason", "copies")
    assert_same_rows(
        retired_df, [("A", "repeated", 1), ("idle", "idle", 1), (None, "nameless", 1)]
    )


def test_overflow_leaves_starter_table_unchanged(spark, lake):
    refresh_starter(lake, create_df(spark, layouts.STARTER.columns, [(1,), (None,)]))
    with pytest.raises(PySparkException, match="64 bits"):
        refresh_starter(
            lake, create_df(spark, layouts.STARTER.columns, [(5,), (2**63 - 1,)])
        )
    assert_same_rows(lake.read(layouts.STARTER), [(2,), (None,)])
