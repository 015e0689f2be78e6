"""Nightly load of the daily and cumulated card activity tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from farelake.dates import DateRange
from farelake.gold.cumulated import backfill_cumulated, load_cumulated, seed_cumulated
from farelake.gold.daily import backfill_daily, load_daily
from farelake.plans.load_window import RunOptions
from farelake.sources.lake import Lake
from farelake.sources.layouts import CUMULATED_ACTIVITY, DAILY_ACTIVITY


def advance_active_users(
    lake: Lake,
    events: DataFrame,
    options: RunOptions,
    carried_state: DataFrame | None = None,
    *,
    retire: bool = False,
) -> DateRange:
    """Load the same date range into both card tables and return it. By default it starts after the last snapshot.

    The job is calendar-driven, so a day with no trips counts as zero activity without blocking progress, and missed
    runs are backfilled. Dates are overwritten rather than appended, and all later snapshots are rebuilt because they
    depend on them. See ``run_active_users`` for ``carried_state`` and ``retire``.
    """
    if carried_state is not None:
        seed_cumulated(lake, carried_state)
    last_loaded = lake.table(CUMULATED_ACTIVITY).last_date()
    if load_range := options.window(last_loaded):
        backfill_daily(lake, events, load_range)
        rebuild_range = DateRange(
            load_range.start, max(load_range.end, last_loaded or load_range.end)
        )
        backfill_cumulated(
            lake, lake.read(DAILY_ACTIVITY, rebuild_range), rebuild_range, retire=retire
        )
    return load_range


def run_active_users(
    lake: Lake,
    events: DataFrame,
    options: RunOptions,
    carried_state: DataFrame | None = None,
    *,
    retire: bool = False,
) -> date:
    """Load one day of card activity, merge it into the cumulated table, and return the new snapshot date.

    If no date is given, each table loads the day after its own high-water mark. A day with no trips therefore stalls
    the daily table while new snapshots record zero activity; ``advance_active_users`` avoids this problem.
    An empty cumulated table is seeded from ``carried_state``. With ``retire``, inactive cards are archived instead of
    carried forward. If the daily load raises, the cumulated load is skipped.
    """
    if carried_state is not None:
        seed_cumulated(lake, carried_state)
    load_daily(lake, events, options)
    return load_cumulated(lake, options, retire=retire)
