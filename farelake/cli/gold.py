"""Commands that build and test the gold tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from farelake.cli import arguments
from farelake.cli.arguments import (
    CommandFailed,
    Commands,
    add_command,
    get_period,
    get_run_options,
)
from farelake.gold.cumulated import (
    backfill_cumulated,
    catch_up_cumulated,
    load_cumulated,
)
from farelake.gold.daily import backfill_daily, load_daily
from farelake.gold.starter import STARTER_TESTS, refresh_starter
from farelake.gold.travels import (
    HOURLY_TRAVELS_TESTS,
    catch_up_travels,
    drop_superseded_loads,
    load_travels,
    publish_audited,
)
from farelake.operators.quality import run_checks
from farelake.plans.erasure import erase_dormant_cards
from farelake.plans.full_run import run_lake
from farelake.plans.late_arrivals import absorb_late_events
from farelake.plans.nightly import advance_active_users, run_active_users
from farelake.plans.scheduled import run_scheduled
from farelake.sources.lake import Lake
from farelake.sources.layouts import (
    DAILY_ACTIVITY,
    HOURLY_TRAVELS,
    LAYOUTS,
    SILVER_EVENTS,
    STARTER,
    STATE_COLUMNS,
    to_ddl,
)

DECLARED_TESTS = {
    HOURLY_TRAVELS.name: HOURLY_TRAVELS_TESTS,
    STARTER.name: STARTER_TESTS,
}


def add_commands(subparsers: Commands) -> None:
    """Register the gold subcommands."""
    travels_parser = add_command(subparsers, "load-travels", _load_travels)
    arguments.add_run_variables(travels_parser)
    travels_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="go on with incremental runs until one adds nothing",
    )
    add_command(subparsers, "publish-travels", _publish_travels)
    add_command(subparsers, "drop-superseded", _drop_superseded)

    arguments.add_run_variables(add_command(subparsers, "load-daily", _load_daily))
    arguments.add_run_variables(
        add_command(subparsers, "load-cumulated", _load_cumulated)
    )
    active_users_parser = add_command(subparsers, "active-users", _active_users)
    arguments.add_run_variables(active_users_parser)
    active_users_parser.add_argument(
        "--carried-state",
        metavar="PATH",
        help="Parquet card state to start an empty table from",
    )
    active_users_parser.add_argument(
        "--retire",
        action="store_true",
        help="archive idle cards instead of carrying them on",
    )
    active_users_parser.add_argument(
        "--one-day",
        action="store_true",
        help="run load-daily and load-cumulated once each instead",
    )
    arguments.add_period(add_command(subparsers, "backfill-cards", _backfill_cards))
    arguments.add_history(
        add_command(subparsers, "catch-up-cumulated", _catch_up_cumulated)
    )

    late_events_parser = add_command(subparsers, "absorb-late", _process_late_events)
    late_events_parser.add_argument(
        "run_no",
        type=int,
        nargs="?",
        help="the number of one silver run (default: all pending ones)",
    )
    arguments.add_history(late_events_parser)

    scheduled_parser = add_command(subparsers, "run-scheduled", _run_scheduled)
    for add_arguments in (
        arguments.add_landing,
        arguments.add_history,
        arguments.add_output,
    ):
        add_arguments(scheduled_parser)
    arguments.add_date(
        scheduled_parser, "--today", "the last date to build", date.today()
    )

    erasure_parser = add_command(subparsers, "erase-dormant", _erase_dormant)
    erasure_parser.add_argument(
        "--today",
        required=True,
        type=date.fromisoformat,
        help="the last day of the retention period",
    )
    erasure_parser.add_argument(
        "--retention-days",
        required=True,
        type=int,
        help="how long an unused card's serial is kept",
    )

    run_all_parser = add_command(subparsers, "run-all", _run_all)
    for add_arguments in (
        arguments.add_landing,
        arguments.add_period,
        arguments.add_output,
    ):
        add_arguments(run_all_parser)

    add_command(subparsers, "refresh-starter", _refresh_starter).add_argument(
        "ids", help="a Parquet file or folder"
    )
    test_parser = add_command(subparsers, "test", _test)
    test_parser.add_argument("table", choices=DECLARED_TESTS)
    arguments.add_date(
        test_parser, "--today", "the date that recency is measured from", date.today()
    )


def _load_travels(lake: Lake, args: Namespace) -> None:
    """Load a date range into the hourly travels table (default: the next 31 days)."""
    options = get_run_options(args)
    events_df = lake.query(SILVER_EVENTS)
    load_travels(lake, events_df, options)
    if args.catch_up:
        catch_up_travels(lake, events_df, options)


def _publish_travels(lake: Lake, args: Namespace) -> None:
    """Rebuild the hourly travels table, excluding rows that fail a data quality test."""
    publish_audited(lake, lake.query(SILVER_EVENTS))


def _drop_superseded(lake: Lake, args: Namespace) -> None:
    """Keep only the latest load of each date in the hourly travels table."""
    print("dates rewritten:", len(drop_superseded_loads(lake)))


def _load_daily(lake: Lake, args: Namespace) -> None:
    """Load one day into the daily activity table (default: the next day)."""
    load_daily(lake, lake.query(SILVER_EVENTS), get_run_options(args))


def _load_cumulated(lake: Lake, args: Namespace) -> None:
    """Merge one day of stored activity into the cumulated table (default: the next day)."""
    load_cumulated(lake, get_run_options(args))


def _active_users(lake: Lake, args: Namespace) -> None:
    """Run the nightly card job: update the daily and cumulated tables through today, at most 31 days at a time."""
    reader = lake.spark.read.schema(to_ddl(STATE_COLUMNS))
    initial_state_df = (
        reader.parquet(args.carried_state) if args.carried_state else None
    )
    run_job = run_active_users if args.one_day else advance_active_users
    run_job(
        lake,
        lake.query(SILVER_EVENTS),
        get_run_options(args),
        initial_state_df,
        retire=args.retire,
    )


def _backfill_cards(lake: Lake, args: Namespace) -> None:
    """Backfill the daily and cumulated tables for a date range in a single run."""
    backfill_daily(lake, lake.query(SILVER_EVENTS), get_period(args))
    backfill_cumulated(lake, lake.query(DAILY_ACTIVITY), get_period(args))


def _catch_up_cumulated(lake: Lake, args: Namespace) -> None:
    """Build missing snapshots through the latest date in the daily table."""
    if end_date := lake.table(DAILY_ACTIVITY).last_date():
        catch_up_cumulated(
            lake, lake.query(DAILY_ACTIVITY), end_date, args.initial_load_date
        )


def _process_late_events(lake: Lake, args: Namespace) -> None:
    """Update gold partitions made stale by a later silver load, reload, merge or replay."""
    absorb_late_events(lake, args.run_no, args.initial_load_date)


def _run_scheduled(lake: Lake, args: Namespace) -> None:
    """Run all pending work: load new files, build stale and new gold partitions, and publish the daily metrics."""
    metrics_df = run_scheduled(
        lake,
        arguments.get_landing_folder(lake, args),
        args.today,
        args.initial_load_date,
    )
    arguments.output_result(metrics_df.orderBy("day", ascending=False), args)


def _erase_dormant(lake: Lake, args: Namespace) -> None:
    """Erase the serials of dormant cards from silver and the gold card tables."""
    erasure = erase_dormant_cards(lake, args.today, args.retention_days)
    erasure.counts.groupBy("table_name").sum("erased_rows").show(truncate=False)
    print(
        "The serials remain in these folders until the store expires them:",
        *erasure.superseded,
        sep="\n",
    )


def _run_all(lake: Lake, args: Namespace) -> None:
    """Load new landing files, rebuild all gold tables for a date range, and reconcile the layers."""
    totals_df = run_lake(
        lake, arguments.get_landing_folder(lake, args), get_period(args)
    )
    arguments.output_result(totals_df.orderBy("day"), args)


def _refresh_starter(lake: Lake, args: Namespace) -> None:
    """Rebuild the starter table."""
    refresh_starter(
        lake, lake.spark.read.schema(to_ddl(STARTER.columns)).parquet(args.ids)
    )


def _test(lake: Lake, args: Namespace) -> None:
    """Run all data quality tests declared for a table, and fail if any test fails."""
    results = run_checks(
        lake.query(LAYOUTS[args.table]), DECLARED_TESTS[args.table], args.today
    ).collect()
    for column, check, failing_rows, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'} {check}({column}): {failing_rows} failing"
        )
    if failed_count := sum(not result.passed for result in results):
        raise CommandFailed(
            f"{failed_count} of {len(results)} tests of {args.table} failed"
        )
