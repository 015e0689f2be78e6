"""Read-only commands: reports, SQL queries and table listings."""

from __future__ import annotations

from argparse import Namespace

from farelake.bronze import audits as raw_audits
from farelake.bronze.preview import preview_landing
from farelake.cli import arguments
from farelake.cli.arguments import (
    Commands,
    add_command,
    output_result,
    get_landing_folder,
    get_period,
)
from farelake.gold.state_audit import check_continuity
from farelake.models import anomalies, route_imputation, segments
from farelake.models.churn import score_churn
from farelake.models.demand import forecast_next_week
from farelake.network import capping, revenue, routes, settlement, vehicles
from farelake.places import anchors, cells, flows, headways, onboard, route_shapes
from farelake.riders import cards, companions, engagement, misuse
from farelake.silver import audits
from farelake.silver.conform import get_malformed_rows
from farelake.sketches import estimates
from farelake.sources.lake import Lake
from farelake.sources.layouts import CUMULATED_ACTIVITY, LAYOUTS, SILVER_EVENTS

# Reports that take all events and the period, and apply their own date filters.
PERIOD_REPORTS = {
    "active-cards": engagement.count_active_cards,
    "active-cards-by-entity": estimates.rolling_entity_cards,
    "calendar-gaps": audits.find_calendar_gaps,
    "churn": lambda events_df, period: score_churn(events_df, cutoff=period.end),
    "clock-faults": audits.find_clock_faults,
    "cohorts": engagement.follow_cohorts,
    "demand-forecast": forecast_next_week,
    "growth": engagement.account_for_growth,
    "median-hours": cards.median_travel_hours,
    "route-trend": routes.daily_trend,
    "vehicle-anomalies": anomalies.flag_vehicle_days,
}

# Reports that take events already filtered to the period.
EVENT_REPORTS = {
    "anchor-places": anchors.find_anchors,
    "balanced-moves": flows.balance_moves,
    "card-ledger": cards.keep_ledger,
    "card-profiles": cards.profile_cards,
    "companions": companions.group_companions,
    "counter-gaps": audits.find_counter_gaps,
    "double-charges": misuse.find_double_charges,
    "fare-deviations": revenue.find_fare_deviations,
    "fare-statement": revenue.fare_statement,
    "headways": headways.measure_headways,
    "heatmap": cells.heatmap,
    "impossible-travel": misuse.find_impossible_travel,
    "journeys": cards.chain_journeys,
    "key-conflicts": audits.find_key_conflicts,
    "missing-routes": route_imputation.impute_routes,
    "onboard-load": onboard.estimate_load,
    "peak-hours": routes.peak_hours,
    "place-rank": flows.rank_places,
    "rider-segments": segments.segment_riders,
    "route-shapes": route_shapes.infer_route_shapes,
    "shared-riders": routes.shared_riders,
    "spend-quantiles": estimates.daily_spend_quantiles,
    "top-vehicles": vehicles.top_vehicles,
    "transfers": routes.count_transfers,
    "trip-matrix": flows.trip_matrix,
    "vehicle-days": vehicles.summarise_vehicle_days,
    "vehicle-routes": vehicles.route_history,
    "zones": cells.find_zones,
}

# Financial reports that take the filtered events and the period itself.
FARE_REPORTS = {
    "fare-caps": capping.price_caps,
    "settlement": settlement.settle_entities,
    "tariff-history": revenue.trace_tariffs,
    "top-ups": cards.follow_top_ups,
}

# Reports that take the card state snapshots for the period.
STATE_REPORTS = {
    "active-days": engagement.tally_active_days,
    "state-continuity": check_continuity,
}

# Audits that take a landing folder's raw rows and the lake.
LANDING_AUDITS = {
    "bad-rows": lambda bronze_df, lake: get_malformed_rows(bronze_df),
    "profile": lambda bronze_df, lake: raw_audits.profile_columns(bronze_df),
    "reconcile": lambda bronze_df, lake: raw_audits.reconcile_with_silver(
        bronze_df, lake.query(SILVER_EVENTS)
    ),
    "resent-files": lambda bronze_df, lake: raw_audits.find_resent_files(bronze_df),
}


def add_commands(subparsers: Commands) -> None:
    """Register the reporting subcommands."""
    report_parser = add_command(subparsers, "report", _report)
    report_names = sorted(
        [*PERIOD_REPORTS, *EVENT_REPORTS, *FARE_REPORTS, *STATE_REPORTS]
    )
    report_parser.add_argument(
        "name", choices=report_names, metavar="NAME", help="one of %(choices)s"
    )
    arguments.add_period(report_parser)

    audit_parser = add_command(subparsers, "audit-landing", _audit_landing)
    audit_parser.add_argument("name", choices=LANDING_AUDITS)
    arguments.add_landing(audit_parser)

    sql_parser = add_command(subparsers, "sql", _sql)
    sql_parser.add_argument("statement")
    arguments.add_landing(sql_parser, "--landing")

    preview_parser = add_command(subparsers, "preview-landing", _preview_landing)
    arguments.add_landing(preview_parser)
    for parser in (report_parser, audit_parser, sql_parser, preview_parser):
        arguments.add_output(parser)
    add_command(subparsers, "tables", _tables)


def _report(lake: Lake, args: Namespace) -> None:
    """Run a report for a date range."""
    period = get_period(args)
    if args.name in PERIOD_REPORTS:
        result_df = PERIOD_REPORTS[args.name](lake.query(SILVER_EVENTS), period)
    elif args.name in EVENT_REPORTS:
        result_df = EVENT_REPORTS[args.name](lake.read(SILVER_EVENTS, period))
    elif args.name in FARE_REPORTS:
        result_df = FARE_REPORTS[args.name](lake.read(SILVER_EVENTS, period), period)
    else:
        result_df = STATE_REPORTS[args.name](lake.read(CUMULATED_ACTIVITY, period))
    output_result(result_df, args)


def _audit_landing(lake: Lake, args: Namespace) -> None:
    """Audit landing files without loading them."""
    output_result(
        LANDING_AUDITS[args.name](get_landing_folder(lake, args).read(), lake), args
    )


def _sql(lake: Lake, args: Namespace) -> None:
    """Run a Spark SQL query over the stored tables, and over a landing folder as bronze_events."""
    output_result(lake.sql(args.statement, get_landing_folder(lake, args)), args)


def _preview_landing(lake: Lake, args: Namespace) -> None:
    """Show which date partitions each landing file would affect."""
    output_result(preview_landing(lake, get_landing_folder(lake, args)), args)


def _tables(lake: Lake, args: Namespace) -> None:
    """List the stored tables with their date ranges."""
    for table in lake.register(LAYOUTS.values()):
        dates = sorted(filter(None, table.dates()))
        date_summary = (
            f": {len(dates)} dates from {dates[0]} to {dates[-1]}" if dates else ""
        )
        print(
            f"{table.name}{date_summary}{' (half written)' if table.commits.unfinished() else ''}"
        )
