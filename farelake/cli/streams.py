"""Commands that run a streaming job, either continuously or until all available files are processed."""

from __future__ import annotations

from argparse import Namespace

from farelake.cli.arguments import (
    Commands,
    add_command,
    add_landing,
    get_landing_folder,
)
from farelake.sources.lake import Lake
from farelake.streaming import cards, ingest, monitors, refunds, vehicles
from farelake.streaming.runner import read_event_stream

EVENT_STREAMS = {
    "hourly-travels": vehicles.start_hourly_travels,
    "vehicle-spells": vehicles.start_vehicle_spells,
    "daily-activity": cards.start_daily_activity,
    "card-state": cards.start_card_state,
    "distinct-events": ingest.start_event_dedupe,
    "route-load": monitors.start_route_load,
    "travel-faults": monitors.start_quality_monitor,
    "refund-matches": refunds.start_refund_matching,
}


def add_commands(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    silver_parser = add_command(subparsers, "stream-silver", _stream_silver)
    add_landing(silver_parser)
    events_parser = add_command(subparsers, "stream", _stream_events)
    events_parser.add_argument("job", choices=EVENT_STREAMS)
    events_parser.add_argument(
        "events",
        help="a folder to which Parquet files of typed events are only ever added",
    )
    for parser in (silver_parser, events_parser):
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "5 minutes", say',
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=1000, help="(default: %(default)s)"
        )


def _stream_silver(lake: Lake, args: Namespace) -> None:
    """Load landing files into silver as they arrive."""
    bronze_df = get_landing_folder(lake, args).read_stream(args.files_per_batch)
    ingest.start_silver_ingest(lake, bronze_df, args.every).awaitTermination()


def _stream_events(lake: Lake, args: Namespace) -> None:
    """Incrementally update one of the live tables from a stream of typed events."""
    events_df = read_event_stream(lake.spark, args.events, args.files_per_batch)
    EVENT_STREAMS[args.job](lake, events_df, args.every).awaitTermination()
