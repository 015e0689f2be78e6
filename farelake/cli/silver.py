"""Commands that load and maintain the silver table."""

from __future__ import annotations

from argparse import Namespace

from farelake.cli.arguments import (
    CommandFailed,
    Commands,
    add_command,
    add_landing,
    get_landing_folder,
)
from farelake.events import EVENT_COLUMNS
from farelake.silver.ledger import refused_files
from farelake.silver.load import (
    import_events,
    load_landing_folder,
    load_one_file,
    reload_files,
)
from farelake.silver.maintenance import TARGET_FILE_BYTES, compact, deduplicate_silver
from farelake.silver.repair import replay_quarantine
from farelake.silver.upsert import upsert_events
from farelake.sources.lake import Lake
from farelake.sources.layouts import FILE_LEDGER, LAYOUTS, to_ddl


def add_commands(subparsers: Commands) -> None:
    """Register the silver subcommands."""
    load_parser = add_command(subparsers, "load-silver", _load)
    add_landing(load_parser)
    load_parser.add_argument(
        "--file",
        metavar="PATH",
        help="load only this file, named by its path within the folder",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse every file that has a bad row"
    )

    reload_parser = add_command(subparsers, "reload-silver", _reload)
    add_landing(reload_parser)
    reload_parser.add_argument(
        "paths",
        nargs="+",
        metavar="PATH",
        help="a mended file, by its path within the folder",
    )

    add_landing(add_command(subparsers, "upsert-silver", _upsert))
    add_command(subparsers, "import-silver", _import).add_argument(
        "events", help="a Parquet file or folder"
    )
    add_command(subparsers, "replay-quarantine", _replay)
    add_command(subparsers, "dedupe-silver", _dedupe)

    compact_parser = add_command(subparsers, "compact", _compact)
    compact_parser.add_argument(
        "table", choices=LAYOUTS, metavar="TABLE", help="one of %(choices)s"
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to aim for"
    )


def _load(lake: Lake, args: Namespace) -> None:
    """Load the landing files that have not been ingested yet."""
    landing = get_landing_folder(lake, args)
    if args.file is None:
        load_landing_folder(lake, landing, strict=args.strict)
    else:
        load_one_file(lake, landing.read(), args.file, strict=args.strict)
    if args.strict and (rejected_count := refused_files(lake).count()):
        refused_files(lake).show(truncate=False)
        raise CommandFailed(
            f"{rejected_count} files are refused and the others loaded; {FILE_LEDGER.name} lists them all"
        )


def _reload(lake: Lake, args: Namespace) -> None:
    """Reload corrected files, replacing the rows loaded from their previous versions."""
    try:
        reload_files(lake, get_landing_folder(lake, args), args.paths)
    except FileNotFoundError as error:
        raise CommandFailed(error) from error


def _upsert(lake: Lake, args: Namespace) -> None:
    """Upsert a folder of corrections into silver, keeping one row per corrected event."""
    upsert_events(lake, get_landing_folder(lake, args).read())


def _import(lake: Lake, args: Namespace) -> None:
    """Append already-typed events from Parquet to silver."""
    import_events(
        lake, lake.spark.read.schema(to_ddl(EVENT_COLUMNS)).parquet(args.events)
    )


def _replay(lake: Lake, args: Namespace) -> None:
    """Move repairable rows from quarantine to silver."""
    if replay_quarantine(lake) is None:
        print("no quarantined row can be mended")


def _dedupe(lake: Lake, args: Namespace) -> None:
    """Deduplicate the events in silver."""
    deduplicate_silver(lake)


def _compact(lake: Lake, args: Namespace) -> None:
    """Compact the small files in each date partition of a table."""
    print("dates rewritten:", compact(lake.table(LAYOUTS[args.table]), args.file_bytes))
