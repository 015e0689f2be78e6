"""Shared CLI argument groups and the helpers that read their parsed values."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from farelake.dates import DateRange
from farelake.plans.load_window import INITIAL_LOAD_DATE, RunOptions
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder


class CommandFailed(RuntimeError):
    """Raised with a user-facing message when a command cannot continue."""


class Commands(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs) -> ArgumentParser: ...


def add_command(
    subparsers: Commands, name: str, handler: Callable[[Lake, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand that calls ``handler``, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``key=value`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", 1)
    return key, value


def add_date(
    parser: ArgumentParser, flag: str, help_text: str, default: date | None = None
) -> None:
    """Add an optional ISO date argument."""
    help_text += " (default: %(default)s)" if default else ""
    parser.add_argument(
        flag, type=date.fromisoformat, default=default, metavar="DATE", help=help_text
    )


def add_history(parser: ArgumentParser) -> None:
    """Add the ``--initial-load-date`` argument."""
    add_date(
        parser,
        "--initial-load-date",
        "the date on which history begins",
        INITIAL_LOAD_DATE,
    )


def add_period(parser: ArgumentParser) -> None:
    """Add the date range arguments read by ``get_period``."""
    add_date(parser, "--start-date", "the first date", INITIAL_LOAD_DATE)
    add_date(parser, "--end-date", "the last date", date.today())


def get_period(args: Namespace) -> DateRange:
    """Return the date range to process."""
    return DateRange(args.start_date, args.end_date)


def add_run_variables(parser: ArgumentParser) -> None:
    """Add the arguments read by ``get_run_options``."""
    parser.add_argument(
        "--custom-range",
        action="store_true",
        help="load --start-date through --end-date",
    )
    add_date(parser, "--start-date", "the first date of a custom range")
    add_date(
        parser, "--end-date", "the last date of a custom range or of --process-all"
    )
    add_date(parser, "--reprocess-date", "load this date again")
    parser.add_argument(
        "--process-all", action="store_true", help="load from the beginning of history"
    )
    parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the loaded dates instead of appending",
    )
    add_date(parser, "--today", "the date that no run goes past", date.today())
    add_history(parser)


def get_run_options(args: Namespace) -> RunOptions:
    """Build the options for a gold run from the parsed arguments."""
    try:
        return RunOptions(
            **{field.name: getattr(args, field.name) for field in fields(RunOptions)}
        )
    except ValueError as error:
        raise CommandFailed(error) from error


def add_landing(parser: ArgumentParser, name: str = "landing") -> None:
    """Add the arguments read by ``get_landing_folder``. Use the name ``--landing`` to make the folder optional."""
    parser.add_argument(name, help="the folder of delimited text files")
    parser.add_argument(
        "--delimiter", default=",", help="what separates the fields (default: a comma)"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )


def get_landing_folder(lake: Lake, args: Namespace) -> LandingFolder | None:
    """Return the landing folder, or ``None`` if it was not specified."""
    return (
        None
        if args.landing is None
        else LandingFolder(lake.spark, args.landing, args.delimiter, args.multiline)
    )


def add_output(parser: ArgumentParser) -> None:
    """Add the arguments read by ``output_result``."""
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet to this new folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print otherwise (default: 50)",
    )


def output_result(result_df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if ``--output`` is set; otherwise print its first rows."""
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
