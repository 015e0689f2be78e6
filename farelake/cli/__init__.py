"""Load, maintain and query a lake of fare-card events."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from farelake.cli import gold, reports, silver, streams
from farelake.cli.arguments import CommandFailed, key_and_value
from farelake.session import build_session
from farelake.sources.lake import Lake, MissingTableError, UnfinishedWriteError
from farelake.sources.storage import Storage

logger = logging.getLogger("farelake")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="farelake", description=__doc__)
    repeatable_kwargs = {"action": "append", "type": key_and_value, "default": []}
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the root folder of the lake"
    )
    parser.add_argument(
        "--location",
        metavar="NAME=FOLDER",
        help="keep a table or namespace elsewhere",
        **repeatable_kwargs,
    )
    parser.add_argument(
        "--prefix", default="", help="put this before the namespaces in Spark's catalog"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable_kwargs
    )
    parser.add_argument(
        "--renames-at-once",
        type=int,
        default=8,
        help="raise this on an object store (default: 8)",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (silver, gold, streams, reports):
        module.add_commands(subparsers)
    return parser
