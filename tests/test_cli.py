"""Tests for the CLI as invoked by a scheduler. The corrupt field values are synthetic."""

from __future__ import annotations

import inspect
from datetime import date

import pyarrow.parquet as pq
import pytest

from farelake.cli import reports
from tests.rows import create_arrow_table, write_landing_files, make_raw_row


def make_raw_travel(day, **fields):
    return make_raw_row(f"2022/01/{day:02} 08:00:00.0", **fields)


def write_export_file(path, columns, rows):
    pq.write_table(create_arrow_table(columns, rows), path)
    return path


def test_report_signatures_accept_cli_arguments():
    with_period = reports.PERIOD_REPORTS | reports.FARE_REPORTS
    without_period = reports.EVENT_REPORTS | reports.STATE_REPORTS
    for registry, arg_count in ((with_period, 2), (without_period, 1)):
        for report in registry.values():
            inspect.signature(report).bind(*[None] * arg_count)
