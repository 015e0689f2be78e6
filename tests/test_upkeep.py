"""After any change to silver, gold matches a full rebuild and unaffected data is not rewritten.

The corrupt field values are synthetic.
"""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake import Lake
from farelake.silver.load import load_bronze, load_landing_folder
from farelake.sources.layouts import (
    CUMULATED_ACTIVITY,
    DAILY_ACTIVITY,
    HOURLY_TRAVELS,
    SILVER_EVENTS,
)
from tests.lakes import list_data_files, reopen_lake
from tests.rows import jan, write_landing_files, make_raw_row

GOLD_TABLES = (HOURLY_TRAVELS, DAILY_ACTIVITY, CUMULATED_ACTIVITY)


def make_raw_travel(day: int, **fields) -> dict:
    return make_raw_row(f"{jan(day):%Y/%m/%d} 08:00:00.0", **fields)


def list_files_by_table(
    lake: Lake, day: object = "*", tables=GOLD_TABLES
) -> list[set[Path]]:
    return [list_data_files(lake.table(layout), day) for layout in tables]


def test_delete_scratch_rejects_folders_not_created_by_current_run(lake):
    folder = lake.table(SILVER_EVENTS).location
    with pytest.raises(PermissionError):
        reopen_lake(lake).storage.delete_scratch(folder)
