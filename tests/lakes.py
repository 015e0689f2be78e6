"""Helpers for inspecting a lake's data files and injecting failures during commits."""

from __future__ import annotations

import shutil
from itertools import count
from pathlib import Path

from farelake import Lake
from farelake.sources.layouts import LAYOUTS, Layout
from farelake.sources.storage import Storage
from farelake.sources.table import Table


class Stopped(Exception):
    """Raised to simulate an application crash."""


def reopen_lake(lake: Lake, *layouts: Layout) -> Lake:
    """Simulate a restart by dropping the lake's tables from the catalog and reopening it."""
    for name in (lake.prefix + layout.name for layout in layouts or LAYOUTS.values()):
        if lake.spark.catalog.tableExists(name):
            lake.spark.sql(f"DROP TABLE {name}")
    return Lake(lake.spark, lake.root, prefix=lake.prefix)


def fail_after_renames(lake: Lake, max_renames: int, *, copying: bool = False) -> Lake:
    """Return the same lake with storage that raises ``Stopped`` after ``max_renames`` successful renames.

    With ``copying``, simulate a non-atomic object store rename: the failing rename copies one file and deletes nothing.
    """
    rename_counter = count(1)

    class FailingStorage(Storage):
        def move(self, source: str, target: str) -> None:
            if next(rename_counter) > max_renames:
                if copying:
                    _copy_first_file(
                        *(
                            Path(location.removeprefix("file:"))
                            for location in (source, target)
                        )
                    )
                raise Stopped
            super().move(source, target)

    return Lake(
        lake.spark, lake.root, prefix=lake.prefix, storage=FailingStorage(lake.spark)
    )


def _copy_first_file(source: Path, target: Path) -> None:
    if source.is_dir():
        target.mkdir()
        source = min(source.glob("*.parquet"))
    shutil.copy(source, target)


def list_data_files(table: Table, day: object = "*") -> set[Path]:
    """Return the table's published data files for one date partition, or for all partitions by default."""
    partition_dir = (
        f"{table.layout.date_column}={day}/" if table.layout.date_column else ""
    )
    return set(
        Path(table.location.removeprefix("file:")).glob(f"{partition_dir}*.parquet")
    )
