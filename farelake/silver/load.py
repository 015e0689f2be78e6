"""Exactly-once ingestion of landing files into the silver table.

A run stages its events, quarantined rows and file ledger entries, then commits all three
atomically. A file is therefore in the ledger if and only if its rows are in the tables, and an
interrupted run is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from farelake.events import SOURCE_PATH
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet
from farelake.silver import ledger
from farelake.silver.conform import is_valid_row, get_malformed_rows, silver_columns
from farelake.silver.ledger import commit_run, not_yet_loaded, open_silver, tally_files
from farelake.sources.commits import StagedChange
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder
from farelake.sources.layouts import BRONZE_COLUMNS, FILE_LEDGER, SILVER_EVENTS
from farelake.sources.table import Table

logger = logging.getLogger(__name__)

FILES_PER_RUN = 10_000


def load_landing_folder(
    lake: Lake,
    landing: LandingFolder,
    *,
    strict: bool = False,
    files_per_run: int = FILES_PER_RUN,
) -> list[int]:
    """Load the folder's new files in batches and return the run numbers.

    The folder is listed once, and files already in the ledger are not opened.
    """
    open_silver(lake)
    entries = (
        row.entry
        for row in not_yet_loaded(lake, landing.list_files()).toLocalIterator()
    )
    return [
        commit_load_run(lake, landing.read(batch), strict=strict)
        for batch in batched(entries, files_per_run)
    ]


def load_bronze(
    lake: Lake, bronze: DataFrame, *, strict: bool = False, run_no: int | None = None
) -> int | None:
    """Load raw rows from new files. Return the run number, or None if there are no new files."""
    open_silver(lake)
    if not_yet_loaded(lake, bronze.select(SOURCE_PATH).distinct()).isEmpty():
        logger.info("no new files")
        return None
    return commit_load_run(
        lake, not_yet_loaded(lake, bronze), strict=strict, run_no=run_no
    )


def load_new_files(lake: Lake, source: LandingFolder | DataFrame) -> None:
    """Load new files from a landing folder or a DataFrame of raw rows."""
    if isinstance(source, LandingFolder):
        load_landing_folder(lake, source)
    else:
        load_bronze(lake, source)


def load_one_file(
    lake: Lake, bronze: DataFrame, path: str, *, strict: bool = False
) -> int | None:
    """Load the file whose ``source_path`` equals ``path``, matching special characters literally."""
    return load_bronze(
        lake, bronze.filter(col(SOURCE_PATH) == lit(path)), strict=strict
    )


def commit_load_run(
    lake: Lake,
    bronze: DataFrame,
    *,
    strict: bool = False,
    run_no: int | None = None,
    status: str = ledger.LOADED,
    key: str | None = None,
) -> int:
    """Commit raw rows as one run and return its number: ``run_no`` if given, otherwise the next in the ledger.

    Invalid rows are quarantined. With ``strict``, a file containing any invalid row is rejected entirely:
    it adds no rows to either table, and the ledger records its invalid row count.
    """
    silver, quarantine = open_silver(lake)
    if strict:
        bad_rows = checkpoint_to_parquet(get_malformed_rows(bronze).select(SOURCE_PATH))
        clean_file_rows = lookup_join(
            bronze, bad_rows.distinct(), [SOURCE_PATH], "left_anti"
        )
        staged_events = silver.stage(clean_file_rows.select(*silver_columns()))
        quarantine_changes = []
    else:
        staged_events, bad_rows = _stage_valid_rows(silver, bronze)
        quarantine_changes = [
            quarantine.stage(get_malformed_rows(bad_rows), rebalance=False)
        ]

    file_status = when(lit(strict) & (col("bad_rows") > 0), ledger.REFUSED).otherwise(
        status
    )
    file_stats = tally_files(silver.read_staged(staged_events), bad_rows)
    return commit_run(
        lake, [staged_events, *quarantine_changes], file_stats, file_status, run_no, key
    )


def reload_files(
    lake: Lake, landing: LandingFolder, paths: Collection[str]
) -> int | None:
    """Reload files that were corrected in place. Return the run number, or None if ``paths`` is empty.

    Their current contents replace all rows from their earlier versions in both silver and the quarantine,
    so reloading is idempotent. An emptied file has its rows deleted; a missing file raises an error.
    """
    silver, quarantine = open_silver(lake)
    if not paths:
        return None
    paths_df = lake.spark.range(1, numPartitions=1).select(
        explode(lit(sorted(paths))).alias(SOURCE_PATH)
    )
    staged_events, bad_rows = _stage_valid_rows(
        silver, landing.read(landing.entries_of(paths))
    )

    loaded_dates = ledger.listed_dates(
        lake.read(FILE_LEDGER).join(paths_df, SOURCE_PATH, "left_semi"), "dates"
    )
    old_events = silver.find(paths_df, {None, *loaded_dates})
    old_bad_rows = quarantine.find(paths_df)
    changes = [
        staged_events,
        silver.stage(old_events.others, replace=old_events.files),
        quarantine.stage(
            old_bad_rows.others.unionByName(get_malformed_rows(bad_rows)),
            replace=old_bad_rows.files,
        ),
    ]
    new_events = silver.read_staged(staged_events)
    file_stats = tally_files(
        new_events, bad_rows, changed=new_events.unionByName(old_events.matching)
    )
    file_stats = paths_df.distinct().join(file_stats, SOURCE_PATH, "left").fillna(0)
    return commit_run(lake, changes, file_stats, ledger.RELOADED)


def import_events(lake: Lake, events: DataFrame) -> Table:
    """Append already typed events, such as history exported from a legacy system.

    No run is recorded, so existing gold partitions must be backfilled to include these events.
    """
    silver = lake.table(SILVER_EVENTS)
    silver.write(events.withColumns({SOURCE_PATH: lit(None), "copies": lit(1)}))
    return silver


def _stage_valid_rows(
    silver: Table, bronze: DataFrame
) -> tuple[StagedChange, DataFrame]:
    """Stage the valid rows and return the invalid rows unchanged, in a single pass over ``bronze``."""
    raw_fields = when(~is_valid_row(), array(*BRONZE_COLUMNS)).alias("raw_fields")
    change, rejected = silver.stage_accepted(
        bronze.select(*silver_columns(), raw_fields), "raw_fields"
    )
    return change, rejected.selectExpr(
        *(f"raw_fields[{index}] {name}" for index, name in enumerate(BRONZE_COLUMNS))
    )
