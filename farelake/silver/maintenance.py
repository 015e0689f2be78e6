"""Table maintenance: deduplication and small-file compaction."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64, zeroifnull

from farelake.events import EVENT_COLUMNS, SOURCE_PATH
from farelake.sources.lake import Lake
from farelake.sources.layouts import SILVER_EVENTS
from farelake.sources.table import ALL_DATES, DateFilter, Table

TARGET_FILE_BYTES = 256 * 2**20


def distinct_events(events: DataFrame) -> DataFrame:
    """Return one silver row per distinct event, summing ``copies`` and keeping the minimum ``source_path``."""
    # Put the timestamp first: Spark uses a sort-based aggregate here, and that column alone distinguishes most rows.
    group_keys = sorted(EVENT_COLUMNS, key=lambda name: name != "fechahoraevento")
    return events.groupBy(*group_keys).agg(
        F.min(SOURCE_PATH).alias(SOURCE_PATH), F.sum("copies").alias("copies")
    )


def deduplicate_silver(lake: Lake, dates: DateFilter = ALL_DATES) -> None:
    """Rewrite the selected date partitions of the silver table without duplicate events."""
    silver = lake.table(SILVER_EVENTS)
    silver.write(distinct_events(silver.read(dates)), replace=dates)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each date partition into files of about ``target_bytes``; return the number of partitions rewritten.

    Partitions whose file count would not decrease are skipped. Each output file is written by its
    own task, so a large partition is written in parallel.
    """
    partition_stats = table.footprints()
    target_counts = {
        day: ceil(stats.bytes / target_bytes) for day, stats in partition_stats.items()
    }
    compaction_plan = {
        day: count
        for day, count in target_counts.items()
        if count < partition_stats[day].files
    }
    if not compaction_plan:
        return 0

    date_column = table.layout.date_column
    dates, day = (
        (compaction_plan, col(date_column))
        if date_column
        else (ALL_DATES, lit(None).cast("date"))
    )
    df = table.read(dates).withColumn(
        "_file", _assign_file_number(day, compaction_plan)
    )
    table.write(
        df.repartitionById(sum(compaction_plan.values()), "_file"),
        replace=dates,
        rebalance=False,
    )
    return len(compaction_plan)


def summarise_dates(silver: DataFrame) -> DataFrame:
    """Return the row count, total amount, time range and file count per date of a stored silver table."""
    file_stats = silver.groupBy("fecha_evento", "_metadata.file_name").agg(
        F.count("*").alias("row_count"),
        F.sum("montoevento").alias("amount_sum"),
        F.min("fechahoraevento").alias("first_event"),
        F.max("fechahoraevento").alias("last_event"),
    )
    return file_stats.groupBy("fecha_evento").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.count("*").alias("data_files"),
    )


def _assign_file_number(
    day: Column, files_by_date: Mapping[date | None, int]
) -> Column:
    """Hash-distribute each date's rows across the range of file numbers reserved for that date."""
    dates = list(filter(None, files_by_date))
    counts = [files_by_date.get(day, 0) for day in (None, *dates)]
    index = zeroifnull(array_position(lit(dates).cast("array<date>"), day))
    # Hashing the source file and row index spreads even identical rows, and is deterministic across task retries.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    return (
        lit(list(accumulate(counts, initial=0)))[index]
        + pmod(row_hash, lit(counts)[index])
    ).cast("int")
