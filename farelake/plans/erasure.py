"""Erase the serial numbers of cards that have been dormant for longer than the retention period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from farelake.dates import DateRange, distinct_dates
from farelake.gold.daily import combine_daily
from farelake.session import checkpoint_to_parquet
from farelake.sources import layouts
from farelake.sources.lake import Lake
from farelake.sources.table import Table

# An erased card's rows are deleted from the cumulated table and from any of these tables that exist.
_AUXILIARY_TABLES = (
    layouts.CARRIED_STATE,
    layouts.RETIRED_STATE,
    layouts.RESTATEMENTS,
    layouts.DAILY_CHANGES,
)


@dataclass(frozen=True)
class ErasureResult:
    """Erasure summary: ``erased_rows`` per ``table_name`` and ``day``, and the folders awaiting cleanup.

    Jobs never delete data files, so serial numbers remain in the ``superseded`` folders until those are expired.
    """

    counts: DataFrame
    superseded: list[str]


def erase_dormant_cards(lake: Lake, today: date, retention_days: int) -> ErasureResult:
    """Erase cards with no events in the last ``retention_days`` from silver and the gold card tables.

    Totals are preserved: events are kept with a null serial number, and daily rows are merged into the null-card
    row for their date. Snapshot rows are deleted. Only files containing affected rows are rewritten, one table at a
    time, so an interrupted erasure is safe to rerun. Quarantine and streaming tables are not covered.
    """
    if retention_days < 1:
        raise ValueError("the retention period must be at least a day")
    silver = lake.table(layouts.SILVER_EVENTS)
    daily = lake.table(layouts.DAILY_ACTIVITY)
    recent_events = silver.read(DateRange.ending(today, retention_days))
    active_cards = checkpoint_to_parquet(
        recent_events.select("serialtarjeta").distinct()
    )

    card_layouts = [
        layouts.CUMULATED_ACTIVITY,
        *(table.layout for table in lake.register(_AUXILIARY_TABLES)),
    ]
    card_tables = [lake.table(layout) for layout in card_layouts]
    counts = [
        *(_delete_rows(table, active_cards) for table in card_tables),
        _anonymise_daily_activity(daily, active_cards),
        _anonymise_events(silver, active_cards),
    ]
    folders = [
        folder
        for table in (silver, daily, *card_tables)
        for folder in table.superseded_folders()
    ]
    return ErasureResult(reduce(DataFrame.union, counts), folders)


def _find_dormant_rows(
    table: Table, active_cards: DataFrame, card_col: str, *extra_cols: str
) -> DataFrame:
    card_keys = (
        table.read().select(card_col, *extra_cols).dropna(subset=card_col).distinct()
    )
    return checkpoint_to_parquet(
        card_keys.join(active_cards.toDF(card_col), card_col, "left_anti")
    )


def _count_erased_rows(table: Table, erased_rows: DataFrame) -> DataFrame:
    day = col(table.layout.date_column or "snapshot_date").alias("day")
    counts = erased_rows.groupBy(lit(table.layout.name).alias("table_name"), day).agg(
        count("*").alias("erased_rows")
    )
    return checkpoint_to_parquet(counts)


def _anonymise_events(silver: Table, active_cards: DataFrame) -> DataFrame:
    result = silver.find(_find_dormant_rows(silver, active_cards, "serialtarjeta"))
    counts = _count_erased_rows(silver, result.matching)
    silver.write(
        result.others.unionByName(
            result.matching.withColumn("serialtarjeta", lit(None))
        ),
        result.files,
    )
    return counts


def _anonymise_daily_activity(daily: Table, active_cards: DataFrame) -> DataFrame:
    dormant_keys = _find_dormant_rows(daily, active_cards, *layouts.CARD_DAY_KEY)
    null_card_keys = dormant_keys.withColumn("user_id", lit(None)).distinct()
    result = daily.find(
        dormant_keys.unionByName(null_card_keys),
        distinct_dates(dormant_keys, "snapshot_date"),
    )
    counts = _count_erased_rows(daily, result.matching.dropna(subset="user_id"))
    anonymised_rows = combine_daily(
        result.matching.withColumns({"user_id": lit(None), "is_active_today": lit(0)})
    )
    daily.write(result.others.unionByName(anonymised_rows), result.files)
    return counts


def _delete_rows(table: Table, active_cards: DataFrame) -> DataFrame:
    result = table.find(_find_dormant_rows(table, active_cards, "user_id"))
    counts = _count_erased_rows(table, result.matching)
    table.write(result.others, result.files, rebalance=False)
    return counts
