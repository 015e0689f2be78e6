"""Daily activity table: one row per card and travel date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from farelake.dates import DateRange
from farelake.events import (
    AIR_CONDITIONED_BUS,
    INTERNAL_BUS,
    NORMAL_BUS,
    select_travels,
)
from farelake.plans.load_window import RunOptions
from farelake.sources.lake import Lake
from farelake.sources.layouts import (
    CARD_DAY_KEY,
    DAILY_ACTIVITY,
    DAILY_CHANGES,
    DAILY_COLUMNS,
)
from farelake.sources.table import Table

logger = logging.getLogger(__name__)

_BUS_COUNTS = {
    "num_internal_bus": INTERNAL_BUS,
    "num_normal_bus": NORMAL_BUS,
    "num_ac_bus": AIR_CONDITIONED_BUS,
}


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate travel events by card and date. Travels with a null card ID form one inactive row per date."""
    hour = F.hour("fechahoraevento").cast("bigint")
    return (
        select_travels(events)
        .groupBy(
            col("serialtarjeta").alias("user_id"),
            col("fecha_evento").alias("snapshot_date"),
        )
        .agg(
            count("*").alias("num_travels"),
            F.sum("montoevento").alias("amount_spent"),
            *(
                count_if(col("tipotransporte") == code).alias(name)
                for name, code in _BUS_COUNTS.items()
            ),
            F.min(hour).alias("first_travel_hour"),
            F.max(hour).alias("last_travel_hour"),
        )
        .withColumn("is_active_today", col("user_id").isNotNull().cast("int"))
        .selectExpr(*DAILY_COLUMNS)
    )


def combine_daily(rows: DataFrame) -> DataFrame:
    """Merge partial daily aggregates of disjoint event sets into one row per card and date."""
    return rows.groupBy(*CARD_DAY_KEY).agg(
        F.max("is_active_today").alias("is_active_today"),
        *(
            F.sum(name).alias(name)
            for name in ("num_travels", "amount_spent", *_BUS_COUNTS)
        ),
        F.min("first_travel_hour").alias("first_travel_hour"),
        F.max("last_travel_hour").alias("last_travel_hour"),
    )


def load_daily(lake: Lake, events: DataFrame, options: RunOptions) -> date:
    """Load a single day of activity and return its date.

    A day without travels writes no rows, so the next incremental run retries the same date.
    Use ``backfill_daily`` to advance past such days.
    """
    table = lake.table(DAILY_ACTIVITY)
    load_date = options.day(table.last_date())
    daily_df = daily_activity(events.filter(col("fecha_evento") == load_date))
    if not table.write(
        daily_df, replace=[load_date] if options.replace else (), rebalance=False
    ):
        logger.warning(
            "no travels on %s: incremental runs will not get past it without a backfill",
            load_date,
        )
    return load_date


def backfill_daily(lake: Lake, events: DataFrame, period: DateRange) -> list[date]:
    """Backfill ``period`` in a single job, overwriting existing rows for those dates."""
    daily_df = daily_activity(select_travels(events, period=period))
    return lake.table(DAILY_ACTIVITY).write(daily_df, replace=period)


def restate_daily(
    lake: Lake, events: DataFrame, dates: list[date], run_no: int
) -> None:
    """Recompute ``dates`` from ``events`` and record changed card-days in the change log under ``run_no``.

    Unlike ``merge_daily``, this rereads the events for those dates, but it handles deleted travels and is idempotent.
    """
    table = lake.table(DAILY_ACTIVITY)
    change_log = lake.table(DAILY_CHANGES)
    if dates:
        staged = table.stage(
            daily_activity(events.filter(col("fecha_evento").isin(dates))),
            replace=dates,
        )
        changes_df = _find_changed_rows(
            table.read(dates), table.read_staged(staged)
        ).withColumn("run_no", lit(run_no))
        table.commits.commit([staged, change_log.stage(changes_df, rebalance=False)])


def merge_daily(table: Table, new_events: DataFrame, delivery: str) -> None:
    """Aggregate previously unprocessed events and upsert them into a daily table.

    The new aggregates are combined with existing rows by card and date, without rereading earlier
    events. ``delivery`` is the batch's idempotency key: a delivery that is already merged is skipped.
    """
    if not table.commits.is_done(delivery):
        daily_df = daily_activity(select_travels(new_events, "fecha_evento"))
        table.commits.commit(
            [table.stage_merge(daily_df, CARD_DAY_KEY, combine_daily)], delivery
        )


def _find_changed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the card-days that were inserted, deleted or updated in any column, with before and after totals."""
    value_columns = [name for name in DAILY_COLUMNS if name not in CARD_DAY_KEY]
    old_df, new_df = (
        df.withColumnsRenamed({name: f"{name}_{suffix}" for name in value_columns})
        for suffix, df in (("before", before_df), ("after", after_df))
    )
    union_df = old_df.unionByName(new_df, allowMissingColumns=True)
    paired_df = union_df.groupBy(*CARD_DAY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in union_df.columns
            if name not in CARD_DAY_KEY
        )
    )
    totals = (
        zeroifnull(f"{column}_{suffix}").alias(f"{name}_{suffix}")
        for name, column in (("travels", "num_travels"), ("amount", "amount_spent"))
        for suffix in ("before", "after")
    )
    return paired_df.filter(
        " OR ".join(f"NOT {name}_before <=> {name}_after" for name in value_columns)
    ).select(*CARD_DAY_KEY, *totals)
