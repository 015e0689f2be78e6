"""Streaming jobs that maintain per-card metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    map_keys,
    sequence,
    transform,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from farelake.dates import MONTH_DAYS, WEEK_DAYS, DateRange
from farelake.events import select_travels
from farelake.gold.daily import merge_daily
from farelake.plans.load_window import INITIAL_LOAD_DATE
from farelake.sources.lake import Lake
from farelake.sources.layouts import LIVE_CARD_STATE, LIVE_DAILY_ACTIVITY
from farelake.sources.table import ALL_DATES
from farelake.streaming.runner import start_stream


def start_daily_activity(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of events into ``live.daily_activity``."""
    table = lake.table(LIVE_DAILY_ACTIVITY)
    travels = select_travels(events).select(
        "serialtarjeta",
        "fechahoraevento",
        "montoevento",
        "tipoevento",
        "tipotransporte",
        "fecha_evento",
    )
    return start_stream(
        travels,
        table,
        lambda batch, commit_key: merge_daily(table, batch, delivery=commit_key),
        every,
    )


def start_card_state(
    lake: Lake,
    events: DataFrame,
    every: str | None = None,
    since: date = INITIAL_LOAD_DATE,
    today: date | None = None,
) -> StreamingQuery:
    """Maintain each card's first travel date and last 30 days of spend in ``live.card_state``.

    The 30-day window ends on the card's latest travel, so the state is bounded and can be read as of
    any later date. Travels dated after ``today`` (default: the batch's processing date) come from a
    faulty clock and are dropped, since they would evict valid days from the window.

    A card's state is the aggregate of its rows, so each batch appends one delta row per card without rewriting data.
    Once delta rows outnumber compacted rows, the table is compacted to one row per card, at a constant amortized
    cost per row.
    """
    table = lake.table(LIVE_CARD_STATE)

    def update_state(batch: DataFrame, commit_key: str) -> None:
        valid_travels = batch.filter(
            DateRange(since, today or date.today()).covers("fecha_evento")
        )
        spend = valid_travels.selectExpr(
            "user_id",
            "fecha_evento first_date",
            "fecha_evento day",
            "montoevento amount",
        )
        table.write(
            _aggregate_card_state(spend).withColumn("is_folded", lit(False)),
            rebalance=False,
            key=commit_key,
        )
        counts = dict(table.read().groupBy("is_folded").count().collect())
        if counts.get(False, 0) > counts.get(True, 0):
            table.write(
                _merge_card_states(table.read()).withColumn("is_folded", lit(True)),
                ALL_DATES,
                rebalance=False,
            )

    travels = select_travels(events, "serialtarjeta").selectExpr(
        "serialtarjeta user_id", "fecha_evento", "montoevento"
    )
    return start_stream(travels, table, update_state, every)


def read_card_state(lake: Lake, as_of: date) -> DataFrame:
    """Return each card's activity flags and daily arrays on ``as_of``, which must not precede the latest travel."""
    days = sequence(
        lit(as_of),
        greatest("first_date", lit(DateRange.ending(as_of, MONTH_DAYS).start)),
    )
    daily_spend = transform(days, lambda day: try_element_at("spent_by_date", day))
    inactive_days = datediff(lit(as_of), array_max(map_keys("spent_by_date")))
    activity_windows = {
        "is_daily_active": 1,
        "is_weekly_active": WEEK_DAYS,
        "is_monthly_active": MONTH_DAYS,
    }
    return (
        _merge_card_states(lake.read(LIVE_CARD_STATE))
        .withColumn("spent", daily_spend)
        .select(
            "user_id",
            *(
                (inactive_days < window_days).cast("int").alias(flag)
                for flag, window_days in activity_windows.items()
            ),
            transform("spent", lambda amount: amount.isNotNull().cast("int")).alias(
                "activity_array"
            ),
            transform("spent", lambda amount: coalesce(amount, lit(0))).alias(
                "amount_spent_array"
            ),
        )
    )


def _merge_card_states(states: DataFrame) -> DataFrame:
    return _aggregate_card_state(
        states.select(
            "user_id", "first_date", explode("spent_by_date").alias("day", "amount")
        )
    )


def _aggregate_card_state(spend: DataFrame) -> DataFrame:
    """Aggregate rows of ``first_date``, ``day`` and ``amount`` into one state row per card."""
    is_recent = f"datediff(max(day), entry.day) < {MONTH_DAYS}"
    return (
        spend.groupBy("user_id", "day")
        .agg(
            F.min("first_date").alias("first_date"),
            zeroifnull(F.sum("amount")).alias("amount"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_date").alias("first_date"),
            expr(
                f"map_from_entries(filter(collect_list(struct(day, amount)), entry -> {is_recent})) spent_by_date"
            ),
        )
    )
