"""Per-card metrics. Events are pre-aggregated by day or time slot to bound the number of rows per card."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    median,
    when,
    zeroifnull,
)

from farelake.dates import DateRange
from farelake.events import (
    EVENT_COLUMNS,
    REFUND,
    TOP_UP,
    TRANSFER_TIME,
    TRAVEL,
    select_travels,
)
from farelake.functions.aggregates import most_frequent
from farelake.network.fares import MAX_FARE
from farelake.operators.spells import merge_partial_sessions, build_partial_sessions
from farelake.session import bounded_tasks, checkpoint_to_parquet


def median_travel_hours(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute each card's exact median first and last travel hour across its active days in ``period``."""
    hour = F.hour("fechahoraevento")
    return (
        select_travels(events, "serialtarjeta", "fechahoraevento", period=period)
        .groupBy(col("serialtarjeta").alias("user_id"), "fecha_evento")
        .agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"))
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("active_days"),
            median("first_hour").alias("median_first_hour"),
            median("last_hour").alias("median_last_hour"),
        )
    )


def profile_cards(events: DataFrame) -> DataFrame:
    """Compute each card's recency, frequency, spend, longest streak of travel days and most frequent route."""
    travels = select_travels(events, "serialtarjeta", "fecha_evento").withColumnRenamed(
        "serialtarjeta", "user_id"
    )
    daily_totals = travels.groupBy("user_id", "fecha_evento").agg(
        count("*").alias("travels"), F.sum("montoevento").alias("amount_spent")
    )
    card_window = Window.partitionBy("user_id").orderBy("fecha_evento")
    is_consecutive_day = datediff(
        "fecha_evento", lag("fecha_evento").over(card_window)
    ).eqNullSafe(1)
    lifetime_stats = (
        daily_totals.withColumn(
            "streak_start", when(~is_consecutive_day, col("fecha_evento"))
        )
        .withColumn(
            "streak",
            datediff("fecha_evento", F.max("streak_start").over(card_window)) + 1,
        )
        .groupBy("user_id")
        .agg(
            F.min("fecha_evento").alias("first_date"),
            F.max("fecha_evento").alias("last_date"),
            count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.sum("travels").alias("travels"),
            F.sum("amount_spent").alias("amount_spent"),
        )
    )
    top_routes = (
        travels.filter("idrutaestacion IS NOT NULL")
        .groupBy("user_id", "idrutaestacion")
        .count()
        .groupBy("user_id")
        .agg(most_frequent("idrutaestacion", "count").alias("usual_route"))
    )
    return lifetime_stats.join(top_routes, "user_id", "left")


def keep_ledger(events: DataFrame) -> DataFrame:
    """Compute each card's daily top-ups, fares, refunds and running balance from deduplicated events."""
    event_types = {"topped_up": TOP_UP, "spent": TRAVEL, "refunded": REFUND}
    sums = (
        expr(f"sum(IF(tipoevento = {code}, nvl(montoevento, 0), 0)) {name}")
        for name, code in event_types.items()
    )
    daily_totals = (
        events.select(*EVENT_COLUMNS)
        .filter("serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL")
        .filter(col("tipoevento").isin(*event_types.values()))
        .distinct()
        .groupBy(col("serialtarjeta").alias("user_id"), "fecha_evento")
        .agg(*sums)
    )
    net_change = col("topped_up") - col("spent") + col("refunded")
    return daily_totals.withColumn(
        "balance",
        F.sum(net_change).over(Window.partitionBy("user_id").orderBy("fecha_evento")),
    )


def follow_top_ups(
    events: DataFrame,
    period: DateRange,
    *,
    max_fare: int = MAX_FARE,
    max_top_up: int = 1_000_000,
) -> DataFrame:
    """For each card and top-up date, return the date the credit was depleted or the amount still ``unspent``.

    Fares, net of refunds, consume credit in FIFO order. The opening balance is unknown, so it is estimated as the
    minimum that keeps the card's balance non-negative. Rows dated outside ``period``, or with an amount that is
    negative or above its limit, are excluded from the ledger and counted per card in ``doubtful_rows``.
    """
    max_amount = when(col("tipoevento") == TOP_UP, max_top_up).otherwise(max_fare)
    is_valid = period.covers("fecha_evento").eqNullSafe(True) & zeroifnull(
        "montoevento"
    ).between(0, max_amount)
    invalid_events = events.filter(
        col("tipoevento").isin(TOP_UP, TRAVEL, REFUND) & ~is_valid
    )
    invalid_counts = invalid_events.groupBy(col("serialtarjeta").alias("user_id")).agg(
        count("*").alias("doubtful_rows")
    )

    running_window = Window.partitionBy("user_id").orderBy("fecha_evento")
    lifetime_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening_balance = greatest(-F.min("balance").over(lifetime_window), lit(0))
    ledger = keep_ledger(events.filter(is_valid)).withColumns(
        {
            "paid_in": opening_balance + F.sum("topped_up").over(running_window),
            "used": F.sum(col("spent") - col("refunded")).over(running_window),
        }
    )
    # Unpivot both running totals to sort them together. A top-up is depleted once `used` first exceeds its `paid_in`.
    unpivoted = ledger.selectExpr(
        "*", "stack(2, used, false, paid_in, true) AS (level, is_top_up)"
    )
    level_desc_window = Window.partitionBy("user_id").orderBy(
        desc("level"), "is_top_up"
    )
    depletion_date = F.min(when(~col("is_top_up"), col("fecha_evento"))).over(
        level_desc_window
    )
    unspent = col("paid_in") - F.max("used").over(Window.partitionBy("user_id"))
    return (
        unpivoted.withColumns(
            {
                "used_up_on": depletion_date,
                "unspent": least(greatest(unspent, lit(0)), "topped_up"),
            }
        )
        .filter("is_top_up AND topped_up > 0")
        .select(
            "user_id",
            col("fecha_evento").alias("topped_up_on"),
            "topped_up",
            "used_up_on",
            "unspent",
        )
        .join(invalid_counts, "user_id", "left")
        .fillna(0, "doubtful_rows")
    )


def chain_journeys(events: DataFrame, gap: timedelta = TRANSFER_TIME) -> DataFrame:
    """Sessionise each card's boardings into journeys, with at most ``gap`` between consecutive boardings."""
    travels = select_travels(events, "serialtarjeta", "fechahoraevento")
    partial_sessions = build_partial_sessions(
        travels, ["serialtarjeta", "idrutaestacion"], gap
    )
    journeys = merge_partial_sessions(
        partial_sessions,
        ["serialtarjeta"],
        gap,
        count_distinct("idrutaestacion").alias("routes"),
    )
    with bounded_tasks(events.sparkSession, events.count()):
        journeys = checkpoint_to_parquet(journeys)
    return journeys.selectExpr(
        "serialtarjeta AS user_id",
        "spell_no AS journey_no",
        "first_boarding AS started_at",
        "last_boarding AS last_boarding_at",
        "travels AS boardings",
        "routes",
        "revenue AS amount_spent",
    )
