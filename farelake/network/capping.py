"""Revenue impact of daily and weekly fare caps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    trunc,
    when,
)

from farelake.dates import DateRange
from farelake.functions.aggregates import sums_of
from farelake.network.fares import MAX_FARE, EXCLUSION_COLUMNS, validate_travels


@dataclass(frozen=True)
class FareCap:
    """The maximum amount charged to a card per day and per week (Monday to Sunday)."""

    daily: int
    weekly: int


CANDIDATE_CAPS = (
    FareCap(6_000, 24_000),
    FareCap(8_000, 32_000),
    FareCap(10_000, 40_000),
)


def price_caps(
    events: DataFrame,
    period: DateRange,
    caps: Sequence[FareCap] = CANDIDATE_CAPS,
    *,
    max_fare: int = MAX_FARE,
    max_personal_travels: int = 20,
) -> DataFrame:
    """Estimate the capped cards and ``forgone`` revenue per week and cap, assuming demand is unchanged.

    Only travels that pass ``validate_travels`` are priced. The rest are reported in ``EXCLUSION_COLUMNS``, with
    misdated travels under a null week. A card with more than ``max_personal_travels`` in a day is treated as shared
    and is exempt from caps for that week. Its fares count as ``exempt_revenue``, as do fares without a card.
    All caps are evaluated in a single pass over the events.
    """
    card_id = col("serialtarjeta")
    spent = col("spent")
    is_valid = col("is_sound")
    week_start = when(
        period.covers("fecha_evento"), trunc("fecha_evento", "week")
    ).alias("week_start")
    weekly_card_totals = (
        validate_travels(events, period, max_fare)
        .withColumns(
            {
                "spent": when(is_valid, col("montoevento")),
                "travels": is_valid.cast("int"),
            }
        )
        .groupBy(card_id, "fecha_evento")
        .agg(*sums_of("spent", "travels", *EXCLUSION_COLUMNS))
        .groupBy(card_id, week_start)
        .agg(
            *sums_of("spent", *EXCLUSION_COLUMNS),
            (card_id.isNotNull() & (F.max("travels") > 0)).alias("is_card"),
            (card_id.isNotNull() & (F.max("travels") <= max_personal_travels)).alias(
                "is_personal"
            ),
            array(*(F.sum(least(spent, lit(cap.daily))) for cap in caps)).alias(
                "after_daily_caps"
            ),
        )
    )
    cap_savings = (
        struct(
            lit(cap.daily).alias("daily_cap"),
            lit(cap.weekly).alias("weekly_cap"),
            expr(
                f"IF(is_personal, spent - least(after_daily_caps[{index}], {cap.weekly}), 0) AS saved"
            ),
        )
        for index, cap in enumerate(caps)
    )
    return (
        weekly_card_totals.select("*", inline(array(*cap_savings)))
        .groupBy("week_start", "daily_cap", "weekly_cap")
        .agg(
            count_if("is_card").alias("cards"),
            count_if(col("saved") > 0).alias("capped_cards"),
            F.sum(spent).alias("revenue"),
            F.sum("saved").alias("forgone"),
            expr("count_if(is_card AND NOT is_personal) AS exempt_cards"),
            expr("sum(IF(is_personal, 0, spent)) AS exempt_revenue"),
            *sums_of(*EXCLUSION_COLUMNS),
        )
    )
