"""Revenue settlement between the operating companies involved in each journey."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, when, zeroifnull

from farelake.dates import DateRange
from farelake.events import TRANSFER_TIME
from farelake.functions.aggregates import sums_of
from farelake.network.fares import MAX_FARE, EXCLUSION_COLUMNS, validate_travels
from farelake.operators.spells import assign_session_numbers, build_partial_sessions
from farelake.session import bounded_tasks, checkpoint_to_parquet

_METRIC_COLUMNS = [
    "journeys",
    "shared_journeys",
    "overlong_journeys",
    "unlinked_travels",
    "boardings",
    "collected",
    "earned",
]

# Columns that must be non-null to link a travel to a journey.
_JOURNEY_LINK_COLUMNS = ["serialtarjeta", "fechahoraevento", "identidad"]


def settle_entities(
    events: DataFrame,
    period: DateRange,
    gap: timedelta = TRANSFER_TIME,
    *,
    max_fare: int = MAX_FARE,
    max_boardings: int = 4,
) -> DataFrame:
    """Compute the fares ``collected`` and ``earned`` by each entity per month, and the ``balance`` due to it.

    A journey's fares are pooled and allocated pro rata by boardings, in whole currency units, so each month's
    balances sum to exactly 0. A journey is attributed to the month in which it started. Fares are not reallocated
    for ``unlinked_travels`` (null card, timestamp or entity) or ``overlong_journeys`` (more than ``max_boardings``
    boardings, which indicates a shared card). Travels that fail ``validate_travels`` are excluded from settlement
    and reported in ``EXCLUSION_COLUMNS``, with misdated travels under a null month.
    """
    month_start = when(
        period.covers("fecha_evento"), trunc("fecha_evento", "month")
    ).alias("month_start")
    travels = validate_travels(events, period, max_fare).select(
        month_start,
        *_JOURNEY_LINK_COLUMNS,
        "montoevento",
        "is_sound",
        *EXCLUSION_COLUMNS,
    )
    with bounded_tasks(events.sparkSession, events.count()):
        return checkpoint_to_parquet(
            _compute_settlement(checkpoint_to_parquet(travels), gap, max_boardings)
        )


def _compute_settlement(
    travels: DataFrame, gap: timedelta, max_boardings: int
) -> DataFrame:
    is_linked = expr(
        " AND ".join(
            ["is_sound", *(f"{name} IS NOT NULL" for name in _JOURNEY_LINK_COLUMNS)]
        )
    )

    journeys = allocate_journey_revenue(
        travels.filter(is_linked), gap, max_boardings
    ).withColumns(
        {
            "month_start": trunc(col("started_at").cast("date"), "month"),
            "journeys": lit(1),
            "shared_journeys": col("is_shared").cast("int"),
            "overlong_journeys": col("is_overlong").cast("int"),
        }
    )
    unlinked_flag = (col("is_sound") & ~is_linked).cast("int")
    unlinked_fare = unlinked_flag * col("montoevento")
    unlinked_or_excluded = travels.filter(~is_linked | (col("repeated_rows") > 0))
    unlinked_or_excluded = unlinked_or_excluded.withColumns(
        {
            "unlinked_travels": unlinked_flag,
            "boardings": unlinked_flag,
            "collected": unlinked_fare,
            "earned": unlinked_fare,
        }
    )
    return (
        journeys.unionByName(unlinked_or_excluded, allowMissingColumns=True)
        .groupBy("month_start", "identidad")
        .agg(*sums_of(*_METRIC_COLUMNS, *EXCLUSION_COLUMNS))
        .selectExpr(
            "month_start",
            "identidad",
            *_METRIC_COLUMNS,
            "earned - collected AS balance",
            *EXCLUSION_COLUMNS,
        )
    )


def allocate_journey_revenue(
    travels: DataFrame, gap: timedelta, max_boardings: int
) -> DataFrame:
    """Return the collected and earned revenue, with one row per journey and participating entity."""
    entity_totals = (
        assign_session_numbers(
            build_partial_sessions(travels, ["serialtarjeta", "identidad"], gap),
            ["serialtarjeta"],
            gap,
        )
        .groupBy("serialtarjeta", "spell_no", "identidad")
        .agg(
            F.min("first_boarding").alias("started_at"),
            F.sum("travels").alias("boardings"),
            zeroifnull(F.sum("revenue")).alias("collected"),
        )
    )
    cumulative_window = Window.partitionBy("serialtarjeta", "spell_no").orderBy(
        "identidad"
    )
    journey_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_journey_totals = entity_totals.withColumns(
        {
            "started_at": F.min("started_at").over(journey_window),
            "pool": F.sum("collected").over(journey_window),
            "legs": F.sum("boardings").over(journey_window),
            "legs_so_far": F.sum("boardings").over(cumulative_window),
        }
    )
    # Truncate the cumulative share to whole units, rather than each entity's share, to avoid a rounding remainder.
    share_expr = (
        "pool * legs_so_far div legs - pool * (legs_so_far - boardings) div legs"
    )
    return (
        with_journey_totals.withColumn("is_overlong", col("legs") > max_boardings)
        .withColumn("is_shared", ~col("is_overlong") & (col("boardings") < col("legs")))
        .withColumn("earned", expr(f"IF(is_shared, {share_expr}, collected)"))
        .drop("pool", "legs", "legs_so_far")
    )
