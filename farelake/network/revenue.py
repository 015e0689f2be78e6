"""Fare statements, observed tariff history and fare deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    grouping_id,
    lag,
    last,
    lit,
    trunc,
    try_divide,
    when,
)

from farelake.dates import DateRange
from farelake.events import select_travels
from farelake.functions.aggregates import most_frequent, sums_of
from farelake.network.fares import MAX_FARE, EXCLUSION_COLUMNS, validate_travels
from farelake.operators.spells import build_validity_periods
from farelake.session import checkpoint_to_parquet

_STATEMENT_DIMENSIONS = ["month_start", "identidad", "tipotransporte", "producto"]

# Columns that determine the fare of a travel.
TARIFF_KEY = ["fecha_evento", "producto", "tipotransporte"]


def fare_statement(events: DataFrame) -> DataFrame:
    """Aggregate travels, revenue and exact distinct cards by month, entity, bus type and product, with subtotals.

    ``level`` is the number of dimensions that a row is grouped by. Travels are pre-aggregated per card
    because the rollup replicates each input row once per level.
    """
    card_totals = (
        select_travels(events)
        .withColumn("month_start", trunc("fecha_evento", "month"))
        .groupBy(*_STATEMENT_DIMENSIONS, "serialtarjeta")
        .agg(F.count("*").alias("travels"), F.sum("montoevento").alias("revenue"))
    )
    statement = card_totals.rollup(*_STATEMENT_DIMENSIONS).agg(
        (len(_STATEMENT_DIMENSIONS) - bit_count(grouping_id())).alias("level"),
        F.sum("travels").alias("travels"),
        F.sum("revenue").alias("revenue"),
        count_distinct("serialtarjeta").alias("cards"),
    )
    return statement.select(
        "level", *_STATEMENT_DIMENSIONS, "travels", "revenue", "cards"
    )


def get_modal_fares(charge_counts: DataFrame) -> DataFrame:
    """Return the most frequent amount per date, product and bus type, weighted by the input's ``count`` column."""
    return (
        charge_counts.groupBy(*TARIFF_KEY, "montoevento")
        .agg(F.sum("count").alias("count"))
        .groupBy(*TARIFF_KEY)
        .agg(
            most_frequent("montoevento", "count").alias("usual_fare"),
            F.max("count").alias("support"),
            F.sum("count").alias("tariff_travels"),
        )
    )


def trace_tariffs(
    events: DataFrame,
    period: DateRange,
    *,
    max_fare: int = MAX_FARE,
    min_support: int = 10,
) -> DataFrame:
    """Build validity periods for the modal fare of each product and bus type, with the demand in each period.

    ``fare_ratio`` and ``demand_ratio`` compare the fare and travels per day with the previous period. A fare
    ``is_supported`` if it was charged at least ``min_support`` times. Periods below that threshold are merged into
    an adjacent supported period, and are only kept separate if the tariff has no supported fare.

    Only travels that pass ``validate_travels`` are included. A tariff's exclusions are all reported on its current
    period (null ``valid_to``). A tariff with no valid travels still gets that row, with null metrics.
    """
    tariff_cols = ["producto", "tipotransporte"]
    charge_cols = [*TARIFF_KEY, "montoevento", "is_sound"]
    travels = validate_travels(
        events.dropna(subset=[*tariff_cols, "montoevento"]), period, max_fare
    )
    charge_counts = checkpoint_to_parquet(
        travels.groupBy(*charge_cols).agg(
            F.count("*").alias("count"), *sums_of(*EXCLUSION_COLUMNS)
        )
    )

    daily_fares = get_modal_fares(charge_counts.filter("is_sound")).selectExpr(
        "*", "1 AS service_days", "tariff_travels AS travels"
    )
    measures = sums_of("service_days", "travels", "support")
    raw_periods = build_validity_periods(
        daily_fares, tariff_cols, "fecha_evento", "usual_fare", *measures
    )
    asc_window = Window.partitionBy(*tariff_cols).orderBy("valid_from")
    is_supported = col("support") >= min_support
    last_supported_fare = last(when(is_supported, col("usual_fare")), ignorenulls=True)
    desc_window = Window.partitionBy(*tariff_cols).orderBy(desc("valid_from"))
    filled_fare = coalesce(
        last_supported_fare.over(asc_window),
        last_supported_fare.over(desc_window),
        "usual_fare",
    )
    periods = build_validity_periods(
        raw_periods.withColumn("usual_fare", filled_fare),
        tariff_cols,
        "valid_from",
        "usual_fare",
        *measures,
    )

    ratio_metrics = {
        "fare_ratio": col("usual_fare"),
        "demand_ratio": col("travels") / col("service_days"),
    }
    ratios = (
        try_divide(metric, lag(metric).over(asc_window)).alias(name)
        for name, metric in ratio_metrics.items()
    )
    return periods.join(
        charge_counts.groupBy(*tariff_cols).agg(*sums_of(*EXCLUSION_COLUMNS)),
        tariff_cols,
        "right",
    ).select(
        *tariff_cols,
        "valid_from",
        "valid_to",
        "usual_fare",
        col("service_days").cast("int"),
        "travels",
        *ratios,
        coalesce(is_supported, lit(False)).alias("is_supported"),
        *(
            expr(f"IF(valid_to IS NULL, {name}, 0) AS {name}")
            for name in EXCLUSION_COLUMNS
        ),
    )


def find_fare_deviations(events: DataFrame) -> DataFrame:
    """Find vehicles and dates with charges that differ from the day's modal fare for the product and bus type."""
    charge_cols = ["idsam", *TARIFF_KEY, "montoevento"]
    charge_counts = select_travels(events, *charge_cols).groupBy(*charge_cols).count()
    count = col("count")
    deviation = col("montoevento").cast("bigint") - col("usual_fare")
    return (
        charge_counts.join(get_modal_fares(charge_counts), TARIFF_KEY)
        .groupBy("idsam", "fecha_evento")
        .agg(
            F.sum(count).alias("travels"),
            F.sum(when(deviation != 0, count)).alias("deviating_travels"),
            F.sum(count * greatest(deviation, lit(0))).alias("overcharged"),
            F.sum(count * greatest(-deviation, lit(0))).alias("undercharged"),
        )
        .filter("deviating_travels > 0")
    )
