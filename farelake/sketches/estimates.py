"""Approximate distinct counts and quantiles using Spark's built-in sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
)

from farelake.dates import MONTH_DAYS, WEEK_DAYS, DateRange
from farelake.events import select_travels
from farelake.session import checkpoint_to_parquet
from farelake.sources.lake import Lake
from farelake.sources.layouts import ROUTE_CARD_SKETCHES
from farelake.sources.table import ALL_DATES

# 2**13 registers: about 4 KB per sketch, with a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13


def store_route_sketches(
    lake: Lake, events: DataFrame, period: DateRange | None = None
) -> None:
    """Write the travel count and a HyperLogLog sketch of cards per route and day, for ``period`` or all dates."""
    sketches = (
        select_travels(
            events, "serialtarjeta", "idrutaestacion", "fecha_evento", period=period
        )
        .groupBy(col("idrutaestacion").alias("id_ruta"), "fecha_evento")
        .agg(count("*").alias("travels"), _sketch_cards())
    )
    lake.table(ROUTE_CARD_SKETCHES).write(
        sketches, replace=ALL_DATES if period is None else period
    )


def estimate_monthly_route_cards(sketches: DataFrame) -> DataFrame:
    """Roll up the stored daily sketches into monthly travel counts and approximate distinct cards per route."""
    return sketches.groupBy(
        "id_ruta", trunc("fecha_evento", "month").alias("month_start")
    ).agg(
        F.sum("travels").alias("travels"),
        _estimate_distinct_count(col("cards_sketch")).alias("approx_cards"),
    )


def rolling_entity_cards(events: DataFrame, period: DateRange) -> DataFrame:
    """Estimate each entity's rolling weekly and monthly active cards for every date in ``period``."""
    daily_sketches = checkpoint_to_parquet(
        select_travels(events, "serialtarjeta", "identidad", period=period)
        .groupBy("identidad", "fecha_evento")
        .agg(_sketch_cards())
    )
    windowed_sketches = (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(MONTH_DAYS - 1))))
        .select(
            "identidad",
            date_add("fecha_evento", "age").alias("snapshot_date"),
            "age",
            "cards_sketch",
        )
        .filter(period.covers("snapshot_date"))
    )
    date_spine = (
        daily_sketches.select("identidad")
        .distinct()
        .withColumn("snapshot_date", period.each_day())
    )
    return (
        windowed_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("identidad", "snapshot_date")
        .agg(
            _estimate_distinct_count(
                when(col("age") < WEEK_DAYS, col("cards_sketch"))
            ).alias("approx_weekly_cards"),
            _estimate_distinct_count(col("cards_sketch")).alias("approx_monthly_cards"),
        )
    )


def daily_spend_quantiles(events: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Return each date's card count and the approximate median, 90th and 99th percentile of spend per card."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = (
        select_travels(events, "serialtarjeta", "fecha_evento", "montoevento")
        .groupBy("fecha_evento", "serialtarjeta")
        .agg(F.sum("montoevento").alias("spend"))
        .groupBy("fecha_evento")
        .agg(
            count("*").alias("cards"),
            percentile_approx(
                "spend", list(quantiles.values()), ceil(1 / rank_error)
            ).alias("spends"),
        )
    )
    return stats.select(
        "fecha_evento",
        "cards",
        *(get("spends", i).alias(name) for i, name in enumerate(quantiles)),
    )


def _sketch_cards() -> Column:
    # Hash the serial number first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("serialtarjeta"), HLL_LG_CONFIG_K).alias(
        "cards_sketch"
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))
