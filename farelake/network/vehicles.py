"""Vehicle ridership, revenue and route history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    trunc,
    zeroifnull,
)

from farelake.events import select_travels
from farelake.functions.aggregates import most_frequent
from farelake.operators.spells import build_validity_periods


def summarise_vehicle_days(events: DataFrame) -> DataFrame:
    """Aggregate travels, distinct cards and routes, revenue and service span per vehicle and date."""
    hours_bitmask = bit_or(expr("shiftleft(1, hour(fechahoraevento))"))
    return (
        select_travels(events)
        .groupBy(
            col("idsam").alias("id_transporte"),
            col("fecha_evento").alias("fecha_viaje"),
        )
        .agg(
            count("*").alias("cantidad_viajes"),
            count_distinct("serialtarjeta").alias("cantidad_tarjetas"),
            count_distinct("idrutaestacion").alias("routes"),
            F.sum("montoevento").cast("double").alias("total_recaudado"),
            F.min("fechahoraevento").alias("first_boarding"),
            F.max("fechahoraevento").alias("last_boarding"),
            zeroifnull(bit_count(hours_bitmask)).alias("service_hours"),
        )
    )


def top_vehicles(events: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` vehicles by revenue per route and month."""
    monthly_totals = (
        select_travels(events, "idrutaestacion", "idsam", "fecha_evento")
        .groupBy(
            col("idrutaestacion").alias("id_ruta"),
            trunc("fecha_evento", "month").alias("month_start"),
            col("idsam").alias("id_transporte"),
        )
        .agg(
            count("*").alias("travels"),
            zeroifnull(F.sum("montoevento")).alias("revenue"),
        )
    )
    rank_window = Window.partitionBy("id_ruta", "month_start").orderBy(
        desc("revenue"), "id_transporte"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = monthly_totals.select(
        "id_ruta", "month_start", rank, "id_transporte", "travels", "revenue"
    )
    return ranked.filter(col("place") <= places)


def route_history(events: DataFrame) -> DataFrame:
    """Build validity periods for each vehicle's most frequent daily route. The latest period is open-ended."""
    main_routes = (
        select_travels(events, "idsam", "idrutaestacion", "fecha_evento")
        .groupBy(col("idsam").alias("id_transporte"), "fecha_evento", "idrutaestacion")
        .count()
        .groupBy("id_transporte", "fecha_evento")
        .agg(most_frequent("idrutaestacion", "count").alias("id_ruta"))
    )
    service_days = count("*").cast("int").alias("service_days")
    periods = build_validity_periods(
        main_routes, ["id_transporte"], "fecha_evento", "id_ruta", service_days
    )
    return periods.select(
        "id_transporte", "valid_from", "valid_to", "id_ruta", "service_days"
    )
