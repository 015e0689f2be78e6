"""Route demand, transfers and rider overlap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    hour,
    lag,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from farelake.dates import MONTH_DAYS, WEEK_DAYS, DateRange
from farelake.events import TRANSFER_TIME, select_travels
from farelake.functions.times import seconds_between
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.operators.overlap import count_shared_members


def select_route_travels(
    events: DataFrame, *required_cols: str, period: DateRange | None = None
) -> DataFrame:
    """Select travels with a non-null route and rename the route column to ``id_ruta`` for reporting."""
    travels = select_travels(events, "idrutaestacion", *required_cols, period=period)
    return travels.withColumnRenamed("idrutaestacion", "id_ruta")


def daily_trend(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute travels and revenue per route for every date in ``period``, with rolling totals."""
    route_totals = (
        select_route_travels(events, period=period)
        .groupBy("id_ruta", "fecha_evento")
        .agg(
            struct(
                count("*").alias("travels"), F.sum("montoevento").alias("revenue")
            ).alias("totals")
        )
        .groupBy("id_ruta")
        .agg(
            map_from_entries(collect_list(struct("fecha_evento", "totals"))).alias(
                "by_date"
            )
        )
    )
    daily_totals = route_totals.withColumn("fecha_viaje", period.each_day()).selectExpr(
        "id_ruta",
        "fecha_viaje",
        *(
            f"nvl(by_date[fecha_viaje].{name}, 0) AS {name}"
            for name in ("travels", "revenue")
        ),
    )
    route_window = Window.partitionBy("id_ruta").orderBy("fecha_viaje")
    return daily_totals.withColumns(
        {
            "travels_7d": F.sum("travels").over(
                route_window.rowsBetween(1 - WEEK_DAYS, 0)
            ),
            "revenue_30d": F.sum("revenue").over(
                route_window.rowsBetween(1 - MONTH_DAYS, 0)
            ),
            "week_ratio": try_divide(
                "travels", lag("travels", WEEK_DAYS).over(route_window)
            ),
        }
    )


def peak_hours(events: DataFrame) -> DataFrame:
    """Count travels per route, weekday (1 is Monday) and hour, and flag each weekday's peak hour."""
    demand = (
        select_route_travels(events, "fechahoraevento")
        .groupBy(
            "id_ruta",
            (weekday("fechahoraevento") + 1).alias("weekday"),
            hour("fechahoraevento").alias("hour_of_day"),
        )
        .agg(count("*").alias("travels"))
    )
    weekday_window = Window.partitionBy("id_ruta", "weekday")
    return demand.withColumns(
        {
            "share": col("travels") / F.sum("travels").over(weekday_window),
            "is_peak": row_number().over(
                weekday_window.orderBy(desc("travels"), "hour_of_day")
            )
            == 1,
        }
    )


def count_transfers(events: DataFrame, within: timedelta = TRANSFER_TIME) -> DataFrame:
    """Count transfers (a card's consecutive boardings on different routes) and their mean gap per route pair."""
    event_time = col("fechahoraevento")
    previous_time = col("previous.fechahoraevento")
    transfers = pair_consecutive_rows(
        select_route_travels(events, "serialtarjeta", "fechahoraevento"),
        ["serialtarjeta"],
        ["fechahoraevento", "id_ruta"],
        where=(col("id_ruta") != col("previous.id_ruta"))
        & (event_time > previous_time)
        & (event_time - previous_time <= within),
    )
    return transfers.groupBy(
        col("previous.id_ruta").alias("from_route"), col("id_ruta").alias("to_route")
    ).agg(
        count("*").alias("transfers"),
        count_distinct("serialtarjeta").alias("cards"),
        avg(seconds_between(previous_time, event_time)).alias("mean_gap_seconds"),
    )


def shared_riders(events: DataFrame) -> DataFrame:
    """Compute the shared card count and Jaccard similarity for each pair of routes with a card in common."""
    overlaps = count_shared_members(
        select_route_travels(events, "serialtarjeta"), "id_ruta", "serialtarjeta"
    )
    # A route's overlap with itself is its rider count. Each window partition has at most one row per route.
    rider_count = F.max(when(col("group_a") == col("group_b"), col("shared")))
    union_size = (
        rider_count.over(Window.partitionBy("group_a"))
        + rider_count.over(Window.partitionBy("group_b"))
        - col("shared")
    )
    return (
        overlaps.withColumn("jaccard", col("shared") / union_size)
        .filter("group_a < group_b")
        .toDF("route_a", "route_b", "shared_cards", "jaccard")
    )
