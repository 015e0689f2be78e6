"""Impute missing routes in travel events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, last, lit, struct, when

from farelake.events import select_travels
from farelake.functions.aggregates import most_frequent
from farelake.session import checkpoint_to_parquet


def impute_routes(events: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return a ``predicted_route`` for each distinct travel that has no route or is marked as ``held_out``.

    The prediction is the vehicle's most frequent route that day, falling back to its nearest day with
    a known route and then to the network's busiest route. Held-out travels are excluded from training,
    so comparing their predicted and actual routes measures accuracy.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    travels = select_travels(events).withColumns(
        {
            "day": col("fechahoraevento").cast("date"),
            "route": when(~is_held_out, col("idrutaestacion")),
        }
    )
    route_counts = checkpoint_to_parquet(
        travels.groupBy("idsam", "day", "route").agg(count("route").alias("known"))
    )
    busiest_route = (
        route_counts.groupBy("route")
        .agg(F.sum("known").alias("known"))
        .agg(most_frequent("route", "known"))
        .first()[0]
    )
    modal_routes = route_counts.groupBy("idsam", "day").agg(
        most_frequent("route", "known").alias("route")
    )

    columns = ["idsam", "fechahoraevento", "idrutaestacion"]
    return (
        travels.filter("route IS NULL")
        .select(*columns, "day")
        .distinct()
        .join(
            _fill_from_nearest_day(modal_routes.dropna(subset=["idsam", "day"])),
            ["idsam", "day"],
        )
        .select(
            *columns, coalesce("route", lit(busiest_route)).alias("predicted_route")
        )
    )


def _fill_from_nearest_day(modal_routes: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("idsam")
    known_route = when(col("route").isNotNull(), struct("day", "route"))
    with_neighbors = modal_routes.withColumns(
        {
            "earlier": last(known_route, ignorenulls=True).over(
                vehicle_window.orderBy("day")
            ),
            "later": last(known_route, ignorenulls=True).over(
                vehicle_window.orderBy(desc("day"))
            ),
        }
    )
    later_is_nearer = "datediff(later.day, day) < datediff(day, earlier.day)"
    return with_neighbors.selectExpr(
        "idsam",
        "day",
        f"IF({later_is_nearer}, later, nvl(earlier, later)).route AS route",
    )
