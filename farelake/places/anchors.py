"""Home and work location inference for each card."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from farelake.events import select_travels
from farelake.functions.aggregates import most_frequent
from farelake.functions.geo import distance_km, unpack_cell
from farelake.functions.times import is_weekend
from farelake.places.cells import with_cell

# Minimum time between a day's first and last boarding for the last to count as a work or study location.
MIN_DAILY_SPAN = timedelta(hours=4)


def find_anchors(events: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Infer each card's home and work cells, with the number of days each was observed and the commute distance.

    Home is the most frequent cell of the first boarding on weekdays. Work is the most frequent cell of the
    last boarding, counting only those in a different cell from the first and at least ``MIN_DAILY_SPAN``
    later; it is null if none qualify. Ties are broken by the lowest cell ID.
    """
    event_time = col("fechahoraevento")
    boardings = with_cell(
        select_travels(events, "serialtarjeta").filter(~is_weekend(event_time)),
        cells_per_degree,
    )
    boarding = struct(event_time.alias("time"), "cell")
    card_days = boardings.groupBy(
        col("serialtarjeta").alias("user_id"), event_time.cast("date")
    ).agg(F.min(boarding).alias("first"), F.max(boarding).alias("last"))
    is_commute_day = (col("last.time") - col("first.time") >= MIN_DAILY_SPAN) & (
        col("last.cell") != col("first.cell")
    )
    anchors = (
        card_days.withColumn("day_out", is_commute_day.cast("int"))
        .selectExpr(
            "user_id",
            "stack(2, first.cell, 1, 0, last.cell, 0, day_out) AS (cell, home_days, work_days)",
        )
        .groupBy("user_id", "cell")
        .agg(
            F.sum("home_days").alias("home_days"), F.sum("work_days").alias("work_days")
        )
        .groupBy("user_id")
        .agg(
            F.sum("home_days").alias("weekdays"),
            most_frequent("cell", "home_days").alias("home"),
            F.max("home_days").alias("home_days"),
            when(F.max("work_days") > 0, most_frequent("cell", "work_days")).alias(
                "work"
            ),
            F.max("work_days").alias("work_days"),
        )
    )
    home = unpack_cell(col("home"), "home")
    work = unpack_cell(col("work"), "work")
    commute_km = distance_km(
        *((grid_index + 0.5) / cells_per_degree for grid_index in (*home, *work))
    )
    return anchors.select(
        "user_id",
        "weekdays",
        *home,
        "home_days",
        *work,
        "work_days",
        commute_km.alias("commute_km"),
    )
