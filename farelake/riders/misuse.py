"""Detect double charges and impossible travel, which indicate card misuse or reader faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from farelake.events import select_travels
from farelake.functions.geo import distance_km, has_position
from farelake.functions.times import seconds_between
from farelake.operators.neighbours import pair_consecutive_rows


def find_double_charges(
    events: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find fares charged to a card at most ``within`` after its previous fare on the same vehicle."""
    keys = ["serialtarjeta", "idsam"]
    fares = select_travels(events, *keys, "fechahoraevento").filter("montoevento > 0")
    time = col("charged_at")
    previous_time = col("previous.charged_at")
    # Rows sharing a timestamp are one charge. The largest amount sorts first, so it pairs with the previous charge.
    double_charges = pair_consecutive_rows(
        fares.selectExpr(
            *keys, "fechahoraevento AS charged_at", "-montoevento AS debit"
        ),
        keys,
        ["charged_at", "debit"],
        where=(time > previous_time) & (time - previous_time <= within),
    )
    return double_charges.select(
        *keys, time, previous_time.alias("previous_at"), (-col("debit")).alias("amount")
    )


def find_impossible_travel(
    events: DataFrame, min_km: float = 5.0, max_kmh: float = 100.0
) -> DataFrame:
    """Find cards with consecutive boardings more than ``min_km`` apart that imply a speed above ``max_kmh``."""
    boardings = select_travels(events, "serialtarjeta", "fechahoraevento").filter(
        has_position()
    )
    transitions = pair_consecutive_rows(
        boardings, ["serialtarjeta"], ["fechahoraevento", "latitude", "longitude"]
    ).select(
        "serialtarjeta",
        distance_km(
            *map(
                col,
                ("previous.latitude", "previous.longitude", "latitude", "longitude"),
            )
        ).alias("km"),
        (
            seconds_between(col("previous.fechahoraevento"), col("fechahoraevento"))
            / 3600
        ).alias("hours"),
    )
    impossible_km = when(
        (col("km") > min_km) & (col("km") > max_kmh * col("hours")), col("km")
    )
    return (
        transitions.groupBy("serialtarjeta")
        .agg(
            count("*").alias("moves"),
            count(impossible_km).alias("impossible_moves"),
            F.max(impossible_km).alias("longest_km"),
        )
        .filter("impossible_moves > 0")
    )
