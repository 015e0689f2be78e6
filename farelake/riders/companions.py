"""Identify groups of cards that regularly board together."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_distinct,
    explode,
    greatest,
    least,
)

from farelake.events import select_travels
from farelake.operators.components import connected_components
from farelake.operators.joins import lookup_join
from farelake.operators.neighbours import pair_consecutive_rows


def link_companions(
    events: DataFrame, within: timedelta = timedelta(seconds=10), min_dates: int = 5
) -> DataFrame:
    """Find card pairs that tap consecutively on at least ``min_dates`` dates and half of each card's active dates.

    Only consecutive taps on the same vehicle are paired, so n riders boarding together produce n - 1 pairs.
    """
    taps = select_travels(
        events, "idsam", "fechahoraevento", "serialtarjeta"
    ).selectExpr("idsam", "fechahoraevento AS time", "serialtarjeta AS card")
    day = col("time").cast("date")
    is_co_boarding = (col("card") != col("previous.card")) & (
        col("time") - col("previous.time") <= within
    )
    candidate_pairs = (
        pair_consecutive_rows(taps, ["idsam"], ["time", "card"], where=is_co_boarding)
        .groupBy(
            least("card", "previous.card").alias("one"),
            greatest("card", "previous.card").alias("other"),
        )
        .agg(count_distinct(day).alias("shared_dates"))
        .filter(col("shared_dates") >= min_dates)
    )
    date_counts = taps.groupBy("card").agg(count_distinct(day).alias("dates"))
    return (
        lookup_join(
            candidate_pairs.withColumn("card", explode(array("one", "other"))),
            date_counts,
            ["card"],
        )
        .groupBy("one", "other")
        .agg(bool_and(2 * col("shared_dates") >= col("dates")).alias("habitual"))
        .filter("habitual")
        .drop("habitual")
    )


def group_companions(events: DataFrame) -> DataFrame:
    """Group linked cards into connected components, using the smallest serial number as the group ID."""
    return connected_components(link_companions(events)).toDF(
        "user_id", "group_id", "group_size"
    )
