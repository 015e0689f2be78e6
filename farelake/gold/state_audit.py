"""Continuity checks between consecutive card state snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, date_add, expr, lit, size

from farelake.dates import MONTH_DAYS, ONE_DAY, distinct_dates
from farelake.sources.layouts import ARRAY_COLUMNS

# Classify a card's history by whether it is in the previous snapshot (handed_on) and the current one (present).
_OUTCOME_CONDITIONS = {
    "continued": "handed_on AND present",
    "started": "NOT handed_on AND is_empty",
    "unexplained": "NOT handed_on AND NOT is_empty",
    "lost": "NOT present",
}


def check_continuity(state: DataFrame) -> DataFrame:
    """Check that each card's arrays match the previous day's snapshot, where one exists, shifted by one day.

    The nightly update does not validate the previous day's arrays, so errors propagate for a month. A
    card's distinct histories are counted as ``continued``, ``started`` (a new card), ``unexplained`` or
    ``lost``. ``is_consistent`` is true when there is exactly one history and it is ``continued`` or ``started``.
    """
    snapshot_dates = distinct_dates(state, "snapshot_date")
    dates_to_check = sorted(
        day for day in snapshot_dates if day - ONE_DAY in snapshot_dates
    )

    def slice_history(day_offset: int, start_index: int) -> DataFrame:
        return state.filter("user_id IS NOT NULL").select(
            "user_id",
            date_add("snapshot_date", day_offset).alias("snapshot_date"),
            *(
                F.slice(column, start_index, MONTH_DAYS - 1).alias(column)
                for column in ARRAY_COLUMNS
            ),
            lit(day_offset > 0).alias("of_eve"),
        )

    return (
        slice_history(day_offset=1, start_index=1)
        .union(slice_history(day_offset=0, start_index=2))
        .filter(col("snapshot_date").isin(dates_to_check))
        .groupBy("user_id", "snapshot_date", *ARRAY_COLUMNS)
        .agg(
            bool_or("of_eve").alias("handed_on"),
            bool_or(~col("of_eve")).alias("present"),
        )
        .withColumn("is_empty", size("activity_array") == 0)
        .groupBy("user_id", "snapshot_date")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _OUTCOME_CONDITIONS.items()
            )
        )
        .withColumn(
            "is_consistent", expr("continued + started = 1 AND unexplained + lost = 0")
        )
    )
