"""Headway regularity and vehicle bunching metrics per route."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from farelake.functions.times import seconds_between
from farelake.places.runs import RUN_KEY, assign_runs, match_taps_to_stops
from farelake.session import bounded_tasks, checkpoint_to_parquet


def measure_headways(
    events: DataFrame,
    bunched: timedelta = timedelta(minutes=2),
    service_break: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Aggregate headways at all stops by route, direction and the hour of day in which each headway ends.

    ``mean_wait_seconds`` is the expected wait for a rider arriving at random. It is half the mean headway for
    evenly spaced vehicles, and approaches the full mean as they bunch into pairs. Headways of at most ``bunched``
    count as bunching. Those longer than ``service_break`` are included in every metric and also reported as
    ``breaks``. Overnight gaps are excluded.
    """
    with bounded_tasks(events.sparkSession, events.count()):
        _, taps = match_taps_to_stops(events)
        return checkpoint_to_parquet(_summarise_headways(taps, bunched, service_break))


def _summarise_headways(
    taps: DataFrame, bunched: timedelta, service_break: timedelta
) -> DataFrame:
    stop_window = Window.partitionBy("id_ruta", "direction", "position", "day").orderBy(
        "second"
    )
    gap = col("gap")
    is_break = gap > service_break.total_seconds()
    return (
        _interpolate_stop_times(assign_runs(taps.filter("position IS NOT NULL")))
        .withColumn("gap", col("second") - lag("second").over(stop_window))
        .filter(gap.isNotNull())
        .groupBy(
            "id_ruta",
            "direction",
            (col("second") / 3600).cast("int").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("headways"),
            avg(gap).alias("mean_headway_seconds"),
            try_divide(F.sum(gap * gap), 2 * F.sum(gap)).alias("mean_wait_seconds"),
            avg((gap <= bunched.total_seconds()).cast("int")).alias("bunched_share"),
            count_if(is_break).alias("breaks"),
            avg(when(is_break, gap)).alias("mean_break_seconds"),
        )
    )


def _interpolate_stop_times(visits: DataFrame) -> DataFrame:
    """Return the ``second`` of the ``day`` at which each run passed each stop, interpolating stops with no boardings."""
    second_of_day = seconds_between(col("day").cast("timestamp_ntz"), F.min("time"))
    stop_times = visits.groupBy(*RUN_KEY, "day", "position").agg(
        second_of_day.alias("second")
    )
    current_stop = struct("position", "second")
    next_stop = lead(current_stop).over(
        Window.partitionBy(*RUN_KEY, "day").orderBy("second", "position")
    )
    fraction_sql = "nvl(try_divide(passed - position, next.position - position), 0)"
    return (
        stop_times.withColumn("next", coalesce(next_stop, current_stop))
        .withColumn("passed", explode(sequence("position", "next.position")))
        .filter("passed = position OR passed != next.position")
        .selectExpr(
            *RUN_KEY,
            "day",
            "passed AS position",
            f"second + {fraction_sql} * (next.second - second) AS second",
        )
    )
