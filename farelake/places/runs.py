"""Reconstruct each vehicle's stop visits and group them into runs along its route."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    transform,
    when,
)

from farelake.functions.times import seconds_between, time_slot
from farelake.operators.joins import lookup_join
from farelake.places.route_shapes import (
    MAX_HOP_TIME,
    snap_to_stops,
    get_distinct_boardings,
    map_routes,
)
from farelake.session import checkpoint_to_parquet

VISIT_KEY = ["id_transporte", "minute", "id_ruta", "position"]
RUN_KEY = ["id_transporte", "id_ruta", "direction", "run_started_at"]


def match_taps_to_stops(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each route's ordered stops and the deduplicated taps with their stop ``position`` (null if unmatched)."""
    boardings = get_distinct_boardings(events)
    stops, _ = map_routes(boardings)
    snapped_boardings = snap_to_stops(boardings, stops, "position")
    taps = snapped_boardings.select(
        "serialtarjeta", "time", "id_transporte", "id_ruta", "position"
    )
    return stops, _with_time_buckets(checkpoint_to_parquet(taps))


def impute_missing_positions(taps: DataFrame) -> DataFrame:
    """Assign each tap with a null position to its vehicle's nearest visit in time, if within ``MAX_HOP_TIME``."""
    visit = struct("time", "id_ruta", "position")
    partitioned_taps = taps.dropna(subset=["id_transporte", "time"]).repartition(
        "id_transporte", "day"
    )
    timeline = partitioned_taps.groupBy(*VISIT_KEY, "day").agg(
        F.min("time").alias("time")
    )
    last_known_visit = last(when(col("position").isNotNull(), visit), ignorenulls=True)
    day_window = Window.partitionBy("id_transporte", "day")
    neighbours = array(
        *(
            last_known_visit.over(day_window.orderBy(order))
            for order in (visit.asc(), visit.desc())
        )
    )
    candidates = transform(
        array_compact("around"), lambda x: struct(F.abs(x.time - col("time")), x)
    )
    nearest_visits = (
        timeline.withColumn("around", neighbours)
        .filter("position IS NULL")
        .groupBy("id_transporte", "minute")
        .agg(F.min(array_min(candidates)).alias("nearest"))
        .selectExpr(
            "id_transporte", "minute", "inline(array(nearest)) AS (distance, visit)"
        )
        .filter(col("distance") <= MAX_HOP_TIME)
    )
    unmatched = lookup_join(
        taps.filter("position IS NULL"),
        nearest_visits,
        ["id_transporte", "minute"],
        "left",
    )
    imputed = unmatched.withColumn("visit", coalesce("visit", visit)).select(
        "serialtarjeta", "id_transporte", "visit.*"
    )
    return taps.filter("position IS NOT NULL").unionByName(
        _with_time_buckets(checkpoint_to_parquet(imputed))
    )


def assign_runs(taps: DataFrame, known_direction: Column | None = None) -> DataFrame:
    """Aggregate taps into stop visits and add the ``direction`` and start time of each visit's run.

    A vehicle has at most one visit per minute and stop, which bounds the size of each daily window partition.
    Near a turnaround, the hops into and out of a stop have opposite directions. The faster hop is used, since
    the slower one went via the terminus. A non-null ``known_direction`` overrides the inferred direction.
    """
    direction_override = F.min(lit(known_direction).cast("int")).alias("known")
    partitioned_taps = taps.repartition("id_transporte", "id_ruta", "day")
    visits = partitioned_taps.groupBy(*VISIT_KEY, "day").agg(
        F.min("time").alias("time"), count("*").alias("boarded"), direction_override
    )
    day_window = Window.partitionBy("id_transporte", "id_ruta", "day")
    visit_window = day_window.orderBy("time", "position")
    step = col("position") - lag("position").over(visit_window)
    elapsed = seconds_between(lag("time").over(visit_window), col("time"))
    hop = when(
        step != 0,
        struct(
            (elapsed / F.abs(step)).alias("pace"),
            (step < 0).cast("int").alias("direction"),
        ),
    )
    is_arrival = coalesce(
        (step != 0) | (elapsed > MAX_HOP_TIME.total_seconds()), lit(True)
    )

    dwell_window = Window.partitionBy("id_transporte", "id_ruta", "day", "halt_no")
    directed_visits = (
        visits.withColumns({"hop": hop, "arrives": is_arrival})
        .withColumns(
            {
                "halt_no": count_if("arrives").over(visit_window),
                "next_hop": lead("hop").over(visit_window),
            }
        )
        .withColumn("quickest", F.min(least("hop", "next_hop")).over(dwell_window))
        .withColumn("direction", coalesce("known", "quickest.direction", lit(0)))
    )
    direction = col("direction")
    is_same_run = direction.eqNullSafe(col("hop.direction")) & direction.eqNullSafe(
        lag(direction).over(visit_window)
    )
    flagged_visits = directed_visits.withColumn(
        "starts_at", when(col("arrives") & ~is_same_run, col("time"))
    )
    run_started_at = F.max("starts_at").over(visit_window).alias("run_started_at")
    return flagged_visits.select(
        *VISIT_KEY, "day", "time", "boarded", "direction", run_started_at
    )


def _with_time_buckets(taps: DataFrame) -> DataFrame:
    time = col("time")
    return taps.withColumns(
        {"minute": time_slot(time, timedelta(minutes=1)), "day": time.cast("date")}
    )
