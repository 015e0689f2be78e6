"""Vehicle occupancy between stops, estimated from boardings because riders do not tap out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lead,
    lit,
    percentile,
    struct,
    transform,
)

from farelake.functions.geo import distance_km
from farelake.operators.joins import broadcast_if_small, lookup_join
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.places.route_shapes import MAX_BROADCAST_PLACES
from farelake.places.runs import (
    RUN_KEY,
    VISIT_KEY,
    assign_runs,
    impute_missing_positions,
    match_taps_to_stops,
)
from farelake.session import (
    bounded_tasks,
    checkpoint_to_parquet,
    repartition_for_fanout,
)

# Maximum assumed walking distance from a rider's exit stop to their next boarding.
MAX_WALK_KM = 1.0

# Boardings closer together than this indicate a duplicate tap or a shared card, so no exit can be inferred.
MIN_RIDE_TIME = timedelta(minutes=3)


def estimate_load(events: DataFrame, capacity: int = 40) -> DataFrame:
    """Estimate ``riders_aboard`` on every occupied stop-to-stop segment of each vehicle run.

    Stops are numbered from 1 along direction 0, so stop numbers decrease in direction 1. A segment is
    flagged ``is_crowded`` if its load exceeds the vehicle ``capacity``.

    Each distinct travel is counted once, in ``boarded`` at its stop, or at the vehicle's nearest stop in time
    if it has no route or valid GPS fix. Travels that still cannot be matched are counted in ``unplaced_riders``,
    in one row without a run per vehicle, route and day.
    """
    with bounded_tasks(events.sparkSession, events.count()):
        return _compute_segment_load(*match_taps_to_stops(events), capacity)


def _compute_segment_load(
    stops: DataFrame, taps: DataFrame, capacity: int
) -> DataFrame:
    route_ends = broadcast_if_small(
        stops.groupBy("id_ruta").agg(F.max("position").alias("last_position")),
        MAX_BROADCAST_PLACES,
    )
    taps = lookup_join(impute_missing_positions(taps), route_ends, ["id_ruta"], "left")
    is_matched = expr("position IS NOT NULL AND last_position > 0")

    # A boarding at a terminus has only one possible direction of travel.
    visits = assign_runs(
        taps.filter(is_matched),
        expr("CASE position WHEN 0 THEN 0 WHEN last_position THEN 1 END"),
    )
    rides = checkpoint_to_parquet(
        _split_visits_by_exit(visits, infer_exit_stops(taps.filter(is_matched), stops))
    )
    segments = _compute_occupancy(_impute_missing_exits(rides, route_ends)).withColumns(
        {
            "is_crowded": col("riders_aboard") > capacity,
            "day": col("run_started_at").cast("date"),
        }
    )
    segments_with_coords = segments
    for end in ("from", "to"):
        stop_coords = stops.selectExpr(
            "id_ruta",
            f"position + 1 {end}_stop",
            f"latitude {end}_lat",
            f"longitude {end}_lon",
        )
        segments_with_coords = segments_with_coords.join(
            stop_coords, ["id_ruta", f"{end}_stop"]
        )
    segments_with_coords = segments_with_coords.select(
        *segments.columns, "from_lat", "from_lon", "to_lat", "to_lon"
    )

    unmatched = (
        taps.filter(~is_matched)
        .groupBy("id_transporte", "id_ruta", "day")
        .agg(expr("count(*) unplaced_riders"))
    )
    return segments_with_coords.unionByName(unmatched, allowMissingColumns=True).fillna(
        0, ["boarded", "unplaced_riders"]
    )


def infer_exit_stops(taps: DataFrame, stops: DataFrame) -> DataFrame:
    """Count ``riders`` per visit and ``exit``, inferred by trip chaining as the route's stop nearest their next boarding.

    A card's last ride of the day is assumed to return to the origin of its first.
    """
    tap_pairs = pair_consecutive_rows(
        taps.filter("serialtarjeta IS NOT NULL"),
        ["serialtarjeta", "day"],
        ["time", *VISIT_KEY],
        where=F.abs(col("time") - col("previous.time")) >= MIN_RIDE_TIME,
        cyclic=True,
    )
    chained_rides = checkpoint_to_parquet(
        tap_pairs.selectExpr(
            "previous.*", "id_ruta next_route", "position next_position"
        ).drop("time")
    )

    stop_list = collect_list(struct("position", "latitude", "longitude"))
    stops_by_route = stops.groupBy("id_ruta").agg(stop_list.alias("all"))
    exit_candidates = transform(
        "all",
        lambda stop: struct(
            distance_km(
                stop.latitude, stop.longitude, col("latitude"), col("longitude")
            ).alias("km"),
            stop.position.alias("exit"),
        ),
    )
    join_keys = ["id_ruta", "next_route", "next_position"]
    exit_lookup = (
        chained_rides.select(*join_keys)
        .distinct()
        .join(
            stops.selectExpr(
                "id_ruta next_route", "position next_position", "latitude", "longitude"
            ),
            join_keys[1:],
        )
        .join(stops_by_route, "id_ruta")
        .select(*join_keys, array_min(exit_candidates).alias("nearest"))
        .filter(col("nearest.km") <= MAX_WALK_KM)
    )
    exits = lookup_join(
        chained_rides, broadcast_if_small(exit_lookup, MAX_BROADCAST_PLACES), join_keys
    ).select(*VISIT_KEY, "nearest.exit")
    return (
        exits.repartition(*VISIT_KEY)
        .groupBy(*VISIT_KEY, "exit")
        .agg(count("*").alias("riders"))
    )


def _split_visits_by_exit(visits: DataFrame, exits: DataFrame) -> DataFrame:
    """Split each visit's riders by ``exit``, which is null for riders with no known downstream exit."""
    exits_by_visit = exits.groupBy(*VISIT_KEY).agg(
        collect_list(struct("exit", "riders")).alias("exits")
    )
    downstream_exits_sql = "filter(nvl(exits, array()), e -> IF(direction = 0, e.exit > position, e.exit < position))"
    unknown_exit_sql = "struct(int(NULL) AS exit, aggregate(ahead, boarded, (rest, e) -> rest - e.riders) AS riders)"
    return (
        visits.join(exits_by_visit, VISIT_KEY, "left")
        .withColumn("ahead", expr(downstream_exits_sql))
        .selectExpr(
            *RUN_KEY, "position", f"inline(array_append(ahead, {unknown_exit_sql}))"
        )
        .filter("riders > 0")
    )


def _impute_missing_exits(rides: DataFrame, route_ends: DataFrame) -> DataFrame:
    """Fill null exits with the median exit for the boarding stop, falling back to the stop halfway to the terminus."""
    origin_keys = ["id_ruta", "direction", "position"]
    median_exits = rides.groupBy(*origin_keys).agg(
        percentile("exit", 0.5, col("riders")).cast("int").alias("usual_exit")
    )
    midpoint_exit = expr(
        "int(IF(direction = 0, position + last_position + 1, position) div 2)"
    )
    joined = lookup_join(
        rides,
        broadcast_if_small(
            median_exits.join(route_ends, "id_ruta"), MAX_BROADCAST_PLACES
        ),
        origin_keys,
    )
    return joined.withColumn("exit", coalesce("exit", "usual_exit", midpoint_exit))


def _compute_occupancy(rides: DataFrame) -> DataFrame:
    load_changes = (
        repartition_for_fanout(rides, *RUN_KEY)
        .selectExpr(
            *RUN_KEY,
            "stack(2, position + 1, riders, exit + 1, -riders) AS (from_stop, change)",
        )
        .groupBy(*RUN_KEY, "from_stop")
        .agg(
            F.sum("change").alias("change"),
            F.sum(greatest("change", lit(0))).alias("boarded"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy(
        expr("IF(direction = 0, from_stop, -from_stop)")
    )
    return load_changes.select(
        *RUN_KEY,
        "from_stop",
        lead("from_stop").over(run_window).alias("to_stop"),
        "boarded",
        F.sum("change").over(run_window).alias("riders_aboard"),
    ).filter("riders_aboard > 0")
