"""Infer each route's stops and stop sequence from boarding GPS coordinates."""

from __future__ import annotations

import inspect
from datetime import timedelta
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from farelake.events import select_travels
from farelake.functions.geo import (
    distance_km,
    has_position,
    map_cell,
    pack_cell,
    unpack_cell,
)
from farelake.functions.times import seconds_between
from farelake.operators.joins import broadcast_if_small, lookup_join
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.operators.skew import find_hot_keys
from farelake.places.stop_order import best_order
from farelake.session import checkpoint_to_parquet

# Grid cells are about 110 m wide. A stop covers its own cell and the eight neighbouring cells.
CELLS_PER_DEGREE = 1000

# Maximum gap between a vehicle's consecutive boardings. Its path cannot be inferred across longer gaps.
MAX_HOP_TIME = timedelta(minutes=30)

# Side length, in cells, of the square tiles used to estimate background GPS noise.
_TILE_SIZE_CELLS = 32

# Row limit for broadcasting stop tables, which scale with network size rather than trip volume.
MAX_BROADCAST_PLACES = 1_000_000


def get_distinct_boardings(events: DataFrame) -> DataFrame:
    """Deduplicate boardings and add a grid ``cell``, which is null if route, vehicle, time or position is missing."""
    alias_exprs = [
        "idrutaestacion AS id_ruta",
        "idsam AS id_transporte",
        "fechahoraevento AS time",
    ]
    travels = select_travels(events).selectExpr(
        *alias_exprs, "serialtarjeta", "consecutivoevento", "latitude", "longitude"
    )
    is_located = has_position() & expr(
        "id_ruta IS NOT NULL AND id_transporte IS NOT NULL AND time IS NOT NULL"
    )
    cell = when(is_located, pack_cell(*map_cell(CELLS_PER_DEGREE)))
    return checkpoint_to_parquet(travels.distinct().withColumn("cell", cell))


def map_routes(
    boardings: DataFrame, min_fixes: int = 2, max_kmh: float = 120
) -> tuple[DataFrame, DataFrame]:
    """Return each route's ordered stops and the hops (stop-to-stop transitions) between them.

    Candidate stops that vehicles mostly reach or leave faster than ``max_kmh`` are dropped as GPS outliers.
    """
    boardings = boardings.filter("cell IS NOT NULL")
    candidate_stops = checkpoint_to_parquet(find_stops(boardings, min_fixes))
    hops = checkpoint_to_parquet(count_hops(boardings, candidate_stops))
    hop_coords = (
        axis / CELLS_PER_DEGREE
        for name in ("stop", "next_stop")
        for axis in unpack_cell(col(name), name)
    )
    # Allow a 60-second tolerance for the spread of tap times at a stop.
    is_too_fast = distance_km(*hop_coords) > max_kmh * (col("seconds") + 60) / 3600
    outlier_scores = hops.select(
        "id_ruta",
        explode(array("stop", "next_stop")).alias("stop"),
        when(is_too_fast, col("hops")).otherwise(-col("hops")).alias("doubt"),
    )
    outliers = (
        outlier_scores.groupBy("id_ruta", "stop")
        .agg(F.sum("doubt").alias("doubt"))
        .filter("doubt > 0")
    )
    return (
        checkpoint_to_parquet(
            order_stops(
                candidate_stops.join(outliers, ["id_ruta", "stop"], "left_anti"), hops
            )
        ),
        hops,
    )


def find_stops(boardings: DataFrame, min_fixes: int) -> DataFrame:
    """Detect each route's stops as local maxima of GPS fix density, located at the centroid of nearby fixes.

    ``stop`` is the packed cell ID and ``fixes`` is the fix count in its neighbourhood; riders who board together
    count as one fix. A stop needs at least ``min_fixes`` and a count four standard deviations above the local
    background noise. Noise is estimated from the fraction of empty cells, so busy stops do not mask low-volume ones.
    """
    coord_cols = ("latitude", "longitude")
    fixes = boardings.select(
        "id_ruta", "cell", "id_transporte", col("time").cast("date"), *coord_cols
    ).distinct()
    coord_sums = (F.sum(axis).alias(axis) for axis in coord_cols)
    cells = checkpoint_to_parquet(
        fixes.groupBy("id_ruta", "cell").agg(count("*").alias("fixes"), *coord_sums)
    )
    peaks = (
        cells.withColumn("stop", _explode_neighbourhood("cell"))
        .groupBy("id_ruta", "stop")
        .agg(
            F.max(struct("fixes", "cell"))["cell"].alias("busiest"),
            F.sum("fixes").alias("fixes"),
            *((F.sum(axis) / F.sum("fixes")).alias(axis) for axis in coord_cols),
        )
        .filter("stop = busiest")
        .withColumn("square", _get_tile("stop"))
    )
    expected_noise = -9 * log1p(-count("*") / (_TILE_SIZE_CELLS**2 + 1))
    threshold = greatest(
        expected_noise + 4 * sqrt(expected_noise), lit(min_fixes)
    ).alias("needed")
    thresholds = cells.groupBy("id_ruta", _get_tile("cell").alias("square")).agg(
        threshold
    )
    return (
        peaks.join(thresholds, ["id_ruta", "square"])
        .filter("fixes >= needed")
        .drop("busiest", "square", "needed")
    )


def snap_to_stops(boardings: DataFrame, stops: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_col`` to each boarding from the busiest nearby stop on its route, or null if there is none."""
    cell_lookup = (
        stops.withColumn("cell", _explode_neighbourhood("stop"))
        .groupBy("id_ruta", "cell")
        .agg(F.max(struct("fixes", label_col))[label_col].alias(label_col))
    )
    return lookup_join(
        boardings,
        broadcast_if_small(cell_lookup, MAX_BROADCAST_PLACES),
        ["id_ruta", "cell"],
        "left",
    )


def count_hops(boardings: DataFrame, stops: DataFrame) -> DataFrame:
    """Count vehicle transitions from ``stop`` to ``next_stop``, with their approximate median time in ``seconds``."""
    time = col("time")
    previous_time = col("previous.time")
    transitions = pair_consecutive_rows(
        snap_to_stops(boardings, stops, "stop").filter("stop IS NOT NULL"),
        ["id_transporte", "id_ruta"],
        ["time", "stop"],
        where=(col("stop") != col("previous.stop"))
        & (time - previous_time <= MAX_HOP_TIME),
        hot=find_hot_keys(boardings, "id_transporte"),
    )
    return transitions.groupBy(
        "id_ruta", col("previous.stop").alias("stop"), col("stop").alias("next_stop")
    ).agg(
        count("*").alias("hops"),
        percentile_approx(seconds_between(previous_time, time), 0.5, 1000).alias(
            "seconds"
        ),
    )


def order_stops(stops: DataFrame, hops: DataFrame) -> DataFrame:
    """Add each stop's zero-based ``position`` along its route, starting at the southern terminus.

    Inputs are cogrouped by route, so each UDF call receives only one route's stops and hop counts.
    """

    def assign_positions(route_stops: pa.Table, route_hops: pa.Table) -> pa.Table:
        route_stops = route_stops.sort_by("stop")
        stop_ids, latitudes, longitudes = (
            route_stops[name].to_numpy() for name in ("stop", "latitude", "longitude")
        )
        endpoints = np.array(
            [route_hops[name].to_numpy() for name in ("from_stop", "next_stop")]
        )
        is_valid_hop = np.isin(endpoints, stop_ids).all(axis=0)
        hop_counts = route_hops["hops"].to_numpy()[is_valid_hop]
        path = best_order(
            latitudes,
            longitudes,
            stop_ids.searchsorted(endpoints[:, is_valid_hop]),
            hop_counts,
        )
        return route_stops.append_column("position", [path.argsort().astype(np.int32)])

    # Pickle the module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(best_order))
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in stops.dtypes), "position int"]
    )
    transitions = hops.selectExpr(
        "id_ruta AS route",
        "stop AS from_stop",
        "next_stop AS next_stop",
        "hops AS hops",
    )
    return (
        stops.groupBy("id_ruta")
        .cogroup(transitions.groupBy("route"))
        .applyInArrow(assign_positions, schema)
    )


def infer_route_shapes(events: DataFrame, min_fixes: int = 2) -> DataFrame:
    """Return the ordered stops that define each route's shape in each direction.

    ``direction`` 0 starts at the southern terminus and 1 is the reverse. Every stop is listed in both directions.
    ``hops`` counts the observed transitions to or from it in that direction, so a one-way stop has a near-zero count
    in the other. ``seconds_to_next`` is the median time to the next stop, or null if that hop was never observed.
    """
    ordered_stops, hops = map_routes(get_distinct_boardings(events), min_fixes)
    positions = ordered_stops.select("id_ruta", "stop", "position")
    directed_hops = (
        hops.join(positions, ["id_ruta", "stop"])
        .join(
            positions.toDF("id_ruta", "next_stop", "next_position"),
            ["id_ruta", "next_stop"],
        )
        .selectExpr(
            "id_ruta",
            "stop",
            "next_stop",
            "hops",
            "int(next_position < position) AS direction",
        )
    )
    stop_usage = (
        directed_hops.withColumn("stop", explode(array("stop", "next_stop")))
        .groupBy("id_ruta", "stop")
        .agg(
            array(
                *(
                    expr(f"sum(IF(direction = {direction}, hops, 0))")
                    for direction in (0, 1)
                )
            ).alias("use")
        )
    )
    route_stops = ordered_stops.join(stop_usage, ["id_ruta", "stop"], "left")
    route_stops = route_stops.selectExpr(
        "*", "posexplode(nvl(use, array(0L, 0L))) AS (direction, hops)"
    )

    route_window = Window.partitionBy("id_ruta", "direction").orderBy(
        expr("IF(direction = 0, position, -position)")
    )
    coords = (col("latitude"), col("longitude"))
    leg_km = zeroifnull(
        distance_km(*(lag(axis).over(route_window) for axis in coords), *coords)
    )
    join_keys = ["id_ruta", "stop", "next_stop"]
    return (
        route_stops.withColumns(
            {
                "stop_no": row_number().over(route_window),
                "next_stop": lead("stop").over(route_window),
            }
        )
        .withColumn("leg_km", leg_km)
        .withColumn("km_from_start", F.sum("leg_km").over(route_window))
        .join(
            hops.selectExpr(*join_keys, "seconds AS seconds_to_next"), join_keys, "left"
        )
        .select(
            "id_ruta",
            "direction",
            "stop_no",
            "latitude",
            "longitude",
            "km_from_start",
            "seconds_to_next",
            "hops",
        )
    )


def _explode_neighbourhood(cell_col: str) -> Column:
    """Explode a packed cell into one row for itself and one for each of its eight neighbours."""
    return explode(
        array(
            *(
                col(cell_col) + (dy * 2**32 + dx)
                for dy, dx in product((-1, 0, 1), repeat=2)
            )
        )
    )


def _get_tile(cell_col: str) -> Column:
    return col(cell_col).bitwiseAND(~((_TILE_SIZE_CELLS - 1) * (2**32 + 1)))
