"""Boarding aggregations on a spatial grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hour,
    lit,
)

from farelake.events import select_travels
from farelake.functions.geo import has_position, map_cell, pack_cell, unpack_cell
from farelake.operators.components import connected_components
from farelake.session import checkpoint_to_parquet

# (north, east) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_cell(travels: DataFrame, cells_per_degree: int) -> DataFrame:
    """Filter to travels with valid coordinates and add the packed grid ``cell`` ID."""
    return travels.filter(has_position()).withColumn(
        "cell", pack_cell(*map_cell(cells_per_degree))
    )


def heatmap(events: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Aggregate travels, distinct cards and revenue by grid cell and hour of day."""
    return (
        select_travels(events, "fechahoraevento")
        .filter(has_position())
        .groupBy(
            *map_cell(cells_per_degree), hour("fechahoraevento").alias("hour_of_day")
        )
        .agg(
            count("*").alias("travels"),
            count_distinct("serialtarjeta").alias("cards"),
            F.sum("montoevento").alias("revenue"),
        )
    )


def find_zones(
    events: DataFrame, cells_per_degree: int = 5000, min_travels: int = 3
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_travels`` travels into zones, each labelled by its lowest cell ID."""
    dense_cells = checkpoint_to_parquet(
        select_travels(events)
        .filter(has_position())
        .groupBy(*map_cell(cells_per_degree))
        .agg(count("*").alias("travels"))
        .filter(col("travels") >= min_travels)
        .withColumn("node", pack_cell(col("cell_lat"), col("cell_lon")))
    )
    neighbours = [
        pack_cell(col("cell_lat") + north, col("cell_lon") + east)
        for north, east in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        col("node").alias("cell"), explode(array(*neighbours)).alias("node")
    ).join(dense_cells, "node", "left_semi")
    return dense_cells.join(connected_components(edges), "node", "left").select(
        "cell_lat",
        "cell_lon",
        "travels",
        *unpack_cell(coalesce("component", "node"), "zone"),
        coalesce("size", lit(1)).alias("zone_cells"),
    )
