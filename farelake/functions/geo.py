"""Geospatial column expressions for coordinates, grid cells and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    radians,
    shiftright,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def has_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are a valid GPS fix. Card readers with no signal report (0, 0)."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def map_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` indices of the grid cell containing a valid position."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    ]


def pack_cell(cell_lat: Column, cell_lon: Column) -> Column:
    """Pack a grid cell into a single bigint that sorts by latitude, then longitude."""
    return cell_lat.cast("bigint") * 2**32 + (cell_lon.cast("bigint") + 2**31)


def unpack_cell(packed: Column, prefix: str) -> list[Column]:
    """Unpack a grid cell into ``<prefix>_lat`` and ``<prefix>_lon`` columns."""
    return [
        shiftright(packed, 32).cast("int").alias(f"{prefix}_lat"),
        (packed.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias(f"{prefix}_lon"),
    ]


def distance_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle (haversine) distance in km between two positions given in degrees."""
    lat_term = sin(radians(to_lat - from_lat) / 2) ** 2
    lon_term = sin(radians(to_lon - from_lon) / 2) ** 2
    haversine = lat_term + cos(radians(from_lat)) * cos(radians(to_lat)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
