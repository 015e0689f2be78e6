"""Entry points for running the location reports on an exported dataset.

Each public ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.places import anchors, cells, flows, headways, onboard, route_shapes
from farelake.sources.dataset import read_events

_LOCATED_SQL = """(
    SELECT *, floor(latitude * {scale})::INT AS cell_lat, floor(longitude * {scale})::INT AS cell_lon
    FROM silver_events
    WHERE tipoevento = 4 AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)"""

_CONSECUTIVE_BOARDINGS_SQL = f"""(
    SELECT serialtarjeta, [cell_lat, cell_lon] AS origin, lead([cell_lat, cell_lon]) OVER day AS following,
           first([cell_lat, cell_lon]) OVER day AS home
    FROM {_LOCATED_SQL} WHERE serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL
    WINDOW day AS (PARTITION BY serialtarjeta, fechahoraevento::DATE ORDER BY fechahoraevento, cell_lat, cell_lon)
)"""

_MOVES_SQL = f"""
SELECT origin, following AS destination, count(*) AS moves FROM {_CONSECUTIVE_BOARDINGS_SQL} WHERE origin <> following GROUP BY ALL
"""

_OD_COLUMNS_SQL = "origin[1] AS from_lat, origin[2] AS from_lon, destination[1] AS to_lat, destination[2] AS to_lon"


def boarding_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate boardings, distinct cards and revenue by grid cell and hour of day."""
    return cells.heatmap(read_events(spark, data_dir))


HEATMAP_SQL = f"""
SELECT cell_lat, cell_lon, hour(fechahoraevento)::INT AS hour_of_day, count(*) AS travels,
       count(DISTINCT serialtarjeta) AS cards, sum(montoevento)::BIGINT AS revenue
FROM {_LOCATED_SQL.format(scale=200)} WHERE fechahoraevento IS NOT NULL GROUP BY ALL
"""


def boarding_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops and terminals by clustering adjacent grid cells with repeated boardings."""
    return cells.find_zones(read_events(spark, data_dir))


ZONES_SQL = f"""
WITH RECURSIVE busy AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS cell, count(*) AS travels
    FROM {_LOCATED_SQL.format(scale=5000)} GROUP BY ALL HAVING count(*) >= 3
), touching AS (
    SELECT a.cell AS other, b.cell AS neighbour
    FROM busy a JOIN busy b
      ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reached(cell, other) AS (
    SELECT cell, cell FROM busy UNION SELECT cell, neighbour FROM reached JOIN touching USING (other)
)
SELECT cell_lat, cell_lon, travels, min(other)[1] AS zone_lat, min(other)[2] AS zone_lon, count(*) AS zone_cells
FROM busy JOIN reached USING (cell) GROUP BY ALL
"""


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between grid cells, using each card's next boarding that day as the destination."""
    return flows.trip_matrix(read_events(spark, data_dir))


TRIP_MATRIX_SQL = f"""
SELECT {_OD_COLUMNS_SQL}, count(*) AS trips, count(DISTINCT serialtarjeta) AS cards
FROM (SELECT *, coalesce(following, home) AS destination FROM {_CONSECUTIVE_BOARDINGS_SQL.format(scale=100)})
WHERE origin <> destination GROUP BY ALL
"""


def origin_destination_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the moves between grid cells to match total boardings."""
    return flows.balance_moves(read_events(spark, data_dir))


BALANCED_MOVES_SQL = f"""
WITH RECURSIVE targets AS (
    SELECT [cell_lat, cell_lon] AS cell, count(*) AS boardings FROM {_LOCATED_SQL.format(scale=100)} GROUP BY ALL
), fitted AS (
    SELECT *, moves::DOUBLE AS flow, 0 AS step FROM ({_MOVES_SQL.format(scale=100)})
    UNION ALL
    SELECT origin, destination, moves, flow * boardings / sum(flow) OVER (PARTITION BY cell), step + 1
    FROM fitted JOIN targets ON cell = IF(step % 2 = 0, origin, destination) WHERE step < 20
)
SELECT {_OD_COLUMNS_SQL}, moves, flow FROM fitted WHERE step = 20
"""


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each grid cell in the graph of rider moves."""
    return flows.rank_places(read_events(spark, data_dir))


PLACE_RANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT *, moves / sum(moves) OVER (PARTITION BY origin) AS share FROM ({_MOVES_SQL.format(scale=1000)})
), ranked AS (
    SELECT cell, 1 / count(*) OVER () AS score, 0 AS step
    FROM (SELECT origin AS cell FROM edges UNION SELECT destination FROM edges)
    UNION ALL
    SELECT cell, (0.15 + 0.85 * sum(sum(stranded)) OVER ()) / count(*) OVER () + 0.85 * sum(received), step + 1
    FROM (
        SELECT step, unnest([cell, coalesce(destination, cell)]) AS cell,
               unnest([0, coalesce(score * share, 0)]) AS received, unnest([IF(share IS NULL, score, 0), 0]) AS stranded
        FROM ranked LEFT JOIN edges ON cell = origin WHERE step < 20
    )
    GROUP BY cell, step
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, score FROM ranked WHERE step = 20
"""


def card_anchor_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's most frequent first and last weekday boarding locations and the commute distance."""
    return anchors.find_anchors(read_events(spark, data_dir))


ANCHOR_PLACES_SQL = f"""
WITH days AS (
    SELECT serialtarjeta AS user_id, fechahoraevento::DATE, max(fechahoraevento) - min(fechahoraevento) AS span,
           list([cell_lat, cell_lon] ORDER BY fechahoraevento, cell_lat, cell_lon) AS cells
    FROM {_LOCATED_SQL.format(scale=200)} WHERE serialtarjeta IS NOT NULL AND isodow(fechahoraevento) < 6 GROUP BY ALL
), homes AS (
    SELECT user_id, cells[1] AS home, count(*) AS home_days, sum(count(*)) OVER (PARTITION BY user_id) AS weekdays
    FROM days GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY home_days DESC, home) = 1
), works AS (
    SELECT user_id, cells[-1] AS away, count(*) AS work_days
    FROM days WHERE span >= INTERVAL 4 HOUR AND cells[1] <> cells[-1]
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY work_days DESC, away) = 1
)
SELECT user_id, weekdays::BIGINT AS weekdays, home[1] AS home_lat, home[2] AS home_lon, home_days,
       away[1] AS work_lat, away[2] AS work_lon, coalesce(work_days, 0) AS work_days,
       2 * 6371 * asin(sqrt(
           sin(radians(work_lat - home_lat) / 400) ^ 2 + sin(radians(work_lon - home_lon) / 400) ^ 2
           * cos(radians(home_lat + 0.5) / 200) * cos(radians(work_lat + 0.5) / 200))) AS commute_km
FROM homes LEFT JOIN works USING (user_id)
"""


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's stop sequence per direction from its boarding coordinates."""
    return route_shapes.infer_route_shapes(read_events(spark, data_dir))


def onboard_load_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's occupancy between stops and flag crowded segments."""
    return onboard.estimate_load(read_events(spark, data_dir))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider wait times and vehicle bunching rates by route and hour of day."""
    return headways.measure_headways(read_events(spark, data_dir))
