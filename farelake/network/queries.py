"""Entry points for running the route, vehicle and revenue reports on an exported dataset.

Each query is followed by a ``_SQL`` constant holding an independent reference implementation for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.network import capping, revenue, routes, settlement, vehicles
from farelake.network.fares import EXCLUSION_COLUMNS
from farelake.sources.dataset import QUARTER, read_events

_ROUTE_TRAVELS_SQL = "(SELECT *, idrutaestacion AS id_ruta FROM silver_events WHERE tipoevento = 4 AND idrutaestacion IS NOT NULL)"

_VALIDATED_TRAVELS_SQL = """
SELECT *, coalesce(fecha_evento NOT BETWEEN '2022-01-01' AND '2022-03-31', true) AS misdated,
       coalesce(montoevento < 0 OR montoevento > 100000, false) AS misread, NOT (misdated OR misread) AS sound
FROM (SELECT *, count(*) AS copies FROM silver_events WHERE tipoevento = 4 GROUP BY ALL)
"""

_EXCLUSION_METRICS_SQL = """
sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (misdated) AS misdated_travels,
count(*) FILTER (misread) AS misread_travels, sum(IF(misread, montoevento, 0))::BIGINT AS misread_amount
"""


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per vehicle, including distinct counts that cannot be summed from hourly aggregates."""
    return vehicles.summarise_vehicle_days(read_events(spark, data_dir))


VEHICLE_DAYS_SQL = """
SELECT idsam AS id_transporte, fecha_evento AS fecha_viaje, count(*) AS cantidad_viajes,
       count(DISTINCT serialtarjeta) AS cantidad_tarjetas, count(DISTINCT idrutaestacion) AS routes,
       sum(montoevento)::DOUBLE AS total_recaudado, min(fechahoraevento) AS first_boarding,
       max(fechahoraevento) AS last_boarding, count(DISTINCT hour(fechahoraevento))::INT AS service_hours
FROM silver_events WHERE tipoevento = 4 GROUP BY ALL
"""


def top_vehicles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vehicles by revenue per route and month."""
    return vehicles.top_vehicles(read_events(spark, data_dir))


TOP_VEHICLES_SQL = f"""
SELECT id_ruta, month_start,
       (row_number() OVER (PARTITION BY id_ruta, month_start ORDER BY revenue DESC, idsam))::INT AS place,
       idsam AS id_transporte, travels, revenue
FROM (
    SELECT id_ruta, date_trunc('month', fecha_evento)::DATE AS month_start, idsam, count(*) AS travels,
           coalesce(sum(montoevento), 0)::BIGINT AS revenue
    FROM {_ROUTE_TRAVELS_SQL} WHERE idsam IS NOT NULL AND fecha_evento IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""


def vehicle_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's route assignments with their validity periods."""
    return vehicles.route_history(read_events(spark, data_dir))


ROUTE_HISTORY_SQL = f"""
WITH days AS (
    SELECT idsam, fecha_evento, id_ruta
    FROM {_ROUTE_TRAVELS_SQL} WHERE idsam IS NOT NULL AND fecha_evento IS NOT NULL
    GROUP BY idsam, fecha_evento, id_ruta
    QUALIFY row_number() OVER (PARTITION BY idsam, fecha_evento ORDER BY count(*) DESC, id_ruta) = 1
), changes AS (
    SELECT *, count(*) OVER (vehicle ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS days_left
    FROM days WINDOW vehicle AS (PARTITION BY idsam ORDER BY fecha_evento)
    QUALIFY id_ruta IS DISTINCT FROM lag(id_ruta) OVER vehicle
)
SELECT idsam AS id_transporte, fecha_evento AS valid_from, lead(fecha_evento) OVER later AS valid_to, id_ruta,
       (days_left - lead(days_left, 1, 0) OVER later)::INT AS service_days
FROM changes WINDOW later AS (PARTITION BY idsam ORDER BY fecha_evento)
"""


def route_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's daily travels and revenue per route, with rolling totals and a week-over-week ratio."""
    return routes.daily_trend(read_events(spark, data_dir), QUARTER)


ROUTE_TREND_SQL = f"""
WITH quarter AS (FROM {_ROUTE_TRAVELS_SQL} WHERE fecha_evento BETWEEN '2022-01-01' AND '2022-03-31'), days AS (
    SELECT id_ruta, fecha_evento AS fecha_viaje, count(tipoevento) AS travels,
           coalesce(sum(montoevento), 0)::BIGINT AS revenue
    FROM (SELECT id_ruta, DATE '2022-01-01' + unnest(range(90))::INT AS fecha_evento FROM quarter GROUP BY id_ruta)
    LEFT JOIN quarter USING (id_ruta, fecha_evento) GROUP BY ALL
)
SELECT *, (sum(travels) OVER (route ROWS 6 PRECEDING))::BIGINT AS travels_7d,
       (sum(revenue) OVER (route ROWS 29 PRECEDING))::BIGINT AS revenue_30d,
       travels / nullif(lag(travels, 7) OVER route, 0) AS week_ratio
FROM days WINDOW route AS (PARTITION BY id_ruta ORDER BY fecha_viaje)
"""


def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's demand by weekday and hour, with the peak hour flagged."""
    return routes.peak_hours(read_events(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT *, travels / sum(travels) OVER day AS share,
       row_number() OVER (day ORDER BY travels DESC, hour_of_day) = 1 AS is_peak
FROM (
    SELECT id_ruta, isodow(fechahoraevento)::INT AS weekday, hour(fechahoraevento)::INT AS hour_of_day,
           count(*) AS travels
    FROM {_ROUTE_TRAVELS_SQL} WHERE fechahoraevento IS NOT NULL GROUP BY ALL
)
WINDOW day AS (PARTITION BY id_ruta, weekday)
"""


def route_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between routes made within an hour."""
    return routes.count_transfers(read_events(spark, data_dir))


TRANSFERS_SQL = f"""
SELECT from_route, to_route, count(*) AS transfers, count(DISTINCT serialtarjeta) AS cards, avg(gap) AS mean_gap_seconds
FROM (
    SELECT serialtarjeta, lag(id_ruta) OVER card AS from_route, id_ruta AS to_route,
           date_diff('microsecond', lag(fechahoraevento) OVER card, fechahoraevento) / 1e6 AS gap
    FROM {_ROUTE_TRAVELS_SQL} WHERE serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL
    WINDOW card AS (PARTITION BY serialtarjeta ORDER BY fechahoraevento, id_ruta)
)
WHERE from_route <> to_route AND gap > 0 AND gap <= 3600 GROUP BY ALL
"""


def route_shared_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards that each pair of routes has in common."""
    return routes.shared_riders(read_events(spark, data_dir))


SHARED_RIDERS_SQL = f"""
WITH riders AS (
    SELECT id_ruta, serialtarjeta, count(*) OVER (PARTITION BY id_ruta) AS size
    FROM {_ROUTE_TRAVELS_SQL} WHERE serialtarjeta IS NOT NULL GROUP BY id_ruta, serialtarjeta
)
SELECT a.id_ruta AS route_a, b.id_ruta AS route_b, count(*) AS shared_cards,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM riders a JOIN riders b ON a.serialtarjeta = b.serialtarjeta AND a.id_ruta < b.id_ruta
GROUP BY a.id_ruta, b.id_ruta, a.size, b.size
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fare statement, with subtotals and a grand total."""
    return revenue.fare_statement(read_events(spark, data_dir))


FARE_STATEMENT_SQL = """
SELECT level, IF(level > 0, date_trunc('month', fecha_evento)::DATE, NULL) AS month_start,
       IF(level > 1, identidad, NULL) AS identidad, IF(level > 2, tipotransporte, NULL) AS tipotransporte,
       IF(level > 3, producto, NULL) AS producto, count(*) AS travels, sum(montoevento)::BIGINT AS revenue,
       count(DISTINCT serialtarjeta) AS cards
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM silver_events WHERE tipoevento = 4) GROUP BY ALL
"""


def fare_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles and dates where the card reader's charges deviated from the modal fare."""
    return revenue.find_fare_deviations(read_events(spark, data_dir))


FARE_DEVIATIONS_SQL = """
WITH charges AS (
    SELECT *, count(*) OVER (PARTITION BY fecha_evento, producto, tipotransporte, montoevento) AS frequency
    FROM silver_events
    WHERE tipoevento = 4 AND idsam IS NOT NULL AND fecha_evento IS NOT NULL AND producto IS NOT NULL
      AND tipotransporte IS NOT NULL AND montoevento IS NOT NULL
), compared AS (
    SELECT *, montoevento::BIGINT - first(montoevento) OVER (
        PARTITION BY fecha_evento, producto, tipotransporte ORDER BY frequency DESC, montoevento) AS excess
    FROM charges
)
SELECT idsam, fecha_evento, count(*) AS travels, count(*) FILTER (excess <> 0) AS deviating_travels,
       sum(greatest(excess, 0))::BIGINT AS overcharged, -sum(least(excess, 0))::BIGINT AS undercharged
FROM compared GROUP BY idsam, fecha_evento HAVING deviating_travels > 0
"""


def tariff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare history per product and bus type, with the change in demand after each fare change."""
    return revenue.trace_tariffs(read_events(spark, data_dir), QUARTER)


TARIFF_PERIODS_SQL = f"""
WITH screened AS (FROM ({_VALIDATED_TRAVELS_SQL}) WHERE (producto || tipotransporte || montoevento) IS NOT NULL), days AS (
    SELECT producto, tipotransporte, fecha_evento, first(montoevento ORDER BY travels DESC, montoevento) AS fare,
           max(travels) AS support, sum(travels) AS travels
    FROM (
        SELECT producto, tipotransporte, fecha_evento, montoevento, count(*) AS travels FROM screened
        WHERE sound GROUP BY ALL
    )
    GROUP BY ALL
), proven AS (
    SELECT *, IF(sum(support) OVER (PARTITION BY producto, tipotransporte, fare, island) >= 10, fare, NULL) AS proven
    FROM (
        SELECT *, row_number() OVER (PARTITION BY producto, tipotransporte ORDER BY fecha_evento) AS day_no,
               day_no - row_number() OVER (PARTITION BY producto, tipotransporte, fare ORDER BY fecha_evento) AS island
        FROM days
    )
), smoothed AS (
    SELECT *, coalesce(
        arg_max(proven, day_no) OVER (tariff ORDER BY day_no), arg_min(proven, day_no) OVER tariff, fare) AS usual_fare
    FROM proven WINDOW tariff AS (PARTITION BY producto, tipotransporte)
), periods AS (
    SELECT producto, tipotransporte, min(fecha_evento) AS valid_from, usual_fare, count(*)::INT AS service_days,
           sum(travels)::BIGINT AS travels, sum(support) AS support
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY producto, tipotransporte, usual_fare ORDER BY day_no) AS run
        FROM smoothed
    )
    GROUP BY producto, tipotransporte, usual_fare, run
)
SELECT producto, tipotransporte, valid_from, lead(valid_from) OVER tariff AS valid_to, usual_fare, service_days,
       travels, usual_fare / nullif(lag(usual_fare) OVER tariff, 0) AS fare_ratio,
       travels / service_days / lag(travels / service_days) OVER tariff AS demand_ratio,
       coalesce(support, 0) >= 10 AS is_supported,
       {", ".join(f"IF(valid_to IS NULL, {name}, 0) AS {name}" for name in EXCLUSION_COLUMNS)}
FROM (SELECT producto, tipotransporte, {_EXCLUSION_METRICS_SQL} FROM screened GROUP BY ALL)
LEFT JOIN periods USING (producto, tipotransporte)
WINDOW tariff AS (PARTITION BY producto, tipotransporte ORDER BY valid_from)
"""


def fare_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of three candidate fare caps for each week of the quarter."""
    return capping.price_caps(read_events(spark, data_dir), QUARTER)


CAPPED_WEEKS_SQL = f"""
WITH screened AS (
    SELECT *, IF(misdated, NULL, date_trunc('week', fecha_evento)::DATE) AS week_start FROM ({_VALIDATED_TRAVELS_SQL})
), days AS (
    SELECT serialtarjeta, week_start, sum(montoevento) FILTER (sound) AS spent, count(*) FILTER (sound) AS travels
    FROM screened GROUP BY serialtarjeta, week_start, fecha_evento
), weeks AS (
    SELECT week_start, daily_cap, IF(max(travels) > 0, serialtarjeta, NULL) AS card, coalesce(sum(spent), 0) AS paid,
           serialtarjeta IS NULL OR max(travels) > 20 AS exempt,
           IF(exempt, paid, least(sum(least(coalesce(spent, 0), daily_cap)), 4 * daily_cap)) AS capped
    FROM (SELECT *, unnest([6000, 8000, 10000]) AS daily_cap FROM days) GROUP BY serialtarjeta, week_start, daily_cap
), priced AS (
    SELECT week_start, daily_cap, 4 * daily_cap AS weekly_cap, count(card) AS cards,
           count(*) FILTER (capped < paid) AS capped_cards, sum(paid)::BIGINT AS revenue,
           sum(paid - capped)::BIGINT AS forgone, count(card) FILTER (exempt) AS exempt_cards,
           sum(IF(exempt, paid, 0))::BIGINT AS exempt_revenue
    FROM weeks GROUP BY ALL
)
SELECT priced.*, dirt.* EXCLUDE (week_start)
FROM priced JOIN (SELECT week_start, {_EXCLUSION_METRICS_SQL} FROM screened GROUP BY ALL) dirt
  ON priced.week_start IS NOT DISTINCT FROM dirt.week_start
"""


def entity_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operating company's monthly settlement balance for journeys shared with other companies."""
    return settlement.settle_entities(read_events(spark, data_dir), QUARTER)


SETTLEMENT_SQL = f"""
WITH screened AS (
    SELECT *, sound AND (serialtarjeta || fechahoraevento || identidad) IS NOT NULL AS linked
    FROM (
        SELECT * REPLACE (1 AS copies) FROM ({_VALIDATED_TRAVELS_SQL})
        UNION ALL BY NAME
        SELECT identidad, copies, IF(misdated, NULL, fecha_evento) AS fecha_evento, false AS misdated, false AS sound
        FROM ({_VALIDATED_TRAVELS_SQL}) WHERE copies > 1
    )
), marked AS (
    SELECT *, fechahoraevento > lag(fechahoraevento) OVER card + INTERVAL 60 MINUTE AS opens FROM screened
    WINDOW card AS (PARTITION BY linked, serialtarjeta ORDER BY fechahoraevento)
), numbered AS (
    SELECT *, IF(sound, coalesce(montoevento, 0), 0) AS fare,
           IF(linked, (serialtarjeta, count(*) FILTER (opens) OVER card), NULL) AS trip
    FROM marked WINDOW card AS (PARTITION BY linked, serialtarjeta ORDER BY fechahoraevento)
), legs AS (
    SELECT *, CASE WHEN linked THEN min(fechahoraevento) OVER journey WHEN NOT misdated THEN fecha_evento END AS began,
           sum(fare) OVER journey AS pool, count(*) OVER journey AS legs,
           row_number() OVER (journey ORDER BY identidad) AS leg,
           linked AND legs <= 4 AND min(identidad) OVER journey < max(identidad) OVER journey AS is_shared
    FROM numbered WINDOW journey AS (PARTITION BY trip)
)
SELECT date_trunc('month', began)::DATE AS month_start, identidad, count(DISTINCT trip) AS journeys,
       count(DISTINCT trip) FILTER (is_shared) AS shared_journeys,
       count(DISTINCT trip) FILTER (legs > 4) AS overlong_journeys,
       count(*) FILTER (sound AND NOT linked) AS unlinked_travels, count(*) FILTER (sound) AS boardings,
       sum(fare)::BIGINT AS collected,
       sum(IF(is_shared, pool * leg // legs - pool * (leg - 1) // legs, fare))::BIGINT AS earned,
       earned - collected AS balance, {_EXCLUSION_METRICS_SQL}
FROM legs GROUP BY month_start, identidad
"""
