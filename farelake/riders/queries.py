"""Card reports that run on an exported dataset.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.dates import MONTH_DAYS, DateRange
from farelake.riders import cards, companions, engagement, misuse
from farelake.sources.dataset import QUARTER, read_events, read_table

_CARD_TRAVELS_SQL = (
    "(FROM silver_events WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL)"
)

_CARD_WEEKS_SQL = f"""
SELECT *, min(week) OVER (PARTITION BY serialtarjeta) AS first_week
FROM (
    SELECT DISTINCT serialtarjeta, date_trunc('week', fecha_evento)::DATE AS week
    FROM {_CARD_TRAVELS_SQL} WHERE fecha_evento BETWEEN '2022-01-01' AND '2022-03-31'
)
"""


def active_cards_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active cards for every day of the quarter."""
    return engagement.count_active_cards(read_events(spark, data_dir), QUARTER)


ACTIVE_CARDS_SQL = f"""
SELECT snapshot_date, count(DISTINCT serialtarjeta) FILTER (fecha_evento = snapshot_date) AS daily_cards,
       count(DISTINCT serialtarjeta) FILTER (fecha_evento > snapshot_date - 7) AS weekly_cards,
       count(DISTINCT serialtarjeta) AS monthly_cards, daily_cards / nullif(monthly_cards, 0) AS stickiness
FROM (SELECT DATE '2022-01-01' + unnest(range(90))::INT AS snapshot_date)
LEFT JOIN {_CARD_TRAVELS_SQL} ON fecha_evento BETWEEN snapshot_date - 29 AND snapshot_date
GROUP BY snapshot_date
"""


def card_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active cards into new, retained, returned and lapsed cards."""
    return engagement.account_for_growth(read_events(spark, data_dir), QUARTER)


GROWTH_ACCOUNTING_SQL = f"""
WITH weeks AS ({_CARD_WEEKS_SQL}), compared AS (
    FROM (SELECT serialtarjeta, week AS week_start, first_week FROM weeks)
    FULL JOIN (SELECT serialtarjeta, week + 7 AS week_start, true AS was_active FROM weeks)
    USING (serialtarjeta, week_start)
)
SELECT week_start, count(*) FILTER (first_week = week_start) AS new_cards,
       count(*) FILTER (first_week IS NOT NULL AND was_active) AS retained_cards,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned_cards,
       count(*) FILTER (first_week IS NULL AND was_active) AS lapsed_cards
FROM (SELECT DATE '2021-12-27' + 7 * unnest(range(14))::INT AS week_start) LEFT JOIN compared USING (week_start)
GROUP BY week_start
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly card cohort that is still active in later weeks."""
    return engagement.follow_cohorts(read_events(spark, data_dir), QUARTER)


COHORT_RETENTION_SQL = f"""
WITH weeks AS ({_CARD_WEEKS_SQL})
SELECT first_week AS cohort_week, ((week - first_week) // 7)::INT AS weeks_since, count(*) AS active_cards,
       cohort_cards, count(*) / cohort_cards AS retention
FROM weeks JOIN (SELECT first_week, count(DISTINCT serialtarjeta) AS cohort_cards FROM weeks GROUP BY ALL)
USING (first_week)
GROUP BY first_week, week, cohort_cards
"""


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards in the state table by their number of active days in the last 7 and 30 days."""
    return engagement.tally_active_days(read_table(spark, data_dir, "card_state"))


ACTIVE_DAYS_HISTOGRAM_SQL = """
SELECT snapshot_date, window_days, active_days, count(*) AS cards,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, window_days) AS share
FROM (
    SELECT snapshot_date, user_id, window_days,
           max(len(list_filter(activity_array[:window_days], lambda active: active > 0)))::INT AS active_days
    FROM (SELECT *, unnest([7, 30]) AS window_days FROM card_state WHERE user_id IS NOT NULL) GROUP BY ALL
)
GROUP BY snapshot_date, window_days, active_days
"""


def card_median_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's median first and last travel hour over the quarter's last 30 days."""
    return cards.median_travel_hours(
        read_events(spark, data_dir), DateRange.ending(QUARTER.end, MONTH_DAYS)
    )


MEDIAN_HOURS_SQL = f"""
SELECT serialtarjeta AS user_id, count(*)::INT AS active_days, median(first_hour) AS median_first_hour,
       median(last_hour) AS median_last_hour
FROM (
    SELECT serialtarjeta, fecha_evento, min(hour(fechahoraevento)) AS first_hour,
           max(hour(fechahoraevento)) AS last_hour
    FROM {_CARD_TRAVELS_SQL}
    WHERE fechahoraevento IS NOT NULL AND fecha_evento BETWEEN '2022-03-02' AND '2022-03-31' GROUP BY ALL
)
GROUP BY ALL
"""


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime usage metrics per card."""
    return cards.profile_cards(read_events(spark, data_dir))


CARD_PROFILE_SQL = f"""
WITH travels AS (
    SELECT *, serialtarjeta AS user_id,
           fecha_evento - (dense_rank() OVER (PARTITION BY serialtarjeta ORDER BY fecha_evento))::INT AS streak
    FROM {_CARD_TRAVELS_SQL} WHERE fecha_evento IS NOT NULL
), counted AS (
    SELECT *, count(DISTINCT fecha_evento) OVER (PARTITION BY user_id, streak) AS streak_days,
           count(idrutaestacion) OVER (PARTITION BY user_id, idrutaestacion) AS route_travels
    FROM travels
)
SELECT user_id, min(fecha_evento) AS first_date, max(fecha_evento) AS last_date,
       count(DISTINCT fecha_evento)::INT AS active_days, max(streak_days)::INT AS longest_streak, count(*) AS travels,
       sum(montoevento)::BIGINT AS amount_spent,
       first(idrutaestacion ORDER BY route_travels DESC, idrutaestacion) AS usual_route
FROM counted GROUP BY user_id
"""


def card_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily ledger per card, with the cumulative change in its balance."""
    return cards.keep_ledger(read_events(spark, data_dir))


RUNNING_BALANCE_SQL = """
SELECT *, (sum(topped_up - spent + refunded) OVER (PARTITION BY user_id ORDER BY fecha_evento))::BIGINT AS balance
FROM (
    SELECT serialtarjeta AS user_id, fecha_evento,
           coalesce(sum(montoevento) FILTER (tipoevento = 1), 0)::BIGINT AS topped_up,
           coalesce(sum(montoevento) FILTER (tipoevento = 4), 0)::BIGINT AS spent,
           coalesce(sum(montoevento) FILTER (tipoevento = 6), 0)::BIGINT AS refunded
    FROM (SELECT DISTINCT * FROM silver_events)
    WHERE serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL AND tipoevento IN (1, 4, 6) GROUP BY ALL
)
"""


def top_up_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each top-up lasted and how much prepaid credit remains unspent."""
    return cards.follow_top_ups(read_events(spark, data_dir), QUARTER)


TOP_UP_USAGE_SQL = f"""
WITH sound AS (
    FROM silver_events WHERE fecha_evento BETWEEN '2022-01-01' AND '2022-03-31'
      AND coalesce(montoevento, 0) BETWEEN 0 AND IF(tipoevento = 1, 1000000, 100000)
), doubtful AS (FROM (FROM silver_events EXCEPT ALL FROM sound) WHERE tipoevento IN (1, 4, 6)), days AS (
    SELECT *, sum(topped_up) OVER card - least(min(balance) OVER (PARTITION BY user_id), 0) AS paid_in,
           sum(topped_up) OVER card - balance AS used
    FROM ({RUNNING_BALANCE_SQL.replace("silver_events", "sound")})
    WINDOW card AS (PARTITION BY user_id ORDER BY fecha_evento)
)
SELECT user_id, paid.fecha_evento AS topped_up_on, paid.topped_up,
       min(other.fecha_evento) FILTER (other.used >= paid.paid_in) AS used_up_on,
       min(least(greatest(paid.paid_in - other.used, 0), paid.topped_up))::BIGINT AS unspent,
       (SELECT count(*) FROM doubtful WHERE serialtarjeta = paid.user_id) AS doubtful_rows
FROM days paid JOIN days other USING (user_id) WHERE paid.topped_up > 0 GROUP BY 1, 2, 3
"""


def card_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each card's boardings into journeys, so that a trip with transfers counts once."""
    return cards.chain_journeys(read_events(spark, data_dir))


JOURNEYS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(fechahoraevento > lag(fechahoraevento) OVER card + INTERVAL 60 MINUTE, true) AS opens
    FROM {_CARD_TRAVELS_SQL} WHERE fechahoraevento IS NOT NULL
    WINDOW card AS (PARTITION BY serialtarjeta ORDER BY fechahoraevento)
)
SELECT serialtarjeta AS user_id, journey_no, min(fechahoraevento) AS started_at,
       max(fechahoraevento) AS last_boarding_at, count(*) AS boardings, count(DISTINCT idrutaestacion) AS routes,
       sum(montoevento)::BIGINT AS amount_spent
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY serialtarjeta ORDER BY fechahoraevento) AS journey_no
    FROM marked
)
GROUP BY ALL
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: fares charged within a minute of the card's previous fare on the same vehicle."""
    return misuse.find_double_charges(read_events(spark, data_dir))


DOUBLE_CHARGES_SQL = f"""
SELECT serialtarjeta, idsam, fechahoraevento AS charged_at,
       lag(fechahoraevento) OVER (PARTITION BY serialtarjeta, idsam ORDER BY fechahoraevento) AS previous_at,
       max(montoevento) AS amount
FROM {_CARD_TRAVELS_SQL} WHERE montoevento > 0 AND idsam IS NOT NULL AND fechahoraevento IS NOT NULL
GROUP BY serialtarjeta, idsam, fechahoraevento
QUALIFY charged_at <= previous_at + INTERVAL 60 SECOND
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that move faster than a bus can, which suggests cloning or sharing."""
    return misuse.find_impossible_travel(read_events(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH boardings AS (
    SELECT DISTINCT serialtarjeta, fechahoraevento, radians(latitude) AS lat, radians(longitude) AS lon
    FROM {_CARD_TRAVELS_SQL}
    WHERE fechahoraevento IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND (latitude <> 0 OR longitude <> 0)
), moves AS (
    SELECT serialtarjeta, date_diff('microsecond', lag(fechahoraevento) OVER card, fechahoraevento) / 3.6e9 AS hours,
           sin((lat - lag(lat) OVER card) / 2) ^ 2
               + cos(lat) * cos(lag(lat) OVER card) * sin((lon - lag(lon) OVER card) / 2) ^ 2 AS haversine
    FROM boardings WINDOW card AS (PARTITION BY serialtarjeta ORDER BY fechahoraevento, lat, lon)
)
SELECT serialtarjeta, count(*) AS moves, count(*) FILTER (km > greatest(5, 100 * hours)) AS impossible_moves,
       max(km) FILTER (km > greatest(5, 100 * hours)) AS longest_km
FROM (SELECT *, 2 * 6371 * asin(sqrt(least(haversine, 1))) AS km FROM moves WHERE hours IS NOT NULL)
GROUP BY serialtarjeta HAVING impossible_moves > 0
"""


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards that regularly board together, to estimate the demand for group fares."""
    return companions.group_companions(read_events(spark, data_dir))


COMPANION_GROUPS_SQL = f"""
WITH RECURSIVE taps AS (
    SELECT DISTINCT idsam, fechahoraevento AS tapped_at, serialtarjeta AS card
    FROM {_CARD_TRAVELS_SQL} WHERE idsam IS NOT NULL AND fechahoraevento IS NOT NULL
), dates AS (
    SELECT card, count(DISTINCT tapped_at::DATE) AS dates FROM taps GROUP BY card
), together AS (
    SELECT card, lag(card) OVER queue AS other, tapped_at::DATE AS day
    FROM taps WINDOW queue AS (PARTITION BY idsam ORDER BY tapped_at, card)
    QUALIFY card <> other AND tapped_at <= lag(tapped_at) OVER queue + INTERVAL 10 SECOND
), links AS (
    SELECT pair.card, pair.other
    FROM (FROM together UNION SELECT other, card, day FROM together) pair
    JOIN dates mine ON mine.card = pair.card JOIN dates theirs ON theirs.card = pair.other
    GROUP BY pair.card, pair.other HAVING count(*) >= greatest(5, max(mine.dates) / 2, max(theirs.dates) / 2)
), reached(user_id, card) AS (
    SELECT card, card FROM links UNION SELECT user_id, other FROM reached JOIN links USING (card)
)
SELECT user_id, min(card) AS group_id, count(DISTINCT card) AS group_size FROM reached GROUP BY user_id
"""
