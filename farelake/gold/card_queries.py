"""Queries that run the daily and cumulative card jobs on an exported dataset, writing to a scratch lake.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.dates import ONE_DAY
from farelake.events import SOURCE_PATH, select_travels
from farelake.gold.card_state import DAILY_VALUES, fold_day, roll_up, unnest_days
from farelake.gold.cumulated import (
    backfill_cumulated,
    catch_up_cumulated,
    retire_cards,
    seed_cumulated,
)
from farelake.gold.daily import backfill_daily, daily_activity, load_daily, merge_daily
from farelake.gold.restate import repair_late_travels
from farelake.gold.state_audit import check_continuity
from farelake.plans.load_window import RunOptions
from farelake.session import bounded_tasks
from farelake.silver.conform import conform
from farelake.silver.queries import ALL_EVENTS_SQL, TYPED_BRONZE_SQL
from farelake.sources.dataset import (
    QUARTER,
    YEAR_TO_DATE,
    read_bronze,
    read_events,
    read_table,
)
from farelake.sources.lake import Lake
from farelake.sources.layouts import (
    CARRIED_STATE,
    CUMULATED_ACTIVITY,
    DAILY_ACTIVITY,
    RESTATEMENTS,
    STATE_COLUMNS,
)

_ARRAYS_SQL = ", ".join(DAILY_VALUES)

_DAILY_ROWS_SQL = """
SELECT serialtarjeta AS user_id, (serialtarjeta IS NOT NULL)::INT AS is_active_today, count(*) AS num_travels,
       sum(montoevento)::BIGINT AS amount_spent, count(*) FILTER (tipotransporte = 0) AS num_internal_bus,
       count(*) FILTER (tipotransporte = 1) AS num_normal_bus, count(*) FILTER (tipotransporte = 3) AS num_ac_bus,
       min(hour(fechahoraevento)) AS first_travel_hour, max(hour(fechahoraevento)) AS last_travel_hour,
       fecha_evento AS snapshot_date
FROM {events} WHERE tipoevento = 4 AND fecha_evento IS NOT NULL GROUP BY ALL
"""

_METRICS_SQL = """
(list_sum(amount_spent_array{part}) * copies)::BIGINT AS amount_spent_{span},
(list_sum(internal_bus_array{part}) * copies)::BIGINT AS num_internal_bus_{span},
(list_sum(normal_bus_array{part}) * copies)::BIGINT AS num_normal_bus_{span},
(list_sum(ac_bus_array{part}) * copies)::BIGINT AS num_ac_bus_{span},
list_avg(first_travel_array{part}) AS median_first_travel_hour_{span},
list_avg(last_travel_array{part}) AS median_last_travel_hour_{span}
"""

ROLLED_UP_SQL = f"""
SELECT user_id, activity_array[1] AS is_daily_active, IF(list_sum(activity_array) > 0, 1, 0) AS is_monthly_active,
       IF(list_sum(activity_array[:7]) > 0, 1, 0) AS is_weekly_active, {_ARRAYS_SQL},
       {_METRICS_SQL.format(part="[:7]", span="7d")}, {_METRICS_SQL.format(part="", span="30d")}, snapshot_date
FROM (SELECT *, count(*) AS copies FROM {{state}} GROUP BY ALL)
"""


def _format_array_columns(template: str) -> str:
    return ", ".join(
        f"{template.format(array=array, value=value)} AS {array}"
        for array, value in DAILY_VALUES.items()
    )


def read_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card state snapshot for the day before the quarter starts."""
    return read_table(spark, data_dir, "card_state").filter(
        col("snapshot_date") == QUARTER.start - ONE_DAY
    )


def daily_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity for all events with a non-null date, without writing it."""
    return daily_activity(select_travels(read_events(spark, data_dir), "fecha_evento"))


DAILY_ACTIVITY_SQL = _DAILY_ROWS_SQL.format(events="silver_events")


def daily_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 14 March, run two single-day incremental loads, and return the daily table."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    for options in (
        RunOptions(reprocess_date=date(2022, 3, 14)),
        RunOptions(),
        RunOptions(),
    ):
        load_daily(lake, events, options)
    return lake.read(DAILY_ACTIVITY)


THREE_DAILY_RUNS_SQL = f"""
WITH daily AS ({DAILY_ACTIVITY_SQL}),
one AS (FROM daily WHERE snapshot_date = '2022-03-14'),
two AS (
    FROM one UNION ALL FROM daily WHERE snapshot_date = (SELECT coalesce(max(snapshot_date) + 1, '2022-01-01') FROM one)
)
FROM two UNION ALL FROM daily WHERE snapshot_date = (SELECT coalesce(max(snapshot_date) + 1, '2022-01-01') FROM two)
"""


def daily_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year to date in a single run and return the daily table."""
    lake = Lake.scratch(spark)
    backfill_daily(lake, read_events(spark, data_dir), YEAR_TO_DATE)
    return lake.read(DAILY_ACTIVITY)


DAILY_HISTORY_SQL = f"FROM ({DAILY_ACTIVITY_SQL}) WHERE snapshot_date BETWEEN '2022-01-01' AND '2022-04-21'"


def daily_activity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze events into the backfilled daily table and return the result."""
    lake = Lake.scratch(spark)
    backfill_daily(lake, read_events(spark, data_dir), YEAR_TO_DATE)
    new_events = select_travels(
        conform(read_bronze(spark, data_dir)), period=YEAR_TO_DATE
    )
    merge_daily(lake.table(DAILY_ACTIVITY), new_events, delivery="april")
    return lake.read(DAILY_ACTIVITY)


MERGED_DAILY_HISTORY_SQL = f"""
FROM ({_DAILY_ROWS_SQL.format(events=f"({ALL_EVENTS_SQL})")}) WHERE snapshot_date BETWEEN '2022-01-01' AND '2022-04-21'
"""


def cumulated_fold_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quarter's first day of activity to the initial state, without deduplicating rows."""
    daily_df = daily_activity(
        read_events(spark, data_dir).filter(col("fecha_evento") == QUARTER.start)
    )
    return fold_day(read_initial_state(spark, data_dir), daily_df, QUARTER.start)


_INITIAL_STATE_SQL = "(FROM card_state WHERE snapshot_date = '2021-12-31')"

_NEXT_STATE_SQL = f"""
SELECT user_id, {_format_array_columns("IF({array} IS NULL, [{value}], list_prepend(coalesce({value}, 0), {array}[:29]))")},
       DATE '{{day}}' AS snapshot_date
FROM {{state}} FULL JOIN (FROM ({DAILY_ACTIVITY_SQL}) WHERE snapshot_date = '{{day}}') USING (user_id)
"""

FIRST_DAY_STATE_SQL = _NEXT_STATE_SQL.format(state=_INITIAL_STATE_SQL, day="2022-01-01")


def cumulated_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the card state over a missed week, simulating a restart after the first four days."""
    lake = Lake.scratch(spark)
    daily_df = daily_activity(read_events(spark, data_dir))
    seed_cumulated(lake, read_initial_state(spark, data_dir))
    catch_up_cumulated(lake, daily_df, through=date(2022, 1, 4))
    restarted_lake = Lake(spark, lake.root, prefix=lake.prefix)
    catch_up_cumulated(restarted_lake, daily_df, through=date(2022, 1, 7))
    return restarted_lake.read(CUMULATED_ACTIVITY, QUARTER).select(*STATE_COLUMNS)


FIRST_WEEK_STATE_SQL = f"""
WITH day0 AS {_INITIAL_STATE_SQL},
{", ".join(f"day{n} AS ({_NEXT_STATE_SQL.format(state=f'day{n - 1}', day=date(2022, 1, n))})" for n in range(1, 8))}
FROM ({" UNION ".join(f"FROM day{n}" for n in range(1, 8))}) WHERE user_id IS NOT NULL
"""


def cumulated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every snapshot in the quarter from events, with no initial state."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    with bounded_tasks(spark, events.count()):
        backfill_cumulated(lake, daily_activity(events), QUARTER)
    return lake.read(CUMULATED_ACTIVITY)


_QUARTER_STATE_SQL = f"""
WITH daily AS (
    FROM ({DAILY_ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND snapshot_date BETWEEN '2022-01-01' AND '2022-03-31'
), days AS (
    SELECT user_id, min(snapshot_date) AS first_date,
           min(snapshot_date) + unnest(range(DATE '2022-04-01' - min(snapshot_date)))::INT AS snapshot_date
    FROM daily GROUP BY user_id
)
SELECT user_id,
       {_format_array_columns("list(IF(snapshot_date = first_date, {value}, coalesce({value}, 0))) OVER month")}, snapshot_date
FROM days LEFT JOIN daily USING (user_id, snapshot_date)
WINDOW month AS (PARTITION BY user_id ORDER BY snapshot_date DESC ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
"""

QUARTER_SNAPSHOTS_SQL = ROLLED_UP_SQL.format(state=f"({_QUARTER_STATE_SQL})")


def cumulated_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's snapshots restated by late-arriving bronze travels, with new and previous metrics."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    late_events = conform(read_bronze(spark, data_dir)).drop(SOURCE_PATH)
    with bounded_tasks(spark, events.count()):
        backfill_cumulated(lake, daily_activity(events), QUARTER)
    repair_late_travels(
        lake,
        daily_activity(events.unionByName(late_events)),
        late_events,
        QUARTER,
        delivery="april",
    )
    return lake.read(RESTATEMENTS).drop("delivery")


RESTATED_SNAPSHOTS_SQL = f"""
WITH travels AS (
    SELECT serialtarjeta AS user_id, fecha_evento, late, sum(montoevento) AS amount
    FROM (SELECT *, false AS late FROM silver_events UNION ALL BY NAME SELECT *, true AS late FROM ({TYPED_BRONZE_SQL}))
    WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND fecha_evento BETWEEN '2022-01-01' AND '2022-03-31'
    GROUP BY ALL
), restated AS (
    SELECT DISTINCT user_id, fecha_evento + unnest(range(30))::INT AS snapshot_date FROM travels WHERE late
)
SELECT user_id, snapshot_date,
       (count(DISTINCT fecha_evento) FILTER (snapshot_date - fecha_evento < 7))::INT AS active_days_7d,
       count(DISTINCT fecha_evento)::INT AS active_days_30d,
       coalesce(sum(amount) FILTER (snapshot_date - fecha_evento < 7), 0)::BIGINT AS amount_spent_7d,
       coalesce(sum(amount), 0)::BIGINT AS amount_spent_30d,
       coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS previous_amount_30d
FROM restated JOIN travels USING (user_id)
WHERE snapshot_date - fecha_evento BETWEEN 0 AND 29 AND snapshot_date <= '2022-03-31'
GROUP BY user_id, snapshot_date
"""


def cumulated_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity flags and 7- and 30-day metrics from the stored card state."""
    return roll_up(read_table(spark, data_dir, "card_state"))


ROLLED_UP_STATE_SQL = ROLLED_UP_SQL.format(state="card_state")


def card_state_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot's arrays into one row per card and day."""
    return unnest_days(read_table(spark, data_dir, "card_state"))


UNNESTED_STATE_SQL = f"""
SELECT user_id, snapshot_date, snapshot_date - age::INT AS activity_date,
       {", ".join(f"{array}[age + 1] AS {value.removesuffix('_today')}" for array, value in DAILY_VALUES.items())}
FROM (SELECT *, unnest(range(greatest({", ".join(f"len({array})" for array in DAILY_VALUES)}))) AS age FROM card_state)
"""


def card_state_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state carried forward after archiving null-ID, duplicate and inactive rows."""
    lake = Lake.scratch(spark)
    retire_cards(lake, read_table(spark, data_dir, "card_state"))
    return lake.read(CARRIED_STATE)


LIVE_STATE_SQL = """
SELECT DISTINCT * FROM card_state
WHERE snapshot_date = (SELECT max(snapshot_date) FROM card_state) AND user_id IS NOT NULL
  AND len(list_filter(activity_array, lambda active: active > 0)) > 0
"""


def card_state_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each card's stored snapshots for consistency with the previous day's snapshot."""
    return check_continuity(read_table(spark, data_dir, "card_state"))


STATE_CONTINUITY_SQL = f"""
WITH handed_on AS (
    SELECT user_id, snapshot_date + 1 AS snapshot_date, {_format_array_columns("{array}[1:29]")} FROM card_state
), present AS (
    SELECT user_id, snapshot_date, {_format_array_columns("{array}[2:30]")} FROM card_state
), pasts AS (
    SELECT *, 'continued' AS outcome FROM (FROM present INTERSECT FROM handed_on)
    UNION ALL SELECT *, IF(activity_array = [], 'started', 'unexplained') FROM (FROM present EXCEPT FROM handed_on)
    UNION ALL SELECT *, 'lost' FROM (FROM handed_on EXCEPT FROM present)
)
SELECT user_id, snapshot_date, count(*) FILTER (outcome = 'continued') AS continued,
       count(*) FILTER (outcome = 'started') AS started, count(*) FILTER (outcome = 'unexplained') AS unexplained,
       count(*) FILTER (outcome = 'lost') AS lost, list(outcome) IN (['continued'], ['started']) AS is_consistent
FROM pasts
WHERE user_id IS NOT NULL
  AND snapshot_date IN (SELECT snapshot_date FROM present INTERSECT SELECT snapshot_date FROM handed_on)
GROUP BY ALL
"""
