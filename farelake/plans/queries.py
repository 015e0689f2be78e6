"""Queries that run multi-job pipelines and preview load windows on an exported dataset.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the corresponding query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.dates import DateRange, distinct_dates
from farelake.events import select_travels
from farelake.gold.card_queries import (
    FIRST_DAY_STATE_SQL,
    ROLLED_UP_SQL,
    read_initial_state,
)
from farelake.plans.load_window import RunOptions, preview_windows
from farelake.plans.nightly import run_active_users
from farelake.silver.queries import TYPED_BRONZE_SQL
from farelake.sources.dataset import QUARTER, read_bronze, read_events
from farelake.sources.lake import Lake
from farelake.sources.layouts import CUMULATED_ACTIVITY


def active_users_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job once from the initial card state and return the new snapshot."""
    lake = Lake.scratch(spark)
    snapshot_date = run_active_users(
        lake,
        read_events(spark, data_dir),
        RunOptions(),
        read_initial_state(spark, data_dir),
    )
    return lake.read(CUMULATED_ACTIVITY, [snapshot_date])


FIRST_SNAPSHOT_SQL = ROLLED_UP_SQL.format(state=f"({FIRST_DAY_STATE_SQL})")


LAKE_TOTALS_SQL = f"""
WITH events AS (
    SELECT fecha_evento + age::INT AS day, *
    FROM (SELECT *, unnest(range(30)) AS age FROM ({TYPED_BRONZE_SQL}) WHERE fecha_evento >= '2022-01-01')
)
SELECT day, count(*) FILTER (age = 0) AS silver_rows, count(*) FILTER (age = 0 AND tipoevento = 4) AS travels,
       coalesce(sum(montoevento) FILTER (age = 0 AND tipoevento = 4), 0)::BIGINT AS revenue,
       count(DISTINCT serialtarjeta) FILTER (age < 1 AND tipoevento = 4) AS daily_cards,
       count(DISTINCT serialtarjeta) FILTER (age < 7 AND tipoevento = 4) AS weekly_cards,
       count(DISTINCT serialtarjeta) FILTER (tipoevento = 4) AS monthly_cards
FROM (SELECT DATE '2022-01-01' + unnest(range(110))::INT AS day) LEFT JOIN events USING (day)
GROUP BY day
"""


def load_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each run mode would load on the last day of the quarter, for several target high-water marks."""
    events = read_events(spark, data_dir)
    today = QUARTER.end
    travel_dates = distinct_dates(
        select_travels(events, period=QUARTER), "fecha_evento"
    )

    def get_incremental_window(cutoff: date) -> DateRange:
        return RunOptions(today=today).window(
            max((day for day in travel_dates if day <= cutoff), default=None)
        )

    windows = {
        "custom_range": RunOptions.for_range(
            DateRange.of("2022-02-01", "2022-02-14")
        ).window(None),
        "reprocess_date": RunOptions(reprocess_date=date(2022, 3, 15)).window(None),
        "process_all": RunOptions(today=today, process_all=True).window(None),
        "incremental_empty": get_incremental_window(date.min),
        "incremental_behind": get_incremental_window(date(2022, 2, 9)),
        "incremental_recent": get_incremental_window(date(2022, 3, 20)),
        "incremental_current": get_incremental_window(today),
    }
    return preview_windows(events, windows)


LOAD_WINDOWS_SQL = """
WITH travels AS (SELECT fecha_evento FROM silver_events WHERE tipoevento = 4), incremental AS (
    SELECT scenario, (
        SELECT coalesce(max(fecha_evento) + 1, '2022-01-01') FROM travels
        WHERE fecha_evento BETWEEN '2022-01-01' AND cutoff::DATE
    ) AS start_date
    FROM (VALUES ('incremental_empty', NULL), ('incremental_behind', '2022-02-09'),
                 ('incremental_recent', '2022-03-20'), ('incremental_current', '2022-03-31')) given(scenario, cutoff)
), windows AS (
    SELECT *, least(start_date + 30, DATE '2022-03-31') AS end_date FROM incremental
    UNION ALL VALUES ('custom_range', DATE '2022-02-01', DATE '2022-02-14'),
                     ('reprocess_date', DATE '2022-03-15', DATE '2022-03-15'),
                     ('process_all', DATE '2022-01-01', DATE '2022-03-31')
)
SELECT windows.*, count(fecha_evento) AS travels, count(DISTINCT fecha_evento) AS travel_dates
FROM windows LEFT JOIN travels ON fecha_evento BETWEEN start_date AND end_date
GROUP BY ALL
"""
