"""Queries that run the hourly travels jobs on an exported dataset, writing to a scratch lake.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
The run-dependent ``loaded_timestamp`` column is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from farelake.dates import DateRange
from farelake.events import SOURCE_PATH, select_travels
from farelake.functions.times import timestamp_ntz_literal
from farelake.gold.travels import (
    HOURLY_TRAVELS_TESTS,
    TravelsRun,
    catch_up_travels,
    hourly_travels,
    load_travels,
    publish_audited,
    refresh_late_dates,
)
from farelake.operators.quality import run_checks
from farelake.plans.load_window import RunOptions
from farelake.silver.conform import conform
from farelake.silver.queries import ALL_EVENTS_SQL, TYPED_BRONZE_SQL
from farelake.sources.dataset import QUARTER, YEAR_TO_DATE, read_bronze, read_events
from farelake.sources.lake import Lake
from farelake.sources.layouts import HOURLY_TRAVELS, HOURLY_TRAVELS_AUDIT

_HOURLY_ROWS_SQL = """
SELECT idsam AS id_transporte, idrutaestacion AS id_ruta, tipotransporte AS tipo_transporte, latitude, longitude,
       time_bucket(INTERVAL 1 HOUR, fechahoraevento) AS hora_viaje, fecha_evento AS fecha_viaje,
       sum(montoevento)::DOUBLE AS total_recaudado, count(DISTINCT serialtarjeta) AS cantidad_tarjetas,
       count(*) AS cantidad_viajes
FROM {events} WHERE tipoevento = 4 GROUP BY ALL
"""


def travels_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly aggregates for all events, without writing them."""
    return hourly_travels(read_events(spark, data_dir))


HOURLY_TRAVELS_SQL = _HOURLY_ROWS_SQL.format(events="silver_events")


def travels_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load an empty table through the end of the quarter and tag each row with its run number."""
    lake = Lake.scratch(spark)
    runs = catch_up_travels(
        lake, read_events(spark, data_dir), RunOptions(today=QUARTER.end)
    )
    return _with_run_no(lake.read(HOURLY_TRAVELS), runs)


INCREMENTAL_RUNS_SQL = f"""
WITH RECURSIVE hourly AS ({HOURLY_TRAVELS_SQL}), runs(run_no, first_date) AS (
    SELECT 1, DATE '2022-01-01'
    UNION ALL
    SELECT run_no + 1, max(fecha_viaje) + 1
    FROM runs JOIN hourly ON fecha_viaje BETWEEN first_date AND least(first_date + 30, DATE '2022-03-31')
    GROUP BY run_no
)
SELECT hourly.*, run_no
FROM runs JOIN hourly ON fecha_viaje BETWEEN first_date AND least(first_date + 30, DATE '2022-03-31')
"""


def travels_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history in a single run using ``process_all``."""
    lake = Lake.scratch(spark)
    load_travels(
        lake,
        read_events(spark, data_dir),
        RunOptions(today=YEAR_TO_DATE.end, process_all=True),
    )
    return lake.read(HOURLY_TRAVELS)


HOURLY_HISTORY_SQL = f"FROM ({HOURLY_TRAVELS_SQL}) WHERE fecha_viaje BETWEEN '2022-01-01' AND '2022-04-21'"


def travels_custom_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two weeks of February after loading March. The custom range takes precedence over other modes."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    load_travels(
        lake, events, RunOptions.for_range(DateRange.of("2022-03-01", "2022-03-31"))
    )
    backfill_options = RunOptions(
        custom_range=True,
        start_date=date(2022, 2, 1),
        end_date=date(2022, 2, 14),
        reprocess_date=date(2022, 1, 15),
        process_all=True,
    )
    load_travels(lake, events, backfill_options)
    return lake.read(HOURLY_TRAVELS)


BACKFILLED_RANGE_SQL = f"""
FROM ({HOURLY_TRAVELS_SQL})
WHERE fecha_viaje BETWEEN '2022-02-01' AND '2022-02-14' OR fecha_viaje BETWEEN '2022-03-01' AND '2022-03-31'
"""


def travels_reprocess_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarter, then reprocess one date. Loads append, so that date's rows appear once per run."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    runs = [
        load_travels(lake, events, RunOptions(today=QUARTER.end, process_all=True)),
        load_travels(
            lake, events, RunOptions(process_all=True, reprocess_date=date(2022, 3, 15))
        ),
    ]
    return _with_run_no(lake.read(HOURLY_TRAVELS), runs)


REPROCESSED_DATE_SQL = f"""
SELECT *, unnest(IF(fecha_viaje = '2022-03-15', [1, 2], [1])) AS run_no
FROM ({HOURLY_TRAVELS_SQL}) WHERE fecha_viaje BETWEEN '2022-01-01' AND '2022-03-31'
"""


def travels_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild dates with late-arriving bronze travels and return the table. ``rebuilt`` flags the rewritten rows."""
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    late_events = conform(read_bronze(spark, data_dir)).drop(SOURCE_PATH)
    load_travels(lake, events, RunOptions.for_range(YEAR_TO_DATE))
    refresh_run = refresh_late_dates(
        lake, events.unionByName(late_events), late_events, YEAR_TO_DATE
    )
    is_rebuilt = col("loaded_timestamp") == timestamp_ntz_literal(refresh_run.loaded_at)
    return (
        lake.read(HOURLY_TRAVELS)
        .withColumn("rebuilt", is_rebuilt)
        .drop("loaded_timestamp")
    )


REFRESHED_HISTORY_SQL = f"""
SELECT *, EXISTS (FROM ({TYPED_BRONZE_SQL}) WHERE tipoevento = 4 AND fecha_evento = fecha_viaje) AS rebuilt
FROM ({_HOURLY_ROWS_SQL.format(events=f"({ALL_EVENTS_SQL})")})
WHERE fecha_viaje BETWEEN '2022-01-01' AND '2022-04-21'
"""


def travels_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table's six data quality tests on the year-to-date hourly aggregates and return the results."""
    hourly_df = hourly_travels(
        select_travels(read_events(spark, data_dir), period=YEAR_TO_DATE)
    )
    return run_checks(hourly_df, HOURLY_TRAVELS_TESTS, today=YEAR_TO_DATE.end)


TRAVELS_TEST_RESULTS_SQL = f"""
SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT unnest(['id_transporte', 'id_ruta', 'fecha_viaje', 'total_recaudado', 'total_recaudado', 'fecha_viaje'])
               AS column_name,
           unnest(['not_null', 'not_null', 'not_null', 'not_null', 'not_negative', 'recency']) AS check_name,
           unnest([count(*) - count(id_transporte), count(*) - count(id_ruta), count(*) - count(fecha_viaje),
                   count(*) - count(total_recaudado), count(*) FILTER (total_recaudado < 0),
                   IF(DATE '2022-04-21' - max(fecha_viaje) <= 30, 0, 1)]) AS failing_rows
    FROM ({HOURLY_HISTORY_SQL})
)
"""


def travels_quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows quarantined by an audited publish, with their failed tests."""
    lake = Lake.scratch(spark)
    publish_audited(lake, read_events(spark, data_dir))
    return lake.read(HOURLY_TRAVELS_AUDIT).drop("loaded_timestamp")


FAILING_HOURLY_ROWS_SQL = f"""
SELECT *, IF(id_transporte IS NULL, ['not_null_id_transporte'], []) || IF(id_ruta IS NULL, ['not_null_id_ruta'], [])
       || IF(fecha_viaje IS NULL, ['not_null_fecha_viaje'], [])
       || IF(total_recaudado IS NULL, ['not_null_total_recaudado'], [])
       || IF(total_recaudado < 0, ['not_negative_total_recaudado'], []) AS failed_tests
FROM ({HOURLY_TRAVELS_SQL}) WHERE len(failed_tests) > 0
"""


def _with_run_no(df: DataFrame, runs: Sequence[TravelsRun]) -> DataFrame:
    load_timestamps = array(
        *(timestamp_ntz_literal(run.loaded_at) for run in runs)
    ).cast("array<timestamp_ntz>")
    return df.withColumn(
        "run_no", array_position(load_timestamps, col("loaded_timestamp")).cast("int")
    )
