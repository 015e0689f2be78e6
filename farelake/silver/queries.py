"""Silver jobs that run on an exported dataset. Jobs that write use a scratch lake.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.events import EVENT_COLUMNS, SOURCE_PATH
from farelake.silver.audits import (
    find_calendar_gaps,
    find_clock_faults,
    find_counter_gaps,
    find_key_conflicts,
)
from farelake.silver.conform import conform, get_malformed_rows
from farelake.silver.load import import_events, load_bronze, load_one_file
from farelake.silver.maintenance import deduplicate_silver
from farelake.silver.repair import replay_quarantine
from farelake.sources.dataset import QUARTER, YEAR_TO_DATE, read_bronze, read_events
from farelake.sources.lake import Lake
from farelake.sources.layouts import QUARANTINE, SILVER_EVENTS

RESENT_FILE = "landing/2022-04-06/e1/depot's resend.csv"

EVENT_LIST_SQL = ", ".join(EVENT_COLUMNS)

_INTEGER_FIELDS = [
    name for name, data_type in EVENT_COLUMNS.items() if data_type == "int"
]


def _integer_check_sql(name: str) -> str:
    matches = rf"regexp_full_match({name}, '[ \t-\r]*[+-]?[0-9]+[ \t-\r]*')"
    return f"IF(NOT ({matches} AND try_cast({name} AS DOUBLE) BETWEEN -2147483648 AND 2147483647), '{name}', NULL)"


def _decimal_check_sql(name: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return rf"IF(NOT regexp_full_match({name}, '[ \t-\r]*({number_pattern})?[ \t-\r]*'), '{name}', NULL)"


CHECKED_BRONZE_SQL = rf"""
SELECT *, list_filter([
    IF(fechahoraevento IS NOT NULL AND NOT (
        regexp_full_match(fechahoraevento, '\d\d\d\d/\d\d/\d\d \d\d:\d\d:\d\d\.\d{{1,9}}')
        AND coalesce(year(try_strptime(left(fechahoraevento, 19), '%Y/%m/%d %H:%M:%S')) > 0, false)
    ), 'fechahoraevento', NULL),
    {_integer_check_sql("montoevento")}, {_integer_check_sql("consecutivoevento")}, {_integer_check_sql("identidad")},
    {_integer_check_sql("tipoevento")}, {_decimal_check_sql("latitude")}, {_decimal_check_sql("longitude")},
    {_integer_check_sql("tipotransporte")}
], lambda name: name IS NOT NULL) AS bad_columns
FROM bronze_events
"""

TYPED_BRONZE_SQL = f"""
SELECT serialtarjeta, idsam,
       try_strptime(rpad(left(fechahoraevento, 23), 23, '0'), '%Y/%m/%d %H:%M:%S.%g') AS fechahoraevento,
       producto, try_cast(montoevento AS INT) AS montoevento,
       try_cast(consecutivoevento AS INT) AS consecutivoevento, try_cast(identidad AS INT) AS identidad,
       try_cast(tipoevento AS INT) AS tipoevento, try_cast(latitude AS DOUBLE) AS latitude,
       try_cast(longitude AS DOUBLE) AS longitude, idrutaestacion,
       try_cast(tipotransporte AS INT) AS tipotransporte,
       try_strptime(left(checked.fechahoraevento, 10), '%Y/%m/%d')::DATE AS fecha_evento, source_path
FROM ({CHECKED_BRONZE_SQL}) checked
WHERE len(bad_columns) = 0
"""

ALL_EVENTS_SQL = f"SELECT * FROM silver_events UNION ALL SELECT {EVENT_LIST_SQL} FROM ({TYPED_BRONZE_SQL})"


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw rows as typed events, without writing them."""
    return conform(read_bronze(spark, data_dir)).drop(SOURCE_PATH)


TYPED_EVENTS_SQL = f"SELECT {EVENT_LIST_SQL} FROM ({TYPED_BRONZE_SQL})"


def silver_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after a strict load, which rejects any file containing an invalid row."""
    lake = Lake.scratch(spark)
    load_bronze(lake, read_bronze(spark, data_dir), strict=True)
    return lake.read(SILVER_EVENTS).select(*EVENT_COLUMNS)


EVENTS_OF_CLEAN_FILES_SQL = f"""
{TYPED_EVENTS_SQL}
WHERE source_path NOT IN (SELECT source_path FROM ({CHECKED_BRONZE_SQL}) WHERE len(bad_columns) > 0)
"""


def silver_load_one_file(
    spark: SparkSession, data_dir: str, path: str = RESENT_FILE
) -> DataFrame:
    """Return the silver table after loading only the file at ``path``."""
    lake = Lake.scratch(spark)
    load_one_file(lake, read_bronze(spark, data_dir), path)
    return lake.read(SILVER_EVENTS).select(*EVENT_COLUMNS)


EVENTS_OF_RESENT_FILE_SQL = f"{TYPED_EVENTS_SQL} WHERE source_path = $${RESENT_FILE}$$"


MERGED_EVENTS_SQL = f"""
WITH winners AS (
    {TYPED_EVENTS_SQL}
    WHERE serialtarjeta IS NOT NULL AND consecutivoevento IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY serialtarjeta, consecutivoevento
        ORDER BY source_path DESC, {", ".join(f"{name} DESC NULLS LAST" for name in EVENT_COLUMNS)})
)
SELECT {EVENT_LIST_SQL} FROM silver_events ANTI JOIN winners USING (serialtarjeta, consecutivoevento)
UNION ALL SELECT * FROM winners
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events recovered by repairing quarantined rows, each with its ``source_path``."""
    lake = Lake.scratch(spark)
    lake.table(QUARANTINE).write(get_malformed_rows(read_bronze(spark, data_dir)))
    replay_quarantine(lake)
    return lake.read(SILVER_EVENTS).drop("copies")


def _normalise_field_sql(name: str, pattern: str, replacement: str) -> str:
    text = rf"regexp_replace({name}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    return f"IF(lower({text}) IN ('', 'null'), NULL, regexp_replace({text}, '^{pattern}$', '{replacement}')) AS {name}"


_LENIENT_TIMESTAMP_PATTERN = (
    r"(\d{4})[-/](\d\d)[-/](\d\d)[T ](\d\d:\d\d:\d\d)(\.(\d{1,3})\d*)?"
)

RECOVERED_EVENTS_SQL = rf"""
WITH mended AS (
    SELECT * EXCLUDE (bad_columns) REPLACE (
        {_normalise_field_sql("fechahoraevento", _LENIENT_TIMESTAMP_PATTERN, r"\1/\2/\3 \4.\60")},
        {", ".join(_normalise_field_sql(name, r"([-+]?\d+),(\d+)", r"\1.\2") for name in ("latitude", "longitude"))},
        {", ".join(_normalise_field_sql(name, r"\$?([-+]?\d+)(\.0*)?", r"\1") for name in _INTEGER_FIELDS)})
    FROM ({CHECKED_BRONZE_SQL}) WHERE len(bad_columns) > 0
)
{TYPED_BRONZE_SQL.replace("bronze_events", "mended")}
"""


def silver_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated silver events, each with its original occurrence count."""
    lake = Lake.scratch(spark)
    import_events(lake, read_events(spark, data_dir))
    deduplicate_silver(lake)
    return lake.read(SILVER_EVENTS).drop(SOURCE_PATH)


COUNTED_EVENTS_SQL = (
    f"SELECT {EVENT_LIST_SQL}, count(*) AS copies FROM silver_events GROUP BY ALL"
)


def silver_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (card, counter) keys."""
    return find_key_conflicts(read_events(spark, data_dir))


KEY_CONFLICTS_SQL = """
SELECT serialtarjeta, consecutivoevento, count(*) AS row_count, count(DISTINCT stored) AS versions,
       min(montoevento) AS min_amount, max(montoevento) AS max_amount
FROM silver_events stored
WHERE serialtarjeta IS NOT NULL AND consecutivoevento IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def silver_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's ranges of consecutive dates in the quarter with no travel events."""
    return find_calendar_gaps(read_events(spark, data_dir), QUARTER)


CALENDAR_GAPS_SQL = """
WITH expected AS (
    SELECT identidad, DATE '2022-01-01' + unnest(range(90))::INT AS day
    FROM (SELECT DISTINCT identidad FROM silver_events WHERE identidad IS NOT NULL)
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY identidad ORDER BY day))::INT AS run
    FROM (FROM expected EXCEPT SELECT identidad, fecha_evento FROM silver_events WHERE tipoevento = 4)
)
SELECT identidad, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM missing GROUP BY identidad, run
"""


def card_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the cards' event counters, which indicate events missing from silver."""
    return find_counter_gaps(read_events(spark, data_dir))


COUNTER_GAPS_SQL = """
SELECT *, counter_after::BIGINT - counter_before - 1 AS missing_events
FROM (
    SELECT serialtarjeta,
           lag(consecutivoevento) OVER (PARTITION BY serialtarjeta ORDER BY consecutivoevento) AS counter_before,
           consecutivoevento AS counter_after
    FROM silver_events WHERE serialtarjeta IS NOT NULL AND consecutivoevento IS NOT NULL
)
WHERE missing_events > 0
"""


def reader_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events timestamped outside the year to date by a faulty clock, with bounds on their actual time."""
    return find_clock_faults(read_events(spark, data_dir), YEAR_TO_DATE)


CLOCK_FAULTS_SQL = """
WITH timed AS (
    SELECT DISTINCT idsam, serialtarjeta, consecutivoevento, fechahoraevento AS recorded_at,
           fechahoraevento::DATE BETWEEN '2022-01-01' AND '2022-04-21' AS plausible
    FROM silver_events WHERE serialtarjeta IS NOT NULL AND consecutivoevento IS NOT NULL
)
SELECT fault.* EXCLUDE (plausible),
       min(sound.recorded_at) FILTER (sound.consecutivoevento < fault.consecutivoevento) AS not_before,
       max(sound.recorded_at) FILTER (sound.consecutivoevento > fault.consecutivoevento) AS not_after
FROM (FROM timed WHERE NOT plausible) fault
LEFT JOIN (FROM timed WHERE plausible) sound
  ON sound.serialtarjeta = fault.serialtarjeta AND abs(sound.consecutivoevento::BIGINT - fault.consecutivoevento) = 1
GROUP BY ALL
"""
