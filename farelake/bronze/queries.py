"""Queries that run the bronze audits on an exported dataset.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.bronze import audits
from farelake.events import EVENT_COLUMNS, RAW_FIELDS
from farelake.silver.conform import get_malformed_rows
from farelake.silver.queries import CHECKED_BRONZE_SQL, TYPED_BRONZE_SQL
from farelake.sources.dataset import read_bronze, read_events, read_table
from farelake.sources.lake import Lake
from farelake.sources.layouts import QUARANTINE


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landing files with their row counts, flagging empty and unlisted files."""
    return audits.build_file_inventory(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "bronze_files")
    )


FILE_INVENTORY_SQL = """
SELECT source_path, arrived_at, coalesce(total, 0) AS row_count, coalesce(lines, 0) AS distinct_rows,
       CASE WHEN total IS NULL THEN 'empty' WHEN arrived_at IS NULL THEN 'unlisted' ELSE 'ok' END AS status
FROM (SELECT source_path, count(*) AS total, count(DISTINCT line) AS lines FROM bronze_events line GROUP BY ALL)
FULL JOIN bronze_files USING (source_path)
"""


def bronze_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landing files whose lines all appear in earlier files."""
    return audits.find_resent_files(read_bronze(spark, data_dir))


RESENT_FILES_SQL = f"""
SELECT source_path, count(*) AS distinct_lines, count(*) FILTER (seen) AS seen_lines, bool_and(seen) AS is_resend
FROM (
    SELECT source_path, row_number() OVER (PARTITION BY {", ".join(RAW_FIELDS)} ORDER BY source_path) > 1 AS seen
    FROM (SELECT DISTINCT * FROM bronze_events)
)
GROUP BY ALL
"""


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows that fail type validation to a scratch lake's quarantine table and read them back."""
    quarantine = Lake.scratch(spark).table(QUARANTINE)
    quarantine.write(get_malformed_rows(read_bronze(spark, data_dir)))
    return quarantine.read().drop("reason")


MALFORMED_ROWS_SQL = f"SELECT * FROM ({CHECKED_BRONZE_SQL}) WHERE len(bad_columns) > 0"


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field in every landing file."""
    return audits.profile_columns(read_bronze(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(rf"""
    SELECT source_path, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_values,
           count(*) FILTER (regexp_full_match({name}, '[ \t-\r]*')) AS blank_values,
           count(DISTINCT {name}) AS distinct_values,
           min(length({name}))::INT AS min_length, max(length({name}))::INT AS max_length
    FROM bronze_events GROUP BY source_path
    """ for name in RAW_FIELDS)


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landing file against silver to show what loading it would add."""
    return audits.reconcile_with_silver(
        read_bronze(spark, data_dir), read_events(spark, data_dir)
    )


RECONCILED_FILES_SQL = f"""
SELECT source_path, count(*) FILTER (verdict = 'bad') AS bad_rows, count(*) FILTER (verdict = 'stored') AS stored_rows,
       count(*) FILTER (verdict = 'changed') AS changed_rows, count(*) FILTER (verdict = 'new') AS new_rows
FROM (
    SELECT source_path, 'bad' AS verdict FROM ({MALFORMED_ROWS_SQL})
    UNION ALL
    SELECT source_path, CASE
        WHEN EXISTS (
            FROM silver_events s
            WHERE {" AND ".join(f"s.{name} IS NOT DISTINCT FROM b.{name}" for name in EVENT_COLUMNS)}
        ) THEN 'stored'
        WHEN EXISTS (
            FROM silver_events s WHERE s.serialtarjeta = b.serialtarjeta AND s.consecutivoevento = b.consecutivoevento
        ) THEN 'changed'
        ELSE 'new' END
    FROM ({TYPED_BRONZE_SQL}) b
)
GROUP BY ALL
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay in days of each entity's travel events, to size the lookback window for loads."""
    return audits.measure_lateness(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "bronze_files")
    )


ARRIVAL_LATENESS_SQL = f"""
WITH delays AS (
    SELECT identidad, (arrived_at::DATE - fecha_evento)::INT AS days_late, count(*) AS travels,
           coalesce(sum(montoevento), 0)::BIGINT AS revenue
    FROM ({TYPED_BRONZE_SQL}) LEFT JOIN bronze_files USING (source_path)
    WHERE tipoevento = 4 GROUP BY ALL
)
SELECT *, (
    SELECT sum(other.travels) FILTER (other.days_late <= delays.days_late) / sum(other.travels)
    FROM delays other WHERE other.identidad IS NOT DISTINCT FROM delays.identidad AND other.days_late IS NOT NULL
) AS share_arrived
FROM delays
"""
