"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from farelake.sources.dataset import DATASET_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def open_dataset(data_dir: str):
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in DATASET_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the dataset and return its rows."""
    with open_dataset(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected_dtypes = [
        (name, _to_spark_type(dtype))
        for name, dtype, *_ in fetch_sql_rows(f"DESCRIBE ({sql})", data_dir)
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), fetch_sql_rows(sql, data_dir))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples of plain Python values."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return (
        repr(exact_values),
        [value is None for value in row],
        rounded_floats,
        repr(row),
    )


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    def values_approx_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
        return a == b

    return len(actual) == len(expected) and all(
        map(values_approx_equal, actual, expected)
    )


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
