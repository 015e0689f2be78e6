"""Data quality checks declared per column, such as ``{"id": [NotNull(), Unique()]}``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class NotNull:
    """Fails for each row whose value is null."""

    name: ClassVar[str] = "not_null"

    def fails(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class NotNegative:
    """Fails for each row whose value is negative. Nulls pass."""

    name: ClassVar[str] = "not_negative"

    def fails(self, value: Column) -> Column:
        return value < 0


@dataclass(frozen=True)
class Recency:
    """Fails once if the latest date is more than ``days`` days old, or if there are no non-null dates."""

    name: ClassVar[str] = "recency"
    days: int

    def failures(self, value: Column, today: date) -> Column:
        return when(F.max(value) >= today - timedelta(days=self.days), 0).otherwise(1)


@dataclass(frozen=True)
class Unique:
    """Fails once for each non-null value that occurs more than once."""

    name: ClassVar[str] = "unique"

    def repeated(self, df: DataFrame, column: str) -> DataFrame:
        return (
            df.filter(col(column).isNotNull())
            .groupBy(column)
            .agg(count("*").alias("_n"))
            .filter("_n > 1")
        )


RowCheck = NotNull | NotNegative
ChecksByColumn = Mapping[str, Sequence[RowCheck | Recency | Unique]]


def run_checks(
    df: DataFrame, checks_by_column: ChecksByColumn, today: date | None = None
) -> DataFrame:
    """Return one result row per check, whether it passes or fails. All checks except ``Unique`` share one scan."""
    failure_counts, reports = [], []
    for column, checks in checks_by_column.items():
        for check in checks:
            if isinstance(check, Unique):
                reports.append(
                    _build_report(
                        check.repeated(df, column), [(column, check.name, count("*"))]
                    )
                )
            elif isinstance(check, Recency):
                failure_counts.append(
                    (
                        column,
                        check.name,
                        check.failures(col(column), today or date.today()),
                    )
                )
            else:
                failure_counts.append(
                    (column, check.name, count_if(check.fails(col(column))))
                )
    if failure_counts:
        reports.append(_build_report(df, failure_counts))
    if not reports:
        raise ValueError("no tests are declared")
    return reduce(DataFrame.union, reports).withColumn(
        "passed", col("failing_rows") == 0
    )


def with_failed_tests(df: DataFrame, checks_by_column: ChecksByColumn) -> DataFrame:
    """Add ``failed_tests``, listing each row's failed row-level checks as ``<check>_<column>`` in declaration order."""
    failure_labels = [
        when(check.fails(col(column)), f"{check.name}_{column}")
        for column, checks in checks_by_column.items()
        for check in checks
        if isinstance(check, RowCheck)
    ]
    return df.withColumn(
        "failed_tests", array_compact(array(*failure_labels)).cast("array<string>")
    )


def _build_report(
    df: DataFrame, failure_counts: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(check_name).alias("check_name"),
            count_expr.cast("bigint").alias("failing_rows"),
        )
        for column, check_name, count_expr in failure_counts
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
