"""Deduplication and validation of stored travels for financial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from farelake.dates import DateRange
from farelake.events import EVENT_COLUMNS, select_travels

# Amounts that are negative or exceed this limit are treated as misreads.
MAX_FARE = 100_000

# Data quality metrics for rows excluded by validation. Reports sum them alongside their own metrics.
EXCLUSION_COLUMNS = [
    "repeated_rows",
    "misdated_travels",
    "misread_travels",
    "misread_amount",
]


def validate_travels(
    events: DataFrame, period: DateRange, max_fare: int = MAX_FARE
) -> DataFrame:
    """Deduplicate travels and add the ``EXCLUSION_COLUMNS`` and an ``is_sound`` validity flag.

    A travel is misdated if its date is null or outside ``period``, and misread if its amount is not between 0 and
    ``max_fare``. It is valid if neither applies; a null amount is allowed.
    """
    is_misdated = ~coalesce(period.covers("fecha_evento"), lit(False))
    is_misread = ~coalesce(col("montoevento").between(0, max_fare), lit(True))
    travels = (
        select_travels(events)
        .groupBy(*EVENT_COLUMNS)
        .agg((count("*") - 1).alias("repeated_rows"))
    )
    return travels.withColumns(
        {
            "misdated_travels": is_misdated.cast("int"),
            "misread_travels": is_misread.cast("int"),
            "misread_amount": when(is_misread, col("montoevento")).otherwise(0),
            "is_sound": ~is_misdated & ~is_misread,
        }
    )
