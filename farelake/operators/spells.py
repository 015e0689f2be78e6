"""Split each key's history into sessions (journeys, shifts) by inactivity gap, or into periods by value change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit

from farelake.functions.times import time_slot


def build_partial_sessions(
    travels: DataFrame, keys: Sequence[str | Column], max_gap: timedelta
) -> DataFrame:
    """Pre-aggregate travels by key and time slot, before any sorting.

    A slot is no longer than ``max_gap``, so its travels belong to one session. Even a hot key
    produces at most one partial session per slot.
    """
    slot = time_slot(col("fechahoraevento"), max_gap - timedelta(seconds=1)).alias(
        "_slot"
    )
    return (
        travels.groupBy(*keys, slot)
        .agg(
            F.min("fechahoraevento").alias("first_boarding"),
            F.max("fechahoraevento").alias("last_boarding"),
            count("*").alias("travels"),
            F.sum("montoevento").alias("revenue"),
        )
        .drop("_slot")
    )


def assign_session_numbers(
    partial_sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a 1-based session number per key, ``spell_no``, shared by partial sessions at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_boarding")
    previous_end = F.max("last_boarding").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = coalesce(col("first_boarding") - previous_end > max_gap, lit(True))
    return (
        partial_sessions.withColumn("_opens", is_start)
        .withColumn("spell_no", count_if("_opens").over(window))
        .drop("_opens")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Return one row per session. The output is also valid input, so late-arriving data can be merged incrementally."""
    return (
        assign_session_numbers(partial_sessions, keys, max_gap)
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("first_boarding").alias("first_boarding"),
            F.max("last_boarding").alias("last_boarding"),
            F.sum("travels").alias("travels"),
            F.sum("revenue").alias("revenue"),
            *measures,
        )
    )


def build_validity_periods(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *measures: Column,
) -> DataFrame:
    """Collapse one row per key and ``date_col`` into SCD Type 2 periods in which ``value_col`` is unchanged.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current period.
    Missing days do not end a period.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    return (
        daily_df.withColumn(
            "_changed", ~col(value_col).eqNullSafe(lag(value_col).over(window))
        )
        .withColumn("_period", count_if("_changed").over(window))
        .groupBy(*keys, "_period", value_col)
        .agg(F.min(date_col).alias("valid_from"), *measures)
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")),
        )
        .drop("_period")
    )
