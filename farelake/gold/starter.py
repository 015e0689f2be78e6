"""Starter model: a minimal example of a full-refresh gold table with data quality tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from farelake.operators.quality import NotNull, Unique
from farelake.sources.lake import Lake
from farelake.sources.layouts import STARTER
from farelake.sources.table import ALL_DATES

STARTER_TESTS = {"id": [Unique(), NotNull()]}


def starter_model(ids_df: DataFrame) -> DataFrame:
    """Increment each ID by 1. A 64-bit overflow fails the run regardless of ANSI mode."""
    overflow_check = when(
        col("id") == 2**63 - 1, raise_error("id + 1 does not fit into 64 bits")
    )
    return ids_df.select(overflow_check.otherwise(col("id") + 1).alias("id"))


def refresh_starter(lake: Lake, ids_df: DataFrame) -> None:
    """Overwrite the starter table. A failed run leaves the existing rows unchanged."""
    lake.table(STARTER).write(starter_model(ids_df), replace=ALL_DATES, rebalance=False)
