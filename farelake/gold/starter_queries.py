"""Queries that run the starter model on an exported dataset.

Each ``_SQL`` constant is an independent DuckDB reference implementation of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.gold.starter import STARTER_TESTS, refresh_starter, starter_model
from farelake.operators.quality import run_checks
from farelake.sources.dataset import read_table
from farelake.sources.lake import Lake
from farelake.sources.layouts import STARTER


def starter_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the starter table twice in a scratch lake and return it. The second refresh overwrites the first."""
    lake = Lake.scratch(spark)
    ids_df = read_table(spark, data_dir, "starter_ids")
    refresh_starter(lake, ids_df)
    refresh_starter(lake, ids_df)
    return lake.read(STARTER)


STARTER_MODEL_SQL = "SELECT 1 + id AS id FROM starter_ids"


def starter_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the starter model's primary key tests and return the results."""
    return run_checks(
        starter_model(read_table(spark, data_dir, "starter_ids")), STARTER_TESTS
    )


STARTER_TEST_RESULTS_SQL = """
SELECT 'id' AS column_name, *, failing_rows = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, count(*) AS failing_rows FROM starter_ids WHERE id IS NULL
    UNION ALL
    SELECT 'unique', count(*) FROM (SELECT id FROM starter_ids GROUP BY id HAVING count(id) > 1)
)
"""
