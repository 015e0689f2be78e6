"""Readers for an exported dataset: a directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.dates import DateRange
from farelake.events import EVENT_COLUMNS, SOURCE_PATH
from farelake.sources.layouts import BRONZE_COLUMNS, STATE_COLUMNS, to_ddl

# Date ranges for the built-in queries: the reporting quarter, and that quarter plus
# the weeks whose landing files are pending ingestion.
QUARTER = DateRange.of("2022-01-01", "2022-03-31")
YEAR_TO_DATE = DateRange.of("2022-01-01", "2022-04-21")

DATASET_TABLES = {
    "bronze_events": BRONZE_COLUMNS,
    "bronze_files": {SOURCE_PATH: "string", "arrived_at": "timestamp_ntz"},
    "silver_events": EVENT_COLUMNS,
    "card_state": STATE_COLUMNS,
    "starter_ids": {"id": "bigint"},
    "documents": {"text": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(DATASET_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's typed silver events."""
    return read_table(spark, data_dir, "silver_events")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw bronze rows, each with the name of its landing file."""
    return read_table(spark, data_dir, "bronze_events")
