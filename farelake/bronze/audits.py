"""Profiling and data quality audits of landing files, computed from their raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, length, lit, when, zeroifnull

from farelake.events import (
    EVENT_COLUMNS,
    EVENT_KEY,
    RAW_FIELDS,
    SOURCE_PATH,
    select_travels,
)
from farelake.functions.parsing import is_blank
from farelake.operators.joins import hash_keys, lookup_join, prefilter_by_key_hash
from farelake.session import bounded_tasks, checkpoint_to_parquet
from farelake.silver.conform import conform, is_valid_row, typed_columns


def build_file_inventory(bronze_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return row counts for every file in bronze or the storage listing, flagging empty and unlisted files."""
    line_counts_df = bronze_df.groupBy(SOURCE_PATH, *RAW_FIELDS).count()
    file_counts_df = line_counts_df.groupBy(SOURCE_PATH).agg(
        F.sum("count").alias("rows"), F.count("*").alias("lines")
    )
    status = when(col("rows").isNull(), "empty").when(
        col("arrived_at").isNull(), "unlisted"
    )
    return file_counts_df.join(listing_df, SOURCE_PATH, "full").select(
        SOURCE_PATH,
        "arrived_at",
        zeroifnull("rows").alias("row_count"),
        zeroifnull("lines").alias("distinct_rows"),
        status.otherwise("ok").alias("status"),
    )


def find_resent_files(bronze_df: DataFrame) -> DataFrame:
    """Count each file's distinct lines that also appear in an earlier file, in path order.

    Each line is attributed to the first file that contains it, which avoids pairwise file comparisons.
    """
    # Put the timestamp first: Spark uses a sort-based aggregate here, and it alone distinguishes most lines.
    fields = sorted(RAW_FIELDS, key=lambda name: name != "fechahoraevento")
    distinct_lines_df = bronze_df.select(*fields, SOURCE_PATH).distinct()
    first_seen_df = bronze_df.groupBy(*fields).agg(
        F.min(SOURCE_PATH).alias(SOURCE_PATH)
    )
    count_deltas_df = distinct_lines_df.selectExpr(
        SOURCE_PATH, "1 AS held", "1 AS seen"
    ).union(first_seen_df.selectExpr(SOURCE_PATH, "0", "-1"))
    return (
        count_deltas_df.groupBy(SOURCE_PATH)
        .agg(F.sum("held").alias("distinct_lines"), F.sum("seen").alias("seen_lines"))
        .withColumn("is_resend", col("distinct_lines") == col("seen_lines"))
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts and min/max lengths for each raw field in each file."""
    unpivoted_df = bronze_df.unpivot(SOURCE_PATH, RAW_FIELDS, "column_name", "value")
    value, count = col("value"), col("count")
    return (
        unpivoted_df.groupBy(SOURCE_PATH, "column_name", "value")
        .count()
        .groupBy(SOURCE_PATH, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def reconcile_with_silver(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count each file's rows that are invalid, already in silver, updates to an existing event, or new."""
    incoming_df = bronze_df.select(
        SOURCE_PATH, is_valid_row().alias("good"), *typed_columns()
    )

    # Silver is much larger than an incoming batch, so prefilter it by key hash to leave only a few
    # rows to compare. The comparisons are exact, so hash collisions cannot affect the result.
    with bounded_tasks(silver_df.sparkSession, silver_df.count() + bronze_df.count()):
        common_hashes_df = hash_keys(incoming_df, EVENT_KEY).join(
            hash_keys(silver_df, EVENT_KEY), "key_hash", "left_semi"
        )
        candidates_df = checkpoint_to_parquet(
            prefilter_by_key_hash(
                silver_df.select(*EVENT_COLUMNS), common_hashes_df.distinct(), EVENT_KEY
            ).distinct()
        )
        return checkpoint_to_parquet(_count_rows_by_status(incoming_df, candidates_df))


def _count_rows_by_status(
    incoming_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    existing_rows_df = candidates_df.select(*EVENT_COLUMNS).withColumn(
        "same_row", lit(True)
    )
    existing_keys_df = (
        candidates_df.select(*EVENT_KEY)
        .dropna()
        .distinct()
        .withColumn("same_key", lit(True))
    )

    line_counts_df = incoming_df.groupBy(*incoming_df.columns).count()
    joined_df = lookup_join(
        lookup_join(line_counts_df, existing_keys_df, EVENT_KEY, "left"),
        existing_rows_df,
        list(EVENT_COLUMNS),
        "left",
    )
    status = (
        when(~col("good"), "bad_rows")
        .when(col("same_row"), "stored_rows")
        .when(col("same_key"), "changed_rows")
        .otherwise("new_rows")
    )
    return joined_df.groupBy(SOURCE_PATH).agg(
        *(
            F.sum(when(status == name, col("count")).otherwise(0)).alias(name)
            for name in ("bad_rows", "stored_rows", "changed_rows", "new_rows")
        )
    )


def measure_lateness(bronze_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Aggregate travel events by entity and arrival delay in days, with the cumulative share received."""
    by_file_df = (
        select_travels(conform(bronze_df))
        .groupBy(SOURCE_PATH, "identidad", "fecha_evento")
        .agg(F.count("*").alias("travels"), F.sum("montoevento").alias("revenue"))
    )
    by_delay_df = (
        by_file_df.join(listing_df, SOURCE_PATH, "left")
        .groupBy(
            "identidad",
            datediff(col("arrived_at").cast("date"), "fecha_evento").alias("days_late"),
        )
        .agg(
            F.sum("travels").alias("travels"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )
    entity_window = Window.partitionBy("identidad", col("days_late").isNull())
    cumulative_share = F.sum("travels").over(
        entity_window.orderBy("days_late")
    ) / F.sum("travels").over(entity_window)
    return by_delay_df.withColumn(
        "share_arrived", when(col("days_late").isNotNull(), cumulative_share)
    )
