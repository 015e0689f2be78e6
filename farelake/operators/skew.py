"""Data skew detection using approximate top-k sketches instead of exact per-key counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# Parallelism of the first sketch merge stage.
_MERGE_GROUPS = 256

# Lower and upper bounds on the hot-key threshold, as a fraction of all rows, regardless of cluster size.
_HOT_KEY_SHARE_BOUNDS = (0.0002, 0.02)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of ``columns`` that account for at least ``min_share`` of all rows, in one scan.

    Returns ``column_name``, ``key_value`` and ``approx_rows``, with at most ``2 / min_share`` rows per column.
    The sketches are sized to keep the error within ``min_share / 6``, so there are no false negatives
    and no value below half the threshold is reported. All columns must have the same type.
    """
    max_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("_rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_tracked}) {name}")
            for name in columns
        ),
    )
    # Group by a constant because Spark fails to combine sketches in a task with no input.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *(
            expr(f"approx_top_k_combine({name}, {max_tracked}) {name}")
            for name in columns
        ),
    )
    estimates_sql = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, {top_k})" for name in columns
    )
    return (
        merged_sketches.selectExpr(
            "_rows", f"explode(map({estimates_sql})) AS (column_name, top)"
        )
        .selectExpr("_rows", "column_name", "inline(top) AS (key_value, approx_rows)")
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= 0.75 * min_share * col("_rows"))
        )
        .drop("_rows")
    )


def find_hot_keys(df: DataFrame, column: str) -> list:
    """Return the keys frequent enough to cause straggler tasks (at most 10,000).

    The threshold is a quarter of the rows each core would process if the data were evenly partitioned.
    """
    lower_bound, upper_bound = _HOT_KEY_SHARE_BOUNDS
    min_share = min(
        max(0.25 / df.sparkSession.sparkContext.defaultParallelism, lower_bound),
        upper_bound,
    )
    return sorted(
        row.key_value for row in find_heavy_hitters(df, [column], min_share).collect()
    )
