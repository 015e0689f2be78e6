"""Skew-tolerant lag and as-of join operators that spread a key's rows across tasks.

A plain ``lag`` partitioned by card sorts each card's entire history in a single task, and the card
that is tapped for cash riders accounts for a large share of all events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from farelake.functions.times import time_slot
from farelake.operators.joins import lookup_join
from farelake.operators.skew import find_hot_keys

# Time bucket width as a multiple of the as-of tolerance. About one in this many events is replicated.
_BUCKET_WIDTH_FACTOR = 10


def pair_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    where: Column | None = None,
    cyclic: bool = False,
    hot: Sequence | None = None,
    stretch_rows: int = 65_536,
) -> DataFrame:
    """Pair each distinct ``order_cols`` tuple per key with its predecessor, stored in a ``previous`` struct.

    The result has the ``keys`` and ``order_cols`` columns of the pairs that satisfy ``where``. A key's
    first row has no predecessor and is dropped, unless ``cyclic`` wraps around to the key's last row.

    Eagerly scans the first key column for hot keys unless ``hot`` is given. Regular keys need a single
    shuffle and sort. Hot keys are range-partitioned, sorted and split into chunks of at most ``stretch_rows``
    rows, so they spread across tasks even if a stuck clock gives all their rows the same timestamp.
    """
    df = df.select(*keys, *order_cols)
    pair_filter = (
        col("previous").isNotNull()
        if where is None
        else col("previous").isNotNull() & where
    )
    hot = find_hot_keys(df, keys[0]) if hot is None else hot
    if not hot:
        return _pair_within_keys(df, keys, order_cols, cyclic).filter(pair_filter)

    is_hot = col(keys[0]).isin(*hot) | col(keys[0]).isNull()
    regular_pairs = _pair_within_keys(df.filter(~is_hot), keys, order_cols, cyclic)
    hot_chunks = _assign_chunks(df.filter(is_hot), stretch_rows)
    return regular_pairs.union(
        _pair_chunked_rows(hot_chunks, keys, order_cols, cyclic, pair_filter)
    ).filter(pair_filter)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """As-of join each distinct probe to the latest event for its key, storing the event time in ``output_col``.

    The event must be at or before the probe and within ``tolerance`` of it; otherwise ``output_col`` is null.
    Rows are bucketed by time, and events near the end of a bucket are replicated to the next, so each bucket
    can be searched independently. This takes one sort, regardless of how many events a probe could match.
    """
    timestamp = col(time_col)
    bucket_width = _BUCKET_WIDTH_FACTOR * tolerance
    event_buckets = explode(
        sequence(
            time_slot(timestamp, bucket_width),
            time_slot(timestamp + tolerance, bucket_width),
        )
    )
    probes = probes.select(
        *keys,
        time_col,
        time_slot(timestamp, bucket_width).alias("_slot"),
        lit(True).alias("_is_probe"),
    )
    events = events.select(
        *keys, time_col, event_buckets.alias("_slot"), lit(False).alias("_is_probe")
    )

    bucket_keys = [*keys, "_slot"]
    timeline = lookup_join(
        events.distinct(),
        probes.select(*bucket_keys).distinct(),
        bucket_keys,
        "left_semi",
    ).union(probes.distinct())
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col, "_is_probe")
    return (
        timeline.withColumn(
            output_col, F.max(when(~col("_is_probe"), timestamp)).over(bucket_window)
        )
        .filter("_is_probe")
        .select(
            *keys,
            time_col,
            when(timestamp - col(output_col) <= tolerance, col(output_col)).alias(
                output_col
            ),
        )
    )


def _pair_within_keys(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], cyclic: bool
) -> DataFrame:
    current = struct(*order_cols)
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        df.withColumns(
            {
                "_before": lag(current).over(window),
                "_wrapped": _wraparound_value(current, window, cyclic),
            }
        )
        .filter(~current.eqNullSafe(col("_before")))
        .select(*keys, *order_cols, coalesce("_before", "_wrapped").alias("previous"))
    )


def _assign_chunks(df: DataFrame, stretch_rows: int) -> DataFrame:
    """Deduplicate and sort rows, then assign a chunk ID (``_stretch``) that is non-decreasing in sort order.

    Deduplication removes ties, so a retried task assigns the same IDs.
    """
    sorted_df = (
        df.distinct().repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    )
    return sorted_df.withColumn(
        "_stretch", expr(f"monotonically_increasing_id() DIV {stretch_rows}")
    )


def _pair_chunked_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    cyclic: bool,
    pair_filter: Column,
) -> DataFrame:
    """Pair rows within each chunk, then across a key's chunks using only each chunk's first and last rows."""
    current = struct(*order_cols)
    previous = col("previous")
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_cols)
    is_boundary = previous.isNull() | col("_is_last")
    chunk_pairs = df.withColumns(
        {
            "previous": lag(current).over(chunk_window),
            "_is_last": lead(lit(1)).over(chunk_window).isNull(),
        }
    ).filter(is_boundary | pair_filter)

    # Interior rows already have a predecessor, so they stay partitioned by chunk.
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("_stretch"))
    ).orderBy(*order_cols)
    predecessor = coalesce(
        previous,
        lag(current).over(boundary_window),
        _wraparound_value(current, boundary_window, cyclic),
    )
    return chunk_pairs.select(*keys, *order_cols, predecessor.alias("previous"))


def _wraparound_value(current: Column, window: WindowSpec, cyclic: bool) -> Column:
    """Return the predecessor of a window partition's first row: its last row if ``cyclic``, otherwise null."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return last(current).over(unbounded_window) if cyclic else lit(None)
