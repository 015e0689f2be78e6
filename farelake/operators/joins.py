"""Null-safe, skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit, xxhash64

from farelake.session import checkpoint_to_parquet

# A broadcast hash table with this many entries takes about 400 MB.
_MAX_BROADCAST_HASHES = 6_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join to ``lookup_df``, which must have one row per join key.

    The null-safe comparison also makes Spark reshuffle an aggregated right side instead of reusing
    its partitioning. Spark needs that shuffle to split a hot key in ``df`` across
    multiple tasks.
    """
    key_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` and hint a broadcast join, or a sort-merge join if it has more than ``max_rows`` rows."""
    df = checkpoint_to_parquet(df)
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def hash_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a 64-bit ``key_hash`` per row, which is far cheaper to shuffle than the ``on`` columns."""
    return df.select(xxhash64(*on).alias("key_hash"))


def prefilter_by_key_hash(
    df: DataFrame, hashes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key hash is in ``hashes``, a deduplicated result of ``hash_keys``.

    Hash collisions can cause false positives. ``df`` is only shuffled if there are too many hashes to broadcast.
    """
    hash_lookup = broadcast_if_small(hashes.select("key_hash"), _MAX_BROADCAST_HASHES)
    return df.join(hash_lookup, xxhash64(*on) == col("key_hash"), "left_semi")


def get_new_rows(
    df: DataFrame, existing_df: DataFrame, range_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``existing_df``, like ``subtract`` but with one shuffle, not two.

    If ``range_cols`` is given, that shuffle range-partitions the result by those columns.
    """
    combined = df.withColumn("_seen", lit(False)).unionByName(
        existing_df.withColumn("_seen", lit(True))
    )
    if range_cols:
        combined = combined.repartitionByRange(
            *dict.fromkeys([*range_cols, *df.columns])
        )
    return (
        combined.groupBy(*df.columns)
        .agg(bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )
