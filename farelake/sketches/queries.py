"""Approximate queries that run on an exported dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.skew import find_heavy_hitters
from farelake.sketches import estimates
from farelake.sources.dataset import QUARTER, read_events
from farelake.sources.lake import Lake
from farelake.sources.layouts import ROUTE_CARD_SKETCHES


def approx_route_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per route and month by merging daily sketches stored in a scratch lake."""
    lake = Lake.scratch(spark)
    estimates.store_route_sketches(lake, read_events(spark, data_dir))
    return estimates.estimate_monthly_route_cards(lake.read(ROUTE_CARD_SKETCHES))


def approx_rolling_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly active cards per entity over the quarter, without per-card state."""
    return estimates.rolling_entity_cards(read_events(spark, data_dir), QUARTER)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily spend per card."""
    return estimates.daily_spend_quantiles(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards, readers and routes that account for at least 1% of all events."""
    return find_heavy_hitters(
        read_events(spark, data_dir), ["serialtarjeta", "idsam", "idrutaestacion"]
    )
