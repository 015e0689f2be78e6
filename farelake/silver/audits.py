"""Data quality audits of the silver table for duplicate events, incorrect timestamps and missing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    when,
)

from farelake.dates import ONE_DAY, DateRange
from farelake.events import EVENT_COLUMNS, EVENT_KEY, TRAVEL
from farelake.operators.joins import hash_keys, lookup_join, prefilter_by_key_hash
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.session import bounded_tasks, checkpoint_to_parquet


def find_key_conflicts(events: DataFrame) -> DataFrame:
    """Find (card, counter) keys with multiple rows; ``versions`` is 1 if the rows are exact duplicates.

    Key hashes are counted first, so full rows are compared only where a hash is duplicated.
    """
    keyed_events = events.dropna(subset=EVENT_KEY)
    with bounded_tasks(events.sparkSession, events.count()):
        duplicate_hashes = (
            hash_keys(keyed_events, EVENT_KEY)
            .groupBy("key_hash")
            .count()
            .filter("count > 1")
        )
        versions = (
            prefilter_by_key_hash(keyed_events, duplicate_hashes, EVENT_KEY)
            .groupBy(*EVENT_COLUMNS)
            .count()
        )
        key_stats = versions.groupBy(*EVENT_KEY).agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            F.min("montoevento").alias("min_amount"),
            F.max("montoevento").alias("max_amount"),
        )
        return checkpoint_to_parquet(key_stats.filter("row_count > 1"))


def find_calendar_gaps(events: DataFrame, period: DateRange) -> DataFrame:
    """Find each entity's ranges of consecutive dates in ``period`` with no travel events."""
    # Add the day before the period as a sentinel for every entity, so that a leading gap needs no special case.
    sentinel_date = lit(period.start - ONE_DAY)
    is_travel_in_period = (col("tipoevento") == TRAVEL) & period.covers("fecha_evento")
    days = when(is_travel_in_period, array(sentinel_date, "fecha_evento")).otherwise(
        array(sentinel_date)
    )
    service_days = (
        events.filter("identidad IS NOT NULL")
        .select("identidad", explode(days).alias("day"))
        .distinct()
    )

    next_service_day = lead("day").over(Window.partitionBy("identidad").orderBy("day"))
    gaps = service_days.select(
        "identidad",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub(next_service_day, 1), lit(period.end)).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", datediff("gap_end", "gap_start") + 1).filter(
        "gap_days > 0"
    )


def find_counter_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each card's event counter sequence."""
    counter = col("consecutivoevento")
    previous_counter = col("previous.consecutivoevento")
    missing_count = counter.cast("bigint") - previous_counter - 1
    keyed_events = events.dropna(subset=EVENT_KEY)
    gaps = pair_consecutive_rows(
        keyed_events, ["serialtarjeta"], ["consecutivoevento"], where=missing_count > 0
    )
    return gaps.select(
        "serialtarjeta",
        previous_counter.alias("counter_before"),
        counter.alias("counter_after"),
        missing_count.alias("missing_events"),
    )


def find_clock_faults(events: DataFrame, plausible: DateRange) -> DataFrame:
    """Find distinct events timestamped outside ``plausible``, with their reader and bounds on their actual time.

    A card's event counter is independent of the reader's clock, so the card's previous event gives
    ``not_before`` and its next event gives ``not_after``. A bound is null if that event is missing or
    also lacks a plausible timestamp.
    """
    event_time = col("fechahoraevento")
    dated_events = events.dropna(subset=[*EVENT_KEY, "fechahoraevento"]).withColumn(
        "day", event_time.cast("date")
    )
    faults = dated_events.filter(~plausible.covers("day")).select(
        "idsam", *EVENT_KEY, event_time.alias("recorded_at")
    )
    adjacent_keys = checkpoint_to_parquet(faults.distinct()).selectExpr(
        "*", "explode(array(-1L, 1L)) AS side"
    )
    adjacent_keys = adjacent_keys.withColumn(
        "counter", col("consecutivoevento") + col("side")
    )

    join_keys = ["serialtarjeta", "counter"]
    valid = dated_events.filter(plausible.covers("day")).withColumn(
        "counter", col("consecutivoevento").cast("bigint")
    )
    time_bounds = valid.groupBy(*join_keys).agg(
        F.min(event_time).alias("earliest"), F.max(event_time).alias("latest")
    )
    adjacent_bounds = lookup_join(
        time_bounds, adjacent_keys.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        lookup_join(adjacent_keys, adjacent_bounds, join_keys, "left")
        .groupBy(*faults.columns)
        .agg(
            F.min(when(col("side") < 0, col("earliest"))).alias("not_before"),
            F.max(when(col("side") > 0, col("latest"))).alias("not_after"),
        )
    )
