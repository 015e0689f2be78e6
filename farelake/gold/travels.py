"""Hourly revenue, distinct card counts and travel counts by vehicle, route and position."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from farelake.dates import DateRange, distinct_dates
from farelake.events import select_travels
from farelake.functions.times import start_of_hour, timestamp_ntz_literal
from farelake.operators.joins import lookup_join
from farelake.operators.quality import NotNegative, NotNull, Recency, with_failed_tests
from farelake.plans.load_window import RunOptions
from farelake.session import checkpoint_to_parquet
from farelake.sources.lake import Lake
from farelake.sources.layouts import HOURLY_KEY, HOURLY_TRAVELS, HOURLY_TRAVELS_AUDIT
from farelake.sources.table import ALL_DATES, DateFilter, Table

logger = logging.getLogger(__name__)

HOURLY_TRAVELS_TESTS = {
    "id_transporte": [NotNull()],
    "id_ruta": [NotNull()],
    "fecha_viaje": [NotNull(), Recency(days=30)],
    "total_recaudado": [NotNull(), NotNegative()],
}


@dataclass(frozen=True)
class TravelsRun:
    """Metadata for one load. ``loaded_at`` (UTC) is written to each row as ``loaded_timestamp``."""

    window: DateRange
    loaded_at: datetime
    dates: list[date]


def select_keyed_travels(events: DataFrame) -> DataFrame:
    """Select the seven hourly grouping keys, ``card`` and ``amount`` for each travel event."""
    return select_travels(events).select(
        col("idsam").alias("id_transporte"),
        col("idrutaestacion").alias("id_ruta"),
        col("tipotransporte").alias("tipo_transporte"),
        "latitude",
        "longitude",
        start_of_hour(col("fechahoraevento")).alias("hora_viaje"),
        col("fecha_evento").alias("fecha_viaje"),
        col("serialtarjeta").alias("card"),
        col("montoevento").alias("amount"),
    )


def hourly_travels(events: DataFrame, *, in_file_order: bool = False) -> DataFrame:
    """Aggregate travel events by vehicle, route, bus type, exact position, hour and date.

    Travels are pre-aggregated by card, then a second aggregation counts the cards. With ``in_file_order``, the
    second aggregation is range-partitioned by date and hour so the table can be written without another shuffle.
    """
    aggregations = [F.sum("amount").alias("amount"), count("*").alias("travels")]
    per_card_df = (
        select_keyed_travels(events).groupBy(*HOURLY_KEY, "card").agg(*aggregations)
    )
    if in_file_order:
        per_card_df = per_card_df.repartitionByRange(
            *dict.fromkeys(["fecha_viaje", "hora_viaje", *HOURLY_KEY])
        )
    return per_card_df.groupBy(*HOURLY_KEY).agg(
        F.sum("amount").cast("double").alias("total_recaudado"),
        count("card").alias("cantidad_tarjetas"),
        F.sum("travels").alias("cantidad_viajes"),
    )


def load_travels(lake: Lake, events: DataFrame, options: RunOptions) -> TravelsRun:
    """Load hourly aggregates for the window determined by ``options`` and the table's latest date."""
    table = lake.table(HOURLY_TRAVELS)
    window = options.window(table.last_date())
    loaded_at = _utc_now()
    dates = []
    if window:
        dates = _write_hourly_travels(
            table,
            select_travels(events, period=window),
            loaded_at,
            window if options.replace else (),
        )
    logger.info("hourly travels of %s: %d dates stored", window, len(dates))
    return TravelsRun(window, loaded_at, dates)


def catch_up_travels(
    lake: Lake, events: DataFrame, options: RunOptions
) -> list[TravelsRun]:
    """Run incremental loads until one writes no rows, and return the runs that wrote data."""
    incremental_options = RunOptions(
        today=options.today, initial_load_date=options.initial_load_date
    )
    runs = []
    while (run := load_travels(lake, events, incremental_options)).dates:
        runs.append(run)
    return runs


def refresh_late_dates(
    lake: Lake, events: DataFrame, late_events: DataFrame, period: DateRange
) -> TravelsRun:
    """Rebuild the dates in ``period`` that have travels in ``late_events``.

    Distinct card counts are not additive, so the affected dates are recomputed from ``events``, which
    must include ``late_events``.
    """
    affected_dates = sorted(
        distinct_dates(select_travels(late_events, period=period), "fecha_evento")
    )
    return TravelsRun(
        period, rebuild_dates(lake, events, affected_dates), affected_dates
    )


def rebuild_dates(lake: Lake, events: DataFrame, dates: list[date]) -> datetime:
    """Recompute ``dates`` from ``events`` and return the load timestamp. Files for other dates are unchanged."""
    table = lake.table(HOURLY_TRAVELS)
    loaded_at = _utc_now()
    if dates:
        _write_hourly_travels(
            table,
            events.filter(col("fecha_evento").isin(dates)),
            loaded_at,
            replace=dates,
        )
    return loaded_at


def drop_superseded_loads(lake: Lake) -> set[date | None]:
    """Deduplicate dates appended by multiple runs, keeping the latest load, and return the affected dates."""
    table = lake.table(HOURLY_TRAVELS)
    loaded_at = col("loaded_timestamp")
    loads_df = (
        table.read()
        .groupBy("fecha_viaje")
        .agg(F.min(loaded_at).alias("first"), F.max(loaded_at).alias("latest"))
    )
    latest_df = checkpoint_to_parquet(
        loads_df.filter("first < latest").selectExpr(
            "fecha_viaje", "latest AS loaded_timestamp"
        )
    )
    reloaded_dates = distinct_dates(latest_df, "fecha_viaje")
    if reloaded_dates:
        table.write(
            lookup_join(
                table.read(reloaded_dates), latest_df, latest_df.columns, "left_semi"
            ),
            replace=reloaded_dates,
        )
    return reloaded_dates


def publish_audited(lake: Lake, events: DataFrame) -> None:
    """Fully refresh the table from ``events``, quarantining rows that fail a quality test in the audit table."""
    target_table = lake.table(HOURLY_TRAVELS)
    audit_table = lake.table(HOURLY_TRAVELS_AUDIT)
    checked_df = with_failed_tests(
        _with_loaded_timestamp(
            checkpoint_to_parquet(hourly_travels(events)), _utc_now()
        ),
        HOURLY_TRAVELS_TESTS,
    )
    is_valid = size("failed_tests") == 0
    changes = [
        target_table.stage(checked_df.filter(is_valid), ALL_DATES),
        audit_table.stage(checked_df.filter(~is_valid), ALL_DATES),
    ]
    target_table.commits.commit(changes)


def _write_hourly_travels(
    table: Table, events: DataFrame, loaded_at: datetime, replace: DateFilter
) -> list[date]:
    return table.write(
        _with_loaded_timestamp(hourly_travels(events, in_file_order=True), loaded_at),
        replace,
        rebalance=False,
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _with_loaded_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    return df.withColumn("loaded_timestamp", timestamp_ntz_literal(loaded_at))
