"""Streaming jobs that maintain per-vehicle metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from farelake.dates import distinct_dates
from farelake.events import select_travels
from farelake.gold.travels import select_keyed_travels
from farelake.operators.spells import merge_partial_sessions, build_partial_sessions
from farelake.session import bounded_tasks, checkpoint_to_parquet
from farelake.sources.lake import Lake
from farelake.sources.layouts import (
    HOURLY_COLUMNS,
    HOURLY_KEY,
    LIVE_HOURLY_CARDS,
    LIVE_HOURLY_TRAVELS,
    LIVE_VEHICLE_SPELLS,
)
from farelake.streaming.runner import start_stream

# A vehicle with no boardings for longer than this gap is considered out of service.
SESSION_GAP = timedelta(minutes=90)

_HOURLY_CARD_KEY = list(
    dict.fromkeys(["fecha_viaje", "hora_viaje", *HOURLY_KEY, "card"])
)


def start_hourly_travels(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate each micro-batch of events into ``live.hourly_travels``.

    Distinct card counts are additive only if each card is counted once, so ``live.hourly_cards``
    tracks the cards already counted in each group. The two tables are committed together.
    """
    hourly = lake.table(LIVE_HOURLY_TRAVELS)
    seen_cards = lake.table(LIVE_HOURLY_CARDS)

    def sum_metrics(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in HOURLY_COLUMNS if name not in HOURLY_KEY
        )
        return df.groupBy(*HOURLY_KEY).agg(*agg_exprs)

    def upsert_batch(batch: DataFrame, commit_key: str) -> None:
        known_cards = seen_cards.find_alike(
            batch, _HOURLY_CARD_KEY, distinct_dates(batch, "fecha_viaje")
        ).matching
        combined = known_cards.withColumn("is_known", lit(True)).unionByName(
            batch, allowMissingColumns=True
        )
        # Range partitioning by date lets the result be written without another shuffle.
        cards = combined.repartitionByRange(*_HOURLY_CARD_KEY).groupBy(
            *_HOURLY_CARD_KEY
        )
        agg_exprs = [
            "sum(amount) amount",
            "count_if(is_known IS NULL) travels",
            "count(is_known) = 0 is_new",
        ]
        with bounded_tasks(lake.spark, batch.count()):
            cards, is_new_card = (
                checkpoint_to_parquet(cards.agg(*map(expr, agg_exprs))),
                "is_new AND card IS NOT NULL",
            )
            staged_cards = seen_cards.stage(cards.filter(is_new_card), rebalance=False)
            increments = cards.selectExpr(
                *HOURLY_KEY, "amount", f"int({is_new_card})", "travels"
            ).toDF(*HOURLY_COLUMNS)
            hourly.commits.commit(
                [hourly.stage_merge(increments, HOURLY_KEY, sum_metrics), staged_cards],
                commit_key,
            )

    return start_stream(select_keyed_travels(events), hourly, upsert_batch, every)


def start_vehicle_spells(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update vehicle service sessions from each micro-batch, merging sessions bridged by a late-arriving travel.

    Sessions are stored split at midnight, so a travel affects only its own date partition.
    """
    table = lake.table(LIVE_VEHICLE_SPELLS)
    keys = ["id_transporte", "day"]

    def merge_batch(batch: DataFrame, commit_key: str) -> None:
        partial_sessions = build_partial_sessions(batch, keys, SESSION_GAP)
        change = table.stage_merge(
            partial_sessions,
            keys,
            lambda df: merge_partial_sessions(df, keys, SESSION_GAP).drop("spell_no"),
        )
        table.commits.commit([change], commit_key)

    travels = select_travels(events, "idsam", "fechahoraevento").selectExpr(
        "idsam AS id_transporte",
        "date(fechahoraevento) AS day",
        "fechahoraevento",
        "montoevento",
    )
    return start_stream(travels, table, merge_batch, every)


def read_vehicle_sessions(lake: Lake) -> DataFrame:
    """Return the current vehicle sessions, including open ones, merged across midnight."""
    return merge_partial_sessions(
        lake.read(LIVE_VEHICLE_SPELLS), ["id_transporte"], SESSION_GAP
    ).drop("spell_no")
