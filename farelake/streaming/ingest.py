"""Streaming jobs that ingest raw files into silver and deduplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farelake.events import EVENT_COLUMNS, SOURCE_PATH
from farelake.session import bounded_tasks
from farelake.silver.ledger import STREAMED, is_delivery
from farelake.silver.load import commit_load_run
from farelake.sources.lake import Lake
from farelake.sources.layouts import FILE_LEDGER, LIVE_EVENTS, SILVER_EVENTS
from farelake.streaming.runner import start_stream


def start_silver_ingest(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw rows into silver and quarantine, skipping files already loaded by a batch run."""
    silver = lake.table(SILVER_EVENTS)
    ledger = lake.table(FILE_LEDGER)
    batch_loaded_files = ledger.read().filter(
        is_delivery() & (col("status") != STREAMED)
    )

    def load_batch(batch: DataFrame, commit_key: str) -> None:
        commit_load_run(lake, batch, status=STREAMED, key=commit_key)

    return start_stream(
        bronze.join(batch_loaded_files, SOURCE_PATH, "left_anti"),
        silver,
        load_batch,
        every,
    )


def start_event_dedupe(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new events to ``live.distinct_events``, dropping duplicates no matter how late they arrive.

    A duplicate has the same date as its original, so the target table is the only state required.
    """
    table = lake.table(LIVE_EVENTS)

    def append_new_events(batch: DataFrame, commit_key: str) -> None:
        with bounded_tasks(batch.sparkSession, batch.count()):
            table.write(
                table.unseen(batch, ["serialtarjeta", "fechahoraevento"]),
                rebalance=False,
                key=commit_key,
            )

    return start_stream(events.select(*EVENT_COLUMNS), table, append_new_events, every)
