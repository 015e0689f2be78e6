"""Shared streaming utilities: the file source and an exactly-once ``foreachBatch`` sink.

Events can arrive weeks late and must not be dropped, so no job sets a watermark and Spark's state
store never evicts keys. It is therefore used only for low-cardinality keys. State that grows with
cards, routes or events is stored in date-partitioned tables. Each micro-batch scans the key columns of
the affected partitions and rewrites only the files that contain a matching key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.events import EVENT_COLUMNS
from farelake.sources.layouts import to_ddl
from farelake.sources.table import Table

ApplyBatch = Callable[[DataFrame, str], object]


def read_event_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream typed events from Parquet files in an append-only directory."""
    reader = spark.readStream.schema(to_ddl(EVENT_COLUMNS))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(source_dir)


def start_stream(
    df: DataFrame,
    table: Table,
    apply_batch: ApplyBatch,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch, commit_key)`` for each new micro-batch.

    The callback must commit to ``table`` under that key, so that a batch replayed after a restart is
    skipped if it was already committed. The checkpoint is stored in the table directory so the two are
    retained and moved together. With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps
    running; otherwise it stops once all available files are processed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_key = f"batch-{batch_id}"
        if table.commits.is_done(commit_key):
            # Force evaluation: Spark's state store advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(batch, commit_key)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.location}/_checkpoint"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
