"""Streaming jobs that monitor route load and travel data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from farelake.events import select_travels
from farelake.network.routes import select_route_travels
from farelake.session import session_setting
from farelake.sources.lake import Lake
from farelake.sources.layouts import LIVE_QUALITY, LIVE_ROUTE_QUARTERS
from farelake.sources.table import ALL_DATES
from farelake.streaming.runner import start_stream

# Conditions under which a travel fails the hourly table's quality checks, keyed by output count column.
_FAILURE_CONDITIONS = {
    "null_vehicle": "idsam IS NULL",
    "null_route": "idrutaestacion IS NULL",
    "null_amount": "montoevento IS NULL",
    "negative_amount": "montoevento < 0",
}


def start_route_load(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each route's travel count and revenue per 15-minute window into ``live.route_quarters``."""
    table = lake.table(LIVE_ROUTE_QUARTERS)
    merge_keys = ["id_ruta", "quarter_start", "day"]

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*merge_keys).agg(
            F.sum("travels").alias("travels"), F.sum("revenue").alias("revenue")
        )

    def upsert_batch(batch: DataFrame, commit_key: str) -> None:
        table.commits.commit(
            [table.stage_merge(sum_metrics(batch), merge_keys, sum_metrics)], commit_key
        )

    travels = select_route_travels(events, "fechahoraevento").withColumn(
        "window", window("fechahoraevento", "15 minutes")
    )
    route_metrics = travels.selectExpr(
        "id_ruta",
        "window.start AS quarter_start",
        "date(window.start) AS day",
        "1 travels",
        "montoevento revenue",
    )
    return start_stream(route_metrics, table, upsert_batch, every)


def read_route_load(lake: Lake) -> DataFrame:
    """Return each route's travel count and revenue over one-hour windows that slide every 15 minutes."""
    return (
        lake.read(LIVE_ROUTE_QUARTERS)
        .groupBy("id_ruta", window("quarter_start", "60 minutes", "15 minutes"))
        .agg(F.sum("travels").alias("travels"), F.sum("revenue").alias("revenue"))
        .selectExpr(
            "id_ruta",
            "window.start AS window_start",
            "window.end AS window_end",
            "travels",
            "revenue",
        )
    )


def start_quality_monitor(
    lake: Lake, events: DataFrame, every: str | None = None, state_partitions: int = 8
) -> StreamingQuery:
    """Publish each entity's daily counts of invalid travels to ``live.travel_faults`` after every micro-batch.

    The counts are held in Spark's state store. The state is small and every partition writes files in each batch,
    so ``state_partitions`` need not scale with the cluster. Its value is fixed when the query first starts.
    """
    table = lake.table(LIVE_QUALITY)
    conditions = {
        **_FAILURE_CONDITIONS,
        "faulty_travels": " OR ".join(
            [*_FAILURE_CONDITIONS.values(), "fecha_evento IS NULL"]
        ),
    }
    failure_counts = (
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    )
    counts = (
        select_travels(events)
        .groupBy("identidad", "fecha_evento")
        .agg(count("*").alias("travels"), *failure_counts)
    )

    def publish_snapshot(snapshot: DataFrame, commit_key: str) -> None:
        table.write(snapshot, replace=ALL_DATES, key=commit_key)

    with session_setting(
        lake.spark, "spark.sql.shuffle.partitions", str(state_partitions)
    ):
        return start_stream(
            counts, table, publish_snapshot, every, output_mode="complete"
        )
