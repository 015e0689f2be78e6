"""Spark session defaults and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Runs and micro-batches reuse dozens of plans, whose generated code exceeds Spark's default codegen cache size.
COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark's defaults are tuned for a cluster. In local mode they launch hundreds of empty tasks per shuffle, run
# a job just to list a table's date partitions, and use a single task for all the files of a small write.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# A task can sort or aggregate this many events, or this much Parquet input, in a few hundred MB of memory.
TASK_ROWS = 400_000
_TASK_FILE_BYTES = "8m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster; the jobs require no specific config."""
    builder = SparkSession.builder.appName("farelake").config(map=COMMON_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def bounded_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Use one task per ``TASK_ROWS`` rows within a ``with`` block whose jobs process about ``size`` rows.

    Spark sizes tasks by compressed bytes. The lake's rows are 10 to 30 times larger in a sort or a hash
    table, so those tasks spill. Settings are left unchanged if one task per core is enough.
    """
    num_tasks = ceil(size / TASK_ROWS)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": _TASK_FILE_BYTES,
    }
    with ExitStack() as stack:
        if num_tasks > spark.sparkContext.defaultParallelism:
            for key, value in settings.items():
                stack.enter_context(session_setting(spark, key, value))
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared directory, so that the result survives executor loss.

    Parquet gives Spark accurate size statistics for planning downstream joins and allows
    column pruning. The upstream shuffle files are never read again, so shuffle cleanup is
    enabled to free their disk space immediately.
    """
    path = new_scratch_path(df.sparkSession, "checkpoint")
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies the row count.

    Spark coalesces partitions based on their size before the fan-out, which would leave a few oversized tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return df.repartition(
        max(int(shuffle_partitions), spark.sparkContext.defaultParallelism), *keys
    )


def _is_local(master: str) -> bool:
    return master.startswith("local")
