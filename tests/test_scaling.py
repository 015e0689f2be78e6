"""Scalability on large, skewed tables: scan pruning, shuffle counts and hot key distribution."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from farelake import DateRange, RunOptions
from farelake.bronze.audits import reconcile_with_silver
from farelake.events import EVENT_COLUMNS, select_travels
from farelake.gold import card_queries
from farelake.gold.daily import daily_activity
from farelake.gold.travels import load_travels
from farelake.network.queries import entity_settlement
from farelake.operators.joins import lookup_join
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.operators.pagerank import compute_transition_probabilities
from farelake.places.flows import balance_moves
from farelake.places.queries import route_headways
from farelake.places.runs import assign_runs
from farelake.plans.nightly import run_active_users
from farelake.riders.queries import card_journeys
from farelake.silver.load import import_events
from farelake.silver.queries import silver_key_conflicts
from farelake.sources.landing import LandingFolder
from farelake.sources.layouts import (
    BRONZE_COLUMNS,
    CUMULATED_ACTIVITY,
    SILVER_EVENTS,
    Layout,
)
from farelake.streaming.ingest import start_event_dedupe
from farelake.streaming.runner import read_event_stream
from farelake.streaming.vehicles import start_hourly_travels
from tests.plans import get_query_plan, get_shuffled_columns
from tests.rows import (
    create_arrow_table,
    to_raw_row,
    create_bronze_df,
    create_events_df,
    jan,
    write_landing_files,
    generate_random_events,
    make_raw_row,
    make_state_row,
    create_state_df,
)

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that small test data gets the same query plans as large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS key", "id"
    )


def count_shuffles(df) -> int:
    return len(get_shuffled_columns(get_query_plan(df)))


def get_largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_gold_job_prunes_partitions_and_columns_and_pushes_down_event_type(spark, lake):
    import_events(lake, create_events_df(spark, generate_random_events(1, 20)))
    plan = get_query_plan(
        daily_activity(
            select_travels(lake.query(SILVER_EVENTS), period=DateRange(jan(2), jan(3)))
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2022-01-02.*<= 2022-01-03", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(tipoevento,4\)", plan)
    assert "latitude" not in plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        if "_staging" in path:
            plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


def test_nightly_update_scans_each_input_once_and_shuffles_once(
    spark, lake, written_plans
):
    run_active_users(
        lake,
        create_events_df(spark, generate_random_events(1, 20)),
        RunOptions(),
        create_state_df(spark, [make_state_row("A", [1])]),
    )
    assert len(get_shuffled_columns(written_plans[-1])) == 1
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", written_plans[-1], re.MULTILINE)) == 2
    )


def test_hourly_table_write_adds_no_shuffle_after_aggregation(
    spark, lake, written_plans
):
    load_travels(
        lake, create_events_df(spark, generate_random_events(1, 20)), RunOptions()
    )
    assert len(get_shuffled_columns(*written_plans)) == 2


def test_batch_of_landing_files_is_read_without_listing_the_folder(spark, tmp_path):
    landing = LandingFolder(
        spark,
        write_landing_files(
            tmp_path, [make_raw_row(path="a.csv"), make_raw_row(path="b.csv")]
        ),
    )
    assert landing.read(["b.csv"]).inputFiles() == [f"file://{tmp_path}/b.csv"]


def test_pagerank_rows_per_key_are_bounded_by_node_degree(spark):
    edges = spark.range(500).selectExpr(
        "id AS source", "id + 500 AS target", "1 AS weight"
    )
    assert (
        compute_transition_probabilities(edges)
        .groupBy("node")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 2
    )


def test_balancing_bounds_matrix_shuffles_regardless_of_iterations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    flows = balance_moves(
        create_events_df(spark, generate_random_events(1, 20, lat=[1.0, 2.0])),
        iterations=10,
    )
    assert (
        sum(
            "moves" in columns
            for columns in get_shuffled_columns(get_query_plan(flows))
        )
        <= 4
    )


def test_pairing_shuffles_once_without_skew(skewed):
    assert (
        count_shuffles(
            pair_consecutive_rows(skewed.where("key != 'hot'"), ["key"], ["id"])
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_pairing_distributes_hot_key_across_partitions(skewed):
    assert (
        get_largest_task_share(
            pair_consecutive_rows(skewed, ["key"], ["id"], stretch_rows=256)
        )
        < 0.1
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_pairs_are_complete_and_distributed_with_identical_timestamps(skewed):
    taps = skewed.withColumn("time", expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'"))
    pairs = pair_consecutive_rows(taps, ["key"], ["time", "id"], stretch_rows=256)
    assert get_largest_task_share(pairs) < 0.1
    id_gap_counts = pairs.where("key = 'hot'").groupBy(expr("id - previous.id")).count()
    assert id_gap_counts.collect() == [(3, NUM_ROWS // 3 - 1)]


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_avoids_the_skew_of_a_plain_join(skewed):
    totals = skewed.groupBy("key").count()
    assert get_largest_task_share(skewed.join(totals, "key")) > 0.33
    assert get_largest_task_share(lookup_join(skewed, totals, ["key"])) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_large_date_partition_is_written_by_multiple_tasks(spark, lake):
    silver = import_events(
        lake, create_events_df(spark, generate_random_events(1, 5000, days=1))
    )
    assert silver.footprints()[jan(1)].files > 1


@pytest.fixture
def writes(monkeypatch):
    """Capture the path, query plan and per-task open file limit of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        max_open_files = int(
            writer._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        recorded_writes.append(
            SimpleNamespace(
                path=path, plan=get_query_plan(writer._df), open_files=max_open_files
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def get_snapshot_shuffles(writes) -> list[str]:
    shuffles = (
        columns for write in writes for columns in get_shuffled_columns(write.plan)
    )
    return [
        columns
        for columns in shuffles
        if "activity_array" in columns and "snapshot_date" in columns
    ]


@pytest.mark.usefixtures("as_if_large")
def test_find_splits_matched_and_unmatched_rows_without_a_shuffle(spark, lake):
    table = lake.table(Layout("gold.numbers", {"id": "bigint"}))
    table.write(spark.range(70_000, numPartitions=2), rebalance=False)
    result = table.find(spark.range(0, 90_000, 7))
    assert count_shuffles(result.matching) == count_shuffles(result.others) == 0
    assert result.matching.groupBy(expr("id % 7 = 0")).count().collect() == [
        (True, 10_000)
    ]
    assert result.others.groupBy(expr("id % 7 = 0")).count().collect() == [
        (False, 60_000)
    ]


@pytest.fixture
def tasks_of(spark, tmp_path, monkeypatch, writes):
    """Return a function that runs a query on events sized for ``num_tasks`` tasks and returns its shuffle partition counts."""
    num_tasks = spark.sparkContext.defaultParallelism + 9
    events = generate_random_events(1, 50 * num_tasks)
    late_rows = [
        to_raw_row(row, "a.csv") for row in generate_random_events(2, 50 * num_tasks)
    ]
    pq.write_table(
        create_arrow_table(EVENT_COLUMNS, events), tmp_path / "silver_events.parquet"
    )
    pq.write_table(
        create_arrow_table(BRONZE_COLUMNS, late_rows),
        tmp_path / "bronze_events.parquet",
    )
    monkeypatch.setattr("farelake.session.TASK_ROWS", 50)

    def run_query(query, folder: str) -> set[int]:
        query(spark, str(tmp_path))
        plans = " ".join(write.plan for write in writes if folder in write.path)
        return set(
            map(
                int,
                re.findall(r"partitioning\(.*, (\d+)\), (?:ENSURE|REPARTITION)", plans),
            )
        )

    run_query.tasks = num_tasks
    return run_query


@pytest.mark.parametrize(
    "query, folder",
    [
        (card_queries.cumulated_late_repair, "cumulated_activity"),
        (card_queries.cumulated_backfill, "cumulated_activity"),
        (route_headways, "checkpoint"),
        (card_journeys, "checkpoint"),
        (entity_settlement, "checkpoint"),
        (silver_key_conflicts, "checkpoint"),
    ],
)
def test_shuffle_partition_count_scales_with_input_size(spark, tasks_of, query, folder):
    assert tasks_of.tasks in tasks_of(query, folder)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.usefixtures("as_if_large")
def test_reconciliation_filters_silver_before_shuffling_full_rows(spark, writes):
    reconcile_with_silver(
        create_bronze_df(spark, [make_raw_row()]),
        create_events_df(spark, generate_random_events(1, 20)),
    )
    plan = next(
        write.plan
        for write in writes
        if "producto" in "".join(get_shuffled_columns(write.plan))
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


def get_stream_shuffles(spark, lake, folder, writes, start_job) -> list[str]:
    """Run a streaming job and return the columns of each shuffle in its first micro-batch."""
    pq.write_table(
        create_arrow_table(EVENT_COLUMNS, generate_random_events(1, 20)),
        folder / "events.parquet",
    )
    start_job(lake, read_event_stream(spark, str(folder), 1)).awaitTermination()
    return [columns for write in writes for columns in get_shuffled_columns(write.plan)]


def test_hourly_stream_shuffles_groups_once_per_table(spark, lake, tmp_path, writes):
    shuffles = get_stream_shuffles(spark, lake, tmp_path, writes, start_hourly_travels)
    assert sum("latitude" in columns for columns in shuffles) == 2


def test_assign_runs_shuffles_once(spark):
    columns = ["id_transporte", "minute", "id_ruta", "position", "day"]
    exprs = (f"id % {index + 2} AS {column}" for index, column in enumerate(columns))
    taps = spark.range(9).selectExpr(
        *exprs, "CAST(timestamp_seconds(id) AS timestamp_ntz) AS time"
    )
    assert count_shuffles(assign_runs(taps)) == 1


def test_dedupe_stream_shuffles_events_once(spark, lake, tmp_path, writes):
    assert (
        len(get_stream_shuffles(spark, lake, tmp_path, writes, start_event_dedupe)) == 1
    )
