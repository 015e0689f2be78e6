"""Tests for lake table storage, commits and lookups."""

from __future__ import annotations

from contextlib import suppress
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from farelake import Lake
from farelake.session import CHECKPOINT_SETTING, get_shared_folder
from farelake.silver.maintenance import compact
from farelake.sources.lake import MissingTableError, UnfinishedWriteError
from farelake.sources.layouts import Layout
from tests.comparison import assert_same_rows, collect_rows
from tests.lakes import Stopped, list_data_files, reopen_lake, fail_after_renames
from tests.rows import create_df, jan

NUMBERS = Layout(
    "test.numbers", {"day": "date", "number": "bigint"}, "day", ("number",)
)
NOTES = Layout("test.notes", {"note": "string"}, committed_with=NUMBERS)


def create_numbers_df(spark, *rows):
    return create_df(spark, NUMBERS.columns, rows)


def test_new_table_is_empty_and_has_declared_schema(lake):
    table = lake.table(NUMBERS)
    assert table.last_date() is None
    for df in (table.read(), table.read([jan(1)]), lake.query(NUMBERS)):
        assert df.dtypes == list(NUMBERS.columns.items()) and df.isEmpty()


def test_reading_missing_table_raises(lake):
    with pytest.raises(MissingTableError):
        lake.read(NUMBERS)


def test_files_are_partitioned_by_date_and_sorted(spark, lake):
    table = lake.table(NUMBERS)
    table.write(
        create_numbers_df(
            spark, *((jan(1 + number % 2), number * 37 % 100) for number in range(100))
        )
    )
    for parity, day in enumerate((jan(1), jan(2))):
        (file,) = list_data_files(table, day)
        assert pq.ParquetFile(file).read()["number"].to_pylist() == list(
            range(parity, 100, 2)
        )


def test_replace_overwrites_only_specified_partitions(spark, lake):
    table = lake.table(NUMBERS)
    table.write(
        create_numbers_df(spark, (jan(1), 1), (jan(2), 2), (jan(3), 3), (None, 4))
    )
    unchanged_files = list_data_files(table, jan(1))
    assert lake.query(NUMBERS).count() == 4

    table.write(
        create_numbers_df(spark, (jan(1), 10), (jan(2), 20), (None, 40)),
        replace=[jan(2), jan(3), None],
    )

    assert unchanged_files < list_data_files(
        table, jan(1)
    ) and table.last_date() == jan(2)
    for df in (table.read(), lake.query(NUMBERS)):
        assert_same_rows(df, [(jan(1), 1), (jan(1), 10), (jan(2), 20), (None, 40)])


def test_delete_by_key_rewrites_only_matching_files_and_drops_empty_partitions(
    spark, lake
):
    table = lake.table(NUMBERS)
    table.write(create_numbers_df(spark, (jan(1), 1)))
    unchanged_files = list_data_files(table)
    table.write(
        create_numbers_df(
            spark, (jan(1), 2), (jan(1), 3), (jan(2), 2), (None, None), (None, 4)
        )
    )

    result = table.find(create_df(spark, {"number": "bigint"}, [(2,), (None,), (9,)]))
    assert_same_rows(result.matching, [(jan(1), 2), (jan(2), 2), (None, None)])
    table.write(result.others, replace=result.files)

    assert unchanged_files < list_data_files(table) and table.last_date() == jan(1)
    assert_same_rows(lake.query(NUMBERS), [(jan(1), 1), (jan(1), 3), (None, 4)])


def test_reader_with_separate_catalog_sees_every_write(spark, lake):
    reader = Lake(spark, lake.root, prefix=f"other_{lake.prefix}")
    written_rows = []
    for rows in ([(jan(1), 1), (None, 2)], [(jan(1), 3), (jan(2), 4)]):
        lake.table(NUMBERS).write(create_numbers_df(spark, *rows))
        written_rows += rows
        assert_same_rows(reader.query(NUMBERS), written_rows)


def test_custom_table_location_supports_special_characters(spark, lake, tmp_path):
    folder = tmp_path / "it's [a] {lake} 100% ñ"
    custom_lake = Lake(
        spark, lake.root, prefix=lake.prefix, locations={NUMBERS.name: str(folder)}
    )
    custom_lake.table(NUMBERS).write(create_numbers_df(spark, (jan(1), 1)))
    assert (folder / "day=2022-01-01").is_dir()
    for df in (
        custom_lake.read(NUMBERS),
        custom_lake.read(NUMBERS, [jan(1)]),
        custom_lake.query(NUMBERS),
    ):
        assert collect_rows(df) == [(jan(1), 1)]


def test_two_lakes_cannot_share_a_catalog_name(spark, lake, tmp_path):
    lake.table(NUMBERS)
    with pytest.raises(ValueError, match="prefix"):
        Lake(spark, str(tmp_path), prefix=lake.prefix).table(NUMBERS)


@pytest.mark.parametrize(
    "copying", [False, True], ids=["atomic renames", "copy and delete"]
)
def test_multi_table_commit_is_atomic_at_every_failure_point(spark, copying):
    old_rows = [(jan(1), 1), (jan(2), 2)]
    new_rows = [(jan(1), 10), (jan(2), 20), (jan(3), 30)]
    for renames in count():
        lake = Lake.scratch(spark)
        lake.table(NUMBERS).write(create_numbers_df(spark, *old_rows))
        failing_lake = fail_after_renames(lake, renames, copying=copying)
        finished = False
        table = failing_lake.table(NUMBERS)
        notes = failing_lake.table(NOTES)
        changes = [
            table.stage(create_numbers_df(spark, *new_rows), [jan(2)]),
            notes.stage(create_df(spark, NOTES.columns, [("done",)])),
        ]
        with suppress(Stopped):
            table.commits.commit(changes, "mine")
            finished = True

        commit_recorded = renames > 0 or copying
        if commit_recorded and not table.commits.is_done("mine"):
            for layout in (NUMBERS, NOTES):
                with pytest.raises(UnfinishedWriteError):
                    lake.read(layout)
        reopened_lake = reopen_lake(lake, NUMBERS, NOTES)
        reopened_table = reopened_lake.table(NUMBERS if renames % 2 else NOTES)
        assert reopened_table.commits.is_done("mine") == commit_recorded
        assert_same_rows(
            reopened_lake.query(NUMBERS),
            [old_rows[0], *new_rows] if commit_recorded else old_rows,
        )
        assert lake.read(NOTES).count() == commit_recorded
        if finished:
            break
    assert renames > 5


def test_compaction_merges_small_files_and_splits_large_partitions(spark, lake):
    table = lake.table(NUMBERS)
    for batch_index in range(5):
        large_df = spark.range(20_000).selectExpr(
            "DATE '2022-01-01' AS day", f"xxhash64(id, {batch_index}) AS number"
        )
        table.write(
            large_df.union(create_numbers_df(spark, (None, 7))).coalesce(1),
            rebalance=False,
        )
    table.write(create_numbers_df(spark, (jan(2), 1)))
    rows_before = collect_rows(table.read())
    unchanged_files = list_data_files(table, jan(2))

    assert compact(table, target_bytes=table.footprints()[jan(1)].bytes // 2 + 1) == 2

    assert {day: stats.files for day, stats in table.footprints().items()} == {
        jan(1): 2,
        jan(2): 1,
        None: 1,
    }
    assert list_data_files(table, jan(2)) == unchanged_files
    assert_same_rows(table.read(), rows_before)


def test_compaction_of_unpartitioned_table(spark, lake):
    table = lake.table(NOTES)
    for _ in range(2):
        table.write(create_df(spark, NOTES.columns, [("same",)]))
    assert [compact(table), compact(table)] == [1, 0]
    assert (
        table.footprints()[None].files == 1
        and collect_rows(table.read()) == [("same",)] * 2
    )


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
