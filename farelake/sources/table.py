"""Parquet table operations: read by date partition, append, overwrite and upsert."""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Callable, Container, Iterable, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    expr,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from farelake.dates import distinct_dates
from farelake.operators.joins import broadcast_if_small, lookup_join, get_new_rows
from farelake.session import bounded_tasks, checkpoint_to_parquet, session_setting
from farelake.sources.commits import (
    REPLACED,
    STAGING,
    StagedChange,
    CommitLog,
    generate_unique_name,
)
from farelake.sources.layouts import Layout, to_ddl
from farelake.sources.storage import Storage

DateFilter = Container[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A page covers 32,768 rows of a file and has a 4 KB bitmap. Up to 128 MB of bitmaps are broadcast.
_PAGE_KEY = ["_file", "_page"]
_MAX_BROADCAST_PAGES = 1 << 15


class _AllDates:
    def __contains__(self, _day: object) -> bool:
        return True


# Sentinel date filter that selects every row of a table.
ALL_DATES = _AllDates()


class FileSet(frozenset[str]):
    """A set of table-relative file paths. A partition directory represents all of its files."""


class KeyLookupResult(NamedTuple):
    """The ``files`` containing the lookup keys, with their rows split into ``matching`` and ``others``."""

    files: FileSet
    matching: DataFrame
    others: DataFrame


class PartitionStats(NamedTuple):
    """File count and total size of a date partition."""

    files: int
    bytes: int


class Table:
    """A table with a declared layout, registered in Spark SQL as ``name``. Use ``Lake.table`` to open one."""

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        layout: Layout,
        name: str,
        location: str,
        log_dir: str,
    ):
        self.spark = spark
        self.layout = layout
        self.name = name
        self.location = location
        self.commits = CommitLog(storage, log_dir, self._tell_catalog)
        self._storage = storage

    def create_if_absent(self) -> None:
        """Create the table directory and catalog entry if missing, registering any existing partitions."""
        self._storage.make_folder(self.location)
        if self.spark.catalog.tableExists(self.name):
            self._check_catalog_location()
            return
        partition_clause = (
            f"PARTITIONED BY ({self.layout.date_column})"
            if self.layout.date_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.layout.columns)}) "
            f"USING parquet {partition_clause} LOCATION {to_sql_literal(self.location)}"
        )
        if self.has_files():
            self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Update the catalog with partitions and files written by other sessions."""
        self._add_partitions(self.name, self._storage.names(self.location))
        self.spark.catalog.refreshTable(self.name)

    def dates(self) -> list[date | None]:
        """Return the partition dates, using only the directory listing."""
        return parse_partition_dates(self._storage.names(self.location))

    def last_date(self) -> date | None:
        """Return the latest partition date, or None for an empty table."""
        return max(filter(None, self.dates()), default=None)

    def has_files(self) -> bool:
        """Return whether the table has any data files."""
        return bool(self._storage.names(self.location))

    def footprints(self) -> dict[date | None, PartitionStats]:
        """Return file count and size per partition without opening files. Unpartitioned tables use the key None."""
        day = regexp_extract(
            "path", f"/{self.layout.date_column}=([^/]*)/[^/]*$", 1
        ).try_cast("date")
        stats_df = (
            list_files(self.spark, self.location)
            .groupBy(day)
            .agg(F.count("*"), F.sum("length"))
        )
        return {day: PartitionStats(*stats) for day, *stats in stats_df.collect()}

    def superseded_folders(self) -> list[str]:
        """Return the hidden directories containing replaced files and uncommitted writes."""
        return [
            path
            for name in (REPLACED, STAGING)
            if self._storage.exists(path := f"{self.location}/{name}")
        ]

    def read(self, dates: DateFilter | FileSet = ALL_DATES) -> DataFrame:
        """Read the selected dates or files in declared column order, without listing files in other partitions."""
        if dates is ALL_DATES:
            return self._read(self.location, [self.location])
        return self._read(
            self.location, [f"{self.location}/{name}" for name in self._entries(dates)]
        )

    def read_staged(self, change: StagedChange) -> DataFrame:
        """Read the rows of an uncommitted change."""
        return self._read(change.staged, [change.staged])

    def find(
        self, keys_df: DataFrame, dates: DateFilter = ALL_DATES
    ) -> KeyLookupResult:
        """Look up rows in the selected dates that match ``keys_df`` on its columns, scanning only those columns.

        Only keys are shuffled. Matching row positions are encoded as bitmaps, which filter rows as the files are read.
        """
        return self._find(keys_df, keys_df.columns, dates)

    def find_alike(
        self, df: DataFrame, columns: Sequence[str], dates: DateFilter
    ) -> KeyLookupResult:
        """Like ``find``, but on a 64-bit hash of ``columns``. Shuffles less, but may return false positives."""
        key_hash = xxhash64(
            *(col(name).cast(self.layout.columns[name]) for name in columns)
        ).alias("key_hash")
        return self._find(df.select(key_hash), [key_hash], dates)

    def _find(
        self, keys_df: DataFrame, key_exprs: Sequence[str | Column], dates: DateFilter
    ) -> KeyLookupResult:
        lookup_df, files = keys_df, FileSet(self._entries(dates))
        if files:
            stored_df = self._with_places(files).select(*key_exprs, *_PAGE_KEY, "_bit")
            matched_df = lookup_join(
                stored_df, keys_df.distinct(), keys_df.columns
            ).repartition(*_PAGE_KEY)
            with bounded_tasks(self.spark, stored_df.count()):
                bitmaps_df = matched_df.groupBy(*_PAGE_KEY).agg(
                    bitmap_construct_agg("_bit").alias("_marks")
                )
                lookup_df = broadcast_if_small(bitmaps_df, _MAX_BROADCAST_PAGES)
            files = self._as_files(
                [
                    unquote(row[0])
                    for row in lookup_df.select("_file").distinct().collect()
                ]
            )
        if not files:
            return KeyLookupResult(files, self.read(files), self.read(files))
        df = self._with_places(files).join(lookup_df, _PAGE_KEY, "left")
        is_match = expr(
            "getbit(int(conv(hex(substring(_marks, int(_bit DIV 8) + 1, 1)), 16, 10)), _bit % 8) <=> 1"
        )
        return KeyLookupResult(
            files,
            *(
                df.filter(cond).select(*self.layout.columns)
                for cond in (is_match, ~is_match)
            ),
        )

    def unseen(self, df: DataFrame, lookup_cols: Sequence[str]) -> DataFrame:
        """Return the distinct rows of ``df`` not in the table, range-partitioned by date so they need no rebalancing.

        Existing rows are prefiltered on ``lookup_cols`` before the comparison.
        """
        date_col = self.layout.date_column
        return get_new_rows(
            df,
            self.find_alike(
                df, [date_col, *lookup_cols], distinct_dates(df, date_col)
            ).matching,
            [date_col],
        )

    def stage_merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> StagedChange:
        """Stage an upsert: ``merge_fn`` takes ``df`` plus existing rows with the same keys and returns rows to write.

        Only files containing one of the keys are rewritten. A key must always map to the same date.
        """
        df = checkpoint_to_parquet(self._cast(df))
        date_col = self.layout.date_column
        lookup = self.find_alike(df, keys, distinct_dates(df, date_col))
        combined_df = lookup.matching.unionByName(df)
        if date_col in keys:
            merged_df = merge_fn(
                combined_df.repartitionByRange(*dict.fromkeys([date_col, *keys]))
            )
        else:
            merged_df = merge_fn(combined_df).hint("rebalance", date_col)
        with bounded_tasks(self.spark, df.count()):
            return self.stage(
                lookup.others.unionByName(merged_df), lookup.files, rebalance=False
            )

    def stage(
        self,
        df: DataFrame,
        replace: DateFilter | FileSet = (),
        *,
        rebalance: bool = True,
    ) -> StagedChange:
        """Write rows to a staging directory. On commit, they overwrite the dates or files in ``replace``.

        Rebalancing co-locates each date's rows and lets Spark split large partitions across
        tasks. Disable it for data that is already evenly distributed, such as a single date's aggregate.
        """
        staging_dir = self._write_hidden(self._cast(df), rebalance)
        return self._change(staging_dir, replace)

    def stage_accepted(
        self, df: DataFrame, reject_col: str
    ) -> tuple[StagedChange, DataFrame]:
        """Stage rows where the extra column ``reject_col`` is null, and return that column for the rejected rows.

        A single job writes both sets, so ``df``, which may require expensive text parsing, is read only once.
        """
        is_accepted = col(reject_col).isNull()
        df = self._cast(df, reject_col).withColumn("accepted", is_accepted)
        if self.layout.date_column:
            df = df.withColumn(
                self.layout.date_column, when(is_accepted, col(self.layout.date_column))
            )
        staging_dir = self._write_hidden(df, True, "accepted")
        accepted_dir = f"{staging_dir}/accepted=true"
        rejected_dir = f"{staging_dir}/accepted=false"
        for directory in (accepted_dir, rejected_dir):
            self._storage.make_folder(directory)
        reader = self.spark.read.schema(df.select(reject_col).schema).option(
            "recursiveFileLookup", True
        )
        return self._change(accepted_dir, ()), reader.parquet(escape_glob(rejected_dir))

    def write(
        self,
        df: DataFrame,
        replace: DateFilter | FileSet = (),
        *,
        rebalance: bool = True,
        key: str | None = None,
    ) -> list[date | None]:
        """Stage and commit rows, and return their partition dates. ``key`` identifies the commit for ``is_done``."""
        change = self.stage(df, replace, rebalance=rebalance)
        self.commits.commit([change], key)
        return parse_partition_dates(change.added)

    def _cast(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {data_type}) {name}"
            for name, data_type in self.layout.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_cols)

    def _write_hidden(
        self, df: DataFrame, rebalance: bool, *outer_partition_cols: str
    ) -> str:
        partition_cols = [
            name for name in (*outer_partition_cols, self.layout.date_column) if name
        ]
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self.layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.layout.sort_by)
        staging_dir = f"{self.location}/{STAGING}/{generate_unique_name()}"
        with session_setting(
            df.sparkSession, _OPEN_FILES_SETTING, str(self.layout.open_dates)
        ):
            df.write.partitionBy(*partition_cols).parquet(staging_dir)
        return staging_dir

    def _change(self, staging_dir: str, replace: DateFilter | FileSet) -> StagedChange:
        return StagedChange(
            self.name,
            self.location,
            staging_dir,
            self._storage.names(staging_dir),
            self._entries(replace),
        )

    def _with_places(self, files: FileSet) -> DataFrame:
        path_depth = 2 if self.layout.date_column else 1
        row_number = col("_metadata.row_index") + 1
        return self.read(files).select(
            "*",
            substring_index("_metadata.file_path", "/", -path_depth).alias("_file"),
            bitmap_bucket_number(row_number).alias("_page"),
            bitmap_bit_position(row_number).alias("_bit"),
        )

    def _as_files(self, paths: list[str]) -> FileSet:
        """Collapse fully selected partitions to their directory, so that replacing them leaves no empty directory."""
        file_counts = Counter(filter(None, map(posixpath.dirname, paths)))
        full_partitions = {
            name
            for name, count in file_counts.items()
            if count == len(self._storage.names(f"{self.location}/{name}"))
        }
        return FileSet(
            full_partitions.union(
                path for path in paths if posixpath.dirname(path) not in full_partitions
            )
        )

    def _entries(self, dates: DateFilter | FileSet) -> list[str]:
        if isinstance(dates, FileSet):
            return sorted(dates)
        names = self._storage.names(self.location) if dates else []
        return [
            name
            for name in names
            if dates is ALL_DATES or _parse_partition_date(name) in dates
        ]

    def _read(self, base_path: str, paths: list[str]) -> DataFrame:
        columns = self.layout.columns
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) {name}"
                for name, data_type in columns.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        return reader.parquet(*map(escape_glob, paths)).selectExpr(*columns)

    def _check_catalog_location(self) -> None:
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        catalog_location = details_df.filter("col_name = 'Location'").first()[
            "data_type"
        ]
        if self._storage.qualify(catalog_location) != self.location:
            raise ValueError(
                f"{self.name} already names {catalog_location}; give this lake its own catalog prefix"
            )

    def _tell_catalog(self, change: StagedChange) -> None:
        # After a restart, a commit's other tables may be missing from the catalog; they are synced when opened.
        table_name = self.name if change.location == self.location else change.table
        if self.spark.catalog.tableExists(table_name):
            self._add_partitions(table_name, change.added)
            self.spark.catalog.refreshTable(table_name)

    def _add_partitions(self, table_name: str, entries: Iterable[str]) -> None:
        partitions = (entry.split("=") for entry in entries if "=" in entry)
        partition_specs = " ".join(
            f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else to_sql_literal(value)})"
            for column, value in partitions
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )


def parse_partition_dates(entries: Iterable[str]) -> list[date | None]:
    """Parse dates from partition directory names such as ``fecha_evento=2022-01-01``."""
    return [_parse_partition_date(entry) for entry in entries if "=" in entry]


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the non-hidden, non-empty files in a directory."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(directory))
    )


def escape_glob(path: str) -> str:
    """Escape glob characters, such as brackets and braces, so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"


def _parse_partition_date(partition_dir: str) -> date | None:
    value = partition_dir.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
