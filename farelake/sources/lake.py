"""The data lake: a root directory with one namespace per layer, mirrored in the Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from farelake.session import new_scratch_path
from farelake.sources.landing import LandingFolder
from farelake.sources.layouts import LAYOUTS, Layout
from farelake.sources.storage import Storage
from farelake.sources.table import ALL_DATES, DateFilter, Table, to_sql_literal


class MissingTableError(LookupError):
    """Raised when reading a table that no job has written yet."""


class UnfinishedWriteError(RuntimeError):
    """Raised when reading a table with an in-progress or interrupted commit."""


class Lake:
    """Provides access to the tables stored under ``root``.

    The table ``silver.events`` is stored in ``<root>/silver/events``, unless ``locations`` overrides
    the path of the table or its namespace. ``prefix`` is prepended to the catalog namespaces, so
    that one session can work with several lakes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        locations: Mapping[str, str] | None = None,
        storage: Storage | None = None,
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a catalog prefix holds only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.storage = storage or Storage(spark)
        self.root = self.storage.qualify(root)
        self.prefix = prefix
        self._locations = {
            name: self.storage.qualify(path) for name, path in (locations or {}).items()
        }
        self._created: set[str] = set()

    @classmethod
    def of_layers(
        cls,
        spark: SparkSession,
        *,
        silver: str,
        gold: str,
        prefix: str = "",
        storage: Storage | None = None,
    ) -> Lake:
        """Create a lake with one location per layer, such as two buckets. Streaming tables are stored under gold."""
        return cls(
            spark,
            gold,
            prefix=prefix,
            locations={"silver": silver, "gold": gold},
            storage=storage,
        )

    @staticmethod
    def scratch(spark: SparkSession) -> ScratchLake:
        """Create an empty lake in the cluster's shared directory, for trial runs."""
        return ScratchLake(spark)

    def table(self, layout: Layout) -> Table:
        """Open a table for writing, creating it if needed and recovering any interrupted commit."""
        table = self._create_if_absent(layout)
        table.commits.recover()
        return table

    def read(self, layout: Layout, dates: DateFilter = ALL_DATES) -> DataFrame:
        """Read the selected dates of a table written by another job, raising if it has an incomplete commit."""
        return self._readable(layout).read(dates)

    def query(self, layout: Layout) -> DataFrame:
        """Like ``read``, but through the catalog, so that downstream filters prune partitions before file listing."""
        self._readable(layout)
        (table,) = self.register([layout])
        return self.spark.table(table.name).select(*layout.columns)

    def register(self, layouts: Iterable[Layout]) -> list[Table]:
        """Register the given tables for ``spark.sql`` and return them, skipping any that are not in storage."""
        existing_layouts = (
            layout
            for layout in layouts
            if self.storage.exists(self._locate(layout).location)
        )
        tables = [self._create_if_absent(layout) for layout in existing_layouts]
        for table in tables:
            table.refresh_catalog()
        return tables

    def sql(self, statement: str, landing: LandingFolder | None = None) -> DataFrame:
        """Run a query over the stored tables.

        If ``landing`` is given, the query can also use the ``bronze_events`` view: the raw rows of the files currently
        in that directory, each with its ``source_path``. The lake's prefix also applies to the view name.
        """
        self.register(LAYOUTS.values())
        if landing is not None:
            landing.read().createOrReplaceTempView(f"{self.prefix}bronze_events")
        return self.spark.sql(statement)

    def _readable(self, layout: Layout) -> Table:
        table = self._locate(layout)
        if not self.storage.exists(table.location):
            raise MissingTableError(
                f"{layout.name} has not been created at {table.location}"
            )
        if table.commits.unfinished():
            raise UnfinishedWriteError(
                f"{layout.name} is half written; wait for its job or run that again"
            )
        return table

    def _namespace_folder(self, namespace: str) -> str:
        return self._locations.get(namespace, f"{self.root}/{namespace}")

    def _table_folder(self, layout: Layout) -> str:
        namespace, name = layout.name.split(".")
        return self._locations.get(
            layout.name, f"{self._namespace_folder(namespace)}/{name}"
        )

    def _locate(self, layout: Layout) -> Table:
        log_dir = f"{self._table_folder(layout.committed_with or layout)}/_commits"
        return Table(
            self.spark,
            self.storage,
            layout,
            self.prefix + layout.name,
            self._table_folder(layout),
            log_dir,
        )

    def _create_if_absent(self, layout: Layout) -> Table:
        table = self._locate(layout)
        namespace = layout.name.split(".")[0]
        if namespace not in self._created:
            location_sql = to_sql_literal(f"{self._namespace_folder(namespace)}/")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{namespace} LOCATION {location_sql}"
            )
        if layout.name not in self._created:
            table.create_if_absent()
        self._created.update((namespace, layout.name))
        return table


class ScratchLake(Lake):
    """A lake that creates its own new directory, so all of its files belong to the current run."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            new_scratch_path(spark, "lake"),
            prefix=f"lake_{uuid.uuid4().hex[:12]}_",
        )
        self.storage.make_scratch(self.root)

    def discard_superseded(self) -> None:
        """Delete this run's replaced and staged files. Persistent lakes rely on storage lifecycle rules instead."""
        for table in self.register(LAYOUTS.values()):
            for directory in table.superseded_folders():
                self.storage.delete_scratch(directory)
