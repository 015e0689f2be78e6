"""Reader for the landing directory: CSV files with twelve string fields, as sent by the operating companies.

Fields may be quoted with ``"``, which is escaped by doubling. An unquoted empty field is null, while ``""``
is an empty string. A row's ``source_path`` is its file's path relative to the landing directory. A large file
may instead arrive as part files in a directory named ``source_path=<percent-encoded name>``.

Lines with too few fields are padded with nulls. Extra fields are appended to the last field, commas included.
This makes it non-numeric, so the line counts as a bad row instead of being loaded with shifted values.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from farelake.events import RAW_FIELDS, SOURCE_PATH
from farelake.sources.layouts import to_ddl
from farelake.sources.storage import Storage
from farelake.sources.table import escape_glob, list_files

# Spark stores the full raw line in this column when it has too few or too many fields.
_CORRUPT_RECORD_COLUMN = "_odd_line"

RAW_SCHEMA = to_ddl(dict.fromkeys([*RAW_FIELDS, _CORRUPT_RECORD_COLUMN], "string"))

_PARTS_PREFIX = f"{SOURCE_PATH}="


@dataclass(frozen=True)
class LandingFolder:
    """Reads raw rows from a directory tree.

    Set ``multiline`` only if quoted fields contain line breaks: it prevents Spark from splitting a large
    file across tasks.
    """

    spark: SparkSession
    folder: str
    delimiter: str = ","
    multiline: bool = False

    def list_files(self) -> DataFrame:
        """List non-empty files without opening them: each ``source_path`` with the ``entry`` to pass to ``read``."""
        files_df = list_files(self.spark, self.folder)
        return files_df.select(
            self._source_path(), self._entry().alias("entry")
        ).distinct()

    def entries_of(self, paths: Collection[str]) -> list[str]:
        """Resolve source paths to entries, skipping empty files and raising on missing ones."""
        entries = dict(
            self.list_files().filter(col(SOURCE_PATH).isin(*paths)).collect()
        )
        for path in set(paths) - set(entries):
            if not Storage(self.spark).exists(f"{self.folder}/{path}"):
                raise FileNotFoundError(f"{self.folder} holds no file {path}")
        return sorted(entries.values())

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Read raw rows from all files, or only from ``entries``, which avoids listing the directory again.

        Files excluded by a downstream filter on ``source_path`` are never opened.
        """
        paths = (
            [f"{self.folder}/{unquote(entry)}" for entry in entries]
            if entries
            else [self.folder]
        )
        raw_df = self.spark.read.options(**self._options()).csv(
            list(map(escape_glob, paths)), RAW_SCHEMA
        )
        return raw_df.select(*self._columns()).filter(
            lit(entries is None or bool(entries))
        )

    def read_stream(self, files_per_batch: int) -> DataFrame:
        """Stream raw rows from files as they arrive."""
        reader = self.spark.readStream.options(
            **self._options(), maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.csv(self.folder, RAW_SCHEMA).select(*self._columns())

    def _columns(self) -> list[Column | str]:
        *leading, last = RAW_FIELDS
        field_re = f'(?>(?:"[^"]*+")*+.*?{re.escape(self.delimiter)})'
        tail = regexp_extract(
            _CORRUPT_RECORD_COLUMN,
            rf"(?s)\A{field_re}{{{len(leading)}}}({field_re}.*?)\r?\n?\z",
            1,
        )
        last_with_extras = when(
            tail != "", replace(tail, lit(self.delimiter), lit(","))
        )
        return [
            *leading,
            coalesce(last_with_extras, last).alias(last),
            self._source_path(),
        ]

    def _options(self) -> dict[str, object]:
        return {
            "sep": self.delimiter,
            "escape": '"',
            "multiLine": self.multiline,
            "recursiveFileLookup": True,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            # Spark only checks the field count when it parses every column.
            "columnPruning": False,
            # By default "" is also read as null; a sentinel that appears in no file keeps the two distinct.
            "nullValue": uuid.uuid4().hex,
            **({"lineSep": "\n"} if self.multiline else {}),
        }

    def _entry(self) -> Column:
        """Return the URI-encoded path of a row's file or part-file directory, relative to the landing directory."""
        root = Storage(self.spark).uri(self.folder)
        relative_path = substr(col("_metadata.file_path"), lit(len(root) + 2))
        is_part_file = col("_metadata.file_path").startswith(f"{root}/{_PARTS_PREFIX}")
        return when(is_part_file, substring_index(relative_path, "/", 1)).otherwise(
            relative_path
        )

    def _source_path(self) -> Column:
        entry = self._entry()
        name = _percent_decode(entry)
        multipart_name = _percent_decode(substr(name, lit(len(_PARTS_PREFIX) + 1)))
        return (
            when(entry.startswith(_PARTS_PREFIX), multipart_name)
            .otherwise(name)
            .alias(SOURCE_PATH)
        )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
