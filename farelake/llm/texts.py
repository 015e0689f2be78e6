"""Shared document definitions, tokenization and Arrow batch helpers for the text operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. A word is
a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.arrays import lengths_to_bounds

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text a task processes at a time, regardless of Arrow batch size. Larger documents are not split.
SLICE_BYTES = 4 << 20

# Row-wise operations gain little from large slices and use twenty times the slice size in memory.
_COLUMN_SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Identifies a document even when rows with different texts share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_text_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with intermediate columns.

    Texts reach Python in Arrow batches, and each task holds several copies outside the JVM heap. If the session
    has no batch size configured, this sets one suited to two slices.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, 7 * SLICE_BYTES // 4)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def select_keyed_text_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``DOCUMENT_KEY`` columns."""
    return select_text_rows(docs, F.hash(text_or_empty()).alias("text_hash"))


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, length)`` slices of at most ``max_bytes`` bytes. A larger value gets its own slice."""
    bounds = lengths_to_bounds(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield start, end - start
        start = end


def iter_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` bytes of ``text``, or a single larger document."""
    for batch in batches:
        for offset, length in slice_bounds(batch["text"], max_bytes):
            yield batch.slice(offset, length)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_arrow_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], list],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Transform each slice of ``df``, which must have a ``text`` column, into arrays matching ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def process_partition(batches):
        for batch in iter_slices(batches, max_bytes):
            yield pa.record_batch(transform(batch), schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def make_arrow_udf(
    transform: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build a UDF that applies ``transform`` to slices of a string or binary column, treating nulls as empty."""

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            values = array.fill_null("") if array.null_count else array
            for offset, length in slice_bounds(values, _COLUMN_SLICE_BYTES):
                yield transform(values.slice(offset, length))
        _release_memory()

    return arrow_udf(process_partition, return_type)


def _release_memory() -> None:
    """Release unused Arrow memory, which would otherwise stay allocated because Spark reuses Python workers."""
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``bounds`` holds the offsets of each text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Tokenize non-null texts. ``lower`` lowercases A-Z only."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        vocabulary = encoded.dictionary
        # Leading or trailing whitespace produces an empty token.
        empty_code = vocabulary.index("").as_py()
        if empty_code >= 0:
            empty_positions = np.flatnonzero(codes == empty_code)
            codes = np.delete(codes, empty_positions)
            bounds = bounds - np.searchsorted(empty_positions, bounds)
            codes -= codes > empty_code
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
            )
        return cls(vocabulary, codes, bounds.astype(np.int64))

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
