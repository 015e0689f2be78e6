"""Validation and type casting of raw rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from farelake.events import EVENT_COLUMNS, RAW_FIELDS, SOURCE_PATH
from farelake.functions.parsing import is_well_formed, parse

TYPED_FIELDS = {
    name: EVENT_COLUMNS[name] for name in RAW_FIELDS if EVENT_COLUMNS[name] != "string"
}

# Quarantine reason for a row with a field that cannot be parsed as its target type.
MALFORMED = "malformed"


def is_valid_row() -> Column:
    """Return a predicate that is true when every field of a raw row is well-formed."""
    return reduce(and_, _field_checks().values())


def typed_columns() -> list[Column]:
    """Return expressions that parse a valid raw row into the thirteen event columns."""
    columns = {name: col(name) for name in RAW_FIELDS}
    columns |= {
        name: parse(columns[name], data_type)
        for name, data_type in TYPED_FIELDS.items()
    }
    columns["fecha_evento"] = columns["fechahoraevento"].cast("date")
    return [column.alias(name) for name, column in columns.items()]


def silver_columns() -> list[Column]:
    """Return expressions that project a valid raw row to the silver schema."""
    return [*typed_columns(), col(SOURCE_PATH), lit(1).alias("copies")]


def conform(bronze: DataFrame) -> DataFrame:
    """Convert valid raw rows to typed events, each with its ``source_path``. Duplicates are kept."""
    return bronze.filter(is_valid_row()).select(*typed_columns(), SOURCE_PATH)


def get_malformed_rows(bronze: DataFrame) -> DataFrame:
    """Return invalid rows for quarantine, with raw values unchanged and the failing fields in ``bad_columns``."""
    checks = _field_checks()
    bad_columns = array_compact(
        array(*(when(~is_valid, name) for name, is_valid in checks.items()))
    )
    return bronze.filter(~reduce(and_, checks.values())).select(
        *RAW_FIELDS,
        SOURCE_PATH,
        bad_columns.alias("bad_columns"),
        lit(MALFORMED).alias("reason"),
    )


def _field_checks() -> dict[str, Column]:
    return {
        name: is_well_formed(col(name), data_type)
        for name, data_type in TYPED_FIELDS.items()
    }
