"""Recovery of quarantined rows whose fields are malformed but unambiguous."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, struct, when

from farelake.silver.conform import (
    MALFORMED,
    TYPED_FIELDS,
    is_valid_row,
    silver_columns,
)
from farelake.silver.ledger import REPLAYED, commit_run, open_silver, tally_files
from farelake.sources.lake import Lake
from farelake.sources.layouts import QUARANTINE
from farelake.sources.table import ALL_DATES

# (pattern, replacement) per data type for the repairable formats: timestamps with dashes or without
# fractional seconds, integers with a currency sign or a decimal point, and doubles with a decimal comma.
_NORMALISATION_RULES = {
    "timestamp_ntz": (
        r"\A\s*(\d{4})[/-](\d\d)[/-](\d\d)[ T](\d\d:\d\d:\d\d)(?:\.(\d{1,3})\d*+)?\s*\z",
        r"$1/$2/$3 $4.$5\0",
    ),
    "int": (r"\A\s*+\$?([+-]?\d++)(?:\.0*+)?\s*\z", "$1"),
    "double": (r"\A\s*+([+-]?\d++),(\d++)\s*\z", "$1.$2"),
}
_MISSING_PATTERN = r"(?i)\A\s*+(?:null)?\s*\z"


def repair_field(text: Column, data_type: str) -> Column:
    """Normalise a field's format where safe, mapping blank and "null" strings to null. Valid input keeps its value.

    Day-first dates, fractional currency amounts and integers that overflow 32 bits are ambiguous and left unchanged.
    """
    return when(
        ~text.rlike(_MISSING_PATTERN),
        regexp_replace(text, *_NORMALISATION_RULES[data_type]),
    )


def replay_quarantine(lake: Lake) -> int | None:
    """Move repairable quarantined rows to silver. Return the run number, or None if no rows were recovered.

    Both tables are updated in a single commit, so every row is always in exactly one of them.
    """
    silver, quarantine = open_silver(lake)
    repaired_columns = {
        name: repair_field(col(name), data_type)
        for name, data_type in TYPED_FIELDS.items()
    }
    repaired_rows = (
        quarantine.read()
        .withColumn("original", struct(*QUARANTINE.columns))
        .withColumns(repaired_columns)
    )
    is_recovered = (col("reason") == MALFORMED) & is_valid_row()

    silver_change = silver.stage(
        repaired_rows.filter(is_recovered).select(*silver_columns())
    )
    if not silver_change.added:
        return None
    quarantine_change = quarantine.stage(
        repaired_rows.filter(~is_recovered).select("original.*"), replace=ALL_DATES
    )
    file_stats = tally_files(
        silver.read_staged(silver_change), bad_rows=quarantine.read([])
    )
    return commit_run(lake, [silver_change, quarantine_change], file_stats, REPLAYED)
