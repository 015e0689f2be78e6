"""Parse and validate raw string fields.

Spark's casts are more permissive than the feed format (``NaN``, ``1d``, a date without a time), so a
field is valid only if it also matches its regex. These expressions never raise on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, replace, substring, when

# Field formats used by the feed. In these patterns \d and \s match ASCII only.
TIME_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\.\d{1,9}\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
DECIMAL_OR_BLANK_PATTERN = (
    r"\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?\s*+\z"
)
WHITE_SPACE = " \t\n\x0b\f\r"

_MILLISECOND_WIDTH = len("yyyy/MM/dd HH:mm:ss.SSS")


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def parse(text: Column, data_type: str) -> Column:
    """Cast a well-formed string to ``data_type``. Timestamps are truncated to milliseconds; blank decimals become null."""
    if data_type == "timestamp_ntz":
        text = replace(substring(text, 1, _MILLISECOND_WIDTH), lit("/"), lit("-"))
    elif data_type == "double":
        text = when(~is_blank(text), text)
    return text.try_cast(data_type)


def is_well_formed(text: Column, data_type: str) -> Column:
    """Return whether the string is null or a valid ``data_type`` value. The result is never null."""
    if data_type == "double":
        return text.isNull() | text.rlike(DECIMAL_OR_BLANK_PATTERN)
    parsed = parse(text, data_type)
    if data_type == "int":
        # Fast path: most integers round-trip through a cast, which is much cheaper than a regex match.
        return text.isNull() | when(parsed.cast("string") == text, True).otherwise(
            parsed.isNotNull() & text.rlike(INTEGER_PATTERN)
        )
    return text.isNull() | (text.rlike(TIME_PATTERN) & parsed.isNotNull())
