"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle (Exchange node) in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
