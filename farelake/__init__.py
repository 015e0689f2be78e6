"""A medallion (bronze, silver, gold) data lake for public-transport fare-card events, built on PySpark."""

from farelake.dates import DateRange
from farelake.plans.load_window import RunOptions
from farelake.session import build_session
from farelake.sources.lake import Lake

__all__ = ["DateRange", "Lake", "RunOptions", "build_session"]
