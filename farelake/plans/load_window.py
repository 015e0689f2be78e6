"""Resolve run options into the date range to load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from farelake.dates import ONE_DAY, DateRange
from farelake.events import select_travels

# Start date of the initial load, and the maximum offset from an incremental run's start date to its end date.
INITIAL_LOAD_DATE = date(2022, 1, 1)
INCREMENTAL_LOOKBACK = timedelta(days=30)


@dataclass(frozen=True)
class RunOptions:
    """Parameters for a single run of a gold job.

    Mode precedence is ``custom_range``, then ``reprocess_date``, then ``process_all``. If none is set,
    the run is incremental. Runs append by default, so reloading a date creates duplicates unless
    ``replace`` is set.
    """

    today: date = field(default_factory=date.today)
    custom_range: bool = False
    start_date: date | None = None
    end_date: date | None = None
    reprocess_date: date | None = None
    process_all: bool = False
    initial_load_date: date = INITIAL_LOAD_DATE
    replace: bool = False

    def __post_init__(self) -> None:
        if self.custom_range and (self.start_date is None or self.end_date is None):
            raise ValueError("a custom range needs both start_date and end_date")

    @classmethod
    def for_range(cls, period: DateRange, *, replace: bool = False) -> RunOptions:
        """Create options that load exactly the dates in ``period``."""
        return cls(
            custom_range=True,
            start_date=period.start,
            end_date=period.end,
            replace=replace,
        )

    def window(self, last_loaded: date | None) -> DateRange:
        """Return the date range to load, given the target's high-water mark ``last_loaded``."""
        if self.custom_range:
            return DateRange(self.start_date, self.end_date)
        if self.reprocess_date:
            return DateRange(self.reprocess_date, self.reprocess_date)
        if self.process_all:
            return DateRange(self.initial_load_date, self.end_date or self.today)
        start = get_missing_dates(
            DateRange(self.initial_load_date, self.today), last_loaded
        ).start
        return DateRange(start, min(start + INCREMENTAL_LOOKBACK, self.today))

    def day(self, last_loaded: date | None) -> date:
        """Return the first date of the load window, for jobs that load a single day."""
        return self.window(last_loaded).start


def get_missing_dates(history: DateRange, last_loaded: date | None) -> DateRange:
    """Return the dates after ``last_loaded`` up to the end of ``history``, or all of it if nothing is loaded."""
    return DateRange(last_loaded + ONE_DAY, history.end) if last_loaded else history


def preview_windows(events: DataFrame, windows: Mapping[str, DateRange]) -> DataFrame:
    """Count the trips and distinct travel dates in each named load window without writing any data."""
    full_range = DateRange(
        min(w.start for w in windows.values()), max(w.end for w in windows.values())
    )
    daily_counts = (
        select_travels(events, period=full_range).groupBy("fecha_evento").count()
    )
    previews = [
        struct(
            lit(name).alias("scenario"),
            lit(window.start).alias("start_date"),
            lit(window.end).alias("end_date"),
            zeroifnull(F.sum(when(window.covers("fecha_evento"), col("count")))).alias(
                "travels"
            ),
            count_if(window.covers("fecha_evento")).alias("travel_dates"),
        )
        for name, window in windows.items()
    ]
    return daily_counts.agg(array(*previews).alias("previews")).select(
        inline("previews")
    )
