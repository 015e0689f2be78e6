"""Date range utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

ONE_DAY = timedelta(days=1)

# Window lengths, in days, for all weekly and monthly metrics.
WEEK_DAYS = 7
MONTH_DAYS = 30


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``; empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def of(cls, start: str, end: str) -> DateRange:
        """Create a range from two ISO date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def ending(cls, end: date, num_days: int) -> DateRange:
        """Create a range of ``num_days`` days ending on ``end``, inclusive."""
        return cls(end - timedelta(days=num_days - 1), end)

    def __len__(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.start <= day <= self.end

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def among(self, dates: Iterable[date | None]) -> list[date]:
        """Return the given dates that fall within the range, sorted."""
        return sorted(day for day in dates if day in self)

    def split(self, max_days: int) -> Iterator[DateRange]:
        """Yield consecutive subranges of at most ``max_days`` days each."""
        for offset in range(0, len(self), max_days):
            start = self.start + timedelta(days=offset)
            yield DateRange(start, min(start + timedelta(days=max_days - 1), self.end))

    def covers(self, column: str) -> Column:
        """Return a range predicate on a date column, using literals to enable partition pruning."""
        return col(column).between(self.start, self.end)

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per date in the range."""
        dates = sequence(lit(self.start), lit(max(self.start, self.end)))
        return explode(F.slice(dates, 1, len(self)))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per date, so reports can include days with no events."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias(column))


def distinct_dates(df: DataFrame, column: str | Column) -> set[date | None]:
    """Collect the distinct dates in ``df``. The result size is bounded by the number of days, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}
