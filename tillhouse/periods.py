"""Business date ranges and default dates for jobs.

Transformations take dates as arguments and never read the system clock, so reruns are reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot run from {self.first} back to {self.last}."
            )

    @classmethod
    def day(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @classmethod
    def through(cls, last: date) -> Period:
        """Create a period covering all dates up to and including ``last``."""
        return cls(date.min, last)

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Create a period of the given number of days, ending on ``last`` inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @property
    def day_after(self) -> date:
        """The exclusive end date of the period."""
        return self.last + timedelta(days=1)

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.day_after - self.first).days)
        )

    def before(self, day: date) -> Period:
        """Return the part of the period strictly before ``day``."""
        return Period(self.first, min(self.last, day - timedelta(days=1)))

    def shifted(self, days: int) -> Period:
        """Return the period shifted forward by the given number of days."""
        return Period(
            self.first + timedelta(days=days), self.last + timedelta(days=days)
        )

    def contains(self, column: str) -> Column:
        """Build a pushdown-friendly predicate testing if a date or timestamp is in the period."""
        is_before_end = col(column) < lit(self.day_after)
        if self.first == date.min:
            return is_before_end
        return (col(column) >= lit(self.first)) & is_before_end

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per date in the period."""
        return explode(sequence(lit(self.first), lit(self.last)))


# Delay between the end of a day and its load, and delay before retrying a failed run.
LOAD_DELAY = timedelta(hours=2)
RETRY_DELAY = timedelta(minutes=5)


def end_of_day(day: date) -> datetime:
    """Return midnight UTC at the end of ``day``."""
    return datetime.combine(day + timedelta(days=1), time(), UTC)


def nightly_run_time(business_day: date) -> datetime:
    """Return the scheduled load time for a business day."""
    return end_of_day(business_day) + LOAD_DELAY


# Lower bound for valid sale timestamps.
EARLIEST_SALE = datetime(2020, 1, 1, tzinfo=UTC)

TRADING_DAYS = Period(date(2023, 11, 1), date(2024, 3, 3))
NOW = nightly_run_time(TRADING_DAYS.last)
TODAY = NOW.date()

# A replayed incremental job runs once per cutoff, on the rows loaded before it (None: all rows).
Cutoffs = Sequence[datetime | None]
LOAD_CUTOFFS = (
    datetime(2024, 2, 1, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
    None,
)
