"""Date and time helpers. All values are in UTC, regardless of the host or session time zone."""

from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def midnight_epoch(day: date) -> int:
    """Return the start of `day` (midnight UTC) in epoch seconds."""
    return (day - _EPOCH).days * SECONDS_PER_DAY


class Period(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of(cls, start: str, end: str) -> Self:
        """Create a period from two ISO date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def num_days(self) -> int:
        """The number of days in the period, or 0 if `end` is before `start`."""
        return max((self.end - self.start).days, 0)

    def days(self) -> list[date]:
        """Return all dates in the period."""
        return [self.start + timedelta(offset) for offset in range(self.num_days)]

    def contains(self, date_column: str) -> Column:
        """Check whether a date column falls within the period."""
        return (F.col(date_column) >= self.start) & (F.col(date_column) < self.end)

    def contains_epoch(self, epoch_column: str) -> Column:
        """Check whether a column of epoch seconds falls within the period."""
        return (F.col(epoch_column) >= midnight_epoch(self.start)) & (
            F.col(epoch_column) < midnight_epoch(self.end)
        )


def is_valid_epoch(epoch_column: str) -> Column:
    """Check whether epoch seconds fall in the years 1970 to 9999, which rejects millisecond timestamps."""
    return (F.col(epoch_column) >= 0) & (
        F.col(epoch_column) < midnight_epoch(date.max) + SECONDS_PER_DAY
    )


def from_epoch(epoch_column: str) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz` with microsecond precision, or null if out of range."""
    whole_seconds = F.floor(epoch_column)
    micros = whole_seconds * 1_000_000 + F.rint(
        (F.col(epoch_column) - whole_seconds) * 1e6
    ).cast("bigint")
    return F.when(
        is_valid_epoch(epoch_column),
        F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz")),
    )


def created_date() -> Column:
    """Cast `created_at` to a date."""
    return F.col("created_at").cast("date").alias("created_date")


def month_start() -> Column:
    """Truncate `created_at` to the first day of its month."""
    return F.trunc(F.col("created_at").cast("date"), "month").alias("month_start")


def hour_start(epoch_column: str) -> Column:
    """Convert a column of valid epoch seconds to a UTC timestamp truncated to the hour."""
    hours = F.floor(F.floor(epoch_column) / 3600)
    return F.timestamp_add("HOUR", hours, F.lit(_EPOCH).cast("timestamp_ntz")).alias(
        "hour_start"
    )
