"""Conversions between trace seconds, time periods and UTC timestamps, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = 168
HOURS_PER_MONTH = 730
HOURS_PER_YEAR = 8_760

# Trace times are seconds since this timestamp, which falls on a Monday.
TRACE_ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Period:
    """A fixed-length bucket of trace time, defined by its index column name and its duration in seconds."""

    column: str
    seconds: int

    def first(self, start: Column) -> Column:
        """Return the index of the first period overlapping an interval that begins at ``start``."""
        return F.floor(start / self.seconds)

    def last(self, end: Column) -> Column:
        """Return the index of the last period overlapping an interval that ends at ``end`` (exclusive)."""
        return F.ceil(end / self.seconds) - 1

    def overlap(self, start: Column, end: Column, index: Column) -> Column:
        """Return the overlap in seconds between ``[start, end)`` and period ``index``."""
        return F.least(end, (index + 1) * self.seconds) - F.greatest(
            start, index * self.seconds
        )


HOURLY = Period("hour_index", HOUR)
DAILY = Period("day_index", DAY)


def day_index_from_hour() -> Column:
    """Derive ``day_index`` from the ``hour_index`` column."""
    return F.floor(F.col(HOURLY.column) / HOURS_PER_DAY)


def trace_timestamp(seconds: Column, origin: datetime = TRACE_ORIGIN) -> Column:
    """Convert seconds since the trace origin to a timestamp."""
    return F.timestamp_micros(
        F.rint(seconds * MICROS).cast("long") + round(origin.timestamp() * MICROS)
    )


def period_floor(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the UTC period containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_ceiling(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the first UTC period starting at or after ``timestamp``."""
    return F.ceil(F.unix_micros(timestamp) / (period_seconds * MICROS))


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period indexed from the Unix epoch."""
    return F.timestamp_seconds(index * period_seconds)


def hours_until(timestamp: Column | str, as_of: datetime) -> Column:
    """Return the fractional hours from ``timestamp`` to ``as_of``; negative if ``timestamp`` is later."""
    return (round(as_of.timestamp() * MICROS) - F.unix_micros(timestamp)) / (
        HOUR * MICROS
    )


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last < first``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))
