"""Unit conversions, ratios and labels shared across reports.

The trace records requests and readings as a percentage of one device and times in seconds, so GPU time is
kept in *percent-seconds* and converted to GPU-hours once, after the final aggregation. The product of an integer
percentage and integer seconds is exact in a double, so totals do not depend on summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR

PERCENT_PER_DEVICE = 100
PERCENT_SECONDS_PER_DEVICE_HOUR = PERCENT_PER_DEVICE * HOUR

# Placeholder for null keys in reports.
NULL_LABEL = "<NULL>"


def label_nulls(key: Column | str) -> Column:
    """Replace nulls in a string key with ``<NULL>``."""
    return F.coalesce(key, F.lit(NULL_LABEL))


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def percent_to_devices(percent_col: str) -> Column:
    """Convert a percentage of one device to a device count: 50 is half a GPU and 200 is two."""
    return F.col(percent_col) / PERCENT_PER_DEVICE


def to_device_hours(percent_seconds: Column) -> Column:
    """Convert percent-seconds to GPU-hours or core-hours."""
    return percent_seconds / PERCENT_SECONDS_PER_DEVICE_HOUR


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def sum_device_hours(percent_seconds: Column | str) -> Column:
    """Sum percent-seconds and convert to device-hours, returning 0 for empty or all-null input."""
    return to_device_hours(total(percent_seconds))


def count_where(condition: Column) -> Column:
    """Count the rows matching a condition. Return null for empty input, since nothing was measured."""
    return F.sum(F.when(condition, 1).otherwise(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def waste_ratio(used: Column, allocated: Column) -> Column:
    """Return the unused fraction of an allocation. Pass sums, since averaging ratios overweights short runs."""
    return F.try_divide(allocated - used, allocated)
