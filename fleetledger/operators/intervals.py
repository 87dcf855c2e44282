"""Split ``[start_time, end_time)`` intervals across clock hours or days, preserving totals."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import Period
from fleetledger.functions.measures import total

# Target number of output rows per Spark task when splitting intervals. The session setting overrides the default.
SPLIT_ROWS_SETTING = "spark.fleetledger.splitRowsPerTask"
SPLIT_ROWS = 250_000


def duration() -> Column:
    """Return the interval length in seconds; null if either time is missing."""
    return F.col("end_time") - F.col("start_time")


def is_completed() -> Column:
    """Return whether an interval ends after it starts; null if either time is missing."""
    return F.col("end_time") > F.col("start_time")


def completed(df: DataFrame) -> DataFrame:
    """Filter to rows with non-null start and end times and a positive duration."""
    return df.filter(is_completed())


def clip_to_range(df: DataFrame, start: float, end: float) -> DataFrame:
    """Clip completed intervals to ``[start, end)``. The overlap filter is pushed down to the scan."""
    overlapping = completed(df).filter(
        (F.col("end_time") > float(start)) & (F.col("start_time") < float(end))
    )
    return overlapping.withColumns(
        {
            "start_time": F.greatest("start_time", F.lit(float(start))),
            "end_time": F.least("end_time", F.lit(float(end))),
        }
    )


def split_by_period(df: DataFrame, period: Period) -> DataFrame:
    """Explode each completed interval into one row per period it overlaps, with the overlap in ``seconds``."""
    start = F.col("start_time")
    end = F.col("end_time")
    exploded = completed(df).withColumn(
        period.column, F.explode(F.sequence(period.first(start), period.last(end)))
    )
    return exploded.withColumn(
        "seconds", period.overlap(start, end, F.col(period.column))
    )


def estimate_split_partitions(df: DataFrame, period: Period) -> int | None:
    """Estimate how many partitions ``df`` needs to bound the rows that ``split_by_period`` outputs per partition.

    Spark sizes partitions by bytes, which doesn't reflect interval length. This scans the two time columns.
    The estimate affects only performance, never results. Returns None if a single task is enough.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(SPLIT_ROWS_SETTING, str(SPLIT_ROWS)))
    # An interval stays in one partition, so cap its share at 1 regardless of its length.
    partition_share = F.least(
        (duration() / period.seconds + 1) / rows_per_task, F.lit(1.0)
    )
    num_partitions = completed(df).agg(total(partition_share)).first()[0]
    return (
        max(math.ceil(num_partitions), spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def compact_intervals(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, Column], period: Period
) -> DataFrame:
    """Pre-aggregate completed intervals that share the same key, first period and last period.

    Such intervals differ only within their first and last period and fully cover those between, so three sums
    per weight represent them exactly. Workers of a task start and stop together, and the number of periods bounds
    the group count of even the largest task, so this reduces the data before it is shuffled or expanded.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    intervals = completed(df).withColumns(
        {"first_period": period.first(start), "last_period": period.last(end)}
    )
    overlap_seconds = {
        "first": period.overlap(start, end, F.col("first_period")),
        "last": period.overlap(start, end, F.col("last_period")),
        "between": F.lit(float(period.seconds)),
    }
    weighted_sums = [
        F.sum(weight * overlap).alias(f"{name}_{segment}")
        for name, weight in weights.items()
        for segment, overlap in overlap_seconds.items()
    ]
    return intervals.groupBy(*keys, "first_period", "last_period").agg(*weighted_sums)


def expand_intervals(
    intervals: DataFrame, weights: Sequence[str], period: Period
) -> DataFrame:
    """Expand ``compact_intervals`` output to one row per interval and period, with weight * seconds for each weight."""
    period_index = F.col(period.column)
    weighted_seconds = {
        name: F.when(period_index == F.col("first_period"), F.col(f"{name}_first"))
        .when(period_index == F.col("last_period"), F.col(f"{name}_last"))
        .otherwise(F.col(f"{name}_between"))
        for name in weights
    }
    segment_columns = [
        f"{name}_{segment}"
        for name in weights
        for segment in ("first", "last", "between")
    ]
    exploded = intervals.withColumn(
        period.column, F.explode(F.sequence("first_period", "last_period"))
    )
    return exploded.withColumns(weighted_seconds).drop(
        "first_period", "last_period", *segment_columns
    )
