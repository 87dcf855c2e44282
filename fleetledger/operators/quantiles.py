"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.session import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the keys, ``n_values`` and one column per named quantile for each group with non-null values.

    Quantile q is interpolated at zero-based position q * (n - 1) of the sorted non-null values, matching the
    built-in ``percentile``. The built-in collects all of a group's distinct values in one task. This function
    instead range-partitions the value counts and ranks only the partitions that contain a required rank.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).select(
            group_key.alias("group"),
            F.col(value_col).alias("value"),
            "n",
            F.spark_partition_id().alias("slice"),
        )
    )

    group_window = Window.partitionBy("group")
    partition_stats = partitioned.groupBy("group", "slice").agg(
        F.sum("n").alias("size")
    )
    partition_stats = partition_stats.withColumns(
        {
            "slice_start": F.sum("size").over(group_window.orderBy("slice"))
            - F.col("size"),
            "n_values": F.sum("size").over(group_window),
        }
    )
    positions = {
        name: F.lit(Decimal(str(q))) * (F.col("n_values") - 1)
        for name, q in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_partitions = partition_stats.filter(
        reduce(or_, [_contains_rank("slice_start", "size", rank) for rank in ranks])
    )

    partition_window = Window.partitionBy("group", "slice").orderBy("value")
    ranked = partitioned.join(target_partitions, ["group", "slice"]).withColumn(
        "start", F.col("slice_start") + F.sum("n").over(partition_window) - F.col("n")
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(
                F.when(_contains_rank("start", "n", round_fn(position)), F.col("value"))
            )
            for round_fn in (F.floor, F.ceil)
        )
        return _between(lower, upper, position % 1)

    result = ranked.groupBy("group", "n_values").agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
    return result.select(
        *[F.col("group")[key].alias(key) for key in keys], "n_values", *quantiles
    )


def _between(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly, using decimal when both bounds fit exactly to avoid floating-point error at rounding ties."""
    lower_decimal = lower.try_cast("decimal(28, 14)")
    upper_decimal = upper.try_cast("decimal(28, 14)")
    is_exact = (lower_decimal.cast("double") == lower) & (
        upper_decimal.cast("double") == upper
    )
    decimal_result = (lower_decimal + (upper_decimal - lower_decimal) * fraction).cast(
        "double"
    )
    return F.when(is_exact, decimal_result).otherwise(
        lower + (upper - lower) * fraction.cast("double")
    )


def _contains_rank(start_col: str, size_col: str, rank: Column) -> Column:
    return (F.col(start_col) <= rank) & (rank < F.col(start_col) + F.col(size_col))
