"""Per-group aggregations that tolerate heavy skew, such as one key holding a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.documents import unique_column_name
from fleetledger.session import shuffle_partitions

_SALTS_PER_PARTITION = 2
# Limits the size of the salt set collected for each group.
_MAX_SALTS = 4096


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by the ``salt_by`` column. Each group is pre-aggregated, and the result is replicated only
    for the salts that the group uses. ``narrow`` optionally transforms the aggregates before the join; dropping
    a group there also drops its rows. ``df`` is read twice, and its keys must not be null.
    """
    salt_col = unique_column_name(df, "salt")
    num_salts = min(
        _MAX_SALTS, _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    salted_df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)).cast("short")
    )
    agg_df = salted_df.groupBy(*keys).agg(
        *aggregates, F.collect_set(salt_col).alias(salt_col)
    )
    if narrow:
        agg_df = narrow(agg_df)
    return salted_df.join(
        agg_df.withColumn(salt_col, F.explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def with_offsets(
    df: DataFrame,
    output_col: str,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` within each group as ``output_col``.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Each bucket is summed independently, so only the
    bucket totals of a group are shuffled to a single task.
    """
    start_col = unique_column_name(df, "run_start")

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    buckets_df = df.groupBy(group_col, bucket_col).agg(F.sum(size).alias(start_col))
    buckets_df = buckets_df.withColumn(
        start_col, sum_preceding(F.col(start_col), [group_col], [bucket_col])
    )
    offset = F.col(start_col) + sum_preceding(size, [group_col, bucket_col], order_cols)
    return (
        df.join(buckets_df, [group_col, bucket_col])
        .withColumn(output_col, offset)
        .drop(start_col)
    )
