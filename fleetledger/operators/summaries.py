"""Helpers for aggregated results: unions, percentages, ordering and top-k selection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.functions.measures import percent


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, adding each one's name as the first column, ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def combine_summary_columns(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row. Their scans run in parallel."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def sum_by(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures``, grouping by all other columns."""
    keys = [name for name in df.columns if name not in measures]
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def percent_of_total(df: DataFrame, measure: str) -> Column:
    """Return each row's ``measure`` as a percentage of its sum over ``df``.

    The sum is a scalar subquery because an unpartitioned window would move all rows to a single partition.
    """
    return percent(F.col(measure), df.agg(F.sum(measure)).scalar())


def order_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, then by ``key`` ascending, with nulls last."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, in descending order."""
    return order_by_measure(df, measure, key).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based row number in ``rank_col``.

    Spark limits each group to ``k`` rows per partition before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )
