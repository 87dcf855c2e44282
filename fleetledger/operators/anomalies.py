"""Rule-based cost anomaly detection: remove trend and seasonality, then flag residuals by z-score."""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fleetledger.functions import stl
from fleetledger.functions.clock import DAYS_PER_WEEK, HOURS_PER_YEAR, explode_range

Z_SCORE_THRESHOLD = 3.0
# Below this residual standard deviation a series is flat, and its z-scores would be rounding noise.
MIN_DEVIATION_KRW = 0.01

# Serialize the STL module with the task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(stl)


def filter_outliers(
    scored: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return rows whose absolute ``z_score`` exceeds the threshold."""
    return scored.where(F.abs("z_score") > threshold)


def score_daily_costs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend_krw``, ``residual_krw`` and ``z_score`` to gap-free daily ``cost_krw``.

    The trend is a centred 7-day moving average, so the first and last three days aren't scored.
    The seasonal component is the mean detrended cost for each weekday.
    """
    series_window = Window.partitionBy(*keys)
    week_window = series_window.orderBy("day_index").rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    weekday_window = Window.partitionBy(
        *keys, F.pmod("day_index", F.lit(DAYS_PER_WEEK))
    )
    detrended = F.col("cost_krw") - F.col("trend_krw")
    stddev = F.stddev_samp("residual_krw").over(series_window)
    return (
        series.withColumn(
            "trend_krw",
            F.when(
                F.count("*").over(week_window) == DAYS_PER_WEEK,
                F.avg("cost_krw").over(week_window),
            ),
        )
        .withColumn("residual_krw", detrended - F.avg(detrended).over(weekday_window))
        .withColumn(
            "z_score",
            F.when(stddev >= MIN_DEVIATION_KRW, F.try_divide("residual_krw", stddev)),
        )
    )


def score_hourly_costs(
    series: DataFrame,
    keys: Sequence[str],
    method: stl.Stl = stl.Stl(),
    block_hours: int = HOURS_PER_YEAR,
) -> DataFrame:
    """Compute the STL ``residual_krw`` and its ``z_score`` for gap-free hourly ``cost_krw``, skipping short series.

    Each series is split into blocks that are decomposed independently. Blocks are padded by ``method.reach``
    hours on both sides, so the result matches decomposing the full series.
    """
    offset = F.col("hour_index") - F.col("series_start")
    max_offset = F.col("series_end") - F.col("series_start")
    first_block = F.floor(F.greatest(offset - method.reach, F.lit(0)) / block_hours)
    last_block = F.floor(F.least(offset + method.reach, max_offset) / block_hours)
    columns = [*keys, "hour_index", "cost_krw"]
    padded = series.where(max_offset + 1 >= method.min_length).select(
        *columns,
        F.floor(offset / block_hours).alias("own_block"),
        explode_range(first_block, last_block).alias("block")
    )

    def decompose(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("hour_index")
        block = block.assign(
            residual_krw=method.residuals(block["cost_krw"].to_numpy())
        )
        return block.loc[
            block["block"] == block["own_block"], [*columns, "residual_krw"]
        ]

    schema = StructType([series.schema[name] for name in columns]).add(
        "residual_krw", DoubleType()
    )
    residuals = padded.groupBy(*keys, "block").applyInPandas(decompose, schema)
    series_window = Window.partitionBy(*keys)
    centred = F.col("residual_krw") - F.avg("residual_krw").over(series_window)
    stddev = F.stddev_samp("residual_krw").over(series_window)
    return residuals.withColumn(
        "z_score", F.when(stddev >= MIN_DEVIATION_KRW, F.try_divide(centred, stddev))
    )
