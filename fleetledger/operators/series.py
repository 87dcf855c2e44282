"""Gap-filled time series, one per key.

Data is aggregated to one row per key and period before a series is built. The time range then bounds
the series length, so window partitions stay small even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import (
    HOUR,
    HOURLY,
    explode_range,
    period_ceiling,
    period_floor,
)
from fleetledger.functions.measures import label_nulls, sum_device_hours
from fleetledger.operators.events import (
    deduplicate_events,
    event_tokens,
    filter_serving_events,
)
from fleetledger.operators.pricing import get_latest_quotes
from fleetledger.operators.usage import period_usage
from fleetledger.session import materialize, shuffle_partitions

SPOT_SERIES_KEY = ["instance_type", "cloud_region"]


def _repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with a fixed count, since Spark would size partitions from the sparse, unfilled input."""
    spark = df.sparkSession
    return df.repartition(
        min(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism), *keys
    )


def with_series_bounds(sparse: DataFrame, index_col: str = "hour_index") -> DataFrame:
    """Add ``series_start`` and ``series_end``, the first and last periods across all keys."""
    sparse = materialize(sparse)
    series_start, series_end = (
        sparse.agg(agg_fn(index_col)).scalar() for agg_fn in (F.min, F.max)
    )
    return sparse.withColumns({"series_start": series_start, "series_end": series_end})


def fill_gaps(
    sparse: DataFrame, keys: Sequence[str], index_col: str = "hour_index"
) -> DataFrame:
    """Zero-fill each key's missing periods within ``with_series_bounds``. ``sparse`` must be unique by key and period."""
    value_cols = [name for name in sparse.columns if name not in (*keys, index_col)]
    window = Window.partitionBy(*keys).orderBy(index_col)
    observed = _repartition_by_series(
        with_series_bounds(sparse, index_col), keys
    ).withColumns(
        {
            "known_at": F.col(index_col),
            "previous_at": F.lag(index_col).over(window),
            "next_at": F.lead(index_col).over(window),
        }
    )
    fill_start = F.when(F.col("previous_at").isNull(), F.col("series_start")).otherwise(
        F.col("known_at")
    )
    dense = observed.withColumn(
        index_col,
        explode_range(fill_start, F.coalesce(F.col("next_at") - 1, "series_end")),
    )
    filled_cols = [
        F.when(F.col(index_col) == F.col("known_at"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in value_cols
    ]
    return dense.select(*keys, index_col, *filled_cols, "series_start", "series_end")


def hourly_demand(
    hourly_usage: DataFrame, key: str, measure: str = "allocated"
) -> DataFrame:
    """Sum GPU-hours as ``y`` by ``key`` and hour, without filling gaps. Pass ``'used'`` as the measure for actual usage."""
    return hourly_usage.groupBy(label_nulls(key).alias(key), "hour_index").agg(
        sum_device_hours(measure).alias("y")
    )


def gpu_demand_series(
    tasks: DataFrame, instances: DataFrame, key: str = "gpu_type"
) -> DataFrame:
    """Build a gap-filled hourly series of allocated GPU-hours for each value of the task column ``key``."""
    return fill_gaps(hourly_demand(period_usage(tasks, instances, HOURLY), key), [key])


def token_demand_series(events: DataFrame) -> DataFrame:
    """Sum tokens as ``y`` by service and hour, including late events. ``hour_index`` counts from the Unix epoch."""
    hour = period_floor("event_time", HOUR).alias("hour_index")
    deduplicated = deduplicate_events(
        filter_serving_events(events),
        "service_name",
        hour,
        event_tokens().alias("tokens"),
    )
    return fill_gaps(
        deduplicated.groupBy("service_name", "hour_index").agg(
            F.sum("tokens").alias("y")
        ),
        ["service_name"],
    )


def spot_price_series(
    quotes: DataFrame, trailing_hours: int | None = None
) -> DataFrame:
    """Forward-fill the spot price ``y`` to each whole hour, from a series' first tick to the latest tick overall.

    ``hour_index`` counts from the Unix epoch and ``tick_at`` is the price's effective time. ``trailing_hours``
    limits the output to that many final hours; earlier ticks still determine the starting price.
    """
    spot_quotes = quotes.filter(F.col("market") == "spot")
    ticks = spot_quotes.withColumn(
        "series_end",
        spot_quotes.agg(period_floor(F.max("effective_at"), HOUR)).scalar(),
    )
    effective_hour = period_ceiling("effective_at", HOUR)
    if trailing_hours is not None:
        effective_hour = F.greatest(
            effective_hour, F.col("series_end") - (trailing_hours - 1)
        )
    price_changes = get_latest_quotes(
        ticks.withColumn("known_at", effective_hour),
        [*SPOT_SERIES_KEY, "series_end", "known_at"],
    )
    next_change_hour = F.lead("known_at").over(
        Window.partitionBy(*SPOT_SERIES_KEY).orderBy("known_at")
    )
    return (
        _repartition_by_series(price_changes, SPOT_SERIES_KEY)
        .withColumn("holds_until", F.least(next_change_hour - 1, "series_end"))
        .select(
            *SPOT_SERIES_KEY,
            explode_range(F.col("known_at"), F.col("holds_until")).alias("hour_index"),
            F.col("usd_per_gpu_hour").alias("y"),
            F.col("effective_at").alias("tick_at"),
            "series_end",
        )
    )
