"""Cloud pricing: quote deduplication, validity intervals and KRW rates per GPU type."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR, TRACE_ORIGIN, hours_until, period_floor
from fleetledger.functions.measures import NULL_LABEL, is_true
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.operators.summaries import union_all
from fleetledger.sources.schemas import PRICE_SERIES_KEY

MARKETS = ("on_demand", "reserved", "spot")
GENERATIONS = ("contemporary", "modern")
MISC_STRATEGIES = ("exclude", "separate_bucket", "map_to_lowest_tier")
# The trace's label for miscellaneous older GPUs, which have no clear cloud equivalent.
MISC_TYPE = "MISC"


def quote_struct() -> Column:
    """Build a struct that orders quotes by precedence: effective time, then collection time, then price."""
    return F.struct("effective_at", "collected_at", "usd_per_gpu_hour")


def get_latest_quotes(
    quotes: DataFrame, keys: Sequence[str] = tuple(PRICE_SERIES_KEY)
) -> DataFrame:
    """Return the latest quote per key. ``max`` ignores row order and duplicates, so merges are idempotent."""
    return (
        quotes.groupBy(*keys)
        .agg(F.max(quote_struct()).alias("newest"))
        .select(*keys, "newest.*")
    )


def deduplicate_ticks(quotes: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Keep the most recently collected quote per series and ``effective_at``, breaking ties by highest price."""
    latest_quote = F.max(F.struct("collected_at", "usd_per_gpu_hour")).alias("winner")
    ticks = quotes.groupBy(*series_keys, "effective_at").agg(latest_quote)
    return ticks.select(
        *series_keys, "effective_at", "winner.usd_per_gpu_hour", "winner.collected_at"
    )


def price_intervals(quotes: DataFrame) -> DataFrame:
    """Return deduplicated quotes with ``[valid_from, valid_to)`` intervals; the last in each series is open-ended.

    Quotes may be skewed towards one series, so avoid sorting a whole series in one partition. Ticks are ordered
    within each hour, and only the first and last of each hour are then ordered across the series.
    """
    start = F.col("effective_at")
    hour_window = Window.partitionBy(
        *PRICE_SERIES_KEY, period_floor(start, HOUR)
    ).orderBy(start)
    ticks = deduplicate_ticks(quotes, PRICE_SERIES_KEY).withColumns(
        {
            "previous_in_hour": F.lag(start).over(hour_window),
            "next_in_hour": F.lead(start).over(hour_window),
        }
    )
    is_interior = (
        F.col("previous_in_hour").isNotNull() & F.col("next_in_hour").isNotNull()
    )
    boundary_window = Window.partitionBy(
        *PRICE_SERIES_KEY, F.when(is_interior, start)
    ).orderBy(start)
    valid_to = F.coalesce("next_in_hour", F.lead(start).over(boundary_window)).alias(
        "valid_to"
    )
    return ticks.select(
        *PRICE_SERIES_KEY,
        start.alias("valid_from"),
        valid_to,
        "usd_per_gpu_hour",
        "collected_at",
    )


@dataclass(frozen=True)
class PriceBook:
    """Rental rates in KRW per GPU-hour for each catalog type in one region.

    Each type is priced independently. Missing rates are never filled with 0 or an average of other types.
    """

    catalog: DataFrame
    quotes: DataFrame
    usd_krw: float
    region: str

    def _quotes_by_type(
        self, markets: Sequence[str], rental: str = "instance_type"
    ) -> DataFrame:
        instance_types = broadcast_if_small(
            self.catalog.select("gpu_type", F.col(rental).alias("instance_type"))
        )
        regional_quotes = self.quotes.filter(
            (F.col("cloud_region") == self.region) & F.col("market").isin(*markets)
        )
        return regional_quotes.join(instance_types, "instance_type")

    def _newest_rates(self, markets: Sequence[str]) -> list[Column]:
        latest_quotes = {
            market: F.max(F.when(F.col("market") == market, quote_struct()))
            for market in markets
        }
        return [
            (quote["usd_per_gpu_hour"] * self.usd_krw).alias(f"{market}_krw")
            for market, quote in latest_quotes.items()
        ]

    def rates(
        self, markets: Sequence[str] = ("on_demand",), rental: str = "instance_type"
    ) -> DataFrame:
        """Return the latest ``<market>_krw`` per quoted ``gpu_type``, matching quotes on catalog column ``rental``."""
        return (
            self._quotes_by_type(markets, rental)
            .groupBy("gpu_type")
            .agg(*self._newest_rates(markets))
        )

    def attach(self, df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join a lookup with at most one row per catalog type, broadcasting it if the catalog is small enough."""
        return df.join(
            broadcast_if_small(lookup, bounded_by=self.catalog), "gpu_type", how
        )

    def with_rates(
        self, df: DataFrame, markets: Sequence[str] = ("on_demand",), how: str = "left"
    ) -> DataFrame:
        """Join the latest rates on ``gpu_type``. An inner join drops types without a quote."""
        return self.attach(df, self.rates(markets), how)

    def with_rates_in_force(
        self,
        hourly_usage: DataFrame,
        markets: Sequence[str] = MARKETS,
        origin: datetime = TRACE_ORIGIN,
    ) -> DataFrame:
        """Add the latest rate at or before each hour's start. Expects one row per ``gpu_type`` and ``hour_index``.

        Ticks are aggregated to one row per type and hour and unioned with the usage rows, so the window size of
        the as-of join depends on the number of hours, not on tick frequency.
        """
        effective_hour = F.ceil(-hours_until("effective_at", origin)).alias(
            "hour_index"
        )
        rate_changes = (
            self._quotes_by_type(markets)
            .groupBy("gpu_type", effective_hour)
            .agg(*self._newest_rates(markets))
        )
        timeline = union_all(
            [
                hourly_usage.withColumn("is_usage", F.lit(True)),
                rate_changes.withColumn("is_usage", F.lit(False)),
            ]
        )
        as_of_window = Window.partitionBy("gpu_type").orderBy("hour_index", "is_usage")
        effective_rates = {
            f"{market}_krw": F.last(f"{market}_krw", ignorenulls=True).over(
                as_of_window
            )
            for market in markets
        }
        return timeline.withColumns(effective_rates).filter("is_usage").drop("is_usage")


def map_gpu_generation(hours_by_type: DataFrame, catalog: DataFrame) -> DataFrame:
    """Restate ``allocated_gpu_hours`` per ``gpu_type`` as rented instances, in every scenario.

    ``contemporary`` rents the same card and needs no assumption about speed. ``modern`` rents a current
    card, which needs fewer hours by its performance factor.
    """
    gpu_type = F.col("gpu_type")
    strategy = F.col("misc_strategy")
    perf_factor = F.col("perf_scaling_factor")
    is_misc = is_true(gpu_type == MISC_TYPE)
    # The slowest GPU has the largest performance scaling factor.
    tiers = catalog.filter((gpu_type != MISC_TYPE) & perf_factor.isNotNull())
    lowest_tier = tiers.agg(
        F.min_by(gpu_type, F.struct(-perf_factor, gpu_type))
    ).scalar()

    scenarios = (
        hours_by_type.withColumn("scenario", F.explode(F.lit(list(GENERATIONS))))
        .withColumn("misc_strategy", F.explode(F.lit(list(MISC_STRATEGIES))))
        .filter(~(is_misc & (strategy == "exclude")))
        .withColumn("kept_apart", is_misc & (strategy == "separate_bucket"))
        .withColumn("gpu_type", F.when(is_misc, lowest_tier).otherwise(gpu_type))
    )

    def build_target(instance: Column, speedup: Column) -> Column:
        return F.struct(instance.alias("instance"), speedup.alias("speed"))

    no_speedup = F.lit(1.0)
    instance_type = F.col("instance_type")
    modern_instance_type = F.col("modern_instance_type")
    is_modern = F.col("scenario") == "modern"
    target = (
        F.when(F.col("kept_apart"), build_target(F.lit(MISC_TYPE), no_speedup))
        .when(
            ~is_modern & instance_type.isNotNull(),
            build_target(instance_type, no_speedup),
        )
        .when(
            is_modern & modern_instance_type.isNotNull() & perf_factor.isNotNull(),
            build_target(modern_instance_type, perf_factor),
        )
        .otherwise(build_target(F.lit(NULL_LABEL), no_speedup))
    )
    return (
        scenarios.join(broadcast_if_small(catalog), "gpu_type", "left")
        .withColumn("target", target)
        .groupBy(
            "scenario",
            "misc_strategy",
            F.col("target.instance").alias("target_instance"),
        )
        .agg(
            F.sum("allocated_gpu_hours").alias("trace_gpu_hours"),
            F.sum(F.try_divide("allocated_gpu_hours", "target.speed")).alias(
                "mapped_gpu_hours"
            ),
        )
    )
