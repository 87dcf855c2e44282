"""Spot interruption cost estimates based on predicted runtimes.

Each instance is reclaimed independently at its type's rate and then restarts from scratch. In distributed
training, the whole job restarts when any of its instances is reclaimed. After a fixed number of attempts,
the work falls back to on-demand.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR, MICROS
from fleetledger.functions.measures import percent_to_devices, total
from fleetledger.operators.intervals import completed, duration
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.operators.pricing import PriceBook
from fleetledger.operators.series import spot_price_series
from fleetledger.sources.schemas import TASK_KEY

SPOT_ATTEMPTS = 3
# Long runs lose far more than short ones, so losses are averaged over this many equally likely runtimes.
RUNTIME_POINTS = 9
# Grid search for the break-even rate: 2% steps over this range of interruptions per hour.
_LOG_STEP, _RATE_RANGE = 0.02, (1e-6, 1e3)


def _reclaim_rates(leases: DataFrame) -> DataFrame:
    """Compute reclaims per leased hour by instance type. Running or otherwise ended leases contribute only hours."""
    lease_hours = (F.unix_micros("last_seen_at") - F.unix_micros("launched_at")) / (
        HOUR * MICROS
    )
    valid_leases = leases.filter(
        (lease_hours > 0) & F.col("outcome").isNotNull()
    ).distinct()
    rate = F.count_if(F.col("outcome") == "reclaimed") / F.sum(lease_hours)
    return valid_leases.groupBy("instance_type").agg(rate.alias("reclaim_rate"))


def _outbid_rates(spot_quotes: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute how often each GPU type's spot price rises above its on-demand price, per hour at or below it."""
    hourly_prices = (
        spot_price_series(spot_quotes)
        .join(bids, "instance_type")
        .withColumn("affordable", F.col("y") <= F.col("bid"))
        .withColumn(
            "was_affordable",
            F.lag("affordable").over(
                Window.partitionBy("gpu_type").orderBy("hour_index")
            ),
        )
    )
    rate = F.try_divide(
        F.count_if(F.col("was_affordable") & ~F.col("affordable")),
        F.count_if("was_affordable"),
    )
    return hourly_prices.groupBy("gpu_type").agg(rate.alias("outbid_rate"))


def interruption_rates(prices: PriceBook, leases: DataFrame) -> DataFrame:
    """Estimate ``interruptions_per_hour`` for each ``gpu_type`` from the region's ``leases`` of its instance type.

    Instance types with no lease history fall back to the rate at which the spot price rises above on-demand.
    """
    instance_types = prices.catalog.select("gpu_type", "instance_type")

    def filter_to_price_book(df: DataFrame) -> DataFrame:
        in_region = df.filter(F.col("cloud_region") == prices.region)
        return in_region.join(
            broadcast_if_small(instance_types), "instance_type", "left_semi"
        )

    bids = prices.with_rates(instance_types).withColumn(
        "bid", F.col("on_demand_krw") / prices.usd_krw
    )
    rates = instance_types.join(
        _reclaim_rates(filter_to_price_book(leases)), "instance_type", "left"
    )
    rates = rates.join(
        _outbid_rates(filter_to_price_book(prices.quotes), bids), "gpu_type", "left"
    )
    return rates.select(
        "gpu_type",
        F.coalesce("reclaim_rate", "outbid_rate").alias("interruptions_per_hour"),
    )


def with_worker_counts(classified_tasks: DataFrame, instances: DataFrame) -> DataFrame:
    """Add ``workers``, a task's mean concurrent instance count, and ``gang``, the number that restart together.

    Elastic tasks can differ widely from ``inst_num``, so it is only a fallback for tasks with no completed instances.
    """
    mean_concurrency = F.sum(duration()) / (F.max("end_time") - F.min("start_time"))
    observed_workers = (
        completed(instances).groupBy(*TASK_KEY).agg(mean_concurrency.alias("workers"))
    )
    workers = F.greatest(F.coalesce("workers", "inst_num"), F.lit(1.0))
    is_distributed = F.col("workload_class") == "distributed_training"
    gang_window = Window.partitionBy(
        "job_name", F.when(~is_distributed, F.col("task_name"))
    )
    return (
        classified_tasks.join(observed_workers, TASK_KEY, "left")
        .withColumn("workers", workers)
        .withColumn(
            "gang",
            F.when(is_distributed, F.sum("workers").over(gang_window)).otherwise(1.0),
        )
    )


def _expected_hours(
    hours: Column, hazard: Column, attempts: int
) -> tuple[Column, Column]:
    """Return the expected spot and on-demand hours. Each attempt runs until it completes or is interrupted."""
    failure_prob = -F.expm1(-hazard * hours)
    hours_per_attempt = F.coalesce(F.try_divide(failure_prob, hazard), hours)
    return (
        sum(failure_prob**k for k in range(attempts)) * hours_per_attempt,
        failure_prob**attempts * hours,
    )


def _breakeven_rates(scenarios: DataFrame, attempts: int) -> DataFrame:
    """Find the lowest interruption rate at which spot costs at least as much as on-demand, per workload class.

    A scenario's relative loss depends only on rate * runtime * gang size, so pre-aggregate by runtime * gang size.
    """
    gpu_hours = F.col("gpus") * F.col("hours")
    step = F.round(F.log(F.col("hours") * F.col("gang")) / _LOG_STEP)
    bucketed = scenarios.filter(gpu_hours > 0).groupBy(
        "workload_class", step.alias("step")
    )
    bucketed = bucketed.agg(
        *[
            F.sum(gpu_hours * F.col(name)).alias(name)
            for name in ("spot_krw", "on_demand_krw")
        ]
    )
    min_step, max_step = (
        F.lit(round(math.log(rate) / _LOG_STEP)) for rate in _RATE_RANGE
    )
    rate_grid = bucketed.withColumn(
        "rate_step", F.explode(F.sequence(min_step, max_step))
    )
    spot_hours, fallback_hours = _expected_hours(
        F.lit(1.0), F.exp((F.col("step") + F.col("rate_step")) * _LOG_STEP), attempts
    )
    saving = F.sum(
        (1 - fallback_hours) * F.col("on_demand_krw") - spot_hours * F.col("spot_krw")
    )
    unprofitable = (
        rate_grid.groupBy("workload_class", "rate_step")
        .agg(saving.alias("saving"))
        .filter(F.col("saving") <= 0)
    )
    return unprofitable.groupBy("workload_class").agg(
        F.exp(F.min("rate_step") * _LOG_STEP).alias("breakeven_rate")
    )


def interruption_loss(
    tasks: DataFrame, log_spread: float, attempts: int = SPOT_ATTEMPTS
) -> DataFrame:
    """Estimate lost work and spot cost for each workload class, compared with running on-demand.

    ``tasks`` requires ``predicted_hours``, the ``with_worker_counts`` columns, and its GPU type's ``interruptions_per_hour``,
    ``spot_krw`` and ``on_demand_krw``. Tasks missing any of the last three count as unpriced and are not estimated.
    Spot is cheaper as long as the class's ``mean_rate`` of interruptions stays below roughly its ``breakeven_rate``.
    """
    factors = [
        math.exp(log_spread * NormalDist().inv_cdf((i + 0.5) / RUNTIME_POINTS))
        for i in range(RUNTIME_POINTS)
    ]
    is_priced = (
        F.col("interruptions_per_hour") + F.col("spot_krw") + F.col("on_demand_krw")
    ).isNotNull()
    hours = F.col("hours")
    hazard = F.col("hazard")
    failure_prob = F.col("failure")
    scenarios = (
        tasks.select("*", F.posexplode(F.lit(factors)).alias("point", "factor"))
        .withColumns(
            {
                "hours": F.col("predicted_hours") * F.col("factor"),
                "hazard": F.col("interruptions_per_hour") * F.col("gang"),
                "gpus": F.when(
                    is_priced,
                    percent_to_devices("plan_gpu") * F.col("workers") / RUNTIME_POINTS,
                ),
            }
        )
        .withColumn("failure", -F.expm1(-hazard * hours))
    )
    spot_hours, fallback_hours = _expected_hours(hours, hazard, attempts)
    gpus = F.col("gpus")
    is_first_point = F.col("point") == 0
    predicted_gpu_hours = total(gpus * hours)
    lost_gpu_hours = total(
        gpus * F.greatest(spot_hours + fallback_hours - hours, F.lit(0.0))
    )
    on_demand_cost = total(gpus * hours * F.col("on_demand_krw"))
    spot_cost = total(
        gpus
        * (spot_hours * F.col("spot_krw") + fallback_hours * F.col("on_demand_krw"))
    )
    by_class = scenarios.groupBy("workload_class", "spot_eligible").agg(
        F.count_if(is_first_point).alias("n_tasks"),
        F.count_if(is_first_point & ~is_priced).alias("unpriced_tasks"),
        predicted_gpu_hours.alias("predicted_gpu_hours"),
        F.avg(F.when(is_priced, failure_prob)).alias("interruption_chance"),
        lost_gpu_hours.alias("lost_gpu_hours"),
        F.try_divide(lost_gpu_hours, predicted_gpu_hours).alias("lost_share"),
        on_demand_cost.alias("on_demand_cost_krw"),
        spot_cost.alias("spot_cost_krw"),
        (on_demand_cost - spot_cost).alias("saving_krw"),
        F.when(predicted_gpu_hours > 0, spot_cost < on_demand_cost).alias("spot_pays"),
        F.try_divide(
            total(gpus * hours * F.col("interruptions_per_hour")), predicted_gpu_hours
        ).alias("mean_rate"),
    )
    return by_class.join(
        _breakeven_rates(scenarios, attempts), "workload_class", "left"
    )
