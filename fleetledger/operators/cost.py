"""GPU cost and waste reporting.

*Priced* usage includes the ``on_demand_krw`` rate of its GPU type (see ``PriceBook.with_rates``). All allocation
is billed; waste can only be measured, and is therefore only counted, for monitored runs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import (
    HOUR,
    TRACE_ORIGIN,
    day_index_from_hour,
    period_floor,
    period_start,
)
from fleetledger.functions.measures import to_device_hours, sum_device_hours
from fleetledger.operators.events import (
    deduplicate_events,
    event_tokens,
    filter_serving_events,
)
from fleetledger.operators.pricing import PriceBook
from fleetledger.operators.summaries import top_k_per_group
from fleetledger.operators.usage import (
    duration_completed,
    gpu_type_label,
    join_usage,
    task_usage,
)
from fleetledger.operators.workloads import NOTEBOOK_ROLE, PARAMETER_SERVER_ROLE

# A notebook is idle if it uses less than 1/20 of its GPU request.
IDLE_DIVISOR = 20


def aggregate_cost(priced_usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate GPU-hours, cost and waste cost by ``keys``. Unpriced allocation is reported but adds no cost."""
    rate = F.col("on_demand_krw")
    return priced_usage.groupBy(*keys).agg(
        sum_device_hours("allocated").alias("allocated_gpu_hours"),
        sum_device_hours("used").alias("used_gpu_hours"),
        sum_device_hours(F.col("allocated") * rate).alias("cost_krw"),
        sum_device_hours((F.col("monitored") - F.col("used")) * rate).alias(
            "waste_cost_krw"
        ),
        sum_device_hours(F.when(rate.isNull(), F.col("allocated"))).alias(
            "unpriced_gpu_hours"
        ),
    )


def showback(job_costs: DataFrame) -> DataFrame:
    """Roll up cost and waste per job, with subtotals per workload class and team and a grand total."""
    keys = ["team", "workload_class", "job_name"]
    measures = [
        "allocated_gpu_hours",
        "cost_krw",
        "waste_cost_krw",
        "unpriced_gpu_hours",
    ]
    level = F.lit(["job", "workload", "team", "total"])[
        F.bit_count(F.grouping_id())
    ].alias("report_level")
    report = job_costs.rollup(*keys).agg(
        level, *[F.sum(name).alias(name) for name in measures]
    )
    return report.select("report_level", *keys, *measures)


def waste_cost(
    monitored_usage: DataFrame, prices: PriceBook, keys: Sequence[str]
) -> DataFrame:
    """Compute unused GPU-hours and their cost by ``keys`` and GPU type. Cost is null for unpriced types."""
    gpu_hours = monitored_usage.groupBy(*keys, gpu_type_label()).agg(
        sum_device_hours("allocated").alias("allocated_gpu_hours"),
        sum_device_hours(F.col("allocated") - F.col("used")).alias("wasted_gpu_hours"),
    )
    cost = (F.col("wasted_gpu_hours") * F.col("on_demand_krw")).alias("waste_cost_krw")
    return prices.with_rates(gpu_hours).select(*gpu_hours.columns, cost)


def effective_gpu_hour_cost(
    costs: DataFrame, keys: Sequence[str], min_used_gpu_hours: float = 10
) -> DataFrame:
    """Compute the effective cost per used GPU-hour alongside the list price.

    The ratio diverges as usage approaches zero, so groups below ``min_used_gpu_hours`` are excluded.
    """
    cost = F.sum("cost_krw")
    used_hours = F.sum("used_gpu_hours")
    costs_by_key = costs.groupBy(*keys).agg(
        used_hours.alias("used_gpu_hours"),
        cost.alias("cost_krw"),
        F.try_divide(cost, F.sum("allocated_gpu_hours")).alias(
            "list_cost_per_gpu_hour_krw"
        ),
        F.try_divide(cost, used_hours).alias("effective_cost_per_gpu_hour_krw"),
    )
    return costs_by_key.filter(F.col("used_gpu_hours") >= min_used_gpu_hours)


def top_wasteful_jobs(job_costs: DataFrame, k: int = 5) -> DataFrame:
    """Return each team's ``k`` most wasteful jobs, ranked by whole KRW so floating-point error can't reorder them."""
    rounded_waste = F.round("waste_cost_krw")
    wasteful_jobs = job_costs.select("team", "job_name", "waste_cost_krw").filter(
        rounded_waste > 0
    )
    ranked = top_k_per_group(
        wasteful_jobs,
        ["team"],
        [rounded_waste.desc(), F.asc("job_name")],
        k,
        "waste_rank",
    )
    return ranked.select("team", "waste_rank", "job_name", "waste_cost_krw")


def avoidable_usage(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Sum the usage that simple rules could eliminate per job and GPU type, naming the rule in ``advice``.

    Parameter servers never compute on GPUs. A notebook is included only if a sensor reading shows it is idle.
    """

    def filter_by_role(role: str, *tables: DataFrame) -> list[DataFrame]:
        return [df.filter(F.col("task_name") == role) for df in tables]

    columns = ["job_name", "gpu_type", "n_runs", "allocated"]
    parameter_servers = task_usage(
        *filter_by_role(PARAMETER_SERVER_ROLE, tasks, instances)
    )
    notebooks = duration_completed(
        join_usage(*filter_by_role(NOTEBOOK_ROLE, tasks, instances, sensors))
    )
    idle = notebooks.filter(
        F.col("gpu_wrk_util") < F.col("plan_gpu") / IDLE_DIVISOR
    ).groupBy("job_name", "gpu_type")
    idle = idle.agg(
        F.sum("n_runs").alias("n_runs"), F.sum("allocated").alias("allocated")
    )
    return parameter_servers.select(
        *columns, F.lit("no_gpu_for_ps").alias("advice")
    ).unionByName(idle.select(*columns, F.lit("stop_idle_notebook").alias("advice")))


def aggregate_savings(priced_usage: DataFrame, *keys: str) -> DataFrame:
    """Sum priced ``avoidable_usage`` by ``keys`` and ``advice``. Unpriced hours count as freed but add no savings."""
    return priced_usage.groupBy(*keys, "advice").agg(
        F.sum("n_runs").alias("n_runs"),
        sum_device_hours("allocated").alias("freed_gpu_hours"),
        sum_device_hours(F.col("allocated") * F.col("on_demand_krw")).alias(
            "saving_krw"
        ),
    )


def daily_cost_by_market(
    hourly_usage: DataFrame, prices: PriceBook, origin: datetime = TRACE_ORIGIN
) -> DataFrame:
    """Compute the daily cost of the allocation in each market, using the rates in effect for each hour."""
    markets = ("spot", "on_demand", "reserved")
    hourly = hourly_usage.groupBy(gpu_type_label(), "hour_index").agg(
        F.sum("allocated").alias("allocated")
    )
    day_index = day_index_from_hour().alias("day_index")
    market_costs = [
        to_device_hours(F.sum(F.col("allocated") * F.col(f"{market}_krw"))).alias(
            f"{market}_krw"
        )
        for market in markets
    ]
    return (
        prices.with_rates_in_force(hourly, markets, origin)
        .groupBy(day_index, "gpu_type")
        .agg(
            sum_device_hours("allocated").alias("allocated_gpu_hours"),
            *market_costs,
            sum_device_hours(
                F.when(F.col("spot_krw").isNull(), F.col("allocated"))
            ).alias("no_spot_gpu_hours"),
        )
    )


def cost_per_1k_tokens(events: DataFrame, prices: PriceBook) -> DataFrame:
    """Compute serving cost per 1,000 tokens by service and hour, excluding unpriced events and their tokens."""
    serving_events = filter_serving_events(events).filter(F.col("gpu_seconds") >= 0)
    hour_start = period_start(period_floor("event_time", HOUR), HOUR).alias(
        "hour_start"
    )
    deduplicated = deduplicate_events(
        serving_events,
        "service_name",
        hour_start,
        "gpu_type",
        "gpu_seconds",
        event_tokens().alias("tokens"),
    )
    tokens = F.sum("tokens")
    cost = F.sum(F.col("gpu_seconds") * F.col("on_demand_krw")) / HOUR
    return (
        prices.with_rates(deduplicated, how="inner")
        .groupBy("service_name", "hour_start")
        .agg(
            tokens.alias("tokens"),
            cost.alias("serving_cost_krw"),
            F.try_divide(cost, tokens / 1000).alias("cost_per_1k_tokens_krw"),
        )
    )
