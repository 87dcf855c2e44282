"""GPU cost reporting, cost attribution and savings estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.clock import DAILY, HOURLY, TRACE_ORIGIN
from fleetledger.operators import cost, pricing
from fleetledger.operators.owners import with_owner
from fleetledger.operators.usage import gpu_hours_by, period_usage, task_usage
from fleetledger.operators.waste import with_disclosure
from fleetledger.plans.context import HOME_REGION, output_lake, load_price_book
from fleetledger.plans.disclosure import DisclosedUsage, store_with_disclosure
from fleetledger.session import materialize
from fleetledger.sources.lake import Lake


def showback_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    region: str = HOME_REGION,
    strict: bool = False,
) -> DataFrame:
    """Write cost and waste by team, workload and job, with subtotals, to ``showback_report``.

    Every written row includes the percentage of instances excluded from the waste metrics and the sensor coverage.
    ``showback_disclosure`` holds the exclusion reasons and the physical capacity check. An allocation above
    capacity logs a warning; with ``strict`` it raises ``QualityGateError`` and nothing is published.
    """
    usage = DisclosedUsage.of(Lake(spark, folder), classified=True)
    disclosure = materialize(usage.disclosure())
    tables = {
        "showback_disclosure": disclosure,
        "showback_report": with_disclosure(
            cost.showback(usage.job_costs(region, "workload_class")), disclosure
        ),
    }
    stored = store_with_disclosure(
        output_lake(spark, out, "showback"), tables, "showback_disclosure", strict
    )
    return stored["showback_report"].drop("excluded_pct", "sensor_coverage_pct")


def waste_cost_daily(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the KRW cost of unused GPU time per day and GPU type."""
    lake = Lake(spark, folder)
    daily_usage = period_usage(
        lake.tasks, lake.instances, DAILY, lake.sensors, monitored_only=True
    )
    return cost.waste_cost(daily_usage, load_price_book(lake, region), ["day_index"])


def _monitored_job_costs(lake: Lake, region: str) -> DataFrame:
    """Aggregate costs by job and add its team, using only runs that have both a sensor row and a rate."""
    monitored_usage = task_usage(
        lake.tasks, lake.instances, lake.sensors, monitored_only=True
    )
    priced = load_price_book(lake, region).with_rates(monitored_usage, how="inner")
    return with_owner(
        cost.aggregate_cost(priced, "job_name"), lake.jobs, lake.tags, per_job=True
    )


def effective_gpu_hour_cost(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compare each team's effective cost per used GPU-hour with the list price."""
    return cost.effective_gpu_hour_cost(
        _monitored_job_costs(Lake(spark, folder), region), ["team"]
    )


def top_wasteful_jobs(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Return each team's top five jobs by waste cost."""
    return cost.top_wasteful_jobs(_monitored_job_costs(Lake(spark, folder), region))


def idle_gpu_savings(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Estimate each team's savings from removing parameter server GPUs and stopping idle notebooks."""
    lake = Lake(spark, folder)
    avoidable = cost.avoidable_usage(lake.tasks, lake.instances, lake.sensors)
    avoidable = with_owner(avoidable, lake.jobs, lake.tags, per_job=True)
    return cost.aggregate_savings(
        load_price_book(lake, region).with_rates(avoidable), "team"
    )


def spot_priced_usage(
    spark: SparkSession,
    folder: str,
    region: str = HOME_REGION,
    origin: datetime = TRACE_ORIGIN,
) -> DataFrame:
    """Price all GPU time at the spot, on-demand and reserved rates in effect at each hour after ``origin``."""
    lake = Lake(spark, folder)
    return cost.daily_cost_by_market(
        period_usage(lake.tasks, lake.instances, HOURLY),
        load_price_book(lake, region),
        origin,
    )


def map_gpu_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Map the trace's GPU-hours to same-generation or modern instance types, for each legacy GPU strategy."""
    lake = Lake(spark, folder)
    return pricing.map_gpu_generation(
        gpu_hours_by(task_usage(lake.tasks, lake.instances), "gpu_type"), lake.catalog
    )


def cost_per_1k_tokens(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the serving cost per 1,000 tokens by service and hour."""
    lake = Lake(spark, folder)
    return cost.cost_per_1k_tokens(lake.events, load_price_book(lake, region))
