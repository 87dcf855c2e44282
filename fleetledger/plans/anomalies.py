"""GPU cost anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAILY
from fleetledger.functions.measures import total, sum_device_hours
from fleetledger.operators.anomalies import (
    filter_outliers,
    score_daily_costs,
    score_hourly_costs,
)
from fleetledger.operators.cost import aggregate_cost
from fleetledger.operators.incidents import detect_incidents
from fleetledger.operators.owners import with_owner
from fleetledger.operators.series import fill_gaps, gpu_demand_series
from fleetledger.operators.usage import period_usage
from fleetledger.plans.context import HOME_REGION, output_lake, load_price_book
from fleetledger.sources.lake import Lake


def _priced_team_days(
    lake: Lake, region: str, sensors: DataFrame | None = None
) -> DataFrame:
    daily_usage = period_usage(
        with_owner(lake.tasks, lake.jobs, lake.tags), lake.instances, DAILY, sensors
    )
    return load_price_book(lake, region).with_rates(daily_usage)


def _score_team_days(team_days: DataFrame) -> DataFrame:
    return score_daily_costs(fill_gaps(team_days, ["team"], "day_index"), ["team"])


def team_cost_anomalies(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Flag days on which a team's GPU cost deviates from its own trend and weekly seasonality."""
    cost = sum_device_hours(F.col("allocated") * F.col("on_demand_krw")).alias(
        "cost_krw"
    )
    team_days = (
        _priced_team_days(Lake(spark, folder), region)
        .groupBy("team", "day_index")
        .agg(cost)
    )
    return filter_outliers(_score_team_days(team_days)).select(
        "team", "day_index", "cost_krw", "trend_krw", "residual_krw", "z_score"
    )


def cost_anomalies_stl(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Flag hourly cost anomalies per GPU type using seasonal-trend decomposition (STL) residuals."""
    lake = Lake(spark, folder)
    priced = load_price_book(lake, region).with_rates(
        gpu_demand_series(lake.tasks, lake.instances), how="inner"
    )
    costs = priced.withColumn("cost_krw", F.col("y") * F.col("on_demand_krw"))
    return filter_outliers(score_hourly_costs(costs, ["gpu_type"]))


def learned_cost_anomalies(
    spark: SparkSession, folder: str, out: str | None = None, region: str = HOME_REGION
) -> DataFrame:
    """Write the team-days flagged by the residual rule or a trained detector, with the reason for each.

    ``detector_evaluation`` records the rule's performance gap and whether the detector was adopted, and
    ``detector_weights`` stores the model. Confirmed tickets in ``cost_incidents`` are the ground truth.
    """
    lake = Lake(spark, folder)
    by_status = aggregate_cost(
        _priced_team_days(lake, region, lake.sensors),
        "team",
        "day_index",
        "job_name",
        "status",
    )
    gpu_hours = F.col("allocated_gpu_hours")
    is_failed = F.col("status") == "Failed"
    sums = [
        total(name).alias(name)
        for name in (
            "cost_krw",
            "waste_cost_krw",
            "allocated_gpu_hours",
            "failed_gpu_hours",
        )
    ]
    job_days = by_status.withColumn(
        "failed_gpu_hours", F.when(is_failed, gpu_hours)
    ).groupBy("team", "day_index", "job_name")
    team_days = job_days.agg(*sums).groupBy("team", "day_index")
    team_days = team_days.agg(
        F.count("*").alias("n_jobs"),
        F.max(gpu_hours).alias("largest_job_gpu_hours"),
        *sums
    )
    detection = detect_incidents(
        _score_team_days(team_days), lake.read_if_present("cost_incidents")
    )
    tables = {
        "detector_evaluation": detection.evaluation,
        "detector_weights": detection.weights,
        "cost_anomalies": detection.anomalies,
    }
    return output_lake(spark, out, "anomalies").store_all(tables)["cost_anomalies"]
