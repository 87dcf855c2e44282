"""GPU utilization relative to fleet capacity. See ``waste`` for utilization relative to requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR, HOURLY, Period, explode_range
from fleetledger.functions.measures import (
    PERCENT_PER_DEVICE,
    to_device_hours,
    coalesce_zero,
)
from fleetledger.operators.intervals import split_by_period
from fleetledger.operators.profile import elapsed_hours
from fleetledger.operators.summaries import union_all
from fleetledger.operators.usage import gpu_hours_by


def fleet_capacity(machines: DataFrame) -> DataFrame:
    """Return ``gpu_count`` per GPU type, excluding null types and types with no GPUs."""
    counts = machines.groupBy("gpu_type").agg(F.sum("cap_gpu").alias("gpu_count"))
    return counts.filter(F.col("gpu_type").isNotNull() & (F.col("gpu_count") > 0))


def with_fleet_utilization(fleets: DataFrame, instances: DataFrame) -> DataFrame:
    """Add ``fleet_utilization``: ``used_gpu_hours`` divided by the capacity of ``gpu_count`` GPUs over the trace.

    Idle hardware stays in the denominator, since the owner still pays for it. Only this metric, not utilization
    relative to requests, may be compared with a break-even point.
    """
    capacity_gpu_hours = F.col("gpu_count") * elapsed_hours(instances).scalar()
    return fleets.withColumn(
        "fleet_utilization",
        F.try_divide(coalesce_zero("used_gpu_hours"), capacity_gpu_hours),
    )


def fleet_utilization(
    usage: DataFrame, machines: DataFrame, instances: DataFrame, period: Period
) -> DataFrame:
    """Divide ``period_usage`` by capacity for every GPU type and hour or day of the trace, including idle ones."""
    start = F.min("start_time")
    end = F.max("end_time")
    period_range = F.when(
        start < end,
        F.struct(period.first(start).alias("first"), period.last(end).alias("last")),
    )
    grid = (
        fleet_capacity(machines)
        .withColumn("span", instances.agg(period_range).scalar())
        .select(
            "gpu_type",
            explode_range(F.col("span.first"), F.col("span.last")).alias(period.column),
            "gpu_count",
        )
    )
    keys = ["gpu_type", period.column]
    capacity_gpu_hours = F.col("gpu_count") * (period.seconds / HOUR)
    return grid.join(gpu_hours_by(usage, *keys), keys, "left").select(
        *grid.columns,
        *[
            coalesce_zero(name).alias(name)
            for name in ("allocated_gpu_hours", "used_gpu_hours")
        ],
        (coalesce_zero("used_gpu_hours") / capacity_gpu_hours).alias(
            "fleet_utilization"
        ),
    )


def crosscheck_host_load(matches: DataFrame, machine_metrics: DataFrame) -> DataFrame:
    """Compute busy GPUs per machine and hour from both instance sensors and host metrics.

    Instance readings are summed. Each host metric already covers the whole machine, so those are averaged over time.
    """

    def select_readings(df: DataFrame, metric_column: str) -> DataFrame:
        return df.select("machine", "start_time", "end_time", metric_column).filter(
            F.col("machine").isNotNull() & F.col(metric_column).isNotNull()
        )

    readings = union_all(
        [
            select_readings(matches, "gpu_wrk_util"),
            select_readings(machine_metrics, "machine_gpu"),
        ]
    )
    seconds = F.col("seconds")
    host_load = F.col("machine_gpu")
    host_percent = F.try_divide(
        F.sum(seconds * host_load), F.sum(F.when(host_load.isNotNull(), seconds))
    )
    return (
        split_by_period(readings, HOURLY)
        .groupBy("machine", "hour_index")
        .agg(
            to_device_hours(F.sum(seconds * F.col("gpu_wrk_util"))).alias(
                "sensor_gpus"
            ),
            (host_percent / PERCENT_PER_DEVICE).alias("host_gpus"),
        )
    )
