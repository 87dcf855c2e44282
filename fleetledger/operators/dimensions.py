"""Silver-layer trace transformations and Gold-layer dimension tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR, TRACE_ORIGIN, trace_timestamp
from fleetledger.functions.measures import percent_to_devices, coalesce_zero, total
from fleetledger.operators.intervals import duration
from fleetledger.operators.joins import HotKeySampler, broadcast_if_small, lookup_join
from fleetledger.operators.pricing import MARKETS, PriceBook
from fleetledger.operators.summaries import union_with_labels
from fleetledger.operators.usage import is_censored
from fleetledger.operators.workloads import classify_tasks
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY

# Columns measured in percent of one device, mapped to their names after conversion to device units.
DEVICE_COLUMNS = {
    "plan_gpu": "plan_gpus",
    "plan_cpu": "plan_cores",
    "gpu_wrk_util": "used_gpus",
    "cpu_usage": "used_cores",
    "machine_gpu": "busy_gpus",
}
# Count columns ingested as doubles, mapped to their names after casting to long.
COUNT_COLUMNS = {
    "inst_num": "inst_count",
    "cap_cpu": "core_count",
    "cap_gpu": "gpu_count",
    "read_count": "read_count",
    "write_count": "write_count",
}
TIME_COLUMNS = {"start_time": "started_at", "end_time": "ended_at"}


def standardize(df: DataFrame, origin: datetime = TRACE_ORIGIN) -> DataFrame:
    """Convert a trace table to device units, integer counts and timestamps without dropping rows or clipping values.

    Columns whose unit changes are renamed so that the units can't be confused.
    """

    def convert_column(name: str) -> Column:
        if name in DEVICE_COLUMNS:
            return percent_to_devices(name).alias(DEVICE_COLUMNS[name])
        if name in COUNT_COLUMNS:
            return F.round(name).try_cast("long").alias(COUNT_COLUMNS[name])
        if name in TIME_COLUMNS:
            return trace_timestamp(F.col(name), origin).alias(TIME_COLUMNS[name])
        return F.col(name)

    columns = [convert_column(name) for name in df.columns]
    if "end_time" in df.columns:
        columns += [
            is_censored().alias("censored"),
            (duration() / HOUR).alias("duration_hours"),
        ]
    return df.select(*columns)


def enrich_instances(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Left-join Silver instances to their task requests and sensor readings."""
    lifetime_columns = ["started_at", "ended_at", "censored", "duration_hours"]
    request_columns = ["inst_count", "plan_gpus", "plan_cores"]
    reading_columns = ["used_gpus", "used_cores"]
    df = lookup_join(
        instances.select(*INSTANCE_KEY, *lifetime_columns),
        tasks.select(*TASK_KEY, *request_columns),
        TASK_KEY,
        "left",
    )
    readings = sensors.select(*INSTANCE_KEY, *reading_columns)
    df = lookup_join(
        df, readings, INSTANCE_KEY, "left", HotKeySampler(instances, INSTANCE_KEY)
    )
    return df.select(
        *INSTANCE_KEY, *lifetime_columns, *request_columns, *reading_columns
    )


def build_machine_dimension(machines: DataFrame, instances: DataFrame) -> DataFrame:
    """Return every listed machine with its capacity, instance count and activity time range."""
    activity = instances.groupBy("machine").agg(
        F.count("*").alias("n_instances"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    specs = machines.select("machine", "gpu_type", "cap_cpu", "cap_mem", "cap_gpu")
    return specs.join(activity, "machine", "left").withColumn(
        "n_instances", coalesce_zero("n_instances")
    )


def build_gpu_type_dimension(
    machines: DataFrame, tasks: DataFrame, prices: PriceBook
) -> DataFrame:
    """Return every installed or requested GPU type. Types come from the data, not from the catalog."""
    occurrences = union_with_labels(
        {
            "machine": machines.select("gpu_type", "cap_gpu"),
            "task": tasks.select("gpu_type"),
        },
        "kind",
    )
    gpu_types = (
        occurrences.filter(F.col("gpu_type").isNotNull())
        .groupBy("gpu_type")
        .agg(
            F.count_if(F.col("kind") == "machine").alias("machines"),
            total("cap_gpu").alias("total_gpus"),
            F.count_if(F.col("kind") == "task").alias("n_tasks"),
        )
    )
    instance_types = broadcast_if_small(
        prices.catalog.select("gpu_type", "instance_type", "modern_instance_type")
    )
    return prices.with_rates(
        gpu_types.join(instance_types, "gpu_type", "left"), MARKETS
    )


def build_workload_dimension(tasks: DataFrame) -> DataFrame:
    """Count tasks and sum requested GPUs per role and workload class. A role may belong to several classes."""
    return (
        classify_tasks(tasks)
        .groupBy("task_name", "workload_class", "spot_eligible")
        .agg(
            F.count("*").alias("n_tasks"),
            total("requested_gpus").alias("requested_gpus"),
        )
    )
