"""Reports on GPU time that was requested but not used."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.clock import DAILY, HOURLY
from fleetledger.operators import fleet, usage, waste
from fleetledger.operators.owners import usage_by_owner, with_owner
from fleetledger.operators.workloads import classify_tasks
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import TASK_KEY


def _load_joined_usage(lake: Lake, **join_options) -> DataFrame:
    return usage.join_usage(lake.tasks, lake.instances, lake.sensors, **join_options)


def _load_completed_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.duration_completed(_load_joined_usage(Lake(spark, folder)))


def usage_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sensor reading to its instance's lifetime and its task's resource request."""
    lake = Lake(spark, folder)
    return usage.usage_rows(lake.tasks, lake.instances, lake.sensors)


def waste_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the primary waste metric: the share of requested GPU time that completed instances left unused."""
    return waste.overall_waste(_load_completed_usage(spark, folder))


def waste_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overall waste assuming unfinished instances ran until the end of the trace. For comparison only."""
    lake = Lake(spark, folder)
    return waste.overall_waste_with_censored(
        usage.duration_clipped(_load_joined_usage(lake), lake.instances)
    )


def waste_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Find which task roles waste the most of the GPU time they request."""
    return waste.waste_by_role(_load_completed_usage(spark, folder))


def waste_by_gpu_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compare waste across requested GPU types."""
    return waste.waste_by_gpu_type(_load_completed_usage(spark, folder))


def waste_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report allocated GPU time and waste for finished, failed and running tasks."""
    return waste.waste_by_status(_load_completed_usage(spark, folder))


def waste_by_request_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare waste between fractional, whole-GPU and multi-GPU requests."""
    return waste.waste_by_request_size(_load_completed_usage(spark, folder))


def over_request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often instances use more GPU than they requested."""
    return waste.over_request_rate(_load_joined_usage(Lake(spark, folder)))


def cpu_memory_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per role, how much of the CPU and memory reserved by GPU tasks goes unused."""
    return waste.cpu_memory_waste(
        _load_joined_usage(Lake(spark, folder), readings=("cpu_usage", "avg_mem"))
    )


def waste_with_disclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Report waste per workload class, with counts of excluded instances by reason."""
    lake = Lake(spark, folder)
    task_usage = waste.task_usage_with_exclusions(
        classify_tasks(lake.tasks), lake.instances, lake.sensors
    )
    return waste.waste_with_disclosure(task_usage, ["workload_class"])


def waste_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the waste ratio for every combination of the team, workload class, GPU type and day dimensions."""
    lake = Lake(spark, folder)
    tasks = with_owner(classify_tasks(lake.tasks), lake.jobs, lake.tags).withColumn(
        "gpu_type", usage.gpu_type_label()
    )
    daily_usage = usage.period_usage(
        tasks, lake.instances, DAILY, lake.sensors, monitored_only=True
    )
    return waste.waste_cube(
        daily_usage, ["team", "workload_class", "gpu_type", "day_index"]
    )


def classify_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each task by role and resource shape, and return its requested GPUs and spot eligibility."""
    tasks = classify_tasks(Lake(spark, folder).tasks)
    return tasks.select(*TASK_KEY, "workload_class", "spot_eligible", "requested_gpus")


def attribute_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute all GPU time to teams and users, counting every run exactly once."""
    lake = Lake(spark, folder)
    return usage_by_owner(
        usage.task_usage(lake.tasks, lake.instances, lake.sensors), lake.jobs, lake.tags
    )


def fleet_utilization_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Measure used GPU time against total fleet capacity, per GPU type and hour."""
    lake = Lake(spark, folder)
    hourly_usage = usage.period_usage(lake.tasks, lake.instances, HOURLY, lake.sensors)
    return fleet.fleet_utilization(hourly_usage, lake.machines, lake.instances, HOURLY)


def crosscheck_machine_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the hourly GPU load derived from lifetime sensor readings with the load reported by each host."""
    lake = Lake(spark, folder)
    return fleet.crosscheck_host_load(
        _load_joined_usage(lake, instance_columns=["machine"]), lake.machine_metrics
    )
