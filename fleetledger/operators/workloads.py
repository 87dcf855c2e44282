"""Classify workloads by task role and instance count. The role is always populated; tags rarely are."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.measures import percent_to_devices, coalesce_zero

# Role names as they appear in the trace.
NOTEBOOK_ROLE = "JupyterTask"
PARAMETER_SERVER_ROLE = "ps"
SINGLE_ROLE = "tensorflow"
AUXILIARY_ROLES = ("TensorboardTask", "evaluator")
DISTRIBUTED_ROLES = (PARAMETER_SERVER_ROLE, "worker", "PyTorchWorker")

# Workloads that are cheap to restart. Distributed training needs all its instances running at once.
SPOT_CLASSES = ("single_training", "auxiliary")


def requested_gpus() -> Column:
    """Return the total GPUs requested by a task; ``plan_gpu`` is per instance."""
    return percent_to_devices("plan_gpu") * F.col("inst_num")


def classify_tasks(
    tasks: DataFrame, spot_classes: Collection[str] = SPOT_CLASSES
) -> DataFrame:
    """Add ``workload_class``, ``spot_eligible`` and ``requested_gpus`` to every task."""
    role = F.col("task_name")
    is_distributed = role.isin(*DISTRIBUTED_ROLES)
    # Only four roles depend on their job. Every other role gets its own window partition, so none exceeds four rows.
    job_window = Window.partitionBy(
        "job_name", F.when(~role.isin(SINGLE_ROLE, *DISTRIBUTED_ROLES), role)
    )
    with_counts = tasks.withColumn(
        "distributed_instances",
        F.sum(F.when(is_distributed, coalesce_zero("inst_num"))).over(job_window),
    )
    distributed_instances = F.col("distributed_instances")
    workload_class = (
        F.when(role == NOTEBOOK_ROLE, "interactive")
        .when(role.isin(*AUXILIARY_ROLES), "auxiliary")
        .when(is_distributed & (distributed_instances > 1), "distributed_training")
        .when(
            (role == SINGLE_ROLE)
            & (F.col("inst_num") == 1)
            & distributed_instances.isNull(),
            "single_training",
        )
        .otherwise("other")
    )
    classified = with_counts.withColumn("workload_class", workload_class).drop(
        "distributed_instances"
    )
    return classified.withColumns(
        {
            "spot_eligible": F.col("workload_class").isin(list(spot_classes)),
            "requested_gpus": requested_gpus(),
        }
    )
