"""Attribute jobs and their usage to users, teams and workloads."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.measures import label_nulls, sum_device_hours
from fleetledger.operators.joins import (
    broadcast_if_small,
    lookup_join,
    wide_lookup_join,
)


def _select_join_strategy(columns: Sequence[str]) -> Callable[..., DataFrame]:
    """Choose the join function. Workload tags need a wide join: unlike user and team names, they are unbounded text."""
    return wide_lookup_join if "workload" in columns else lookup_join


def job_owners(jobs: DataFrame, tags: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per job with the requested subset of ``user_name``, ``team`` and ``workload``, all nullable.

    A job may have several tag rows. They are deduplicated to the minimum of each tag to avoid double counting.
    """
    deduplicated_tags = tags.groupBy("inst_id").agg(
        F.min("group_name").alias("team"), F.min("workload").alias("workload")
    )
    owners = _select_join_strategy(columns)(
        jobs.select("job_name", "user_name", "inst_id"),
        deduplicated_tags,
        ["inst_id"],
        "left",
    )
    return owners.select("job_name", *columns)


def with_owner(
    df: DataFrame,
    jobs: DataFrame,
    tags: DataFrame,
    columns: Sequence[str] = ("team",),
    per_job: bool = False,
) -> DataFrame:
    """Left join owner columns on ``job_name``. Rows of unknown or untagged jobs are kept and labeled ``<NULL>``.

    Skewed jobs are salted. Set ``per_job`` to skip hot key detection when ``df`` is already aggregated by job.
    """
    owners = job_owners(jobs, tags, columns)
    if per_job:
        joined = df.join(broadcast_if_small(owners), "job_name", "left")
    else:
        joined = _select_join_strategy(columns)(df, owners, ["job_name"], "left")
    return joined.withColumns({name: label_nulls(name) for name in columns})


def usage_by_owner(usage: DataFrame, jobs: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate ``task_usage`` into job counts, run counts and GPU-hours per team and user."""
    per_job = usage.groupBy("job_name").agg(
        *[F.sum(name).alias(name) for name in ("n_runs", "allocated", "used")]
    )
    return (
        with_owner(per_job, jobs, tags, ("team", "user_name"), per_job=True)
        .groupBy("team", "user_name")
        .agg(
            F.count("*").alias("n_jobs"),
            F.sum("n_runs").alias("n_runs"),
            sum_device_hours("allocated").alias("allocated_gpu_hours"),
            sum_device_hours("used").alias("used_gpu_hours"),
        )
    )
