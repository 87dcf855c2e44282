"""Putting requests, lifetimes and readings together.

A task *requests* GPUs, each of its instances *holds* them for a while, and a sensor may have *read* how
busy they were. A **run** is a completed instance of a task that requests GPUs; it is **monitored** if it
has a sensor row. Relaunches and repeated instance rows are runs of their own.

GPU time is in percent-seconds (see ``functions.measures``) in the columns ``allocated``, ``monitored``
(the allocation of monitored runs) and ``used``. Use is never clipped to the request.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR, HOURLY, Period, day_index_from_hour
from fleetledger.functions.measures import (
    to_device_hours,
    is_true,
    label_nulls,
    coalesce_zero,
    total,
    sum_device_hours,
)
from fleetledger.operators.intervals import (
    completed,
    duration,
    compact_intervals,
    is_completed,
    split_by_period,
    estimate_split_partitions,
    expand_intervals,
)
from fleetledger.operators.joins import HotKeySampler, broadcast_if_small, lookup_join
from fleetledger.session import fits_broadcast_threshold
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY

_RUN_INTERVAL_COLUMNS = [*INSTANCE_KEY, "start_time", "end_time"]
# Writing hours takes less memory than adding them up, so one task writes what this many have added up.
_SPLITS_PER_WRITE = 2


def gpu_requests(tasks: DataFrame) -> DataFrame:
    """The tasks that ask for GPUs, without their own times: durations always come from instances."""
    return tasks.filter(F.col("plan_gpu") > 0).drop("start_time", "end_time")


def is_censored() -> Column:
    """An instance without an end was still running when the trace stopped, or its end event was lost."""
    return F.col("end_time").isNull()


def is_over_request() -> Column:
    """Whether a reading exceeds the request, which happens on shared cards. A null reading never does."""
    return is_true(F.col("gpu_wrk_util") > F.col("plan_gpu"))


def observation_end(instances: DataFrame) -> Column:
    """The last end time in the whole trace, as a scalar subquery."""
    return instances.agg(F.max("end_time")).scalar()


def clipped_duration(instances: DataFrame) -> Column:
    """An instance's seconds if a missing end is taken to be the end of the trace."""
    return F.coalesce("end_time", observation_end(instances)) - F.col("start_time")


def _select_readings(sensors: DataFrame) -> DataFrame:
    return sensors.select(
        *INSTANCE_KEY, "gpu_wrk_util", F.lit(True).alias("has_sensor")
    )


def with_readings(
    instances: DataFrame, sensors: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``has_sensor`` and ``gpu_wrk_util`` to instances. An inner join keeps only monitored ones."""
    matched = lookup_join(instances, _select_readings(sensors), INSTANCE_KEY, how)
    return matched.withColumn("has_sensor", is_true(F.col("has_sensor")))


def join_usage(
    tasks: DataFrame,
    instances: DataFrame,
    sensors: DataFrame,
    readings: Sequence[str] = (),
    instance_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per started, monitored instance of a GPU task, finished or not: the base of all waste figures.

    ``status`` and ``gpu_type`` are the task's, and the times are the instance's. ``readings`` names sensor
    columns to bring along besides ``gpu_wrk_util``.
    """
    requested = lookup_join(
        sensors.select(*INSTANCE_KEY, "gpu_wrk_util", *readings),
        gpu_requests(tasks),
        TASK_KEY,
    )
    started = instances.filter(
        F.col("start_time").isNotNull() & F.col("worker_name").isNotNull()
    )
    matches = lookup_join(
        started.select(*_RUN_INTERVAL_COLUMNS, *instance_columns),
        requested,
        INSTANCE_KEY,
    )
    return matches.withColumns(
        {
            "censored": is_censored(),
            "over_request": is_over_request(),
            "n_runs": F.lit(1),
        }
    )


def with_gpu_time(matches: DataFrame, seconds: Column) -> DataFrame:
    """Add the GPU time of matches that last ``seconds``. ``used`` is null for a null reading."""
    return matches.withColumn("seconds", seconds).withColumns(
        {
            "allocated": F.col("seconds") * F.col("plan_gpu"),
            "used": F.col("seconds") * F.col("gpu_wrk_util"),
        }
    )


def duration_completed(matches: DataFrame) -> DataFrame:
    """The adopted policy for unfinished instances: leave them out, with those that lasted no time."""
    return with_gpu_time(completed(matches), duration())


def duration_clipped(matches: DataFrame, instances: DataFrame) -> DataFrame:
    """The rejected policy: unfinished instances run until the trace ends. Zero lengths count.

    Many missing ends are lost events, so this can allocate several times what the fleet could supply.
    """
    return with_gpu_time(matches, clipped_duration(instances)).filter(
        F.col("seconds") >= 0
    )


def usage_rows(tasks: DataFrame, instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """``match_usage`` for readers: flags, and GPU-hours wherever the duration is positive."""
    matches = join_usage(tasks, instances, sensors, readings=["cpu_usage"])
    return with_gpu_time(matches, F.when(is_completed(), duration())).select(
        *INSTANCE_KEY,
        "gpu_wrk_util",
        "cpu_usage",
        "plan_gpu",
        "plan_cpu",
        "gpu_type",
        "status",
        "start_time",
        "end_time",
        "censored",
        "over_request",
        to_device_hours(F.col("allocated")).alias("allocated_gpu_hours"),
        to_device_hours(F.col("used")).alias("used_gpu_hours"),
    )


def _weighted_runs(
    instances: DataFrame, sensors: DataFrame | None, monitored_only: bool
) -> tuple[DataFrame, dict[str, Column]]:
    """Completed instances, and what one second of each adds to the measures before the request is known."""
    lifetimes = completed(instances).select(*_RUN_INTERVAL_COLUMNS)
    if sensors is None:
        return lifetimes, {"allocated": F.lit(1.0)}
    weights = {
        "allocated": F.lit(1.0),
        "monitored": F.col("has_sensor").cast("double"),
        "used": coalesce_zero("gpu_wrk_util"),
    }
    return (
        with_readings(lifetimes, sensors, "inner" if monitored_only else "left"),
        weights,
    )


def _scale_by_gpu_request(usage: DataFrame) -> DataFrame:
    held = [name for name in ("allocated", "monitored") if name in usage.columns]
    return usage.withColumns({name: F.col(name) * F.col("plan_gpu") for name in held})


def task_usage(
    tasks: DataFrame,
    instances: DataFrame,
    sensors: DataFrame | None = None,
    monitored_only: bool = False,
) -> DataFrame:
    """One row per task with a run: its columns, ``n_runs`` and its GPU time. A null reading counts as 0.

    Without ``sensors`` there is only ``allocated``. All instances of a task share its request, so they
    are summed first and the task is joined once: a job with a third of all instances is just one row.
    """
    runs, weights = _weighted_runs(instances, sensors, monitored_only)
    sums = [F.sum(weight * duration()).alias(name) for name, weight in weights.items()]
    per_task = runs.groupBy(*TASK_KEY).agg(F.count("*").alias("n_runs"), *sums)
    return _scale_by_gpu_request(per_task.join(gpu_requests(tasks), TASK_KEY))


def period_usage(
    tasks: DataFrame,
    instances: DataFrame,
    period: Period,
    sensors: DataFrame | None = None,
    monitored_only: bool = False,
) -> DataFrame:
    """``task_usage`` spread over hours or days, in pieces that are ready to be summed by any task column."""
    runs, weights = _weighted_runs(instances, sensors, monitored_only)
    spans = compact_intervals(runs, TASK_KEY, weights, period).join(
        gpu_requests(tasks), TASK_KEY
    )
    return _scale_by_gpu_request(expand_intervals(spans, list(weights), period))


def gpu_hours_by(usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum whichever measures of GPU time ``usage`` has into ``<measure>_gpu_hours``."""
    measures = [
        name for name in ("allocated", "monitored", "used") if name in usage.columns
    ]
    return usage.groupBy(*keys).agg(
        *[sum_device_hours(name).alias(f"{name}_gpu_hours") for name in measures]
    )


def gpu_type_label() -> Column:
    """The GPU type as reports show it."""
    return label_nulls("gpu_type").alias("gpu_type")


def _preaggregate_hot_instances(
    lifetimes: DataFrame, hot_keys: HotKeySampler
) -> DataFrame:
    """Replace the many runs of a hot instance key by one run per hour, with their ``pooled_seconds`` in that hour.

    All the unnamed workers of a giant job share one key, for example. Whole seconds add up exactly, so the
    totals are the same with and without this step.
    """
    single = lifetimes.withColumn("pooled_seconds", F.lit(None).cast("double"))
    salts = (
        None if fits_broadcast_threshold(lifetimes) else hot_keys.salts(INSTANCE_KEY)
    )
    if salts is None:
        return single
    is_hot = salts > 1
    start = F.col("hour_index") * HOUR
    hours = split_by_period(lifetimes.filter(is_hot), HOURLY).withColumns(
        {"start_time": start, "end_time": start + HOUR}
    )
    return single.filter(~is_hot).unionByName(
        hours.groupBy(*_RUN_INTERVAL_COLUMNS).agg(
            F.sum("seconds").alias("pooled_seconds")
        )
    )


def _gathered_by_day(fact: DataFrame, partitions: int | None) -> DataFrame:
    """Bring the hours that were added up in so many ``partitions`` together by day, in ranges of equal rows.

    A task that writes days sorts all its rows. Rebalancing would size it by compressed bytes, and the hours of a
    long run compress to almost nothing. An instance has a row per hour of a day at most, so any day can be cut.
    """
    if partitions is None:
        return fact.hint("rebalance", "day_index")
    writers = max(
        math.ceil(partitions / _SPLITS_PER_WRITE),
        fact.sparkSession.sparkContext.defaultParallelism,
    )
    return fact.repartitionByRange(writers, "day_index", F.xxhash64(*INSTANCE_KEY))


def hourly_usage_fact(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Allocated and used GPU-hours per instance and clock hour. Unmonitored runs stay, as all are billed.

    The rows come gathered by day, ready to be written.
    """
    lifetimes = completed(instances).select(*_RUN_INTERVAL_COLUMNS)
    requests = gpu_requests(tasks).select(*TASK_KEY, "plan_gpu", "gpu_type")
    hot_keys = HotKeySampler(lifetimes, INSTANCE_KEY, TASK_KEY)
    runs = lookup_join(
        _preaggregate_hot_instances(lifetimes, hot_keys),
        requests,
        TASK_KEY,
        hot_keys=hot_keys,
    )
    readings = _select_readings(sensors)
    # A task holds all the hours that it adds up, so the hours, not the runs, decide how many tasks there are.
    if partitions := estimate_split_partitions(lifetimes, HOURLY):
        runs = runs.repartition(partitions, *INSTANCE_KEY)
        # A shuffled join may adopt the partitions of either side, so the readings get as many.
        readings = (
            readings
            if fits_broadcast_threshold(readings)
            else readings.repartition(partitions, *INSTANCE_KEY)
        )
    # Joining readings last leaves the rows partitioned by instance, so the hours need no shuffle to add up.
    runs = runs.join(broadcast_if_small(readings), INSTANCE_KEY, "left")
    seconds = F.coalesce("pooled_seconds", "seconds")
    fact = (
        split_by_period(runs, HOURLY)
        .groupBy(
            *INSTANCE_KEY,
            "hour_index",
            "gpu_type",
            "plan_gpu",
            "gpu_wrk_util",
            "has_sensor",
        )
        .agg(F.sum(seconds).alias("seconds"))
        .select(
            *INSTANCE_KEY,
            "hour_index",
            day_index_from_hour().alias("day_index"),
            gpu_type_label(),
            to_device_hours(F.col("seconds") * F.col("plan_gpu")).alias(
                "allocated_gpu_hours"
            ),
            to_device_hours(F.col("seconds") * F.col("gpu_wrk_util")).alias(
                "used_gpu_hours"
            ),
            is_true(F.col("has_sensor")).alias("has_sensor"),
            is_over_request().alias("over_request"),
        )
    )
    return _gathered_by_day(fact, partitions)


def daily_totals(fact: DataFrame, *more: Column) -> DataFrame:
    """Sum ``hourly_usage_fact`` per day and GPU type."""
    return fact.groupBy("day_index", "gpu_type").agg(
        *more,
        total("allocated_gpu_hours").alias("allocated_gpu_hours"),
        total(F.when(F.col("has_sensor"), F.col("allocated_gpu_hours"))).alias(
            "monitored_gpu_hours"
        ),
        total("used_gpu_hours").alias("used_gpu_hours"),
    )


def find_changed_totals(
    fact: DataFrame, daily_usage: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """The days and GPU types for which ``period_usage`` no longer agrees with a stored ``hourly_usage_fact``."""
    keys = ["day_index", "gpu_type"]
    stored = daily_totals(fact)
    current = gpu_hours_by(daily_usage, "day_index", gpu_type_label())
    measures = [name for name in stored.columns if name not in keys]
    agree = reduce(
        and_,
        [
            F.abs(stored[name] - current[name]) <= tolerance * F.abs(stored[name])
            for name in measures
        ],
    )
    return stored.join(current, keys, "full").filter(~is_true(agree)).select(*keys)
