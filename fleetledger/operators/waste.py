"""Reports on requested GPU time that went unused.

Unless noted otherwise, each report takes *usage*: rows with ``n_runs``, ``allocated`` and ``used``, which
may be individual or aggregated runs (see ``operators.usage``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOUR
from fleetledger.functions.measures import (
    to_device_hours,
    percent_to_devices,
    label_nulls,
    percent,
    total,
    waste_ratio,
)
from fleetledger.operators.intervals import completed, duration, is_completed
from fleetledger.operators.summaries import order_by_measure, percent_of_total
from fleetledger.operators.usage import gpu_type_label, is_censored, with_readings
from fleetledger.session import materialize
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY

_OUTCOME_COUNT_COLUMNS = (
    "n_no_start",
    "n_no_end",
    "n_no_duration",
    "n_no_sensor",
    "n_counted",
)


def _waste_measures() -> list[Column]:
    allocated = F.sum("allocated")
    used = F.sum("used")
    return [
        to_device_hours(allocated).alias("allocated_gpu_hours"),
        to_device_hours(used).alias("used_gpu_hours"),
        waste_ratio(used, allocated).alias("waste_ratio"),
    ]


def _round_columns(**places: int) -> list[Column]:
    return [F.round(name, digits).alias(name) for name, digits in places.items()]


def _count_runs_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_runs")).otherwise(0))


def waste_by(
    usage: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate run counts, GPU-hours and the weighted waste ratio by ``keys``, without rounding.

    A null reading contributes only to the allocation, so it counts as fully wasted. The ratio is null for
    a group with no readings.
    """
    return usage.groupBy(*keys).agg(
        total("n_runs").alias("n"), *_waste_measures(), *extra_aggs
    )


def overall_waste(usage: DataFrame) -> DataFrame:
    """Summarize waste across all of ``usage`` in one row. The ratio is computed from the unrounded sums."""
    return waste_by(usage, []).select(
        "n", *_round_columns(allocated_gpu_hours=0, used_gpu_hours=0, waste_ratio=4)
    )


def overall_waste_with_censored(usage: DataFrame) -> DataFrame:
    """Return ``overall_waste`` with the percentage of runs that have no end time."""
    censored_pct = percent(_count_runs_where(F.col("censored")), F.sum("n_runs")).alias(
        "censored_pct"
    )
    return waste_by(usage, [], censored_pct).select(
        "n",
        *_round_columns(
            allocated_gpu_hours=0, used_gpu_hours=0, waste_ratio=4, censored_pct=2
        ),
    )


def _order_by_allocation(summary: DataFrame, key: str, **places: int) -> DataFrame:
    rounded = summary.select(
        key, "n", *_round_columns(allocated_gpu_hours=0, **places, waste_ratio=3)
    )
    return order_by_measure(rounded, "allocated_gpu_hours", key)


def waste_by_role(usage: DataFrame, min_gpu_hours: float = 100) -> DataFrame:
    """Aggregate waste by role, keeping roles with enough GPU time for a meaningful ratio."""
    by_role = waste_by(usage, ["task_name"])
    return _order_by_allocation(
        by_role.filter(F.col("allocated_gpu_hours") > min_gpu_hours), "task_name"
    )


def waste_by_gpu_type(usage: DataFrame) -> DataFrame:
    """Aggregate waste by requested GPU type, which may differ from the machine's GPU type."""
    return _order_by_allocation(waste_by(usage, [gpu_type_label()]), "gpu_type")


def waste_by_status(usage: DataFrame) -> DataFrame:
    """Aggregate waste by task status, with each status's share of the allocation."""
    by_status = materialize(waste_by(usage, ["status"]))
    shares = by_status.withColumn(
        "pct_of_allocated", percent_of_total(by_status, "allocated_gpu_hours")
    )
    return _order_by_allocation(shares, "status", pct_of_allocated=2)


def waste_by_request_size(usage: DataFrame) -> DataFrame:
    """Aggregate waste by GPU type and request size (fractional, whole or multi-GPU)."""
    gpus = percent_to_devices("plan_gpu")
    request_size = (
        F.when(gpus < 1, "fractional").when(gpus == 1, "whole").otherwise("multi")
    )
    allocated = F.col("allocated_gpu_hours")
    pct_of_type = percent(
        allocated, F.sum(allocated).over(Window.partitionBy("gpu_type"))
    )
    return waste_by(
        usage, [gpu_type_label(), request_size.alias("request_size")]
    ).select(
        "gpu_type",
        "request_size",
        "n",
        allocated,
        pct_of_type.alias("pct_of_type"),
        "waste_ratio",
    )


def waste_cube(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate waste for every subset of ``keys``. Keys must be non-null, because null marks a subtotal.

    The cube replicates each row once per grouping set, so the input is pre-aggregated to the finest grain.
    """
    preaggregated = usage.groupBy(*keys).agg(
        F.sum("allocated").alias("allocated"), F.sum("used").alias("used")
    )
    return preaggregated.cube(*keys).agg(*_waste_measures())


def over_request_counts(joined_usage: DataFrame) -> DataFrame:
    """Count instances, finished or not, whose utilization exceeds their request. The percentage is unrounded."""
    n = total("n_runs")
    n_exceed = _count_runs_where(F.col("over_request"))
    return joined_usage.agg(
        n.alias("n"),
        n_exceed.alias("n_exceed"),
        percent(n_exceed, n).alias("exceed_pct"),
    )


def over_request_rate(joined_usage: DataFrame) -> DataFrame:
    """Return ``over_request_counts`` with the percentage rounded for reporting."""
    return over_request_counts(joined_usage).select(
        "n", "n_exceed", *_round_columns(exceed_pct=2)
    )


def cpu_memory_waste(joined_usage: DataFrame) -> DataFrame:
    """Aggregate CPU and memory waste by role. The input must include the ``cpu_usage`` and ``avg_mem`` readings."""

    def sum_allocated_and_used(
        request_column: str, reading_column: str
    ) -> tuple[Column, Column]:
        seconds = F.when(F.col(request_column) > 0, duration())
        return total(seconds * F.col(request_column)), total(
            seconds * F.col(reading_column)
        )

    cpu_allocated, cpu_used = sum_allocated_and_used("plan_cpu", "cpu_usage")
    memory_allocated, memory_used = sum_allocated_and_used("plan_mem", "avg_mem")
    return (
        completed(joined_usage)
        .groupBy("task_name")
        .agg(
            F.count("*").alias("n"),
            to_device_hours(cpu_allocated).alias("core_hours"),
            waste_ratio(cpu_used, cpu_allocated).alias("cpu_waste_ratio"),
            (memory_allocated / HOUR).alias("memory_gb_hours"),
            waste_ratio(memory_used, memory_allocated).alias("memory_waste_ratio"),
        )
    )


def task_usage_with_exclusions(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Aggregate like ``task_usage``, but over all instances, counting each task's ``n`` instances by outcome.

    Each instance counts toward the first matching outcome, so the counts sum to ``n``. Tasks with no runs
    are kept, with an ``allocated`` of 0.
    """
    outcome = (
        F.when(F.col("start_time").isNull(), "n_no_start")
        .when(is_censored(), "n_no_end")
        .when(~is_completed(), "n_no_duration")
        .when(~F.col("has_sensor"), "n_no_sensor")
        .otherwise("n_counted")
    )
    intervals = instances.select(*INSTANCE_KEY, "start_time", "end_time")
    classified = with_readings(intervals, sensors).withColumn("fate", outcome)
    seconds = F.when(is_completed(), duration())
    per_task = classified.groupBy(*TASK_KEY).agg(
        F.count("*").alias("n"),
        F.count_if("has_sensor").alias("n_monitored"),
        *[
            F.count_if(F.col("fate") == name).alias(name)
            for name in _OUTCOME_COUNT_COLUMNS
        ],
        total(seconds).alias("allocated"),
        total(F.when(F.col("has_sensor"), seconds)).alias("monitored"),
        total(seconds * F.col("gpu_wrk_util")).alias("used"),
        F.min("start_time").alias("min_start"),
        F.max("end_time").alias("max_end"),
    )

    def zero_if_no_request(amount: Column) -> Column:
        return F.when(F.col("plan_gpu") > 0, amount).otherwise(0)

    return per_task.join(tasks, TASK_KEY, "left").withColumns(
        {
            "n_no_request": F.col("n") - zero_if_no_request(F.col("n")),
            **{
                name: zero_if_no_request(F.col(name))
                for name in (*_OUTCOME_COUNT_COLUMNS, "used")
            },
            **{
                name: zero_if_no_request(F.col(name) * F.col("plan_gpu"))
                for name in ("allocated", "monitored")
            },
        }
    )


def waste_with_disclosure(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate waste from ``task_usage_with_exclusions``, with counts of excluded instances by reason."""
    n = total("n")
    return usage.groupBy(*[label_nulls(key).alias(key) for key in keys]).agg(
        *[
            total(name).alias(name)
            for name in ("n", "n_no_request", *_OUTCOME_COUNT_COLUMNS)
        ],
        percent(n - F.sum("n_counted"), n).alias("excluded_pct"),
        percent(F.sum("n_monitored"), n).alias("sensor_coverage_pct"),
        waste_ratio(F.sum("used"), F.sum("monitored")).alias("waste_ratio"),
    )


def with_disclosure(report: DataFrame, disclosure: DataFrame) -> DataFrame:
    """Add the exclusion and coverage percentages from a one-row ``waste_with_disclosure`` to every report row."""
    pct_columns = ("excluded_pct", "sensor_coverage_pct")
    return report.withColumns(
        {name: disclosure.select(name).scalar() for name in pct_columns}
    )
