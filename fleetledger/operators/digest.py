"""Single-pass aggregation of instances and sensor readings, shared by multiple metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.measures import is_true, percent, total
from fleetledger.operators.intervals import duration, is_completed
from fleetledger.operators.joins import FineHotKeySampler, HotKeySampler, lookup_join
from fleetledger.operators.summaries import union_all
from fleetledger.operators.usage import (
    clipped_duration,
    gpu_requests,
    is_censored,
    is_over_request,
)
from fleetledger.session import fits_broadcast_threshold
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY

_PLACE = ["inst_id", "machine"]
_PART_KEY = [*TASK_KEY, "part"]
_LASTING = ("completed", "ended", "clipped")


def trace_digest(
    tasks: DataFrame,
    instances: DataFrame,
    sensors: DataFrame,
    places: bool = False,
    by: Sequence[str] = ("task_name", "gpu_type", "status"),
) -> DataFrame:
    """Aggregate the trace by role, GPU type, status and the flags ``requested``, ``has_sensor`` and ``over_request``.

    ``n`` counts instance rows and ``n_<kind>`` those of each kind. The kinds ``completed``, ``ended`` (including zero
    durations) and ``clipped`` (unfinished, clipped to trace end) also have ``allocated_<kind>`` and ``used_<kind>``.
    ``instance_keys`` and ``sensor_keys`` count distinct keys, and ``min_start`` and ``max_end`` give the time range.
    With ``places``, ``n_same_place`` counts the rows whose reading has the same ``inst_id`` and machine.
    ``by`` may omit any of role, GPU type and status to avoid shuffling unused grouping columns.

    Instances, readings and requests are each shuffled once, by task, and matched within partitions. An initial scan
    finds the end of the trace and the hot keys, which are salted to avoid skew from duplicates or very large jobs.
    """
    placement_columns = _PLACE if places else []
    common_columns = [*TASK_KEY, *placement_columns, "worker_name"]
    rows = union_all(
        [
            instances.select(
                *common_columns,
                F.lit(False).alias("has_sensor"),
                "start_time",
                "end_time",
            ),
            sensors.select(
                *common_columns, F.lit(True).alias("has_sensor"), "gpu_wrk_util"
            ),
        ]
    )
    hot_keys = FineHotKeySampler(rows, TASK_KEY, INSTANCE_KEY, greatest="end_time")
    rows, part_key = _salt_hot_tasks(rows, hot_keys)
    matched = _match_readings(
        rows, part_key, placement_columns, clipped_duration(hot_keys.probe)
    )
    requests = gpu_requests(tasks).select(*TASK_KEY, "plan_gpu", "gpu_type", "status")
    per_key = _with_requests(matched, requests, hot_keys)

    # A key can span several rows: one per salt bucket of a hot task, and one per duplicate reading or request.
    # Keep these keys in the next two aggregations so that the buckets (and, with places, the duplicates) count once.
    is_replicated = (
        _is_hot_instance(hot_keys) | (F.col("readings") > 1) | (F.size("plans") > 1)
    )
    copy_key = [*part_key, "position", "plan_position"] if places else part_key
    tagged = per_key.withColumns(
        {
            "key": F.when(is_replicated, F.struct(*INSTANCE_KEY, "gpu_wrk_util")),
            "copy": F.when(is_replicated, F.struct(*copy_key)),
        }
    )
    grain = [*by, "requested", "has_sensor", "over_request"]
    per_copy = _sum_measures(tagged, *grain, "key", "copy")
    return _sum_measures(
        _sum_measures(per_copy, *grain, "key", count_keys=F.max), *grain
    )


def _is_hot_instance(hot_keys: HotKeySampler) -> Column:
    num_salts = hot_keys.salts(INSTANCE_KEY)
    return F.lit(False) if num_salts is None else num_salts > 1


def _salt_range(num_salts: Column) -> Column:
    return F.sequence(F.lit(0), num_salts - 1)


def _salt_hot_tasks(
    rows: DataFrame, hot_keys: HotKeySampler
) -> tuple[DataFrame, list[str]]:
    """Salt hot tasks by worker. Return the rows and the partition key columns.

    If a worker is itself a hot key, its rows are spread across the salt buckets and its reading is replicated to each.
    """
    num_salts = hot_keys.salts(TASK_KEY)
    if num_salts is None:
        return rows, TASK_KEY
    is_hot = _is_hot_instance(hot_keys)
    # The partition ID spreads exact duplicates. The hash ignores row order, so a retried task assigns the same salts.
    salt_hash = F.when(is_hot, F.hash(*rows.columns, F.spark_partition_id())).otherwise(
        F.hash("worker_name")
    )
    salts = F.when(is_hot & F.col("has_sensor"), _salt_range(num_salts)).otherwise(
        F.array(F.pmod(salt_hash, num_salts))
    )
    return rows.withColumn("part", F.explode(salts)), _PART_KEY


def _match_readings(
    rows: DataFrame, part_key: list[str], place: list[str], clipped: Column
) -> DataFrame:
    """Return one row per reading and per unmatched instance key, with aggregates over that key's instances.

    This emulates a full outer join with a window. A join would shuffle the rows by instance and then again by task.
    """
    is_instance = ~F.col("has_sensor")
    has_null_key = (
        F.col("job_name").isNull()
        | F.col("task_name").isNull()
        | F.col("worker_name").isNull()
    )
    # Keys containing a null never match, so their readings and instances go in separate window partitions.
    partitioned = rows.repartition(*part_key).withColumn(
        "side", F.when(has_null_key, F.col("has_sensor"))
    )
    window_key = [*part_key, "worker_name", "side"]
    # Sort once while the rows are still narrow; both windows and the join with the requests reuse the ordering.
    sorted_rows = partitioned.sortWithinPartitions(*window_key, *place).withColumn(
        "seconds", clipped
    )
    if place:
        placement_count = F.sum(F.when(is_instance, 1)).over(
            Window.partitionBy(*window_key, *place)
        )
        reading_has_placement = (
            F.col("has_sensor")
            & F.col("inst_id").isNotNull()
            & F.col("machine").isNotNull()
        )
        sorted_rows = sorted_rows.withColumn(
            "n_same_place", F.when(reading_has_placement, placement_count)
        )

    duration_filters = {
        "completed": is_completed(),
        "ended": duration() >= 0,
        "clipped": is_censored() & (F.col("seconds") >= 0),
    }
    count_filters = duration_filters | {
        "started": F.col("start_time").isNotNull(),
        "no_end": is_censored(),
        "negative": duration() < 0,
    }
    durations = {
        kind: F.col("seconds") if kind == "clipped" else duration()
        for kind in duration_filters
    }
    measures = {
        "n": F.sum(F.when(is_instance, 1)),
        **{
            f"n_{kind}": F.sum(F.when(is_instance, is_true(cond).cast("long")))
            for kind, cond in count_filters.items()
        },
        **{
            f"seconds_{kind}": F.sum(F.when(cond, durations[kind]))
            for kind, cond in duration_filters.items()
        },
        "min_start": F.min("start_time"),
        "max_end": F.max("end_time"),
        "readings": F.count_if("has_sensor"),
    }
    window = Window.partitionBy(*window_key)
    position = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated = sorted_rows.withColumns(
        {
            "position": position,
            **{name: agg.over(window) for name, agg in measures.items()},
        }
    )
    return aggregated.filter(
        F.col("has_sensor") | ((F.col("readings") == 0) & (F.col("position") == 1))
    ).withColumns(
        {
            **{
                f"used_{kind}": F.col(f"seconds_{kind}") * F.col("gpu_wrk_util")
                for kind in duration_filters
            },
            "instance_keys": (
                F.col("n").isNotNull() & F.col("worker_name").isNotNull()
            ).cast("long"),
            "sensor_keys": F.when(F.col("has_sensor"), 1),
        }
    )


def _with_requests(
    matched: DataFrame, requests: DataFrame, hot_keys: HotKeySampler
) -> DataFrame:
    """Join the task columns, compute the allocation, and compare each reading with every request of its task."""
    join_keys = TASK_KEY
    if (
        num_salts := hot_keys.salts(TASK_KEY)
    ) is not None and not fits_broadcast_threshold(requests):
        requests = requests.withColumn("part", F.explode(_salt_range(num_salts)))
        join_keys = _PART_KEY
    requests_with_plans = requests.withColumn(
        "plans", F.collect_list("plan_gpu").over(Window.partitionBy(*join_keys))
    )
    allocated = {
        f"allocated_{kind}": F.col(f"seconds_{kind}") * F.col("plan_gpu")
        for kind in _LASTING
    }
    joined = lookup_join(matched, requests_with_plans, join_keys, "left", hot_keys)
    exploded_plans = F.posexplode_outer(F.when(F.col("has_sensor"), F.col("plans")))
    return (
        joined.withColumns({**allocated, "requested": F.col("plan_gpu").isNotNull()})
        .drop("plan_gpu")
        .select("*", exploded_plans.alias("plan_position", "plan_gpu"))
        .withColumn("over_request", is_over_request())
    )


def _sum_measures(
    rows: DataFrame, *keys: str, count_keys: Callable[[str], Column] = F.sum
) -> DataFrame:
    prefixes = ("n_", "seconds_", "allocated_", "used_")
    return rows.groupBy(*keys).agg(
        *[
            F.sum(name).alias(name)
            for name in rows.columns
            if name == "n" or name.startswith(prefixes)
        ],
        *[count_keys(name).alias(name) for name in ("instance_keys", "sensor_keys")],
        F.min("min_start").alias("min_start"),
        F.max("max_end").alias("max_end"),
    )


def is_matched() -> Column:
    """Return whether a digest row represents monitored instances of tasks that request GPUs."""
    return F.col("requested") & F.col("has_sensor")


def coverage_pct() -> Column:
    """Return a digest's distinct sensor keys as a percentage of its distinct instance keys."""
    return percent(total("sensor_keys"), total("instance_keys"))


def matched_usage(digest: DataFrame, kind: str) -> DataFrame:
    """Return the digest's matched instances of the given ``kind`` in the usage schema that waste reports expect."""
    matched = digest.filter(is_matched() & (F.col(f"n_{kind}") > 0)).withColumn(
        "censored", F.lit(kind == "clipped")
    )
    return matched.withColumnsRenamed(
        {
            f"n_{kind}": "n_runs",
            f"allocated_{kind}": "allocated",
            f"used_{kind}": "used",
        }
    )
