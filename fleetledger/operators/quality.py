"""Data quality checks. A check fails only when its value is strictly above the threshold, never on missing data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import product
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.functions.clock import HOUR, HOURS_PER_DAY, hours_until
from fleetledger.functions.measures import (
    to_device_hours,
    is_true,
    percent,
    total,
    sum_device_hours,
)
from fleetledger.operators.digest import coverage_pct, is_matched, trace_digest
from fleetledger.operators.intervals import duration, is_completed
from fleetledger.operators.joins import HotKeySampler, lookup_join
from fleetledger.operators.profile import elapsed_hours
from fleetledger.operators.summaries import combine_summary_columns, union_with_labels
from fleetledger.operators.usage import (
    clipped_duration,
    gpu_requests,
    is_censored,
    with_readings,
)
from fleetledger.sources.schemas import INSTANCE_KEY, PRICE_SERIES_KEY, TASK_KEY

BLOCKING, WARNING, INFO = "fail", "warn", "info"

# Maximum tolerated ratio of allocated GPU-hours to the fleet's physical capacity.
MAX_CAP_RATIO = 1.05
MAX_PRICE_AGE_HOURS = 48
MAX_CENSORED_SHARE = 0.5
MAX_NULL_SHARE = 0.5


@dataclass(frozen=True)
class QualityCheck:
    """A threshold on one observed metric. Only checks with severity ``fail`` block publishing."""

    name: str
    threshold: float | None
    severity: str


MISSING_END_CHECK = QualityCheck("pct_instances_missing_end_time", 35, WARNING)
OVER_REQUEST_CHECK = QualityCheck("pct_util_exceeds_plan", 5, WARNING)
SENSOR_GAP_CHECK = QualityCheck("pct_instances_without_sensor_data", 65, WARNING)
PHYSICAL_CAP_CHECK = QualityCheck(
    "allocated_gpu_hours_vs_physical_cap", MAX_CAP_RATIO, BLOCKING
)
TAG_FILL_CHECK = QualityCheck("pct_workload_tag_filled", None, INFO)
PRICE_AGE_CHECK = QualityCheck(
    "price_data_freshness_hours", MAX_PRICE_AGE_HOURS, BLOCKING
)
ORPHAN_TASKS_CHECK = QualityCheck("orphan_task_without_job", 0, BLOCKING)
CHECKS = (
    MISSING_END_CHECK,
    OVER_REQUEST_CHECK,
    SENSOR_GAP_CHECK,
    PHYSICAL_CAP_CHECK,
    TAG_FILL_CHECK,
    PRICE_AGE_CHECK,
    ORPHAN_TASKS_CHECK,
)


def observe_trace(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compute four metrics in one pass: missing end times, usage above request, sensor gap and capacity ratio."""
    matched_count = F.when(is_matched(), F.col("n_started"))
    metrics = trace_digest(tasks, instances, sensors, by=()).agg(
        percent(F.sum("n_no_end"), F.sum("n")).alias(MISSING_END_CHECK.name),
        percent(
            total(F.when(F.col("over_request"), matched_count)), F.sum(matched_count)
        ).alias(OVER_REQUEST_CHECK.name),
        (100 - coverage_pct()).alias(SENSOR_GAP_CHECK.name),
        sum_device_hours("allocated_completed").alias("allocated_gpu_hours"),
        ((F.max("max_end") - F.min("min_start")) / HOUR).alias("elapsed_hours"),
    )
    capacity = machines.agg(F.sum("cap_gpu")).scalar() * F.col("elapsed_hours")
    return metrics.withColumn(PHYSICAL_CAP_CHECK.name, _cap_ratio(capacity))


def observe_tag_fill(tags: DataFrame) -> DataFrame:
    """Compute the percentage of tag rows with a non-null workload."""
    return tags.agg(
        percent(F.count("workload"), F.count("*")).alias(TAG_FILL_CHECK.name)
    )


def observe_price_age(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the hours between the most recent price collection and ``as_of``."""
    return quotes.agg(
        hours_until(F.max("collected_at"), as_of).alias(PRICE_AGE_CHECK.name)
    )


def observe_orphan_tasks(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count tasks with no matching job."""
    return _count_unmatched_keys(tasks, jobs, ["job_name"]).agg(
        total("n_rows").alias(ORPHAN_TASKS_CHECK.name)
    )


def evaluate_quality_gate(
    observations: Sequence[DataFrame], checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return each check's result and the gate status, given single-row DataFrames with a column per check."""
    metrics = combine_summary_columns(*observations)

    def exceeds_threshold(check: QualityCheck) -> Column:
        return is_true(F.col(check.name) > F.lit(check.threshold))

    check_results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.name).cast("double").alias("observed"),
            F.lit(check.threshold).cast("double").alias("threshold"),
            F.lit(check.severity).alias("severity"),
            (~exceeds_threshold(check)).alias("passed"),
        )
        for check in checks
    ]
    is_blocked = reduce(
        or_,
        [exceeds_threshold(check) for check in checks if check.severity == BLOCKING],
        F.lit(False),
    )
    return metrics.select(
        F.inline(F.array(*check_results)), (~is_blocked).alias("gate_open")
    )


def _with_capacity(
    totals: DataFrame, instances: DataFrame, machines: DataFrame
) -> DataFrame:
    summary = combine_summary_columns(
        totals, elapsed_hours(instances), machines.agg(F.sum("cap_gpu").alias("gpus"))
    )
    return summary.select(
        *totals.columns,
        (F.col("gpus") * F.col("elapsed_hours")).alias("capacity_gpu_hours"),
    )


def _cap_ratio(capacity: Column) -> Column:
    return F.when(capacity > 0, F.col("allocated_gpu_hours") / capacity)


def with_capacity_check(df: DataFrame) -> DataFrame:
    """Add ``cap_ratio`` and ``passed`` to rows of ``allocated_gpu_hours`` and ``capacity_gpu_hours``."""
    with_ratio = df.withColumn("cap_ratio", _cap_ratio(F.col("capacity_gpu_hours")))
    return with_ratio.withColumn("passed", ~is_true(F.col("cap_ratio") > MAX_CAP_RATIO))


def check_physical_capacity(
    allocation: DataFrame, instances: DataFrame, machines: DataFrame
) -> DataFrame:
    """Test one row of ``allocated_gpu_hours`` against all GPUs running for the whole trace.

    A ratio looks plausible even when both its terms are inflated; an absolute ceiling gives that away.
    """
    return with_capacity_check(_with_capacity(allocation, instances, machines))


def physical_cap_by_policy(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame, machines: DataFrame
) -> DataFrame:
    """Check physical capacity with unfinished instances excluded or clipped, for all and for monitored instances."""
    started = instances.filter(F.col("start_time").isNotNull()).select(
        *INSTANCE_KEY, "start_time", "end_time"
    )
    durations = with_readings(started, sensors).withColumns(
        {"exclude": duration(), "clip": clipped_duration(instances)}
    )
    populations = {"all": F.lit(True), "monitored": F.col("has_sensor")}
    duration_aggs, scenarios = [], []
    for policy, population in product(("exclude", "clip"), populations):
        name = f"{policy}_{population}"
        is_included = populations[population] & (F.col(policy) > 0)
        duration_aggs.append(F.sum(F.when(is_included, F.col(policy))).alias(name))
        allocation = sum_device_hours(F.col(name) * F.col("plan_gpu")).alias(
            "allocated_gpu_hours"
        )
        scenarios.append(
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(population).alias("population"),
                allocation,
            )
        )

    per_task = durations.groupBy(*TASK_KEY).agg(*duration_aggs)
    totals = per_task.join(gpu_requests(tasks), TASK_KEY).agg(
        F.array(*scenarios).alias("cases")
    )
    return with_capacity_check(
        _with_capacity(totals, instances, machines).select(
            F.inline("cases"), "capacity_gpu_hours"
        )
    )


def daily_verdicts(
    usage_fact: DataFrame, jobs: DataFrame, machines: DataFrame
) -> DataFrame:
    """Run the blocking checks on each day of the hourly usage fact table and report any failure reasons."""
    task_days = usage_fact.groupBy(*TASK_KEY, "day_index").agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours")
    )
    job_lookup = jobs.select("job_name", F.lit(True).alias("has_job"))
    daily_metrics = (
        lookup_join(
            task_days,
            job_lookup,
            ["job_name"],
            "left",
            HotKeySampler(usage_fact, ["job_name"]),
        )
        .groupBy("day_index")
        .agg(
            F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
            F.count_if(F.col("has_job").isNull()).alias("orphan_tasks"),
        )
        .withColumn("capacity", HOURS_PER_DAY * machines.agg(F.sum("cap_gpu")).scalar())
        .withColumn("cap_ratio", _cap_ratio(F.col("capacity")))
    )
    failure_reasons = F.concat_ws(
        ",",
        F.when(F.col("cap_ratio").isNull(), "no_capacity"),
        F.when(F.col("cap_ratio") > MAX_CAP_RATIO, "over_capacity"),
        F.when(F.col("orphan_tasks") > 0, "orphan_tasks"),
    )
    return daily_metrics.select(
        "day_index",
        "allocated_gpu_hours",
        "cap_ratio",
        "orphan_tasks",
        (failure_reasons == "").alias("published"),
        F.nullif(failure_reasons, F.lit("")).alias("held_because"),
    )


def price_freshness(
    quotes: DataFrame, as_of: datetime, max_age_hours: float = MAX_PRICE_AGE_HOURS
) -> DataFrame:
    """Compute the hours from each price series' last collection to ``as_of`` and flag stale series."""
    last_collected = quotes.groupBy(*PRICE_SERIES_KEY).agg(
        F.max("collected_at").alias("last_collected_at")
    )
    age = hours_until("last_collected_at", as_of)
    return last_collected.withColumns({"age_hours": age, "stale": age > max_age_hours})


def _count_unmatched_keys(
    child_df: DataFrame, parent_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Count rows per ``child_df`` key missing from ``parent_df``. Aggregating before the join avoids key skew."""
    return (
        child_df.groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"))
        .join(parent_df, join_keys, "left_anti")
    )


def orphan_records(
    jobs: DataFrame,
    tasks: DataFrame,
    instances: DataFrame,
    sensors: DataFrame,
    machines: DataFrame,
) -> DataFrame:
    """Count referential integrity violations by violation type and job."""
    scheduled_instances = instances.filter(F.col("machine").isNotNull()).select(
        "job_name", "machine"
    )
    machine_lookup = machines.select("machine", F.lit(True).alias("is_known"))
    unit_count = F.lit(1).alias("n_rows")
    violations = {
        "task_without_job": _count_unmatched_keys(tasks, jobs, ["job_name"]),
        "instance_without_task": _count_unmatched_keys(instances, tasks, TASK_KEY),
        "sensor_without_instance": sensors.select(*INSTANCE_KEY, unit_count).join(
            instances.select(*INSTANCE_KEY).distinct(), INSTANCE_KEY, "left_anti"
        ),
        "instance_without_machine": lookup_join(
            scheduled_instances, machine_lookup, ["machine"], "left"
        )
        .filter(F.col("is_known").isNull())
        .select("job_name", unit_count),
    }
    orphans = union_with_labels(
        {name: df.select("job_name", "n_rows") for name, df in violations.items()},
        "problem",
    )
    orphan_counts = orphans.groupBy("problem", "job_name").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return orphan_counts.withColumn("blocking", F.col("problem") == "task_without_job")


def censored_task_time(
    tasks: DataFrame, instances: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return each monitored task's allocation counted in waste metrics (``kept``) and estimated as censored (``dropped``)."""
    started = instances.filter(F.col("start_time").isNotNull()).select(
        *INSTANCE_KEY, "start_time", "end_time"
    )
    durations = with_readings(started, sensors, "inner").withColumn(
        "seconds", clipped_duration(instances)
    )
    per_task = durations.groupBy(*TASK_KEY).agg(
        total(F.when(is_completed(), F.col("seconds"))).alias("kept"),
        total(F.when(is_censored() & (F.col("seconds") > 0), F.col("seconds"))).alias(
            "dropped"
        ),
    )
    with_requests = per_task.join(gpu_requests(tasks), TASK_KEY)
    return with_requests.withColumns(
        {name: F.col(name) * F.col("plan_gpu") for name in ("kept", "dropped")}
    )


def flag_censored_groups(
    task_time: DataFrame,
    keys: Sequence[Column | str],
    max_share: float = MAX_CENSORED_SHARE,
) -> DataFrame:
    """Aggregate ``censored_task_time`` output and flag groups whose censored share of GPU time exceeds ``max_share``."""
    completed_time = F.sum("kept")
    censored_time = F.sum("dropped")
    censored_share = F.try_divide(censored_time, completed_time + censored_time)
    return task_time.groupBy(*keys).agg(
        to_device_hours(completed_time).alias("kept_gpu_hours"),
        to_device_hours(censored_time).alias("dropped_gpu_hours"),
        censored_share.alias("dropped_share"),
        is_true(censored_share > max_share).alias("flagged"),
    )


def check_data_contract(
    df: DataFrame, schema: StructType, primary_key: Sequence[str]
) -> DataFrame:
    """Count a table's schema, fill rate and primary key violations.

    An expected column that is missing from ``df`` is treated as entirely null.
    """
    expected, actual = (
        {field.name: field.dataType for field in fields}
        for fields in (schema, df.schema)
    )
    schema_mismatches = sum(
        expected.get(name) != actual.get(name)
        for name in expected.keys() | actual.keys()
    )
    df = df.select(
        *[
            F.col(name) if name in actual else F.lit(None).cast(dtype).alias(name)
            for name, dtype in expected.items()
        ]
    )

    n = F.count("*")
    sparse_columns = reduce(
        add,
        [(n - F.count(name) > n * MAX_NULL_SHARE).cast("long") for name in expected],
    )
    key_has_null = reduce(or_, [F.col(name).isNull() for name in primary_key])
    counts = combine_summary_columns(
        df.agg(
            n.alias("n"),
            sparse_columns.alias("sparse_columns"),
            F.count_if(key_has_null).alias("null_keys"),
        ),
        df.select(*primary_key).dropna().distinct().agg(n.alias("distinct_keys")),
    )
    violations = counts.select(
        F.lit(schema_mismatches).cast("long").alias("schema"),
        F.col("sparse_columns").alias("fill_rate"),
        F.col("null_keys").alias("key_filled"),
        (F.col("n") - F.col("null_keys") - F.col("distinct_keys")).alias("key_unique"),
    )
    return violations.unpivot([], None, "rule_name", "violations").withColumn(
        "passed", F.col("violations") == 0
    )
