"""Data profiling and quality metrics for the trace, computed before downstream analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fleetledger.functions.clock import DAY, HOUR
from fleetledger.functions.measures import (
    PERCENT_PER_DEVICE,
    coalesce_zero,
    percent,
    count_where,
    total,
)
from fleetledger.operators.digest import coverage_pct
from fleetledger.operators.intervals import duration
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.quantiles import exact_quantiles
from fleetledger.operators.summaries import (
    order_by_measure,
    percent_of_total,
    combine_summary_columns,
    union_with_labels,
    top_k,
    union_all,
)
from fleetledger.operators.usage import is_censored
from fleetledger.sources.schemas import INSTANCE_KEY

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%, using 16 kB per group.
SKETCH_SIZE_BITS = 14


def _row_count() -> Column:
    return F.count("*")


def _percent_of_rows(count: Column) -> Column:
    return F.round(percent(count, _row_count()), 2)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, including duplicates."""
    return union_with_labels(
        {name: df.agg(_row_count().alias("n")) for name, df in tables.items()}, "tbl"
    )


def observation_window(instances: DataFrame) -> DataFrame:
    """Return the earliest start and latest end, computed independently, and the span between them in days."""
    min_start = F.min("start_time")
    max_end = F.max("end_time")
    span_days = F.round((max_end - min_start) / DAY, 2)
    return instances.agg(
        min_start.alias("min_start"),
        max_end.alias("max_end"),
        span_days.alias("span_days"),
    )


def elapsed_hours(instances: DataFrame) -> DataFrame:
    """Return one row with the unrounded length of the observation window in hours."""
    return instances.agg(
        ((F.max("end_time") - F.min("start_time")) / HOUR).alias("elapsed_hours")
    )


def missing_end_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of rows with no end time in each table, regardless of status."""
    missing_count = count_where(is_censored())
    measures = [
        _row_count().alias("n"),
        missing_count.alias("n_null"),
        _percent_of_rows(missing_count).alias("pct"),
    ]
    return union_with_labels(
        {name: df.agg(*measures) for name, df in tables.items()}, "tbl"
    )


def duration_anomalies(instances: DataFrame) -> DataFrame:
    """Count negative and zero durations among instances with both a start and an end time."""
    return instances.filter(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).agg(
        _row_count().alias("n_complete"),
        count_where(duration() < 0).alias("n_negative"),
        count_where(duration() == 0).alias("n_zero_length"),
    )


def count_frequencies(
    df: DataFrame, key: str, pct_column: str = "pct", copies: str | None = None
) -> DataFrame:
    """Return the count and percentage of rows for each value of ``key``, including null.

    For pre-aggregated input, ``copies`` names the column that holds the row counts.
    """
    counts = df.groupBy(key).agg((F.sum(copies) if copies else _row_count()).alias("n"))
    return counts.withColumn(pct_column, F.round(percent_of_total(counts, "n"), 2))


def request_distribution(
    tasks: DataFrame, k: int = 12, copies: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent GPU requests with their share of all tasks. Nulls form their own group."""
    return top_k(
        count_frequencies(tasks, "plan_gpu", copies=copies), "n", "plan_gpu", k
    )


def role_distribution(
    tasks: DataFrame, k: int = 12, copies: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent roles with their share of all tasks. Case and whitespace are significant."""
    return top_k(
        count_frequencies(tasks, "task_name", copies=copies), "n", "task_name", k
    )


def tag_distribution(tags: DataFrame) -> DataFrame:
    """Return all workload tags by descending frequency, as percentages of the rows with a non-null tag."""
    non_null_tags = tags.filter(F.col("workload").isNotNull())
    return order_by_measure(
        count_frequencies(non_null_tags, "workload", "pct_of_filled"), "n", "workload"
    )


def request_range(tasks: DataFrame) -> DataFrame:
    """Count tasks with a null GPU request and tasks that request more than one GPU per instance."""
    return tasks.agg(
        count_where(F.col("plan_gpu").isNull()).alias("n_null"),
        count_where(F.col("plan_gpu") > PERCENT_PER_DEVICE).alias("n_multi_gpu"),
        _row_count().alias("n_total"),
    )


def tag_fill_rates(tags: DataFrame) -> DataFrame:
    """Return the non-null percentage of each optional tag. Blank strings count as filled."""
    return tags.agg(
        _row_count().alias("n_total"),
        _percent_of_rows(F.count("workload")).alias("workload_filled_pct"),
        _percent_of_rows(F.count("gpu_type_spec")).alias("gpu_spec_filled_pct"),
    )


def fleet_composition(machines: DataFrame) -> DataFrame:
    """Return the machine count, total GPUs and maximum GPUs per machine for each type, largest fleet first."""
    by_type = machines.groupBy("gpu_type").agg(
        _row_count().alias("machines"),
        F.round(F.sum("cap_gpu")).cast("long").alias("total_gpus"),
        F.max("cap_gpu").alias("gpus_per_machine"),
    )
    return order_by_measure(by_type, "total_gpus", "gpu_type")


def utilization_distribution(sensors: DataFrame) -> DataFrame:
    """Compute the mean, exact quantiles and maximum of GPU utilization. Null readings count only in ``n``."""
    reading = F.col("gpu_wrk_util")
    summary = sensors.agg(
        _row_count().alias("n"),
        _percent_of_rows(count_where(reading == 0)).alias("zero_pct"),
        F.avg(reading).alias("mean"),
        F.max(reading).alias("max"),
    )
    quantiles = exact_quantiles(sensors, [], "gpu_wrk_util", {"p50": 0.5, "p90": 0.9})
    rounded = [F.round(name, 2).alias(name) for name in ("mean", "p50", "p90", "max")]
    return combine_summary_columns(summary, quantiles).select("n", "zero_pct", *rounded)


def approx_utilization_quantiles(sensors: DataFrame) -> DataFrame:
    """Estimate utilization quantiles per role in one pass, shuffling only mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "gpu_wrk_util", list(quantiles.values()), QUANTILE_ACCURACY
    )
    by_role = sensors.filter(F.col("gpu_wrk_util").isNotNull()).groupBy("task_name")
    return by_role.agg(
        _row_count().alias("n"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def sensor_key_counts(instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count distinct, fully non-null instance keys in each table independently, and add the unrounded coverage."""

    def count_distinct_keys(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(*INSTANCE_KEY).dropna().distinct().agg(_row_count().alias(name))
        )

    counts = combine_summary_columns(
        count_distinct_keys(instances, "instance_keys"),
        count_distinct_keys(sensors, "sensor_keys"),
    )
    return counts.withColumn(
        "coverage_pct", percent(F.col("sensor_keys"), F.col("instance_keys"))
    )


def sensor_coverage(instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return ``sensor_key_counts`` rounded for reporting. Orphaned readings can push coverage above 100%."""
    return sensor_key_counts(instances, sensors).withColumn(
        "coverage_pct", F.round("coverage_pct", 2)
    )


def approx_sensor_coverage(instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate coverage per role with HyperLogLog sketches to avoid shuffling every key."""
    keys = union_with_labels(
        {
            "instance": instances.select(*INSTANCE_KEY),
            "sensor": sensors.select(*INSTANCE_KEY),
        },
        "side",
    )

    def estimate_distinct_keys(side: str) -> Column:
        key = F.when(
            (F.col("side") == side) & F.col("worker_name").isNotNull(),
            F.xxhash64("job_name", "worker_name"),
        )
        sketch = F.hll_sketch_agg(key, SKETCH_SIZE_BITS)
        # Union the sketch with itself, because only a merged sketch gives an estimate independent of row order.
        return coalesce_zero(F.hll_sketch_estimate(F.hll_union(sketch, sketch))).alias(
            f"{side}_keys"
        )

    by_role = keys.groupBy("task_name").agg(
        F.count_if(F.col("side") == "instance").alias("instance_rows"),
        estimate_distinct_keys("instance"),
        estimate_distinct_keys("sensor"),
    )
    return by_role.withColumn(
        "coverage_pct", percent(F.col("sensor_keys"), F.col("instance_keys"))
    )


def join_fanout_audit(instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count reading-to-instance matches on the three-column and five-column join keys, using a single join."""
    extra_keys = ["inst_id", "machine"]
    readings = sensors.select(
        *INSTANCE_KEY, *[F.col(key).alias(f"read_{key}") for key in extra_keys]
    )
    named_instances = instances.filter(F.col("worker_name").isNotNull()).select(
        *INSTANCE_KEY, *extra_keys
    )
    extra_keys_match = (F.col("inst_id") == F.col("read_inst_id")) & (
        F.col("machine") == F.col("read_machine")
    )
    match_counts = lookup_join(named_instances, readings, INSTANCE_KEY).agg(
        _row_count().alias("joined_3key"),
        F.count_if(extra_keys_match).alias("joined_5key"),
    )
    return combine_summary_columns(
        sensors.agg(_row_count().alias("sensor_rows")), match_counts
    )


def count_tasks(tasks: DataFrame) -> DataFrame:
    """Pre-aggregate tasks by role and GPU request for profiling: ``n`` in total, ``n_no_end`` with no end time."""
    return tasks.groupBy("task_name", "plan_gpu").agg(
        _row_count().alias("n"), F.count_if(is_censored()).alias("n_no_end")
    )


def compute_shared_profiles(
    digest: DataFrame, task_counts: DataFrame, jobs: DataFrame
) -> dict[str, DataFrame]:
    """Compute eight of this module's profiles from shared aggregates, keyed by function name.

    ``digest`` is a ``trace_digest`` that includes placement counts, and ``task_counts`` comes from ``count_tasks``.
    """
    n, n_no_end = total("n"), F.sum("n_no_end")
    missing_end_measures = [
        n.alias("n"),
        n_no_end.alias("n_null"),
        F.round(percent(n_no_end, n), 2).alias("pct"),
    ]
    missing_end_counts = union_with_labels(
        {
            "task": task_counts.agg(*missing_end_measures),
            "instance": digest.agg(*missing_end_measures),
        },
        "tbl",
    )
    n_complete = F.col("n_ended") + F.col("n_negative")

    def count_tasks_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return {
        "observation_window": observation_window(
            digest.select("min_start", "max_end").toDF("start_time", "end_time")
        ),
        "missing_end_rates": missing_end_counts.unionByName(
            missing_end_rates({"job": jobs})
        ),
        "duration_anomalies": digest.filter(n_complete > 0).agg(
            total(n_complete).alias("n_complete"),
            F.sum("n_negative").alias("n_negative"),
            F.sum(F.col("n_ended") - F.col("n_completed")).alias("n_zero_length"),
        ),
        "request_distribution": request_distribution(task_counts, copies="n"),
        "request_range": task_counts.agg(
            count_tasks_where(F.col("plan_gpu").isNull()).alias("n_null"),
            count_tasks_where(F.col("plan_gpu") > PERCENT_PER_DEVICE).alias(
                "n_multi_gpu"
            ),
            n.alias("n_total"),
        ),
        "role_distribution": role_distribution(task_counts, copies="n"),
        "sensor_coverage": digest.agg(
            *[total(name).alias(name) for name in ("instance_keys", "sensor_keys")],
            F.round(coverage_pct(), 2).alias("coverage_pct"),
        ),
        "join_fanout_audit": digest.filter("has_sensor").agg(
            total("sensor_keys").alias("sensor_rows"),
            n.alias("joined_3key"),
            total("n_same_place").alias("joined_5key"),
        ),
    }


def _encode_column_value(index: int, field: StructField) -> Column:
    """Encode a column as ``text`` or numeric ``value``, tagged by index, which is cheaper to shuffle than a name."""
    is_numeric = isinstance(field.dataType, NumericType)
    text = (
        (F.lit(None) if is_numeric else F.col(field.name)).cast("string").alias("text")
    )
    value = (
        (F.col(field.name) if is_numeric else F.lit(None)).cast("double").alias("value")
    )
    return F.struct(F.lit(index).alias("number"), text, value)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the fill rate, exact cardinality and numeric range of every column, scanning each table once."""
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for name, df in tables.items():
        indexed_fields = enumerate(df.schema, start=len(column_names))
        unpivoted_dfs.append(
            df.select(
                F.inline(
                    F.array(
                        *[
                            _encode_column_value(index, field)
                            for index, field in indexed_fields
                        ]
                    )
                )
            )
        )
        table_names += [name] * len(df.columns)
        column_names += df.columns

    counts = (
        union_all(unpivoted_dfs)
        .groupBy("number", "text", "value")
        .agg(_row_count().alias("n"))
    )
    # Add a placeholder row with a null count per column, so that columns of empty tables appear in the result.
    all_columns = counts.sparkSession.range(0, len(column_names), numPartitions=1).toDF(
        "number"
    )
    is_null = F.col("text").isNull() & F.col("value").isNull()
    n = total("n")
    n_null = total(F.when(is_null, F.col("n")))
    return (
        union_all([counts, all_columns])
        .groupBy("number")
        .agg(
            F.lit(table_names)[F.col("number")].alias("tbl"),
            F.lit(column_names)[F.col("number")].alias("column_name"),
            n.alias("n"),
            n_null.alias("n_null"),
            percent(n - n_null, n).alias("filled_pct"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("number")
    )
