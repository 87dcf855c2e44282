"""Data profiling for the trace tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetledger.functions.measures import label_nulls, total
from fleetledger.operators import profile, waste
from fleetledger.operators.digest import matched_usage, trace_digest
from fleetledger.operators.summaries import union_with_labels, union_all
from fleetledger.plans.context import output_lake
from fleetledger.session import materialize, run_concurrently
from fleetledger.sources.lake import Lake

# Key columns that identify a row within a report section.
_ROW_KEYS = ("tbl", "plan_gpu", "task_name", "workload", "gpu_type", "status")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the seven trace tables."""
    return profile.table_row_counts(Lake(spark, folder).trace())


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time range covered by the trace."""
    return profile.observation_window(Lake(spark, folder).instances)


def missing_end_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null rate of ``end_time`` for tasks, instances and jobs."""
    lake = Lake(spark, folder)
    return profile.missing_end_rates(
        {"task": lake.tasks, "instance": lake.instances, "job": lake.jobs}
    )


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count instances with a negative or zero duration."""
    return profile.duration_anomalies(Lake(spark, folder).instances)


def request_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """List the 12 most frequent GPU request sizes."""
    return profile.request_distribution(Lake(spark, folder).tasks)


def request_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks without a GPU request, and tasks that request more than one GPU per instance."""
    return profile.request_range(Lake(spark, folder).tasks)


def role_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """List the 12 most frequent task roles."""
    return profile.role_distribution(Lake(spark, folder).tasks)


def tag_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fill rates for the optional tags, which indicate how reliable tag-based analysis is."""
    return profile.tag_fill_rates(Lake(spark, folder).tags)


def tag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each workload tag occurs."""
    return profile.tag_distribution(Lake(spark, folder).tags)


def fleet_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the cluster's machines and GPUs by type."""
    return profile.fleet_composition(Lake(spark, folder).machines)


def utilization_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize GPU utilization readings, with exact quantiles."""
    return profile.utilization_distribution(Lake(spark, folder).sensors)


def approx_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate utilization quantiles per role in a single pass."""
    return profile.approx_utilization_quantiles(Lake(spark, folder).sensors)


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of instances with sensor data."""
    lake = Lake(spark, folder)
    return profile.sensor_coverage(lake.instances, lake.sensors)


def approx_sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sensor coverage per role, cheaply enough for routine monitoring."""
    lake = Lake(spark, folder)
    return profile.approx_sensor_coverage(lake.instances, lake.sensors)


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether joining sensor readings to instances fans out or drops rows."""
    lake = Lake(spark, folder)
    return profile.join_fanout_audit(lake.instances, lake.sensors)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every trace column's fill rate, cardinality and range."""
    return profile.column_profile(Lake(spark, folder).trace(lineage=False))


def profile_report(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the thirteen profile results and the six waste results to a single table, ``profile_report``.

    Instances and sensor readings are joined once, into a digest that their sections and the waste sections reuse.
    """
    lake = Lake(spark, folder)
    digest, task_counts, utilization = run_concurrently(
        spark,
        [
            partial(
                materialize,
                trace_digest(lake.tasks, lake.instances, lake.sensors, places=True),
            ),
            partial(materialize, profile.count_tasks(lake.tasks)),
            partial(profile.utilization_distribution, lake.sensors),
        ],
    )
    completed_usage = matched_usage(digest, "completed")
    other_tables = {
        name: df for name, df in lake.trace().items() if name != "trace_instances"
    }
    instance_count = union_with_labels(
        {"trace_instances": digest.agg(total("n").alias("n"))}, "tbl"
    )
    sections = profile.compute_shared_profiles(digest, task_counts, lake.jobs) | {
        "table_row_counts": profile.table_row_counts(other_tables).unionByName(
            instance_count
        ),
        "tag_fill_rates": profile.tag_fill_rates(lake.tags),
        "tag_distribution": profile.tag_distribution(lake.tags),
        "fleet_composition": profile.fleet_composition(lake.machines),
        "utilization_distribution": utilization,
        "waste_clipped": waste.overall_waste_with_censored(
            union_all(matched_usage(digest, policy) for policy in ("ended", "clipped"))
        ),
        "waste_completed": waste.overall_waste(completed_usage),
        "waste_by_role": waste.waste_by_role(completed_usage),
        "waste_by_gpu_type": waste.waste_by_gpu_type(completed_usage),
        "waste_by_status": waste.waste_by_status(completed_usage),
        "over_request_rate": waste.over_request_rate(matched_usage(digest, "started")),
    }
    report = union_with_labels(
        {name: _unpivot_result(df) for name, df in sections.items()}, "section"
    ).hint("rebalance")
    return output_lake(spark, out, "profile").store("profile_report", report)


def _unpivot_result(df: DataFrame) -> DataFrame:
    """Unpivot a result to long format, with columns ``row_key``, ``measure`` and ``amount``."""
    key_col = next((name for name in df.columns if name in _ROW_KEYS), None)
    if key_col is None:
        row_key = F.lit("all")
    elif isinstance(df.schema[key_col].dataType, NumericType):
        row_key = F.when(F.col(key_col).isNotNull(), F.format_string("%.2f", key_col))
    else:
        row_key = F.col(key_col)
    map_args = [
        expr
        for name in df.columns
        if name != key_col
        for expr in (F.lit(name), F.col(name).cast("double"))
    ]
    return df.select(
        label_nulls(row_key).alias("row_key"),
        F.explode(F.create_map(*map_args)).alias("measure", "amount"),
    )
