"""Data quality checks to run before publishing."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.errors import QualityGateError
from fleetledger.operators import quality
from fleetledger.operators.owners import with_owner
from fleetledger.operators.summaries import union_with_labels
from fleetledger.operators.usage import gpu_type_label
from fleetledger.plans.context import output_lake
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import TRACE_KEYS, TRACE_SCHEMAS

log = logging.getLogger(__name__)


def quality_gate(
    spark: SparkSession,
    folder: str,
    as_of: datetime,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the seven data quality checks and append their results to the ``quality_verdicts`` log table.

    Price age is measured at ``as_of``, which has no default so that results never depend on the system clock.
    ``gate_open`` is false if a blocking check failed; with ``strict`` that also raises
    ``QualityGateError``, after the results are written. Warnings never fail the quality gate.
    """
    lake = Lake(spark, folder)
    check_results = quality.evaluate_quality_gate(
        [
            quality.observe_trace(
                lake.tasks, lake.instances, lake.sensors, lake.machines
            ),
            quality.observe_tag_fill(lake.tags),
            quality.observe_price_age(lake.quotes, as_of),
            quality.observe_orphan_tasks(lake.tasks, lake.jobs),
        ]
    )
    table = output_lake(spark, out, "quality").table("quality_verdicts")
    staged = table.stage(check_results.withColumn("as_of", F.lit(as_of)))
    table.publish(staged, replacing=())
    published_results = table.rows_of(staged).drop("as_of")

    failures = published_results.filter(~F.col("passed")).collect()
    failure_message = "; ".join(
        f"{row.check_name} is {row.observed:g}, above {row.threshold:g} ({row.severity})"
        for row in failures
    )
    if strict and any(not row.gate_open for row in failures):
        raise QualityGateError(failure_message)
    if failures:
        log.warning(failure_message)
    return published_results


def physical_cap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check allocated GPU-hours against physical fleet capacity, under both policies for unfinished instances."""
    lake = Lake(spark, folder)
    return quality.physical_cap_by_policy(
        lake.tasks, lake.instances, lake.sensors, lake.machines
    )


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """List referential integrity violations across jobs, tasks, instances, sensor readings and machines, by job."""
    lake = Lake(spark, folder)
    return quality.orphan_records(
        lake.jobs, lake.tasks, lake.instances, lake.sensors, lake.machines
    )


def price_freshness(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Find stale price series, with no quotes collected in the 48 hours before ``as_of``."""
    return quality.price_freshness(Lake(spark, folder).quotes, as_of)


def censored_group_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag teams and GPU types whose waste metrics exclude over half of their GPU time as censored (no end time)."""
    lake = Lake(spark, folder)
    tasks = with_owner(lake.tasks, lake.jobs, lake.tags)
    task_time = quality.censored_task_time(tasks, lake.instances, lake.sensors)
    return quality.flag_censored_groups(task_time, ["team", gpu_type_label()])


def data_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the seven trace tables against their declared columns, types, fill rates and keys."""
    trace_tables = Lake(spark, folder).trace(as_found=True, lineage=False)
    check_results = {
        name: quality.check_data_contract(df, TRACE_SCHEMAS[name], TRACE_KEYS[name])
        for name, df in trace_tables.items()
    }
    return union_with_labels(check_results, "tbl")
