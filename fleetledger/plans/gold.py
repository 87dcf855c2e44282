"""The Gold model: two fact tables and four dimension tables, each named after the function that builds it."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAILY, DAY
from fleetledger.functions.measures import coalesce_zero
from fleetledger.operators import dimensions
from fleetledger.operators.intervals import clip_to_range
from fleetledger.operators.pricing import price_intervals
from fleetledger.operators.profile import table_row_counts
from fleetledger.operators.quality import daily_verdicts
from fleetledger.operators.usage import (
    daily_totals,
    hourly_usage_fact,
    period_usage,
    find_changed_totals,
)
from fleetledger.plans.context import HOME_REGION, output_lake, load_price_book
from fleetledger.plans.disclosure import DisclosedUsage, store_with_disclosure
from fleetledger.plans.quality import quality_gate
from fleetledger.sources.lake import Lake
from fleetledger.sources.tables import Contents, Table, collect_distinct_days

DAILY_VERDICTS = "daily_verdicts"
JOB_COST_DISCLOSURE = "job_cost_disclosure"


def usage_table(gold: Lake) -> Table:
    """Return the hourly usage fact table, partitioned by day. ``hourly_usage_fact`` already clusters its rows."""
    return gold.table("fct_gpu_usage_hourly", "day_index", gathered=True)


def publish_usage(
    gold: Lake,
    lake: Lake,
    staged: Contents,
    replacing: Collection[int] | None = None,
    gated: bool = False,
) -> Table:
    """Publish staged usage partitions, overwriting the days in ``replacing`` (all days by default).

    All writes to the usage fact go through this function. If ``gated`` is set or ``daily_verdicts`` exists,
    every day that would be visible is validated first, and only passing days are published. This includes
    previously published days, since the machines or jobs may have changed.
    """
    usage = usage_table(gold)
    audit_table = gold.table(DAILY_VERDICTS)
    is_full_overwrite = replacing is None
    replacing = usage.days() if is_full_overwrite else set(replacing)
    if gated or audit_table.exists():
        retained_days = usage.days() - replacing
        candidate_rows = (
            usage.rows_of(staged).unionByName(usage.read(retained_days))
            if retained_days
            else usage.rows_of(staged)
        )
        audit_results = daily_verdicts(candidate_rows, lake.jobs, lake.machines)
        if audit_table.exists() and not is_full_overwrite:
            is_unaffected_failure = ~F.col("published") & ~F.col("day_index").isin(
                sorted(retained_days | replacing | staged.days)
            )
            audit_results = audit_results.unionByName(
                audit_table.read().filter(is_unaffected_failure)
            )
        valid_days = collect_distinct_days(
            audit_table.replace(audit_results).read().filter("published"), "day_index"
        )
        staged = staged.only(valid_days)
        replacing = replacing | (retained_days - valid_days)
    usage.publish(staged, replacing)
    return usage


def _stage_usage(gold: Lake, lake: Lake) -> Contents:
    return usage_table(gold).stage(
        hourly_usage_fact(lake.tasks, lake.instances, lake.sensors)
    )


def fct_gpu_usage_hourly(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write allocated and used GPU-hours for every instance and clock hour, partitioned by day."""
    lake = Lake(spark, folder)
    gold = output_lake(spark, out, "gold")
    return publish_usage(gold, lake, _stage_usage(gold, lake)).read()


def backfill_usage(
    spark: SparkSession, folder: str, out: str, first_day: int, last_day: int
) -> DataFrame:
    """Rebuild only the usage fact partitions from ``first_day`` to ``last_day``, inclusive.

    Runs that started earlier are clipped to the range, and partitions with no remaining rows are cleared. The
    range is replaced atomically, so an interrupted backfill is safe to rerun. If the table uses the daily quality
    gate, it also applies to the backfill. Returns the table's daily totals.
    """
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, lies after the last, {last_day}")
    lake, gold = Lake(spark, folder), Lake(spark, out)
    clipped_instances = clip_to_range(
        lake.instances, first_day * DAY, (last_day + 1) * DAY
    )
    staged = usage_table(gold).stage(
        hourly_usage_fact(lake.tasks, clipped_instances, lake.sensors)
    )
    return daily_totals(
        publish_usage(gold, lake, staged, range(first_day, last_day + 1)).read()
    )


def gated_daily_publish(
    spark: SparkSession, folder: str, out: str | None = None, refresh: bool = False
) -> DataFrame:
    """Publish only the daily usage partitions that pass the blocking quality checks.

    Uses write-audit-publish, recording results and failure reasons in ``daily_verdicts``. Later runs rebuild
    unpublished days and days whose GPU-hours have changed, for example when a long-running instance is reported.
    With ``refresh``, all days are rebuilt. Every day is revalidated on each run, and any that no longer pass
    are unpublished.
    """
    lake = Lake(spark, folder)
    gold = output_lake(spark, out, "gold")
    usage = usage_table(gold)
    audit_table = gold.table(DAILY_VERDICTS)
    unchanged_days = set()
    if usage.exists() and audit_table.exists() and not refresh:
        unchanged_days = usage.days() & collect_distinct_days(
            audit_table.read().filter("published"), "day_index"
        )
        current_usage = period_usage(lake.tasks, lake.instances, DAILY, lake.sensors)
        unchanged_days -= collect_distinct_days(
            find_changed_totals(usage.read(unchanged_days), current_usage), "day_index"
        )
    is_unchanged = F.col("day_index").isin(sorted(unchanged_days))

    pending_instances = (
        lake.instances.filter(~_within_days(unchanged_days))
        if unchanged_days
        else lake.instances
    )
    staged = usage.stage(
        hourly_usage_fact(lake.tasks, pending_instances, lake.sensors).filter(
            ~is_unchanged
        )
    )
    audited_days = (
        collect_distinct_days(audit_table.read(), "day_index")
        if audit_table.exists()
        else set()
    )
    publish_usage(
        gold, lake, staged, (usage.days() | audited_days) - unchanged_days, gated=True
    )

    measures = {
        "stored_allocated": "allocated_gpu_hours",
        "stored_used": "used_gpu_hours",
    }
    stored_totals = (
        usage.read()
        .groupBy("day_index")
        .agg(*[F.sum(column).alias(name) for name, column in measures.items()])
    )
    report = (
        audit_table.read().drop("held_because").join(stored_totals, "day_index", "left")
    )
    return report.withColumns({name: coalesce_zero(name) for name in measures})


def _within_days(days: set[int]) -> Column:
    """Return a predicate matching instances that start and end within a single day in ``days``."""
    first_day = F.floor(F.col("start_time") / DAY)
    return first_day.isin(sorted(days)) & (F.col("end_time") <= (first_day + 1) * DAY)


def _job_cost_tables(lake: Lake, region: str) -> dict[str, DataFrame]:
    usage = DisclosedUsage.of(lake)
    return {
        "fct_job_cost": usage.job_costs(region),
        JOB_COST_DISCLOSURE: usage.disclosure(),
    }


def fct_job_cost(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    region: str = HOME_REGION,
    strict: bool = False,
) -> DataFrame:
    """Write each job's team, GPU-hours, cost and wasted cost.

    ``job_cost_disclosure`` records what the figures exclude. A total exceeding physical capacity is logged; with
    ``strict`` it raises ``QualityGateError`` and nothing is published.
    """
    tables = _job_cost_tables(Lake(spark, folder), region)
    return store_with_disclosure(
        output_lake(spark, out, "gold"), tables, JOB_COST_DISCLOSURE, strict
    )["fct_job_cost"]


def dim_machine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each machine's type, capacity and first and last activity times."""
    lake = Lake(spark, folder)
    machines = dimensions.build_machine_dimension(lake.machines, lake.instances)
    return output_lake(spark, out, "gold").store("dim_machine", machines)


def dim_gpu_type(
    spark: SparkSession, folder: str, out: str | None = None, region: str = HOME_REGION
) -> DataFrame:
    """Write the fleet size, mapped cloud instance type and current KRW rates of every observed GPU type."""
    lake = Lake(spark, folder)
    gpu_types = dimensions.build_gpu_type_dimension(
        lake.machines, lake.tasks, load_price_book(lake, region)
    )
    return output_lake(spark, out, "gold").store("dim_gpu_type", gpu_types)


def dim_workload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every observed combination of role, workload class and spot eligibility."""
    workloads = dimensions.build_workload_dimension(Lake(spark, folder).tasks)
    return output_lake(spark, out, "gold").store("dim_workload", workloads)


def dim_price_point(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each price with its validity interval."""
    return output_lake(spark, out, "gold").store(
        "dim_price_point", price_intervals(Lake(spark, folder).quotes)
    )


def publish_gold(
    spark: SparkSession,
    folder: str,
    out: str,
    as_of: datetime,
    region: str = HOME_REGION,
) -> DataFrame:
    """Run the quality gate, build all Gold tables, and return the row count of each.

    If a blocking check fails, ``QualityGateError`` is raised and the published tables are left unchanged.
    All tables are staged before any is published, and the usage fact also goes through the daily quality gate.
    """
    quality_gate(spark, folder, as_of, out, strict=True)
    lake, gold = Lake(spark, folder), Lake(spark, out)
    staged = _stage_usage(gold, lake)
    tables = _job_cost_tables(lake, region) | {
        "dim_machine": dimensions.build_machine_dimension(
            lake.machines, lake.instances
        ),
        "dim_gpu_type": dimensions.build_gpu_type_dimension(
            lake.machines, lake.tasks, load_price_book(lake, region)
        ),
        "dim_workload": dimensions.build_workload_dimension(lake.tasks),
        "dim_price_point": price_intervals(lake.quotes),
    }
    stored_tables = gold.store_all(
        tables, lambda _: publish_usage(gold, lake, staged, gated=True)
    )
    del stored_tables[JOB_COST_DISCLOSURE]
    return table_row_counts(
        {"fct_gpu_usage_hourly": usage_table(gold).read(), **stored_tables}
    )
