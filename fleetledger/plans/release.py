"""Publish the cost, waste and ownership reports as a single release."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.errors import QualityGateError
from fleetledger.functions.measures import percent, total, sum_device_hours
from fleetledger.operators.cost import showback
from fleetledger.operators.profile import sensor_key_counts, table_row_counts
from fleetledger.operators.quality import with_capacity_check
from fleetledger.operators.summaries import combine_summary_columns, union_with_labels
from fleetledger.operators.usage import gpu_type_label, is_censored
from fleetledger.plans.context import HOME_REGION, output_lake
from fleetledger.plans.cost import waste_cost_daily
from fleetledger.plans.disclosure import DisclosedUsage
from fleetledger.plans.ownership import OwnershipInputs
from fleetledger.sources.lake import Lake

log = logging.getLogger(__name__)

RELEASES = "releases"
RELEASE_NOTES = "release_notes"
_DISCLOSED = ("missing_end_pct", "excluded_pct", "sensor_coverage_pct")


def current_release(reports: Lake) -> Lake:
    """Return the latest published release: the four reports, plus ``release_notes`` with one row per report."""
    return Lake(
        reports.spark,
        reports.folder
        / f"{RELEASES}/{reports.read('current_release').first().release_id}",
    )


def _report_totals(reports: dict[str, DataFrame], usage: DisclosedUsage) -> DataFrame:
    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.agg(
            *[
                total(name).alias(name)
                for name in ("allocated_gpu_hours", "waste_cost_krw")
            ]
        )

    allocation_by_type = usage.runs.groupBy(gpu_type_label()).agg(
        F.sum("allocated").alias("allocated")
    )
    reported_allocation = allocation_by_type.join(
        reports["rent_or_own_report"], "gpu_type", "left_semi"
    )
    totals = {
        "fct_job_cost": aggregate_totals(reports["fct_job_cost"]),
        "showback_report": aggregate_totals(
            reports["showback_report"].filter(F.col("report_level") == "job")
        ),
        "waste_cost_daily": aggregate_totals(reports["waste_cost_daily"]),
        "rent_or_own_report": reported_allocation.agg(
            sum_device_hours("allocated").alias("allocated_gpu_hours")
        ),
    }
    return union_with_labels(totals, "report_name")


def _disclosure_columns(usage: DisclosedUsage) -> dict[str, Column]:
    lake = usage.lake
    metrics = combine_summary_columns(
        usage.disclosure().select("capacity_gpu_hours", "excluded_pct"),
        lake.instances.agg(
            percent(F.count_if(is_censored()), F.count("*")).alias("missing_end_pct")
        ),
        sensor_key_counts(lake.instances, lake.sensors).select(
            F.col("coverage_pct").alias("sensor_coverage_pct")
        ),
    )
    return {
        name: F.lit(value).cast("double")
        for name, value in metrics.first().asDict().items()
    }


def cost_report_release(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    region: str = HOME_REGION,
    strict: bool = False,
) -> DataFrame:
    """Publish job costs, showback, daily waste and rent-or-own together, unless a total exceeds fleet capacity.

    Uses write-audit-publish: the reports are written to a new folder, the written data is validated, and
    ``current_release`` is then atomically updated to point to it. Each report's totals, check result and
    exclusion metrics are stored with the release and appended to ``release_log``. A failed check leaves the
    previous release in place and logs an error, or raises ``QualityGateError`` if ``strict`` is set.
    """
    inputs = OwnershipInputs(spark, folder, region)
    output = output_lake(spark, out, "release")
    release_id = uuid.uuid4().hex
    usage = DisclosedUsage.of(inputs.lake, classified=True)
    release = Lake(spark, output.folder / f"{RELEASES}/{release_id}")
    reports = release.store_all(
        {
            "fct_job_cost": usage.job_costs(region),
            "showback_report": showback(usage.job_costs(region, "workload_class")),
            "waste_cost_daily": waste_cost_daily(spark, folder, region),
            "rent_or_own_report": inputs.rent_or_own(usage.runs),
        }
    )
    checked_totals = with_capacity_check(
        _report_totals(reports, usage).withColumns(_disclosure_columns(usage))
    )
    release_columns = {
        "published": F.bool_and("passed").over(Window.partitionBy()),
        "release_id": F.lit(release_id),
    }
    notes = release.store(RELEASE_NOTES, checked_totals.withColumns(release_columns))
    output.table("release_log").append(notes)
    if published := notes.first().published:
        output.store("current_release", notes)

    result = notes.join(
        table_row_counts(reports).toDF("report_name", "n"), "report_name"
    ).select(
        "report_name",
        "allocated_gpu_hours",
        "waste_cost_krw",
        "cap_ratio",
        *_DISCLOSED,
        "published",
        F.when(F.col("published"), F.col("n")).otherwise(0).alias("stored_rows"),
    )
    if not published:
        error_message = f"release {release_id} is withheld: a report allocates more than the fleet could supply"
        if strict:
            raise QualityGateError(error_message, result)
        log.error(error_message)
    return result
