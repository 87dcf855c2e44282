"""Data quality disclosures required for every stored waste report: exclusion counts and a capacity check."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.errors import QualityGateError
from fleetledger.operators.cost import aggregate_cost
from fleetledger.operators.owners import with_owner
from fleetledger.operators.quality import check_physical_capacity
from fleetledger.operators.summaries import combine_summary_columns
from fleetledger.operators.usage import gpu_hours_by
from fleetledger.operators.waste import (
    task_usage_with_exclusions,
    waste_with_disclosure,
)
from fleetledger.operators.workloads import classify_tasks
from fleetledger.plans.context import load_price_book
from fleetledger.session import materialize
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import TASK_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DisclosedUsage:
    """Materialized ``task_usage_with_exclusions``, so a report and its disclosure share one scan of the trace."""

    lake: Lake
    tasks: DataFrame

    @classmethod
    def of(cls, lake: Lake, classified: bool = False) -> "DisclosedUsage":
        """Compute and materialize task usage. If ``classified``, include each task's ``workload_class``."""
        tasks, extra_columns = (
            (classify_tasks(lake.tasks), ["workload_class"])
            if classified
            else (lake.tasks, [])
        )
        requests = tasks.select(*TASK_KEY, "plan_gpu", "gpu_type", *extra_columns)
        return cls(
            lake,
            materialize(
                task_usage_with_exclusions(requests, lake.instances, lake.sensors)
            ),
        )

    @property
    def runs(self) -> DataFrame:
        """Tasks with at least one run, as in ``task_usage``."""
        return self.tasks.filter(F.col("allocated") > 0)

    def job_costs(self, region: str, *keys: str) -> DataFrame:
        """Aggregate GPU-hours, cost and waste cost by job and ``keys``, and add the job's team."""
        costs = aggregate_cost(
            load_price_book(self.lake, region).with_rates(self.runs), "job_name", *keys
        )
        costs_with_owner = with_owner(
            costs, self.lake.jobs, self.lake.tags, per_job=True
        )
        return costs_with_owner.select("job_name", "team", *costs.columns[1:])

    def disclosure(self) -> DataFrame:
        """Return one row with excluded instance counts by reason and total allocation versus physical capacity."""
        time_bounds = self.tasks.select(
            F.col("min_start").alias("start_time"), F.col("max_end").alias("end_time")
        )
        capacity_check = check_physical_capacity(
            gpu_hours_by(self.tasks), time_bounds, self.lake.machines
        )
        return combine_summary_columns(
            waste_with_disclosure(self.tasks, []),
            capacity_check.withColumnRenamed("passed", "within_capacity"),
        )


def store_with_disclosure(
    lake: Lake,
    tables: dict[str, DataFrame],
    disclosure_table: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write reports with ``Lake.store_all``, validating the capacity check in ``tables[disclosure_table]``.

    An allocation above capacity logs a warning; with ``strict`` it raises ``QualityGateError`` and nothing is published.
    """

    def validate_capacity(written: dict[str, DataFrame]) -> None:
        if not (disclosure := written[disclosure_table].first()).within_capacity:
            message = f"the report allocates {disclosure.cap_ratio:.2f} times what the fleet could supply"
            if strict:
                raise QualityGateError(message)
            log.warning(message)

    return lake.store_all(tables, validate_capacity)
