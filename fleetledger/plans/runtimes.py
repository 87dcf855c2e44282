"""Predict task runtimes and estimate losses from spot interruptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators import runtimes, spot_risk
from fleetledger.operators.owners import with_owner
from fleetledger.operators.workloads import classify_tasks
from fleetledger.plans.context import (
    HOME_REGION,
    RUNTIME_CUTOFF,
    output_lake,
    load_price_book,
)
from fleetledger.session import materialize
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import TASK_KEY


def _with_submission_features(tasks: DataFrame, lake: Lake) -> DataFrame:
    """Add the features known at submission time. Drop ``status``, which is only known later, to avoid leakage."""
    return materialize(
        with_owner(
            tasks.drop("status"),
            lake.jobs,
            lake.tags,
            ("team", "user_name", "workload"),
        )
    )


def runtime_baseline(
    spark: SparkSession, folder: str, cut: float = RUNTIME_CUTOFF
) -> DataFrame:
    """Predict each task's runtime from the median of its team's earlier tasks in the same role."""
    lake = Lake(spark, folder)
    tasks = with_owner(
        lake.tasks.select(*TASK_KEY, "start_time", "end_time"), lake.jobs, lake.tags
    )
    return runtimes.predict_median_runtimes(materialize(tasks), cut)


def predict_runtime(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    cut: float = RUNTIME_CUTOFF,
) -> DataFrame:
    """Train a model on the features known at submission time and predict task runtimes.

    Writes ``runtime_predictions``, ``runtime_errors`` (compared with a median baseline) and ``runtime_importances``.
    """
    lake = Lake(spark, folder)
    tasks = _with_submission_features(lake.tasks, lake)
    training_tasks = runtimes.tasks_completed_before(tasks, cut)
    model = runtimes.RuntimeModel.fit(training_tasks)
    predictions = model.predict(runtimes.tasks_started_from(tasks, cut)).select(
        *TASK_KEY, "predicted_hours", "actual_hours"
    )
    tables = {
        "runtime_errors": runtimes.compare_with_median(predictions, training_tasks),
        "runtime_importances": model.importances(training_tasks),
        "runtime_predictions": predictions,
    }
    return output_lake(spark, out, "runtimes").store_all(tables)["runtime_predictions"]


def spot_interruption_loss(
    spark: SparkSession,
    folder: str,
    region: str = HOME_REGION,
    cut: float = RUNTIME_CUTOFF,
    interruptions_per_hour: float | None = None,
) -> DataFrame:
    """Estimate the work lost to spot interruptions, and whether spot is still cheaper, per workload class.

    Covers every GPU task submitted at or after ``cut``, using the runtime predicted at submission. Interruption
    rates come from ``spot_leases``, falling back to price data when there are no leases. Pass
    ``interruptions_per_hour`` to use a single rate for all types instead.
    """
    lake = Lake(spark, folder)
    tasks = _with_submission_features(classify_tasks(lake.tasks), lake)
    prices = load_price_book(lake, region)
    training_tasks = runtimes.tasks_completed_before(tasks, cut)
    model = runtimes.RuntimeModel.fit(training_tasks)
    gpu_tasks = runtimes.tasks_started_from(
        spot_risk.with_worker_counts(tasks, lake.instances), cut
    ).filter(F.col("plan_gpu") > 0)
    priced_tasks = prices.with_rates(model.predict(gpu_tasks), ("on_demand", "spot"))
    if interruptions_per_hour is None:
        priced_tasks = prices.attach(
            priced_tasks,
            spot_risk.interruption_rates(prices, lake.read_if_present("spot_leases")),
        )
    else:
        priced_tasks = priced_tasks.withColumn(
            "interruptions_per_hour", F.lit(float(interruptions_per_hour))
        )
    return spot_risk.interruption_loss(
        materialize(priced_tasks), model.log_spread(training_tasks)
    )
