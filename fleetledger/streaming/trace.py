"""Streaming job that updates hourly usage as instance records arrive."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.clock import HOURLY, day_index_from_hour
from fleetledger.operators.intervals import completed
from fleetledger.operators.joins import prefilter_lookup
from fleetledger.operators.usage import gpu_hours_by, gpu_type_label, period_usage
from fleetledger.plans.context import output_lake
from fleetledger.session import materialize
from fleetledger.sources.lake import Lake
from fleetledger.streaming.batches import TableStreamSource, StreamOptions, run_batches

_MEASURES = ["allocated_gpu_hours", "monitored_gpu_hours", "used_gpu_hours"]
_SCHEMA = """
    gpu_type string, hour_index long, allocated_gpu_hours double, monitored_gpu_hours double,
    used_gpu_hours double, day_index long
"""


def stream_hourly_usage(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally aggregate ``trace_instances`` into GPU-hours per GPU type and hour in ``hourly_usage``.

    A run is reported when it ends and updates every hour since its start, possibly weeks earlier, so no
    watermark can finalize an hour. Each micro-batch is aggregated separately and stored alongside the
    earlier partial sums.
    """
    lake = Lake(spark, folder)
    output = output_lake(spark, out, "hourly-usage")
    table = output.table("hourly_usage", "day_index").create_if_absent(_SCHEMA)

    def process_batch(instances: DataFrame, batch_label: str) -> None:
        jobs = materialize(completed(instances).select("job_name").distinct())
        tasks = prefilter_lookup(lake.tasks, jobs)
        sensors = prefilter_lookup(lake.sensors, jobs)
        usage = gpu_hours_by(
            period_usage(tasks, instances, HOURLY, sensors),
            gpu_type_label(),
            "hour_index",
        )
        table.add_up(
            usage.withColumn("day_index", day_index_from_hour()), _MEASURES, batch_label
        )
        table.compact()

    run_batches(
        TableStreamSource(lake, "trace_instances", append_only=True),
        output,
        "hourly_usage",
        process_batch,
        options,
    )
    return table.read().drop("day_index")
