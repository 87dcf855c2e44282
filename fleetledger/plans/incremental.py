"""Incremental loading of trace file deliveries into the usage fact table."""

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.errors import DeliveryError
from fleetledger.functions.clock import DAILY, DAY, explode_range
from fleetledger.functions.measures import coalesce_zero
from fleetledger.operators.intervals import clip_to_range, completed
from fleetledger.operators.summaries import top_k_per_group
from fleetledger.operators.usage import daily_totals, hourly_usage_fact
from fleetledger.plans.context import output_lake
from fleetledger.plans.gold import publish_usage, usage_table
from fleetledger.plans.ingest import report_rejections
from fleetledger.session import materialize, run_concurrently, work_scope
from fleetledger.sources.delivery import OK, load_delivery
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY, TRACE_SCHEMAS
from fleetledger.sources.tables import Table, collect_distinct_days
from fleetledger.sources.trace_csv import (
    add_parse_results_to_audit,
    read_feed,
    exclude_records_from_files,
)

# Source feeds of the usage fact, mapped to their unique keys (None if the feed is append-only).
_KEYS = {
    "trace_tasks": TASK_KEY,
    "trace_instances": None,
    "trace_sensors": INSTANCE_KEY,
}
_FIRST_TOTALS = "first_daily_totals"


def _append_to_bronze(
    folder: str, target_lake: Lake, bronze: dict[str, Table], strict: bool
) -> None:
    """Append records from valid files that have not yet been loaded into Bronze."""
    spark = target_lake.spark
    delivery = load_delivery(spark, folder).hashed_once(bronze)
    parsed_feeds = run_concurrently(
        spark,
        [
            partial(materialize, read_feed(delivery, feed, numbered=True))
            for feed in bronze
        ],
    )
    files = target_lake.store(
        "delivered_file_verdicts",
        add_parse_results_to_audit(delivery.audit(), parsed_feeds),
    )
    if (rejection_summary := report_rejections(files)) and strict:
        raise DeliveryError(rejection_summary, files)

    def append_new_records(table: Table, records: DataFrame) -> None:
        excluded_files = files.filter(F.col("verdict") != OK).select("file_name")
        if table.exists():
            excluded_files = excluded_files.union(
                table.read().select("source_file")
            ).distinct()
        table.append(exclude_records_from_files(records, excluded_files))

    run_concurrently(
        spark,
        [
            partial(append_new_records, table, records)
            for table, records in zip(bronze.values(), parsed_feeds)
        ],
    )


def _upsert_delivered_rows(
    lake: Lake, feed: str, delivered_rows: DataFrame
) -> DataFrame:
    """Upsert delivered rows into the feed's base rows, or append them if the feed has no key.

    Delivered rows are deduplicated by key, keeping the latest by collection time, source file and line number.
    """
    columns = TRACE_SCHEMAS[feed].names
    key = _KEYS[feed]
    base_rows = lake.read(feed)
    if key:
        newest_first = [
            F.desc(name) for name in ("collected_at", "source_file", "line_number")
        ]
        delivered_rows = top_k_per_group(
            delivered_rows, key, newest_first, 1, "precedence"
        )
        base_rows = base_rows.join(delivered_rows, key, "left_anti")
    return base_rows.select(*columns).union(delivered_rows.select(*columns))


def _affected_days(instances: DataFrame, new_rows: dict[str, DataFrame]) -> set[int]:
    """Return the days spanned by new instances and by instances with a new task or sensor reading."""

    def get_day_ranges(df: DataFrame, key: list[str]) -> DataFrame:
        first_day = DAILY.first(F.col("start_time")).alias("first")
        last_day = DAILY.last(F.col("end_time")).alias("last")
        return completed(df).select(*key, first_day, last_day).distinct()

    affected_ranges = get_day_ranges(new_rows["trace_instances"], [])
    for feed, key in _KEYS.items():
        if key:
            affected_ranges = affected_ranges.union(
                get_day_ranges(instances, key)
                .join(new_rows[feed], key, "left_semi")
                .select("first", "last")
            )
    return collect_distinct_days(
        affected_ranges.distinct().select(
            explode_range(F.col("first"), F.col("last")).alias("day")
        ),
        "day",
    )


def delivery_to_gold(
    spark: SparkSession, folder: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Append a delivery's tasks, instances and sensor readings to Bronze, and rebuild the affected usage partitions.

    The first run builds the fact from the base trace in ``folder``. Each valid file is then appended once to
    ``delivered_<feed>``; rejected files are logged, and with ``strict`` raise ``DeliveryError``. Late-arriving tasks
    and readings update earlier instances. The fact keeps a checkpoint of the applied Bronze writes, so the next run
    resumes an interrupted one. Returns the fact's totals per day and GPU type, alongside the initial allocation.
    """
    lake = Lake(spark, folder)
    target_lake = output_lake(spark, out, "gold")
    usage = usage_table(target_lake)
    bronze = {feed: target_lake.table(f"delivered_{feed}") for feed in _KEYS}
    with work_scope(spark):
        if not usage.exists():
            publish_usage(
                target_lake,
                lake,
                usage.stage(
                    hourly_usage_fact(lake.tasks, lake.instances, lake.sensors)
                ),
            )
        if not target_lake.has(_FIRST_TOTALS):
            target_lake.store(_FIRST_TOTALS, daily_totals(usage.read()))
        _append_to_bronze(folder, target_lake, bronze, strict)

        applied_offsets = json.loads(usage.contents().label or "{}")
        bronze_contents = {feed: table.contents() for feed, table in bronze.items()}
        new_rows = {
            feed: bronze[feed].rows_of(
                replace(
                    contents, folders=contents.folders[applied_offsets.get(feed, 0) :]
                )
            )
            for feed, contents in bronze_contents.items()
        }
        tasks, instances, sensors = (
            _upsert_delivered_rows(lake, feed, table.read())
            for feed, table in bronze.items()
        )
        if days := _affected_days(instances, new_rows):
            clipped_instances = clip_to_range(
                instances, min(days) * DAY, (max(days) + 1) * DAY
            )
            fact = hourly_usage_fact(tasks, clipped_instances, sensors).filter(
                F.col("day_index").isin(sorted(days))
            )
            checkpoint = json.dumps(
                {
                    feed: len(contents.folders)
                    for feed, contents in bronze_contents.items()
                }
            )
            publish_usage(target_lake, lake, usage.stage(fact, checkpoint), days)

    join_keys = ["day_index", "gpu_type"]
    initial_totals = target_lake.read(_FIRST_TOTALS).select(
        *join_keys, F.col("allocated_gpu_hours").alias("previous_gpu_hours")
    )
    totals = daily_totals(usage.read(), F.count("*").alias("n_rows")).join(
        initial_totals, join_keys, "left"
    )
    return totals.withColumn("previous_gpu_hours", coalesce_zero("previous_gpu_hours"))
