"""Ingestion of delivered files into typed Bronze tables, and standardization into Silver."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.errors import DeliveryError, QualityGateError
from fleetledger.functions.clock import TRACE_ORIGIN
from fleetledger.functions.measures import coalesce_zero, total
from fleetledger.operators.dimensions import enrich_instances, standardize
from fleetledger.operators.profile import table_row_counts
from fleetledger.operators.summaries import create_small_df, sum_by, union_all
from fleetledger.plans.context import output_lake
from fleetledger.session import materialize, run_concurrently, work_scope
from fleetledger.sources.delivery import OK, load_delivery
from fleetledger.sources.folders import Folder
from fleetledger.sources.lake import Lake
from fleetledger.sources.trace_csv import (
    MALFORMED,
    NULL_CELLS,
    VALIDATION_COLUMNS,
    TRACE_FEEDS,
    add_parse_results_to_audit,
    find_malformed_lines,
    read_feed,
    read_trace_csv,
    exclude_records_from_files,
)

log = logging.getLogger(__name__)

FILE_VERDICTS = "file_verdicts"
BYTES_PER_MB = 1e6


def verify_landed_files(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Audit a delivery against its manifest: each file must be present, non-empty and match its checksum.

    With ``strict``, every rejected file is logged, then ``DeliveryError`` is raised with the full audit results.
    """
    files = load_delivery(spark, folder).audit().drop("collected_at")
    if strict and (rejection_summary := report_rejections(files := materialize(files))):
        raise DeliveryError(rejection_summary, files)
    return files


def delivery_passed(audited_files: DataFrame) -> bool:
    """Return whether every file passed the ``verify_landed_files`` audit."""
    return audited_files.filter(F.col("verdict") != OK).isEmpty()


def report_rejections(files: DataFrame) -> str | None:
    """Log an error for every rejected file, with no limit, and return a one-line summary (None if all passed)."""
    rejected_count, first_file_name = 0, None
    for file in (
        files.filter(F.col("verdict") != OK)
        .select("file_name", "verdict")
        .toLocalIterator()
    ):
        log.error("rejected %s (%s)", file.file_name, file.verdict)
        rejected_count = rejected_count + 1
        first_file_name = min(first_file_name or file.file_name, file.file_name)
    return (
        f"{rejected_count} rejected files, beginning with {first_file_name}; each one is logged"
        if rejected_count
        else None
    )


def malformed_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of delivered trace files that fail strict parsing, with the failure reason."""
    return find_malformed_lines(load_delivery(spark, folder))


def _finished_feeds(bronze: Lake) -> set[str]:
    """Return the feeds whose table was published by the load that last validated their files.

    Excludes tables left partially written by an interrupted load, or not reached by a forced reload.
    """
    if not bronze.has(FILE_VERDICTS):
        return set()
    loads = bronze.read(FILE_VERDICTS).select("feed", "load_id").distinct().collect()
    tables = {feed: bronze.table(feed) for feed, _ in loads}
    return {
        feed
        for feed, load_id in loads
        if tables[feed].exists() and tables[feed].contents().label == load_id
    }


def _load_feeds(
    folder: str, bronze: Lake, feeds: Sequence[str], force: bool, strict: bool
) -> list[str]:
    """Validate and load each pending feed, and return the requested feeds that have files.

    Each feed is parsed once into a staged write, which is then validated. The staged data is published without
    a rewrite unless records from a malformed file must be removed.
    """
    spark = bronze.spark
    audit_table = bronze.table(FILE_VERDICTS)
    load_id = uuid.uuid4().hex
    delivery, loaded_feeds = load_delivery(spark, folder), (
        set() if force else _finished_feeds(bronze)
    )
    tables = {feed: bronze.table(feed) for feed in feeds if feed not in loaded_feeds}
    staged = {}
    if tables:
        with work_scope(spark):
            delivery = delivery.hashed_once(tables)

            def stage_feed(feed: str) -> DataFrame:
                staged[feed] = tables[feed].stage(read_feed(delivery, feed), load_id)
                return tables[feed].rows_of(staged[feed])

            audit_results = add_parse_results_to_audit(
                delivery.audit(),
                run_concurrently(spark, [partial(stage_feed, feed) for feed in tables]),
            )
            retained_results = (
                [audit_table.read().filter(~F.col("feed").isin(*tables))]
                if audit_table.exists()
                else []
            )
            audit_table.replace(
                union_all(
                    [
                        audit_results.withColumn("load_id", F.lit(load_id)),
                        *retained_results,
                    ]
                )
            )

    files = audit_table.read().filter(F.col("feed").isin(list(feeds)))
    is_malformed = F.col("verdict") == MALFORMED
    feed_status = files.groupBy("feed").agg(F.bool_or(is_malformed))
    malformed_by_feed, rejection_summary = run_concurrently(
        spark, [lambda: dict(feed_status.collect()), partial(report_rejections, files)]
    )
    error_messages = (
        [f"{rejection_summary} and stored in {audit_table.folder.path}"]
        if rejection_summary
        else []
    )
    if missing_feeds := [feed for feed in feeds if feed not in malformed_by_feed]:
        error_messages.append(f"feeds without files: {', '.join(missing_feeds)}")
        log.error(error_messages[-1])

    def publish_feed(feed: str) -> None:
        table = tables[feed]
        records = tables[feed].rows_of(staged[feed])
        if malformed_by_feed[feed]:
            table.replace(
                exclude_records_from_files(records, files.filter(is_malformed)), load_id
            )
        else:
            table.publish(
                replace(
                    staged[feed], schema=records.drop(*VALIDATION_COLUMNS).schema.json()
                )
            )

    should_abort = strict and error_messages
    run_concurrently(
        spark,
        [
            partial(publish_feed, feed)
            for feed in tables
            if feed in malformed_by_feed and not should_abort
        ],
    )
    for feed, table in tables.items():
        table.discard(staged[feed])
    if should_abort:
        raise DeliveryError("; ".join(error_messages), files)
    return list(malformed_by_feed)


def bronze_ingest(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Convert the CSV trace feeds of a delivery into zstd Parquet tables, and report row counts and sizes per feed.

    Each file is loaded in full or rejected, with its status recorded in ``file_verdicts``. Rejected files and
    missing feeds are logged as errors; with ``strict`` they raise ``DeliveryError`` and nothing is loaded.
    Tables that are already loaded are skipped unless ``force`` is set.
    """
    bronze = output_lake(spark, out, "bronze")
    return _ingest_stats(
        bronze, _load_feeds(folder, bronze, TRACE_FEEDS, force, strict)
    )


def _ingest_stats(bronze: Lake, feeds: Sequence[str]) -> DataFrame:
    """Return file counts, row counts and sizes per feed. Rows are counted in the stored tables, not the input."""
    is_loaded = F.col("verdict") == OK
    files = bronze.read(FILE_VERDICTS).groupBy("feed")
    partial_stats = [
        files.agg(
            F.count_if(is_loaded).alias("files_loaded"),
            F.count_if(~is_loaded).alias("files_rejected"),
            F.lit(0).alias("n_rows"),
            F.sum(F.when(is_loaded, F.col(NULL_CELLS)).otherwise(0)).alias(NULL_CELLS),
            (total(F.when(is_loaded, F.col("size_bytes"))) / BYTES_PER_MB).alias(
                "csv_mb"
            ),
            F.lit(0.0).alias("parquet_mb"),
        )
    ]
    for feed in feeds:
        table = bronze.table(feed)
        table_stats = table.read().agg(
            F.lit(feed).alias("feed"),
            F.count("*").alias("n_rows"),
            F.lit(table.stored_bytes() / BYTES_PER_MB).alias("parquet_mb"),
        )
        partial_stats.append(table_stats)
    stats = sum_by(union_all(partial_stats), measures=partial_stats[0].columns[1:])
    return stats.withColumn(
        "size_ratio", coalesce_zero(F.try_divide("parquet_mb", "csv_mb"))
    )


def bronze_task_rows(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load only the task feed, as ``bronze_ingest`` would, and return its rows with their source file."""
    bronze = output_lake(spark, out, "bronze")
    if _load_feeds(folder, bronze, ["trace_tasks"], force, strict):
        return bronze.table("trace_tasks").read()
    return read_feed(load_delivery(spark, folder), "trace_tasks").drop(
        *VALIDATION_COLUMNS
    )


def convert_csv_tables(
    spark: SparkSession, folder: str, out: str, force: bool = False
) -> DataFrame:
    """Convert a trusted export (one ``<table>.csv`` per trace table, no manifest) to Bronze in a single pass.

    Parsing is as strict as in ``bronze_ingest``, but a malformed line fails the table load instead of rejecting the
    file. A missing CSV is an error even if its table exists. Existing tables are skipped unless ``force`` is set.
    """
    raw_folder = Folder(spark, folder)
    bronze = Lake(spark, out)
    if missing_files := [
        f"{feed}.csv" for feed in TRACE_FEEDS if not raw_folder.has(f"{feed}.csv")
    ]:
        raise DeliveryError(f"{raw_folder.path} lacks {', '.join(missing_files)}")
    csv_bytes = {feed: raw_folder.size(f"{feed}.csv") for feed in TRACE_FEEDS}

    def convert_feed(feed: str) -> tuple:
        table = bronze.table(feed)
        if force or not table.exists():
            try:
                table.replace(read_trace_csv(spark, feed, raw_folder / f"{feed}.csv"))
            except SparkRuntimeException as error:
                if error.getCondition() != "USER_RAISED_EXCEPTION":
                    raise
                raise DeliveryError(
                    error.getMessageParameters()["errorMessage"]
                ) from error
        csv_mb = csv_bytes[feed] / BYTES_PER_MB
        parquet_mb = table.stored_bytes() / BYTES_PER_MB
        return (
            feed,
            table.read().count(),
            csv_mb,
            parquet_mb,
            parquet_mb / csv_mb if csv_mb else 0.0,
        )

    stats = run_concurrently(
        spark,
        [
            partial(convert_feed, feed)
            for feed in sorted(csv_bytes, key=csv_bytes.get, reverse=True)
        ],
    )
    return create_small_df(
        spark,
        stats,
        "feed string, n_rows long, csv_mb double, parquet_mb double, size_ratio double",
    )


def silver_standardize(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    origin: datetime = TRACE_ORIGIN,
) -> DataFrame:
    """Write the seven trace tables to Silver with device units, integer counts and timestamps based on ``origin``.

    No table is published unless all row counts match Bronze. Returns every instance joined with its resource
    request and sensor reading.
    """
    bronze = Lake(spark, folder).trace()
    silver = output_lake(spark, out, "silver")
    tables = {name: silver.table(name) for name in bronze}
    writes = [
        partial(tables[name].stage, standardize(df, origin))
        for name, df in bronze.items()
    ]
    staged = dict(zip(bronze, run_concurrently(spark, writes)))

    staged_dfs = {
        name: tables[name].rows_of(contents) for name, contents in staged.items()
    }
    bronze_counts, silver_counts = map(
        dict,
        run_concurrently(
            spark, [table_row_counts(layer).collect for layer in (bronze, staged_dfs)]
        ),
    )
    if bronze_counts != silver_counts:
        raise QualityGateError(
            f"standardizing changed the row counts from {bronze_counts} to {silver_counts}"
        )
    for name, contents in staged.items():
        tables[name].publish(contents)
    return enrich_instances(
        staged_dfs["trace_tasks"],
        staged_dfs["trace_instances"],
        staged_dfs["trace_sensors"],
    )
