"""Tests for incremental updates to the usage fact table. The test records are synthetic."""

from operator import itemgetter

import pytest

from fleetledger.plans import gold, gold_sql
from fleetledger.plans.incremental import delivery_to_gold
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import INSTANCE_KEY, TASK_KEY, TRACE_SCHEMAS
from tests.clusters import DAY, HOUR, instance, task
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_rows,
    landed,
    read_rows,
    fail_before_publishing,
    write_lake,
)
from tests.test_ingest import parse_valid_files

TRACE = dict(
    trace_tasks=[task("kept"), task("resized"), task("cancelled")],
    trace_instances=[
        instance(job, "w", day * DAY, day * DAY + HOUR)
        for day, job in enumerate(["kept", "resized", "cancelled", "late"])
    ],
)
FILES = [
    landed(
        "a.csv",
        "trace_tasks",
        "resized,worker,1,,,,,,300,FAST\ncancelled,worker,1,,,,,,0,FAST",
        "2024-03-08",
    ),
    landed(
        "b.csv",
        "trace_tasks",
        "resized,worker,1,,,,,,500,FAST\nresized,worker,1,,,,,,200,FAST",
        "2024-03-08",
    ),
    landed(
        "c.csv",
        "trace_tasks",
        "resized,worker,1,,,,,,900,FAST\nlate,worker,1,,,,,,100,SLOW",
    ),
    landed(
        "d.csv",
        "trace_instances",
        f"late,worker,,w,,,{3 * DAY},{3 * DAY + HOUR},\n" * 2,
    ),
    landed("e.csv", "trace_sensors", "resized,worker,w,,,,,50,,,,,,,,"),
    landed("malformed.csv", "trace_tasks", "kept,worker,1,,,,,,800,FAST\ntoo,short"),
]
EXPECTED = [
    (0, "FAST", 1, 1.0, 0.0, 0.0, 1.0),
    (1, "FAST", 1, 2.0, 2.0, 0.5, 1.0),
    (3, "SLOW", 1, 3.0, 0.0, 0.0, 0.0),
]


def test_incremental_load_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch, caplog
):
    out_dir = str(tmp_path / "gold")
    partial_dir, full_dir = (
        write_lake(tmp_path / f"in{n}", **TRACE, landed_files=FILES[:n]) for n in (2, 6)
    )
    delivery_to_gold(spark, partial_dir, out_dir)
    usage = gold.usage_table(Lake(spark, out_dir))
    unchanged_dirs = usage.contents().only([0]).folders
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_before_publishing(patch, "fct_gpu_usage_hourly")
        delivery_to_gold(spark, full_dir, out_dir)
    assert_rows(delivery_to_gold(spark, full_dir, out_dir), EXPECTED)
    assert (
        usage.contents().only([0]).folders == unchanged_dirs
        and "malformed.csv (malformed)" in caplog.text
    )

    version = usage.version()
    assert_rows(delivery_to_gold(spark, full_dir, out_dir), EXPECTED)
    assert (
        usage.version() == version
        and Lake(spark, out_dir).read("delivered_trace_tasks").count() == 6
    )


def test_incremental_load_matches_full_recompute(spark, sample, tmp_path):
    files = sorted(
        read_rows(sample, "landed_files"), key=itemgetter("collected_at", "file_name")
    )
    merged_tables = {}
    for feed, key in [
        ("trace_tasks", TASK_KEY),
        ("trace_instances", None),
        ("trace_sensors", INSTANCE_KEY),
    ]:
        new_records = [
            record
            for _, records in parse_valid_files(files, feed)
            for record in records
        ]
        rows = read_rows(sample, feed) + [
            dict(zip(TRACE_SCHEMAS[feed].names, record)) for record in new_records
        ]
        merged_tables[feed] = (
            list({itemgetter(*key)(row): row for row in rows}.values()) if key else rows
        )
    totals_sql = f"""
        SELECT day_index, gpu_type, count(*) AS n_rows, sum(allocated_gpu_hours) AS allocated_gpu_hours,
            coalesce(sum(used_gpu_hours), 0) AS used_gpu_hours
        FROM ({gold_sql.FCT_GPU_USAGE_HOURLY}) GROUP BY ALL
    """
    actual_df = delivery_to_gold(spark, sample).drop(
        "monitored_gpu_hours", "previous_gpu_hours"
    )
    assert_matches_sql(actual_df, write_lake(tmp_path, **merged_tables), totals_sql)


def test_empty_delivery_and_trace_return_no_rows(spark, empty):
    assert delivery_to_gold(spark, empty).collect() == []
