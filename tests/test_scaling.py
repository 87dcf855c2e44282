"""Scalability tests for data skew handling, scan pruning and broadcast limits."""

import math
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleetledger.operators.joins import (
    HotKeySampler,
    lookup_join,
    prefilter_lookup,
    wide_lookup_join,
)
from fleetledger.operators.usage import hourly_usage_fact
from fleetledger.plans import cost, gold, gold_sql, incremental, profile, quality, waste
from fleetledger.session import fits_broadcast_threshold, materialize
from fleetledger.sources.lake import Lake
from fleetledger.sources.tables import Table
from tests.clusters import DAY, HOUR, instance, task
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    parse_utc,
    landed,
    physical_plan,
    rows_of,
    settings,
    write_lake,
)

HOURS_PER_TASK = 500


@pytest.mark.parametrize("hot_key", [7, None])
def test_identical_hot_key_rows_are_distributed_across_partitions(spark, hot_key):
    join_key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    skewed_df = spark.range(0, 24_000, numPartitions=64).select(join_key)
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    with settings(spark, LARGE_DATA_CONF):
        salted_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
        unsalted_df = skewed_df.join(lookup_df, "key", "left")
        max_partition_rows = [
            max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())
            for df in (salted_df, unsalted_df)
        ]
        assert_rows(salted_df, rows_of(unsalted_df))
    assert max_partition_rows[0] < 24_000 / 5 < 24_000 / 3 < max_partition_rows[1]


def test_all_keys_above_hot_key_threshold_are_salted(spark):
    skewed_df = spark.range(1_500 * 4 + 100).select(
        F.when(F.col("id") < 6_000, F.col("id") % 1_500)
        .otherwise(F.col("id"))
        .alias("key")
    )
    with settings(
        spark,
        {"spark.fleetledger.hotKeyRows": "3", "spark.sql.shuffle.partitions": "1000"},
    ):
        salt_count = HotKeySampler(skewed_df, ["key"]).salts(["key"])
    assert skewed_df.filter(salt_count > 1).count() == 6_000


@pytest.mark.parametrize(
    "job",
    [
        partial(quality.quality_gate, as_of=parse_utc("2024-03-07")),
        profile.profile_report,
    ],
    ids=["gate", "profile"],
)
def test_multi_metric_jobs_scan_instances_at_most_twice(
    spark, unruly, monkeypatch, job
):
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(physical_plan(df)) or original_collect(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        job(spark, unruly)
    assert (
        1
        <= len(re.findall(r"FileScan .*/trace_instances\.parquet", "\n".join(plans)))
        <= 2
    )


def test_tables_are_not_broadcast_unless_known_to_be_small(spark, sample):
    with settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in physical_plan(cost.top_wasteful_jobs(spark, sample))


@pytest.mark.parametrize("hot_key_rows", ["3", "1000"], ids=["salted", "plain"])
def test_wide_lookup_is_not_broadcast_despite_small_file_size(spark, hot_key_rows):
    lookup_df = materialize(
        spark.range(2_000).withColumn("tag", F.repeat(F.lit("x"), 10_000))
    )
    left_df = spark.range(30).select((F.col("id") % 2).alias("id"))
    assert fits_broadcast_threshold(lookup_df)
    with settings(spark, {"spark.fleetledger.hotKeyRows": hot_key_rows}):
        joined_df = wide_lookup_join(left_df, lookup_df, ["id"]).select(
            "id", F.length("tag")
        )
        assert_rows(joined_df, [(0, 10_000), (1, 10_000)] * 15)
    assert "Broadcast" not in physical_plan(joined_df)


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(cost.top_wasteful_jobs(spark, sample)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(waste.waste_by_role(spark, sample))
    scanned_columns = {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "job_name",
        "task_name",
        "worker_name",
        "start_time",
        "end_time",
        "plan_gpu",
        "gpu_wrk_util",
    }
    assert "GreaterThan(plan_gpu,0.0)" in plan and "IsNotNull(end_time)" in plan


def test_large_lookup_is_prefiltered_only_for_small_batches(spark):
    large_df = spark.range(10_000_000)
    small_df = spark.range(5, 8)
    assert_rows(prefilter_lookup(large_df, small_df), [(5,), (6,), (7,)])
    assert prefilter_lookup(large_df, large_df) is large_df


@pytest.fixture
def long_runs(tmp_path) -> str:
    """Write 400 two-day runs (small on disk, but 19,200 hourly rows) and a synthetic delivery duplicating one run."""
    return write_lake(
        tmp_path,
        machine_specs=[dict(machine="m", cap_gpu=400)],
        trace_jobs=[dict(job_name="long")],
        trace_tasks=[task("long")],
        trace_instances=[instance("long", f"w{n}", 0, 2 * DAY) for n in range(400)],
        landed_files=[
            landed("again.csv", "trace_instances", f"long,worker,,w0,,,0,{2 * DAY},")
        ],
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def fullest_tasks(spark, monkeypatch, request):
    """Record the row count of the largest Spark partition in each write of the hourly usage fact."""
    max_partition_rows = []
    original_stage = Table.stage

    def record_and_stage(table, rows, label=None):
        if table.folder.path.endswith("/fct_gpu_usage_hourly"):
            max_partition_rows.append(
                max(
                    row[1]
                    for row in rows.groupBy(F.spark_partition_id()).count().collect()
                )
            )
        return original_stage(table, rows, label)

    monkeypatch.setattr(Table, "stage", record_and_stage)
    spark_conf = {
        "spark.fleetledger.splitRowsPerTask": str(HOURS_PER_TASK),
        "spark.sql.autoBroadcastJoinThreshold": request.param,
    }
    with settings(spark, spark_conf):
        yield max_partition_rows


def test_delivery_bounds_partition_size_in_both_fact_builds(
    spark, long_runs, fullest_tasks
):
    totals_df = incremental.delivery_to_gold(spark, long_runs)
    assert_rows(
        totals_df,
        [(day, "FAST", 400 * 24, 401 * 24.0, 0.0, 0.0, 400 * 24.0) for day in (0, 1)],
    )
    assert len(fullest_tasks) == 2 and max(fullest_tasks) < 3 * HOURS_PER_TASK


def test_usage_fact_ignores_unbounded_instances_without_gpus(spark, tmp_path):
    unbounded_instances = [
        instance("no_task", "w", 0, end) for end in (1e300, math.inf, math.nan)
    ]
    input_dir = write_lake(
        tmp_path,
        trace_tasks=[task("a")],
        trace_instances=[instance("a", "w", 0, HOUR), *unbounded_instances],
    )
    lake = Lake(spark, input_dir)
    fact_df = hourly_usage_fact(lake.tasks, lake.instances, lake.sensors)
    assert_rows(fact_df, [("a", "worker", "w", 0, 0, "FAST", 1.0, None, False, False)])


def test_usage_fact_repartitions_long_runs_by_duration(spark, long_runs, fullest_tasks):
    hourly_keys = [
        (f"w{n}", hour, hour // 24) for n in range(400) for hour in range(48)
    ]
    fact_df = gold.fct_gpu_usage_hourly(spark, long_runs)
    assert_rows(
        fact_df,
        [
            ("long", "worker", *key, "FAST", 1.0, None, False, False)
            for key in hourly_keys
        ],
    )
    assert len(fullest_tasks) == 1 and max(fullest_tasks) < 3 * HOURS_PER_TASK


def test_daily_publish_repartitions_long_runs_by_duration(
    spark, long_runs, fullest_tasks
):
    report_df = gold.gated_daily_publish(spark, long_runs)
    assert_rows(
        report_df, [(day, 400 * 24.0, 1.0, 0, True, 400 * 24.0, 0.0) for day in (0, 1)]
    )
    assert len(fullest_tasks) == 1 and max(fullest_tasks) < 3 * HOURS_PER_TASK


def test_repartitioned_usage_fact_matches_sql_on_edge_cases(spark, unruly):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.fleetledger.splitRowsPerTask": "100"}
    ):
        assert_matches_sql(
            gold.fct_gpu_usage_hourly(spark, unruly),
            unruly,
            gold_sql.FCT_GPU_USAGE_HOURLY,
        )


def test_repartition_is_skipped_when_hourly_rows_fit_one_task(spark, long_runs):
    lake = Lake(spark, long_runs)
    assert "REPARTITION" not in physical_plan(
        hourly_usage_fact(lake.tasks, lake.instances, lake.sensors)
    )


def test_usage_fact_write_bounds_rows_per_task_and_file_count(
    spark, long_runs, fullest_tasks
):
    fact_df = gold.fct_gpu_usage_hourly(spark, long_runs)
    writer_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)
    rows_per_writer = [
        row[1]
        for row in fact_df.select(writer_id.alias("writer"))
        .groupBy("writer")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_writer) == 400 * 48 and max(rows_per_writer) < 3 * HOURS_PER_TASK
    )
    assert len(fact_df.inputFiles()) <= len(rows_per_writer) + 1


def test_hourly_aggregation_bounds_partition_size_before_repartitioning_by_day(
    spark, long_runs, fullest_tasks, monkeypatch
):
    monkeypatch.setattr(
        "fleetledger.operators.usage._gathered_by_day", lambda fact, partitions: fact
    )
    gold.fct_gpu_usage_hourly(spark, long_runs)
    assert len(fullest_tasks) == 1 and max(fullest_tasks) < 3 * HOURS_PER_TASK
