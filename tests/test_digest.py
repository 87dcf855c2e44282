"""Tests for the trace digest: shuffle count, skew handling, and null/duplicate join keys. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from fleetledger.operators import digest
from fleetledger.operators.digest import trace_digest
from fleetledger.operators.joins import FineHotKeySampler
from fleetledger.operators.quality import observe_trace
from fleetledger.sources.lake import Lake
from tests.clusters import HOUR, instance, sensor, task
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    physical_plan,
    settings,
    write_lake,
)

JOIN_STRATEGY_CONFS = {
    "broadcast": {},
    "shuffled": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "split_and_broadcast": {"spark.fleetledger.hotKeyRows": "3"},
    "split_and_shuffled": LARGE_DATA_CONF,
}
HERE = dict(inst_id="i", machine="m1")
THERE = dict(inst_id="i", machine="m2")


@pytest.fixture(params=JOIN_STRATEGY_CONFS)
def any_size(spark, request):
    with settings(spark, JOIN_STRATEGY_CONFS[request.param]):
        yield


def build_trace_digest(spark, lake_dir: str, include_placement: bool = True):
    lake = Lake(spark, lake_dir)
    return trace_digest(lake.tasks, lake.instances, lake.sensors, include_placement)


@pytest.mark.parametrize("size", ["shuffled", "split_and_shuffled"])
def test_trace_and_requests_are_each_shuffled_once(spark, unruly, size):
    with settings(spark, JOIN_STRATEGY_CONFS[size]):
        plan = physical_plan(build_trace_digest(spark, unruly))
    assert len(re.findall(r"Exchange hashpartitioning\(job_name", plan)) == 2
    assert "Broadcast" not in plan


def test_null_join_keys_and_placements_do_not_match(spark, tmp_path, any_size):
    lake_dir = write_lake(
        tmp_path,
        trace_tasks=[task("a"), task(None)],
        trace_instances=[
            instance("a", "w", 0, 10),
            instance("a", None, 0, 20, **HERE),
            instance(None, "w", 0, 40),
        ],
        trace_sensors=[
            sensor("a", "w", 50),
            sensor("a", None, 50, **HERE),
            sensor(None, "w", 50),
        ],
    )
    columns = [
        "requested",
        "has_sensor",
        "n",
        "n_same_place",
        "instance_keys",
        "sensor_keys",
        "used_completed",
    ]
    assert_rows(
        build_trace_digest(spark, lake_dir).select(columns),
        [
            (True, True, 1, None, 1, 2, 500.0),
            (True, False, 1, None, 0, None, None),
            (False, False, 1, None, 1, None, None),
            (False, True, None, None, 0, 1, None),
        ],
    )


@pytest.mark.parametrize("places", [True, False])
def test_duplicate_instances_readings_and_requests_fan_out(
    spark, tmp_path, any_size, places
):
    roles = ["instance", "reading", "request"]
    lake_dir = write_lake(
        tmp_path,
        trace_tasks=[task("a", role) for role in [*roles, "request"]],
        trace_instances=[
            instance("a", "w", 0, 10, role, **HERE) for role in [*roles, "instance"]
        ]
        + [instance("a", "w", 4, None, "instance", **THERE)],
        trace_sensors=[
            sensor("a", "w", 50, role, **HERE) for role in [*roles, "reading"]
        ],
    )
    digest_df = build_trace_digest(spark, lake_dir, places)
    count_cols = ["instance_keys", "sensor_keys", *(["n_same_place"] if places else [])]
    assert_rows(
        digest_df.select(
            "task_name", "n", "allocated_completed", "used_clipped", *count_cols
        ),
        [
            ("instance", 3, 2_000.0, 300.0, *((1, 1, 2) if places else (1, 1))),
            ("reading", 2, 2_000.0, None, *((1, 1, 2) if places else (2, 2))),
            ("request", 4, 4_000.0, None, *((2, 2, 4) if places else (4, 4))),
        ],
    )


def test_observe_trace_prunes_task_columns_and_counts_anomalous_rows(
    spark, tmp_path, any_size
):
    lake_dir = write_lake(
        tmp_path,
        machine_specs=[dict(machine="m1", cap_gpu=8)],
        trace_tasks=[task("a", status="Failed"), task("a", "ps", 50, None)],
        trace_instances=[instance("a", worker, 0, HOUR) for worker in ("w", "w", None)]
        + [instance("a", "w", 0, HOUR, "ps"), instance("no_task", "w", 0, None)],
        trace_sensors=[sensor("a", "w", 75), sensor("a", "w", 75, "ps")],
    )
    lake = Lake(spark, lake_dir)
    metrics_df = observe_trace(lake.tasks, lake.instances, lake.sensors, lake.machines)
    assert_rows(metrics_df, [(20.0, 100 / 3, 100 / 3, 3.5, 1.0, 3.5 / 8)])
    assert not re.search("gpu_type#|status#", physical_plan(metrics_df))


def test_empty_trace_returns_empty_digest(spark, empty):
    assert_rows(build_trace_digest(spark, empty), [])


@pytest.mark.parametrize(
    "worker, monitored, keys",
    [("concat('w', id)", 1, 24_000), ("'w0'", 8_000, 16_001), ("null", 0, 16_000)],
    ids=["giant_task", "repeated_worker", "unnamed_workers"],
)
def test_skewed_task_is_spread_across_partitions(
    spark, tmp_path, monkeypatch, worker, monitored, keys
):
    lake = Lake(
        spark,
        write_lake(
            tmp_path, trace_tasks=[task("hot")], trace_sensors=[sensor("hot", "w0", 50)]
        ),
    )
    instances_df = spark.range(0, 24_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 'hot', concat('j', id)) AS job_name",
        "'worker' AS task_name",
        f"if(id % 3 = 0, {worker}, 'w') AS worker_name",
        "0D AS start_time",
        "10D AS end_time",
    )
    partition_sizes = []
    match_readings = digest._match_readings

    def match_readings_spy(df, partition_key, *args):
        partition_sizes.extend(
            row[1]
            for row in df.repartition(*partition_key)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return match_readings(df, partition_key, *args)

    monkeypatch.setattr(digest, "_match_readings", match_readings_spy)
    with settings(
        spark,
        JOIN_STRATEGY_CONFS["shuffled"]
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        totals_df = trace_digest(lake.tasks, instances_df, lake.sensors).selectExpr(
            "sum(n)",
            "sum(if(has_sensor, coalesce(n, 0), 0))",
            "sum(instance_keys)",
            "sum(sensor_keys)",
        )
        assert_rows(totals_df, [(24_000, monitored, keys, 1)])
    assert max(partition_sizes) < 24_000 / 4


def test_hot_key_salt_buckets_are_much_smaller_than_a_partition(spark):
    df = spark.range(240_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    salt_count = FineHotKeySampler(df, ["key"], greatest="id").salts(["key"])
    hot_key_salts, normal_key_salts = (
        row[0] for row in df.filter("id < 2").orderBy("id").select(salt_count).collect()
    )
    assert normal_key_salts == 1 and 120_000 / hot_key_salts < 240_000 / 8 / 20
