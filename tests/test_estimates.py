"""Tests that exact quantiles match NumPy and approximations stay within their error bounds."""

import numpy as np
import pytest

from fleetledger.operators.profile import approx_sensor_coverage
from fleetledger.operators.quantiles import exact_quantiles
from fleetledger.operators.summaries import create_small_df
from fleetledger.plans import profile
from tests.clusters import sensor
from tests.support import LARGE_DATA_CONF, assert_rows, read_rows, settings, write_lake


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_exact_quantiles_match_numpy(spark, size):
    rng = np.random.default_rng(0)
    groups = {
        "huge": rng.normal(size=6_000).tolist(),
        "mostly_zero": [0.0] * 700 + [-0.0] * 200 + rng.uniform(size=101).tolist(),
        "pair": [1.0, 4.0],
        None: [7.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no_values", None)]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    with settings(spark, size):
        actual_df = exact_quantiles(
            create_small_df(spark, rows, "key string, x double"),
            ["key"],
            "x",
            quantiles,
        )
        expected = [
            (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ]
        assert_rows(actual_df, expected)


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_median_rounds_half_up(spark, tmp_path, size):
    lake_dir = write_lake(
        tmp_path, trace_sensors=[sensor("j", "a", 1.07), sensor("j", "b", 3.12)]
    )
    with settings(spark, size):
        assert profile.utilization_distribution(spark, lake_dir).first().p50 == 2.10


@pytest.mark.parametrize("data", ["large_sample", "unruly", "empty"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, data):
    lake_dir = request.getfixturevalue(data)
    sensors = [
        row
        for row in read_rows(lake_dir, "trace_sensors")
        if row["gpu_wrk_util"] is not None
    ]
    role_stats = profile.approx_utilization_quantiles(spark, lake_dir).collect()
    assert sum(stats.n for stats in role_stats) == len(sensors)
    for stats in role_stats:
        readings = np.array(
            [
                row["gpu_wrk_util"]
                for row in sensors
                if row["task_name"] == stats.task_name
            ]
        )
        assert (
            stats.n == len(readings)
            and readings.min() <= stats.p50 <= stats.p90 <= stats.p99 <= readings.max()
        )
        for q, estimate in [(0.5, stats.p50), (0.9, stats.p90), (0.99, stats.p99)]:
            assert (readings < estimate).sum() <= (q + 0.01) * stats.n + 1
            assert (readings <= estimate).sum() >= (q - 0.01) * stats.n - 1


@pytest.mark.parametrize("data", ["large_sample", "unruly", "empty"])
def test_approx_distinct_key_counts_are_within_five_percent(spark, request, data):
    lake_dir = request.getfixturevalue(data)
    source_rows = {
        "instance_keys": read_rows(lake_dir, "trace_instances"),
        "sensor_keys": read_rows(lake_dir, "trace_sensors"),
    }
    role_stats = profile.approx_sensor_coverage(spark, lake_dir).collect()
    assert sum(stats.instance_rows for stats in role_stats) == len(
        source_rows["instance_keys"]
    )
    for stats in role_stats:
        for column, rows in source_rows.items():
            keyed_rows = [
                row
                for row in rows
                if row["task_name"] == stats.task_name
                and row["worker_name"] is not None
            ]
            exact_count = len(
                {(row["job_name"], row["worker_name"]) for row in keyed_rows}
            )
            assert abs(stats[column] - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_approx_distinct_key_counts_ignore_duplicates_and_row_order(spark):
    def estimate_key_count(ids_df) -> int:
        keys_df = ids_df.selectExpr(
            "'j' AS job_name", "'worker' AS task_name", "string(id) AS worker_name"
        )
        return approx_sensor_coverage(keys_df, keys_df).first().instance_keys

    asc_df = spark.range(0, 50_000, 1, 1)
    desc_df = spark.range(49_999, -1, -1, 1)
    assert (
        estimate_key_count(asc_df)
        == estimate_key_count(desc_df)
        == estimate_key_count(asc_df.union(desc_df))
    )
