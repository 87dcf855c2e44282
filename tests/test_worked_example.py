"""Tests against hand-calculated results for ``clusters.worked_example``."""

import pytest

from fleetledger.functions.clock import DAILY
from fleetledger.operators.fleet import fleet_utilization
from fleetledger.operators.usage import period_usage
from fleetledger.plans import (
    cost,
    forecasting,
    gold,
    ownership,
    profile,
    quality,
    waste,
)
from fleetledger.sources.lake import Lake
from tests.clusters import task
from tests.support import assert_rows, write_lake


def test_completed_runs_count_null_reading_as_full_waste(spark, worked):
    assert_rows(waste.waste_completed(spark, worked), [(4, 8.0, 2.0, 0.725)])


def test_clipping_uses_max_instance_end_time_and_keeps_zero_durations(spark, worked):
    assert_rows(waste.waste_clipped(spark, worked), [(6, 9.0, 2.0, 0.7333, 16.67)])


def test_gpu_type_without_readings_has_null_waste_ratio(spark, worked):
    expected = [
        ("SLOW", 1, 4.0, None),
        ("FAST", 2, 3.0, 0.267),
        ("<NULL>", 1, 1.0, 1.0),
    ]
    assert_rows(waste.waste_by_gpu_type(spark, worked), expected, ordered=True)


def test_over_request_rate_includes_unfinished_and_negative_duration_instances(
    spark, worked
):
    assert_rows(waste.over_request_rate(spark, worked), [(7, 1, 14.29)])


def test_duration_anomalies_and_sensor_coverage(spark, worked):
    assert_rows(profile.duration_anomalies(spark, worked), [(8, 1, 1)])
    assert_rows(profile.sensor_coverage(spark, worked), [(10, 9, 90.0)])


def test_run_ending_on_hour_boundary_is_excluded_from_next_hour(spark, worked):
    fast_demand_df = (
        forecasting.hourly_demand_series(spark, worked)
        .filter("gpu_type = 'FAST'")
        .select("hour_index", "y")
    )
    assert_rows(fast_demand_df, [(0, 1.5), (1, 1.5), (2, 0.0), (3, 0.0)])


def test_job_costs_include_unpriced_untagged_and_orphan_tasks(spark, worked):
    expected = [
        ("j1", "blue", 4.0, 2.2, 6_000.0, 1_600.0, 1.0),
        ("j2", "<NULL>", 4.0, 0.0, 4_000.0, 4_000.0, 0.0),
        ("j9", "<NULL>", 4.0, 0.0, 4_000.0, 0.0, 0.0),
    ]
    assert_rows(gold.fct_job_cost(spark, worked), expected)


def test_only_orphan_tasks_are_blocking(spark, worked):
    assert_rows(
        quality.orphan_records(spark, worked), [("task_without_job", "j9", 1, True)]
    )


def test_unfinished_notebook_is_not_counted_as_idle(spark, worked):
    assert_rows(
        cost.idle_gpu_savings(spark, worked), [("blue", "no_gpu_for_ps", 1, 1.0, 0.0)]
    )


def test_daily_fleet_utilization_uses_full_day_capacity(spark, worked):
    lake = Lake(spark, worked)
    usage_df = period_usage(lake.tasks, lake.instances, DAILY, lake.sensors)
    utilization_df = fleet_utilization(usage_df, lake.machines, lake.instances, DAILY)
    assert_rows(
        utilization_df,
        [("FAST", 0, 4.0, 3.0, 2.2, 2.2 / 96), ("SLOW", 0, 2.0, 8.0, 0.0, 0.0)],
    )


def test_single_node_breakeven_utilization(spark, worked):
    row = (
        ownership.breakeven_utilization(spark, worked)
        .filter("gpu_type = 'FAST'")
        .first()
    )
    utilization = 2.2 / (4 * 4)
    power_cost = 4 * 0.25 * 1.5 * (0.25 + 0.75 * utilization) * 8_760 * 100
    annual_tco = 2_000_000 + power_cost + 400_000 + 400_000 + 120_000 + 200_000
    assert (row.fleet_utilization, row.tco_krw) == pytest.approx(
        (utilization, annual_tco)
    )
    assert row.breakeven == pytest.approx(annual_tco / (2_000 * 8_760 * 4))
    assert row.verdict == "own"


def test_workload_class_depends_on_other_roles_in_job(spark, tmp_path):
    cases = [
        ("pair", "ps", 1, "distributed_training"),
        ("pair", "worker", 1, "distributed_training"),
        ("pair", "evaluator", 1, "auxiliary"),
        ("lone", "worker", 1, "other"),
        ("lone", "Worker", 8, "other"),
        ("solo", "tensorflow", 1, "single_training"),
        ("solo", "JupyterTask", None, "interactive"),
        ("mixed", "tensorflow", 1, "other"),
        ("mixed", "ps", None, "other"),
    ]
    input_dir = write_lake(
        tmp_path,
        trace_tasks=[task(job, role, inst_num=count) for job, role, count, _ in cases],
    )
    classified_df = waste.classify_workload(spark, input_dir).select(
        "job_name", "task_name", "workload_class"
    )
    assert_rows(
        classified_df, [(job, role, expected) for job, role, _, expected in cases]
    )
