"""Tests for backfills and pre-publish quality gates."""

import pytest
from pyspark.sql import functions as F

from fleetledger.errors import QualityGateError
from fleetledger.operators.quality import check_data_contract
from fleetledger.plans import cost, gold, ownership, quality, release
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import TRACE_SCHEMAS
from tests.clusters import DAY, PRICING, instance, sensor, task
from tests.support import (
    SimulatedJobFailure,
    assert_rows,
    parse_utc,
    fail_before_publishing,
    write_lake,
)


def write_cluster_lake(
    folder,
    runs: list[tuple],
    jobs: str = "ab",
    reading: float | None = None,
    capacity: int = 2,
) -> str:
    """Write a single-machine lake from (job, start day, end day, GPUs) runs. Only ``jobs`` appear in trace_jobs."""
    return write_lake(
        folder,
        trace_jobs=[dict(job_name=job) for job in jobs],
        trace_tasks=[task(job, plan_gpu=100 * gpus) for job, _, _, gpus in runs],
        trace_instances=[
            instance(job, "w", start_day * DAY, end_day * DAY)
            for job, start_day, end_day, _ in runs
        ],
        trace_sensors=[
            sensor(run[0], "w", reading) for run in runs if reading is not None
        ],
        machine_specs=[dict(machine="m", gpu_type="FAST", cap_gpu=capacity)],
        **PRICING,
    )


def test_backfill_atomically_overwrites_only_requested_partitions(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "gold")
    gold.fct_gpu_usage_hourly(
        spark, write_cluster_lake(tmp_path / "old", [("a", 0.5, 5, 1)]), output_dir
    )
    corrected_dir = write_cluster_lake(
        tmp_path / "new", [("a", 0.5, 2.5, 1)], reading=25
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_before_publishing(patch, "fct_gpu_usage_hourly")
        gold.backfill_usage(spark, corrected_dir, output_dir, 1, 3)
    assert gold.usage_table(Lake(spark, output_dir)).days() == {0, 1, 2, 3, 4}

    expected = [
        (0, 12.0, 0.0, 0.0),
        (1, 24.0, 24.0, 6.0),
        (2, 12.0, 12.0, 3.0),
        (4, 24.0, 0.0, 0.0),
    ]
    for _ in range(2):
        assert_rows(
            gold.backfill_usage(spark, corrected_dir, output_dir, 1, 3).drop(
                "gpu_type"
            ),
            expected,
        )


def test_daily_partitions_are_withheld_until_checks_pass(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "gold")
    runs = [("a", 0, 3, 1), ("b", 1, 2, 2), ("c", 2, 3, 1)]

    def publish(input_dir: str, **options) -> list[float]:
        daily_df = gold.gated_daily_publish(
            spark, input_dir, output_dir, **options
        ).orderBy("day_index")
        return [row.stored_allocated for row in daily_df.collect()]

    incomplete_dir = write_cluster_lake(tmp_path / "incomplete", runs)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_before_publishing(patch, "fct_gpu_usage_hourly")
        publish(incomplete_dir)
    assert not Lake(spark, output_dir).has("fct_gpu_usage_hourly")

    assert publish(incomplete_dir) == [24, 0, 0]
    reasons_df = (
        Lake(spark, output_dir)
        .read("daily_verdicts")
        .select("day_index", "held_because")
    )
    assert_rows(reasons_df, [(0, None), (1, "over_capacity"), (2, "orphan_tasks")])

    first_partition = gold.usage_table(Lake(spark, output_dir)).contents().only([0])
    assert publish(write_cluster_lake(tmp_path / "repaired", runs, jobs="abc")) == [
        24,
        0,
        48,
    ]
    assert (
        gold.usage_table(Lake(spark, output_dir)).contents().only([0]).folders
        == first_partition.folders
    )
    assert publish(incomplete_dir, refresh=True) == [24, 0, 0]


def test_late_arriving_data_republishes_only_affected_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "gold")
    initial_run = ("a", 0, 2, 1)
    late_run = ("b", 1.5, 3, 1)

    def publish(name: str, runs: list[tuple], **lake_options):
        daily_df = gold.gated_daily_publish(
            spark, write_cluster_lake(tmp_path / name, runs, **lake_options), output_dir
        )
        return daily_df.select("day_index", "stored_allocated", "stored_used")

    publish("first", [initial_run])
    first_partition_dirs = (
        gold.usage_table(Lake(spark, output_dir)).contents().only([0]).folders
    )
    assert_rows(
        publish("second", [initial_run, late_run]),
        [(0, 24.0, 0.0), (1, 36.0, 0.0), (2, 24.0, 0.0)],
    )
    assert (
        gold.usage_table(Lake(spark, output_dir)).contents().only([0]).folders
        == first_partition_dirs
    )
    assert_rows(
        publish("third", [initial_run, late_run], reading=50),
        [(0, 24.0, 12.0), (1, 36.0, 18.0), (2, 24.0, 12.0)],
    )


def test_other_gold_jobs_do_not_publish_withheld_partitions(spark, tmp_path):
    input_dir = write_cluster_lake(tmp_path / "in", [("a", 0, 4, 1), ("b", 1, 2, 2)])
    output_dir = str(tmp_path / "gold")
    jobs = [
        lambda: gold.gated_daily_publish(spark, input_dir, output_dir),
        lambda: gold.backfill_usage(spark, input_dir, output_dir, 1, 2),
        lambda: gold.backfill_usage(spark, input_dir, output_dir, 3, 3),
        lambda: gold.fct_gpu_usage_hourly(spark, input_dir, output_dir),
        lambda: gold.publish_gold(
            spark, input_dir, output_dir, parse_utc("2024-03-07")
        ),
    ]
    for job in jobs:
        job()
        assert gold.usage_table(Lake(spark, output_dir)).days() == {0, 2, 3}
        assert_rows(
            Lake(spark, output_dir)
            .read("daily_verdicts")
            .select("day_index", "published"),
            [(n, n != 1) for n in range(4)],
        )


def test_published_partitions_are_revalidated_when_capacity_changes(spark, tmp_path):
    output_dir = str(tmp_path / "gold")
    runs = [("a", 0, 2, 1), ("b", 1, 2, 1)]
    gold.gated_daily_publish(
        spark, write_cluster_lake(tmp_path / "two", runs), output_dir
    )
    daily_df = gold.gated_daily_publish(
        spark, write_cluster_lake(tmp_path / "one", runs, capacity=1), output_dir
    )
    assert_rows(
        daily_df.select("day_index", "cap_ratio", "stored_allocated"),
        [(0, 1.0, 24.0), (1, 2.0, 0.0)],
    )


@pytest.mark.parametrize(
    "job, notes",
    [
        (gold.fct_job_cost, "job_cost_disclosure"),
        (ownership.rent_or_own_report, "rent_or_own_disclosure"),
    ],
)
def test_standalone_report_warns_when_allocation_exceeds_capacity(
    spark, tmp_path, caplog, job, notes
):
    job(spark, write_cluster_lake(tmp_path / "in", [("a", 0, 1, 3)]), f"{tmp_path}/out")
    disclosure_df = Lake(spark, f"{tmp_path}/out").read(notes)
    assert_rows(
        disclosure_df.select("excluded_pct", "cap_ratio", "within_capacity"),
        [(100.0, 1.5, False)],
    )
    assert "1.50 times" in caplog.text


def test_failed_release_is_logged_and_preserves_previous_release(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    release.cost_report_release(
        spark,
        write_cluster_lake(tmp_path / "sound", [("a", 0, 1, 2)], reading=50),
        output_dir,
    )
    with pytest.raises(QualityGateError, match="withheld") as exc_info:
        release.cost_report_release(
            spark,
            write_cluster_lake(tmp_path / "impossible", [("a", 0, 1, 3)]),
            output_dir,
            strict=True,
        )
    assert_rows(
        exc_info.value.findings.select("published", "stored_rows"), [(False, 0)] * 4
    )
    current_release = release.current_release(Lake(spark, output_dir))
    assert_rows(
        current_release.read("waste_cost_daily"), [(0, "FAST", 48.0, 36.0, 72_000.0)]
    )
    assert_rows(
        current_release.read("release_notes").select("cap_ratio", "excluded_pct"),
        [(1.0, 0.0)] * 4,
    )
    assert_rows(
        Lake(spark, output_dir).read("release_log").groupBy("published").count(),
        [(True, 4), (False, 4)],
    )


def test_gold_publishes_with_warnings_but_not_blocking_failures(spark, tmp_path):
    input_dir = write_cluster_lake(tmp_path / "in", [("a", 0, 1, 2)])
    output_dir = str(tmp_path / "gold")
    with pytest.raises(QualityGateError, match="price_data_freshness_hours"):
        gold.publish_gold(
            spark, input_dir, output_dir, as_of=parse_utc("2024-03-08T00:00:01")
        )
    assert not Lake(spark, output_dir).has("fct_job_cost")

    row_counts = dict(
        gold.publish_gold(
            spark, input_dir, output_dir, as_of=parse_utc("2024-03-08")
        ).collect()
    )
    assert len(row_counts) == 6 and row_counts["fct_gpu_usage_hourly"] == 24
    checks_df = Lake(spark, output_dir).read("quality_verdicts")
    assert checks_df.count() == 14
    assert_rows(
        checks_df.filter("gate_open AND NOT passed").select("check_name"),
        [("pct_instances_without_sensor_data",)],
    )


def test_overallocation_fails_quality_gate_and_strict_showback(spark, tmp_path):
    input_dir = write_cluster_lake(tmp_path / "in", [("a", 0, 1, 3)])
    output_dir = str(tmp_path / "out")
    with pytest.raises(QualityGateError, match="physical_cap is 1.5"):
        quality.quality_gate(spark, input_dir, parse_utc("2024-03-07"), strict=True)
    with pytest.raises(QualityGateError, match="1.50 times"):
        cost.showback_report(spark, input_dir, output_dir, strict=True)
    assert not Lake(spark, output_dir).has("showback_report")


def test_showback_discloses_exclusions(spark, worked, tmp_path):
    report_df = cost.showback_report(spark, worked, str(tmp_path))
    level_totals_df = report_df.groupBy("report_level").agg(F.sum("cost_krw"))
    assert_rows(
        level_totals_df,
        [(level, 14_000.0) for level in ("job", "workload", "team", "total")],
    )
    disclosure = Lake(spark, str(tmp_path)).read("showback_disclosure").first()
    assert (disclosure.cap_ratio, disclosure.within_capacity) == (0.5, True)
    coverage_df = (
        Lake(spark, str(tmp_path))
        .read("showback_report")
        .select("excluded_pct", "sensor_coverage_pct")
    )
    assert_rows(coverage_df.distinct(), [(60.0, 90.0)])


def test_schema_drift_violates_data_contract(spark, worked):
    drifted_df = (
        Lake(spark, worked)
        .machines.withColumnRenamed("machine", "host")
        .withColumn("cap_gpu", F.lit("8"))
    )
    checks_df = check_data_contract(
        drifted_df, TRACE_SCHEMAS["machine_specs"], ["machine"]
    )
    assert_rows(
        checks_df,
        [
            ("schema", 3, False),
            ("fill_rate", 3, False),
            ("key_filled", 2, False),
            ("key_unique", 0, True),
        ],
    )
