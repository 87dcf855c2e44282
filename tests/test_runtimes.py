"""Validate runtime predictions on held-out tasks and spot interruption losses against a simulation."""

from datetime import timedelta

import numpy as np
import pytest

from fleetledger.operators import spot_risk
from fleetledger.operators.summaries import create_small_df
from fleetledger.operators.workloads import classify_tasks
from fleetledger.plans import runtimes
from fleetledger.plans.context import RUNTIME_CUTOFF, load_price_book
from fleetledger.sources.lake import Lake
from tests.clusters import PRICING, instance, make_quote, task, edge_case_cluster
from tests.support import assert_rows, parse_utc, rows_of, run_sql, write_lake


@pytest.mark.parametrize("data, allowed", [("sample", 1.0), ("large_sample", 0.95)])
def test_predictions_beat_median_baseline_on_held_out_tasks(
    spark, request, tmp_path, data, allowed
):
    input_dir = request.getfixturevalue(data)
    tasks_pdf = runtimes.predict_runtime(spark, input_dir, str(tmp_path)).toPandas()
    baseline_sql = f"""
        SELECT median((end_time - start_time) / 3600) FILTER (start_time < end_time AND end_time < {RUNTIME_CUTOFF}),
            count(*) FILTER (start_time >= {RUNTIME_CUTOFF})
        FROM trace_tasks
    """
    [(median, submitted_count)] = rows_of(run_sql(input_dir, baseline_sql))
    model_error, baseline_error = (
        float(np.log(prediction / tasks_pdf.actual_hours).abs().mean())
        for prediction in (tasks_pdf.predicted_hours, median)
    )
    assert len(tasks_pdf) == submitted_count and model_error <= allowed * baseline_error

    output_lake = Lake(spark, str(tmp_path))
    assert_rows(
        output_lake.read("runtime_errors").drop("n_scored"),
        [("learned", model_error), ("median", baseline_error)],
    )
    assert output_lake.read(
        "runtime_importances"
    ).toPandas().importance.sum() == pytest.approx(1)


def test_future_end_times_and_statuses_do_not_leak_into_predictions(
    spark, unruly, tmp_path
):
    tables = edge_case_cluster()
    for row in tables["trace_tasks"]:
        row["status"] = "Waiting"
        if (row["end_time"] or 0) >= RUNTIME_CUTOFF:
            row["end_time"] *= 3
    expected = rows_of(runtimes.predict_runtime(spark, unruly).drop("actual_hours"))
    assert expected and all(0 < hours < float("inf") for _, _, hours in expected)
    assert_rows(
        runtimes.predict_runtime(spark, write_lake(tmp_path, **tables)).drop(
            "actual_hours"
        ),
        expected,
    )


def test_runtime_is_predicted_without_history(spark, tmp_path):
    input_dir = write_lake(tmp_path, trace_tasks=[task("j", start_time=RUNTIME_CUTOFF)])
    assert_rows(
        runtimes.predict_runtime(spark, input_dir), [("j", "worker", 1.0, None)]
    )
    assert_rows(
        runtimes.runtime_baseline(spark, input_dir),
        [("j", "worker", "all", None, None)],
    )


EXPOSURE_SCHEMA = """
    workload_class string, spot_eligible boolean, predicted_hours double, plan_gpu double, workers long, gang long,
    interruptions_per_hour double, spot_krw double, on_demand_krw double
"""


@pytest.mark.parametrize("rate, gang", [(0.0, 1), (0.05, 1), (0.05, 8), (0.05, 5_000)])
def test_expected_losses_match_monte_carlo_simulation(spark, rate, gang):
    tasks = [
        ("c", True, 6.0, 50.0, 8, gang, rate, 300.0, 1_000.0),
        ("c", True, 6.0, 50.0, 8, gang, None, None, None),
    ]
    estimate = spot_risk.interruption_loss(
        create_small_df(spark, tasks, EXPOSURE_SCHEMA), log_spread=0.0, attempts=3
    ).first()

    survival_hours = np.random.default_rng(0).exponential(
        1 / (rate * gang) if rate else 1e12, size=(200_000, 3)
    )
    failures = np.cumprod(survival_hours < 6, axis=1)
    lost_hours = (survival_hours * failures).sum(axis=1)
    final_attempt_price = np.where(failures[:, -1], 1_000, 300)
    assert (estimate.n_tasks, estimate.unpriced_tasks) == (2, 1)
    assert estimate.on_demand_cost_krw == pytest.approx(4 * 6 * 1_000)
    assert estimate.lost_gpu_hours == pytest.approx(4 * lost_hours.mean(), rel=0.02)
    simulated_cost = 4 * (300 * lost_hours + 6 * final_attempt_price).mean()
    assert estimate.spot_cost_krw == pytest.approx(simulated_cost, rel=0.02)
    assert estimate.spot_pays == (simulated_cost < estimate.on_demand_cost_krw)


def test_spot_is_cheaper_only_below_breakeven_rate(spark):
    def estimate_loss(rate: float):
        tasks = [
            ("c", True, hours, 50.0, 8, gang, rate, 300.0, 1_000.0)
            for hours, gang in [(6.0, 8), (1.0, 1)]
        ]
        return spot_risk.interruption_loss(
            create_small_df(spark, tasks, EXPOSURE_SCHEMA), log_spread=0.5
        ).first()

    breakeven_rate = estimate_loss(0.0).breakeven_rate
    assert (
        estimate_loss(0.95 * breakeven_rate).spot_pays
        and not estimate_loss(1.05 * breakeven_rate).spot_pays
    )


def test_interruption_rates_use_leases_and_fall_back_to_prices_above_on_demand(
    spark, tmp_path
):
    def make_price_history(instance_type: str, peak_price: float) -> list[dict]:
        ticks = [(0, 0.5), (10, peak_price), (11, 0.5), (21, 0.5)]
        return [
            make_quote(instance_type, 1.0),
            *[
                make_quote(instance_type, usd, "spot", f"2024-01-01T{hour:02}:00")
                for hour, usd in ticks
            ],
        ]

    def make_lease(
        lease_id: int, hours: int, outcome: str, region: str = "home-1"
    ) -> dict:
        timestamps = dict(
            launched_at=parse_utc("2024-01-01"),
            last_seen_at=parse_utc("2024-01-01") + timedelta(hours=hours),
        )
        return dict(
            lease_id=lease_id,
            instance_type="old.mixed",
            cloud_region=region,
            outcome=outcome,
            **timestamps,
        )

    quotes = (
        make_price_history("fast.big", 2.5)
        + make_price_history("slow.small", 0.50005)
        + make_price_history("old.mixed", 2.5)
    )
    leases = [make_lease(1, 2, "reclaimed")] * 2 + [
        make_lease(2, 6, "running"),
        make_lease(3, -1, "reclaimed"),
        make_lease(4, 1, "reclaimed", "far-2"),
    ]
    lake = Lake(
        spark,
        write_lake(
            tmp_path, **PRICING | {"price_quotes": quotes, "spot_leases": leases}
        ),
    )
    rates_df = spot_risk.interruption_rates(
        load_price_book(lake), lake.read("spot_leases")
    )
    assert_rows(
        rates_df, [("FAST", 1 / 20), ("SLOW", 0.0), ("MISC", 1 / 8), ("RARE", None)]
    )


def test_gang_size_counts_only_distributed_roles(spark, tmp_path):
    tasks = [
        task("j", "worker", inst_num=4),
        task("j", "ps", None, inst_num=2),
        task("j", "evaluator", inst_num=3),
    ]
    instances = [instance("j", f"w{i}", i % 2, i % 2 + 1) for i in range(20)]
    lake = Lake(
        spark, write_lake(tmp_path, trace_tasks=tasks, trace_instances=instances)
    )
    worker_counts_df = spot_risk.with_worker_counts(
        classify_tasks(lake.tasks), lake.instances
    ).select("task_name", "workers", "gang")
    assert_rows(
        worker_counts_df,
        [("worker", 10.0, 12.0), ("ps", 2.0, 12.0), ("evaluator", 3.0, 1.0)],
    )


def test_distributed_training_has_higher_interruption_risk_than_single_training(
    spark, sample
):
    loss_by_class = {
        row.workload_class: row
        for row in runtimes.spot_interruption_loss(spark, sample).collect()
    }
    [(submitted_count,)] = rows_of(
        run_sql(
            sample,
            f"SELECT count(*) FROM trace_tasks WHERE start_time >= {RUNTIME_CUTOFF} AND plan_gpu > 0",
        )
    )
    assert sum(row.n_tasks for row in loss_by_class.values()) == submitted_count
    assert (
        loss_by_class["distributed_training"].interruption_chance
        > loss_by_class["single_training"].interruption_chance
    )
    assert loss_by_class["single_training"].spot_pays
