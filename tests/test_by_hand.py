"""Test queries against hand-calculated results on small datasets that cover each query's edge cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from fleetledger.cli import discover_commands
from tests.clusters import (
    DAY,
    HOUR,
    PRICING,
    QUOTES,
    make_event,
    instance,
    make_quote,
    sensor,
    task,
    worked_example,
)
from tests.support import assert_rows, parse_utc, write_lake

NULL = "<NULL>"
NAIVE = "naive"
WEEKLY = "seasonal_naive_168h"
DAILY_MEAN = "moving_average_24h"

TABLES = {
    "worked": worked_example(),
    # One GPU for three weeks, then two for a week.
    "step": dict(
        trace_tasks=[task("j")],
        trace_instances=[
            instance("j", "a", 0, 672 * HOUR),
            instance("j", "b", 504 * HOUR, 672 * HOUR),
        ],
        trace_sensors=[sensor("j", "a", 25)],
        machine_specs=[dict(machine="m", gpu_type="FAST", cap_gpu=4)],
        **PRICING
        | {
            "price_quotes": [
                *QUOTES,
                make_quote("fast.big", 0.15, "reserved"),
                make_quote("fast.big", 0.1, "spot"),
            ]
        },
    ),
    # Three hours each on a fast GPU and a legacy GPU. The first spot quote starts 30 minutes in and is later revised.
    "market": PRICING
    | dict(
        trace_tasks=[
            task("j", plan_cpu=400, plan_mem=10),
            task("old", gpu_type="MISC"),
        ],
        trace_instances=[instance(job, "w", 0, 3 * HOUR) for job in ("j", "old")],
        trace_sensors=[
            sensor("j", "w", 50, cpu_usage=100, avg_mem=12),
            sensor("old", "w", 0),
        ],
        machine_specs=[dict(machine="m", gpu_type="FAST", cap_gpu=4)],
        price_quotes=[
            *QUOTES,
            make_quote("new.big", 3.0),
            make_quote(
                "fast.big", 0.9, "spot", "2024-01-01T00:30", collected="2024-03-01"
            ),
            make_quote(
                "fast.big", 0.5, "spot", "2024-01-01T00:30", collected="2024-03-02"
            ),
            make_quote(
                "fast.big", 0.7, "spot", "2024-01-01T02:00", collected="2024-03-05"
            ),
        ],
        usage_events=[
            *[
                make_event(
                    1, "2024-02-01T00:10", service_name="chat", input_tokens=1_500
                )
            ]
            * 2,
            make_event(
                2,
                "2024-02-01T00:59",
                service_name="chat",
                output_tokens=500,
                delay=9 * HOUR,
            ),
            make_event(
                3,
                "2024-02-01T02:00",
                service_name="chat",
                input_tokens=7,
                gpu_type="RARE",
            ),
        ],
    ),
    # 30 minutes of usage on one of two machines, five earlier and two later tasks, and 337 hours of serving history.
    "site": dict(
        trace_tasks=[
            *[task(f"j{n}", start_time=0, end_time=n * n * HOUR) for n in range(1, 6)],
            task("later", start_time=50 * DAY),
            task("later", "ps", start_time=50 * DAY, end_time=50 * DAY + HOUR),
        ],
        trace_instances=[instance("j1", "w", 0, HOUR / 2, machine="m")],
        trace_sensors=[sensor("j1", "w", 80)],
        machine_specs=[
            dict(machine=name, gpu_type="FAST", cap_gpu=1) for name in ("m", "idle")
        ],
        machine_metrics=[
            dict(
                worker_name="w",
                machine="m",
                start_time=start,
                end_time=end,
                machine_gpu=load,
            )
            for start, end, load in [(0, 900, 100), (900, 4_000, 300), (0, HOUR, None)]
        ],
        group_tags=[
            dict(inst_id="i", workload=name) for name in ("bert", "bert", "Bert", None)
        ],
        usage_events=[
            make_event(
                day, f"2024-02-{day:02}", service_name="chat", input_tokens=tokens
            )
            for day, tokens in [(1, 10), (8, 30), (15, 40)]
        ],
        price_quotes=[
            make_quote("fast.big", usd, "spot", f"2024-01-0{day}")
            for day, usd in [(1, 1.0), (8, 4.0)]
        ],
    ),
}


@dataclass(frozen=True)
class QueryCase:
    """A query, its input tables and its ``expected`` rows after an optional filter and column selection."""

    query: str
    tables: str
    expected: list[tuple]
    where: str = "true"
    columns: str = "*"
    arguments: dict = field(default_factory=dict)


def yearly_cost(utilization: float, years: float = 4, capex: float = 8e6) -> float:
    """Return the annual TCO of a node with four FAST GPUs: hardware, network, maintenance, labor, space and power."""
    return (
        capex * 1.1 / years
        + capex * 0.05
        + 400_000
        + 120_000
        + 1_314_000 * (0.25 + 0.75 * utilization)
    )


ANNUAL_ON_DEMAND_COST = 2_000 * 8_760 * 4
FAST = "gpu_type = 'FAST'"
CASES = [
    QueryCase(
        "table_row_counts",
        "worked",
        [(5,), (7,), (10,), (9,), (3,), (2,), (0,)],
        columns="n",
    ),
    QueryCase("observation_window", "worked", [(0.0, 14_400.0, 0.17)]),
    QueryCase(
        "missing_end_rates",
        "worked",
        [("task", 7, 7, 100.0), ("instance", 10, 1, 10.0), ("job", 5, 5, 100.0)],
    ),
    QueryCase(
        "request_distribution",
        "worked",
        [(100.0, 3, 42.86), *[(x, 1, 14.29) for x in (25.0, 50.0, 200.0, None)]],
    ),
    QueryCase("request_range", "worked", [(1, 1, 7)]),
    QueryCase(
        "role_distribution",
        "worked",
        [("tensorflow", 2, 28.57), ("worker", 2, 28.57)],
        "n > 1",
    ),
    QueryCase("tag_fill_rates", "worked", [(3, 0.0, 0.0)]),
    QueryCase(
        "fleet_composition", "worked", [("FAST", 1, 4, 4.0), ("SLOW", 1, 2, 2.0)]
    ),
    QueryCase(
        "utilization_distribution", "worked", [(9, 22.22, 25.63, 10.0, 71.0, 120.0)]
    ),
    QueryCase("join_fanout_audit", "worked", [(9, 9, 0)]),
    QueryCase(
        "column_profile",
        "worked",
        [("trace_tasks", "plan_gpu", 7, 1, 600 / 7, 4, 25.0, 200.0)],
        "min_value = 25",
    ),
    QueryCase(
        "profile_report",
        "worked",
        [("waste_clipped", "all", "censored_pct", 16.67)],
        "measure = 'censored_pct'",
    ),
    QueryCase("waste_by_role", "step", [("worker", 1, 672.0, 0.75)]),
    QueryCase("waste_by_role", "worked", []),
    QueryCase("waste_by_status", "worked", [(None, 4, 8.0, 100.0, 0.725)]),
    QueryCase(
        "waste_by_request_size",
        "worked",
        [(NULL, "fractional", 1, 1.0, 100.0, 1.0)],
        "request_size = 'fractional'",
    ),
    QueryCase("cpu_memory_waste", "market", [("worker", 2, 12.0, 0.75, 30.0, -0.2)]),
    QueryCase(
        "attribute_owner",
        "worked",
        [
            ("blue", "u1", 1, 3, 4.0, 2.2),
            (NULL, "u1", 1, 1, 4.0, 0.0),
            (NULL, NULL, 1, 1, 4.0, 0.0),
        ],
    ),
    QueryCase(
        "waste_with_disclosure",
        "worked",
        [("other", 3, 0, 1, 0, 2, 0, 0, 100.0, 100.0, None)],
        "workload_class = 'other'",
    ),
    QueryCase(
        "physical_cap_check",
        "worked",
        [
            ("exclude", "all", 12.0),
            ("exclude", "monitored", 8.0),
            ("clip", "all", 13.0),
            ("clip", "monitored", 9.0),
        ],
        "capacity_gpu_hours = 24 AND passed",
        "policy population allocated_gpu_hours",
    ),
    QueryCase(
        "quality_gate",
        "worked",
        [
            (10.0, True),
            (100 / 7, False),
            (10.0, True),
            (0.5, True),
            (0.0, True),
            (48.0, True),
            (1.0, False),
        ],
        "NOT gate_open",
        "observed passed",
        {"as_of": parse_utc("2024-03-08")},
    ),
    QueryCase(
        "price_freshness",
        "market",
        [(48.0, False)],
        "market = 'spot'",
        "age_hours stale",
        {"as_of": parse_utc("2024-03-07")},
    ),
    QueryCase(
        "censored_group_flags",
        "worked",
        [(NULL, "SLOW", 4.0, 1.0, 0.2, False), (NULL, "FAST", 0.0, 0.0, None, False)],
        "team <> 'blue'",
    ),
    QueryCase(
        "waste_cost_daily",
        "worked",
        [
            (0, "FAST", 3.0, 0.8, 1_600.0),
            (0, NULL, 1.0, 1.0, None),
            (0, "SLOW", 4.0, 4.0, 4_000.0),
        ],
    ),
    QueryCase(
        "top_wasteful_jobs",
        "worked",
        [("blue", 1, "j1", 1_600.0), (NULL, 1, "j2", 4_000.0)],
    ),
    QueryCase(
        "effective_gpu_hour_cost",
        "step",
        [(NULL, 168.0, 1_344_000.0, 2_000.0, 8_000.0)],
    ),
    QueryCase("effective_gpu_hour_cost", "worked", []),
    QueryCase(
        "spot_priced_usage",
        "market",
        [(0, "FAST", 3.0, 1_200.0, 6_000.0, None, 1.0)],
        FAST,
    ),
    QueryCase(
        "spot_priced_usage",
        "market",
        [(2_100.0,)],
        FAST,
        "spot_krw",
        {"origin": parse_utc("2024-02-05")},
    ),
    QueryCase(
        "map_gpu_generation",
        "market",
        [
            ("modern", "exclude", "new.big", 3.0, 1.5),
            ("modern", "separate_bucket", "new.big", 3.0, 1.5),
            ("modern", "separate_bucket", "MISC", 3.0, 3.0),
            ("modern", "map_to_lowest_tier", "new.big", 6.0, 2.25),
        ],
        "scenario = 'modern'",
    ),
    QueryCase(
        "dim_price_point",
        "market",
        [
            (parse_utc("2024-01-01T00:30"), parse_utc("2024-01-01T02:00"), 0.5),
            (parse_utc("2024-01-01T02:00"), None, 0.7),
        ],
        "market = 'spot'",
        "valid_from valid_to usd_per_gpu_hour",
    ),
    QueryCase(
        "hourly_spot_series",
        "market",
        [(parse_utc("2024-01-01T01:00"), 0.5), (parse_utc("2024-01-01T02:00"), 0.7)],
        columns="hour_start usd_per_gpu_hour",
    ),
    QueryCase(
        "forecast_spot_price",
        "market",
        [(0.7, None, None)] * 24,
        columns=f"{NAIVE} {WEEKLY} {DAILY_MEAN}",
    ),
    QueryCase(
        "cost_per_1k_tokens",
        "market",
        [("chat", parse_utc("2024-02-01"), 2_000, 2_000.0, 1_000.0)],
    ),
    QueryCase(
        "hourly_token_series", "market", [(2_000,), (0,), (7,)], columns="tokens"
    ),
    QueryCase(
        "baseline_forecasts",
        "step",
        [("FAST", 23, 1.0, 1.0, None, None), ("FAST", 505, 2.0, 2.0, 1.0, 25 / 24)],
        "hour_index IN (23, 505)",
    ),
    QueryCase(
        "team_baseline_scores",
        "step",
        [
            (NULL, NAIVE, 504, 1 / 672),
            (NULL, WEEKLY, 504, 168 / 672),
            (NULL, DAILY_MEAN, 504, 12.5 / 672),
        ],
    ),
    QueryCase(
        "rolling_origin_backtest",
        "step",
        [
            (504, NAIVE, 0.5),
            (504, WEEKLY, 0.5),
            (504, DAILY_MEAN, 0.5),
            (528, WEEKLY, 0.5),
        ],
        "origin_hour <= 528 AND wape > 0",
        "origin_hour model_name wape",
    ),
    QueryCase(
        "forecast_features",
        "step",
        [
            (
                "FAST",
                528,
                2.0,
                2.0,
                1.0,
                1.0,
                25 / 24,
                2.0,
                169 / 168,
                math.sqrt(1 / 168),
                0,
                1,
                False,
            )
        ],
        "hour_index = 528",
    ),
    QueryCase(
        "forecast_quantiles",
        "step",
        [("FAST", hour, 2.0, 2.0, 3.0) for hour in range(672, 840)],
    ),
    QueryCase("quantile_scores", "step", [("FAST", 0.5, 0.5, 0.9, 0.0)]),
    QueryCase("forecast_drift", "step", [("FAST", 27, 0.0, 0.5, True)]),
    QueryCase("tag_distribution", "site", [("bert", 2, 66.67), ("Bert", 1, 33.33)]),
    QueryCase(
        "crosscheck_machine_metric", "site", [("m", 0, 0.4, 2.5), ("m", 1, None, 3.0)]
    ),
    QueryCase(
        "dim_machine",
        "site",
        [(1, 0.0, 1_800.0), (0, None, None)],
        columns="n_instances first_start last_end",
    ),
    QueryCase(
        "runtime_baseline",
        "site",
        [("later", "worker", "team_role", 9.0, None), ("later", "ps", "all", 9.0, 1.0)],
    ),
    QueryCase(
        "forecast_token_demand",
        "site",
        [("chat", parse_utc("2024-02-22"), 40, 40.0, 40.0)],
        "p90 > 0",
    ),
    # The only observed error (20) is added to every hour, overforecasting 167 idle hours by 20 and the busy one by 10.
    QueryCase(
        "token_forecast_scores",
        "site",
        [("chat", 3_350 / 40, 0.5 * 3_350 / 168, 0.1 * 3_350 / 168, 1.0)],
    ),
    QueryCase("spot_price_backtest", "site", [(1, 0.75)] * 3, columns="n_hours wape"),
    QueryCase(
        "dim_gpu_type",
        "market",
        [("MISC", 0, 0.0, 1, "old.mixed", None, None, None, None)],
        "machines = 0",
    ),
    QueryCase(
        "dim_workload",
        "worked",
        [("evaluator", "auxiliary", True, 1, 0.0)],
        "requested_gpus = 0",
    ),
    QueryCase(
        "fleet_utilization_hourly",
        "worked",
        [(0.275,), (0.275,), (0.0,), (0.0,)],
        FAST,
        "fleet_utilization",
    ),
    QueryCase(
        "waste_cube",
        "worked",
        [(None, None, None, day, 8.0, 2.2, 0.725) for day in (0, None)],
        "allocated_gpu_hours = 8",
    ),
    QueryCase(
        "usage_join",
        "worked",
        [(False, True, 1.0, 1.2), (False, False, 4.0, None), (True, False, None, None)],
        "worker_name IN ('w1', 'w3', 'w4', 'w7')",
        "censored over_request allocated_gpu_hours used_gpu_hours",
    ),
    QueryCase(
        "fct_gpu_usage_hourly",
        "worked",
        [
            ("j1", "worker", "w1", hour, 0, "FAST", 0.5, 0.6, True, True)
            for hour in (0, 1)
        ],
        "over_request",
    ),
    QueryCase(
        "silver_standardize",
        "worked",
        [
            (
                "j4",
                "worker",
                "w6",
                parse_utc("2024-01-01T02:00"),
                parse_utc("2024-01-01T01:00"),
                False,
                -1.0,
                1,
                1.0,
                None,
                0.1,
                None,
            )
        ],
        "duration_hours < 0",
    ),
    # Owning a four-GPU node is cheaper than reserving three GPUs. Spot is cheaper still, but this work is ineligible.
    QueryCase(
        "procurement_mix",
        "step",
        [("FAST", 0.0, 4, 0, 0.0, 0.0, 168 * yearly_cost(0.25 / 4) / 8_760)],
    ),
    QueryCase(
        "annual_tco",
        "market",
        [(0.125, yearly_cost(0.125))],
        columns="fleet_utilization tco_krw",
    ),
    QueryCase(
        "breakeven_months",
        "worked",
        [
            ("measured", 13),
            ("quarter", 7),
            ("half", 4),
            ("full", 2),
            ("measured", None),
        ],
        f"{FAST} OR utilization = 0",
        "scenario breakeven_month",
    ),
    QueryCase(
        "breakeven_by_workload",
        "worked",
        [
            (
                "distributed_training",
                "FAST",
                2,
                0.275,
                1_859_756.25,
                1_859_756.25 / (2_000 * 8_760 * 2),
                "own",
            ),
            (
                "single_training",
                "SLOW",
                3,
                0.0,
                4_626_375.0,
                4_626_375 / (1_000 * 8_760 * 3),
                "rent",
            ),
        ],
    ),
    QueryCase(
        "breakeven_scenarios",
        "market",
        [
            (
                "FAST",
                "modern",
                3,
                yearly_cost(0.125, 3),
                1_500.0,
                yearly_cost(0.125, 3) / (0.75 * ANNUAL_ON_DEMAND_COST),
                "own",
            )
        ],
        "scenario = 'modern' AND depreciation_years = 3",
    ),
    QueryCase(
        "breakeven_with_resale",
        "market",
        [(yearly_cost(0.125) - 200_000 + 657_000,)],
        columns="tco_krw",
    ),
    QueryCase(
        "cumulative_cost_curve",
        "market",
        [("FAST", 48, 4 * yearly_cost(0.125), 4 * 0.125 * ANNUAL_ON_DEMAND_COST, True)],
        "month_number >= 48",
    ),
    QueryCase(
        "sensitivity_sweep",
        "market",
        [
            ("capex_krw", yearly_cost(0.125, capex=10.4e6)),
            ("residual_value_ratio", yearly_cost(0.125)),
        ],
        "multiplier = 1.3 AND parameter_name IN ('capex_krw', 'residual_value_ratio')",
        "parameter_name tco_krw",
    ),
    QueryCase(
        "sensitivity_range",
        "market",
        [
            (
                yearly_cost(0.125) / (1.3 * ANNUAL_ON_DEMAND_COST),
                yearly_cost(0.125) / (0.7 * ANNUAL_ON_DEMAND_COST),
            )
        ],
        "parameter_name = 'usd_krw'",
        "breakeven_low breakeven_high",
    ),
    QueryCase(
        "performance_factor_sweep",
        "market",
        [(3_000 / 2.6,)],
        "multiplier = 1.3",
        "rate_krw",
    ),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases concurrently."""
    lake_paths = {
        name: write_lake(tmp_path_factory.mktemp(name), **tables)
        for name, tables in TABLES.items()
    }

    def run_case(case: QueryCase) -> None:
        result_df = discover_commands()[case.query](
            spark, lake_paths[case.tables], **case.arguments
        )
        assert_rows(
            result_df.filter(case.where).select(*case.columns.split()), case.expected
        )

    selected_indices = [
        item.callspec.params["number"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {index: pool.submit(run_case, CASES[index]) for index in selected_indices}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[case.query for case in CASES]
)
def test_query_matches_hand_calculated_result(outcomes, number):
    outcomes[number].result()
