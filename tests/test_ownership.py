"""Tests that cost assumptions must be explicit and that the procurement search finds the exact optimum."""

import itertools

import numpy as np
import pytest

from fleetledger.errors import AssumptionError
from fleetledger.operators.procurement import optimize_procurement_mix
from fleetledger.operators.summaries import create_small_df
from fleetledger.plans import ownership
from fleetledger.sources.lake import Lake
from tests.clusters import QUOTES, SETTINGS, make_quote, worked_example
from tests.support import assert_rows, rows_of, write_lake


def test_missing_assumption_raises_error(spark, tmp_path):
    lake_dir = write_lake(
        tmp_path,
        cost_settings=[row for row in SETTINGS if row["setting_name"] != "pue"],
    )
    for query in (ownership.annual_tco, ownership.rent_or_own_report):
        with pytest.raises(AssumptionError, match="pue"):
            query(spark, lake_dir)


@pytest.mark.parametrize(
    "fault",
    [
        {"source_note": " "},
        {"source_note": None},
        {"confidence": None},
        {"amount": None},
    ],
)
def test_report_rejects_undocumented_assumption(spark, tmp_path, fault):
    settings = [
        row | fault if row["setting_name"] == "years" else row for row in SETTINGS
    ]
    with pytest.raises(AssumptionError, match="years"):
        ownership.rent_or_own_report(
            spark, write_lake(tmp_path, cost_settings=settings)
        )


def test_report_lists_parameters_that_flip_verdict_near_break_even(spark, tmp_path):
    tables = worked_example()
    tables["gpu_catalog"] = [
        row | {"capex_krw": 22_000_000.0} for row in tables["gpu_catalog"]
    ]
    out_dir = str(tmp_path / "out")
    report_df = ownership.rent_or_own_report(
        spark, write_lake(tmp_path / "in", **tables), out_dir
    )
    verdicts_df = report_df.select(
        "gpu_type", "verdict", "flip_parameters", "monitored_share"
    )
    assert_rows(
        verdicts_df,
        [("FAST", "own", "capex_krw,usd_krw,years", 1.0), ("SLOW", "rent", "", 0.5)],
    )
    used_settings = {
        row.setting_name
        for row in Lake(spark, out_dir).read("rent_or_own_assumptions").collect()
    }
    assert len(used_settings) == 10 and "residual_value_ratio" not in used_settings


def brute_force_cheapest_mix(
    demand,
    spot_share,
    gpus_per_node,
    owned_rate,
    reserved_rate,
    on_demand_rate,
    spot_rate,
) -> tuple:
    mixes = []
    for owned, reserved in itertools.product(range(0, 41, gpus_per_node), range(41)):
        on_demand = float(
            np.maximum((1 - spot_share) * demand - owned - reserved, 0).sum()
        )
        spot = float(np.maximum(demand - owned - reserved, 0).sum()) - on_demand
        fixed_cost = len(demand) * (owned * owned_rate + reserved * reserved_rate)
        mixes.append(
            (
                spot_share,
                owned,
                reserved,
                on_demand,
                spot,
                fixed_cost + on_demand * on_demand_rate + spot * spot_rate,
            )
        )
    min_cost = min(mix[-1] for mix in mixes)
    return next(mix for mix in mixes if mix[-1] <= min_cost + 0.001)


def test_optimal_mix_matches_brute_force_search(spark):
    """The price grid includes ties, as well as spot prices above on-demand, which make the cost curve non-convex."""
    rng = np.random.default_rng(0)
    demand_rows = []
    terms = []
    expected = []
    cases = itertools.product(
        [0.0, 0.4, 1.0], [1, 8], [1.0, 2.0], [1.0, 1.5], [2.0, 4.0], [1.0, 9.0]
    )
    for case_id, case in enumerate(cases):
        demand = rng.choice([0, 8, *rng.uniform(0, 30, 6)], size=12)
        expected.append((str(case_id), *brute_force_cheapest_mix(demand, *case)))
        demand_rows += [(str(case_id), level) for level in demand.tolist()]
        terms.append((str(case_id), *case))

    rates_ddl = (
        "owned_krw double, reserved_krw double, on_demand_krw double, spot_krw double"
    )
    terms = create_small_df(
        spark,
        terms,
        f"gpu_type string, spot_share double, gpus_per_node long, {rates_ddl}",
    )
    assert_rows(
        optimize_procurement_mix(
            create_small_df(spark, demand_rows, "gpu_type string, demand double"), terms
        ),
        expected,
    )


def test_sensitivity_sweep_handles_many_low_confidence_budgets(spark, tmp_path):
    budgets = [
        SETTINGS[-1] | dict(setting_name=f"daily_budget_krw:t{n}", confidence="low")
        for n in range(10_100)
    ]
    lake_dir = write_lake(
        tmp_path, **worked_example() | {"cost_settings": SETTINGS + budgets}
    )
    assert ownership.sensitivity_sweep(spark, lake_dir).count() == 2 * 5 * (10_100 + 5)


def test_capacity_plan_reuses_published_forecast_without_retraining(spark, tmp_path):
    quotes = [
        *QUOTES,
        make_quote("fast.big", 0.15, "reserved"),
        make_quote("fast.big", 0.5, "spot"),
    ]
    lake_dir = write_lake(
        tmp_path / "in", **worked_example() | {"price_quotes": quotes}
    )
    out_dir = f"{tmp_path}/out"
    forecast_rows = [
        (gpu_type, hour, "learned", 5.0 if hour else 7.5)
        for gpu_type in ("FAST", "SLOW")
        for hour in range(168)
    ]
    forecast_df = create_small_df(
        spark,
        forecast_rows,
        "gpu_type string, hour_index long, model_name string, p90 double",
    )
    Lake(spark, out_dir).store("demand_forecast", forecast_df)

    # One owned node costs less than four reserved GPUs, and on-demand is cheapest for the single peak hour.
    fixed_cost = (3_120_000 + 1_314_000 * (0.25 + 0.75 * 2.2 / 16)) / 8_760 + 150
    expected = [
        (
            *row,
            0.0,
            4,
            1,
            row[3] - 5,
            0.0,
            fixed_cost + 2_000 * (row[3] - 5),
            2_000 * row[3],
        )
        for row in forecast_rows[:168]
    ]
    assert_rows(
        ownership.capacity_plan_run(spark, lake_dir, out_dir, reuse_forecast=True),
        expected,
    )
    assert Lake(spark, out_dir).read("capacity_plan_assumptions").count() == 10


def test_baseline_capacity_plan_totals_match_optimal_mix(spark, unruly):
    plan_df = ownership.capacity_plan_run(spark, unruly)
    assert plan_df.filter(
        "owned_gpus + reserved_gpus + on_demand_gpus + spot_gpus < p90 - 1e-9"
    ).isEmpty()
    grouped = plan_df.filter("model_name <> 'learned'").groupBy(
        "gpu_type", "spot_share", "owned_gpus", "reserved_gpus"
    )
    weekly_totals = rows_of(grouped.sum("on_demand_gpus", "spot_gpus", "cost_krw"))
    mixes_df = ownership.procurement_mix(spark, unruly)
    assert weekly_totals
    assert_rows(
        mixes_df.filter(mixes_df.gpu_type.isin([row[0] for row in weekly_totals])),
        weekly_totals,
    )
