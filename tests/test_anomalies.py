"""Test STL decomposition against a pointwise reference implementation, and the learned detector on known incidents."""

import numpy as np
import pytest

from fleetledger.functions.stl import Stl
from fleetledger.operators.anomalies import score_daily_costs, score_hourly_costs
from fleetledger.operators.incidents import detect_incidents, aggregate_ticket_labels
from fleetledger.operators.series import fill_gaps
from fleetledger.operators.summaries import create_small_df
from fleetledger.plans import anomalies, common_sql, forecasting_sql
from fleetledger.sources.lake import Lake
from tests.support import assert_rows, run_sql


def reference_loess_fit(values: np.ndarray, window: int, position: int) -> float:
    offsets = np.arange(len(values)) - position
    nearest = np.argsort(np.abs(offsets))[:window]
    weights = (
        1 - (np.abs(offsets[nearest]) / np.abs(offsets[nearest]).max()) ** 3
    ) ** 3
    return np.polyfit(offsets[nearest], values[nearest], 1, w=np.sqrt(weights))[1]


def reference_residuals(cost: np.ndarray) -> np.ndarray:
    hours = range(len(cost))
    trend = np.zeros(len(cost))
    for _ in range(5):
        detrended = cost - trend
        low_pass = cycles = np.array(
            [
                reference_loess_fit(detrended[hour % 24 :: 24], 13, hour // 24)
                for hour in range(-24, len(cost) + 24)
            ]
        )
        for width in (24, 24, 3):
            low_pass = np.lib.stride_tricks.sliding_window_view(low_pass, width).mean(
                axis=1
            )
        seasonal = cycles[24:-24] - [
            reference_loess_fit(low_pass, 25, hour) for hour in hours
        ]
        trend = np.array(
            [reference_loess_fit(cost - seasonal, 49, hour) for hour in hours]
        )
    return cost - trend - seasonal


def make_hourly_costs_df(spark, **costs_by_key):
    rows = [
        (key, hour - 50, float(cost))
        for key, costs in costs_by_key.items()
        for hour, cost in enumerate(costs)
    ]
    return fill_gaps(
        create_small_df(spark, rows, "key string, hour_index long, cost_krw double"),
        ["key"],
    )


def test_flagged_hours_match_reference_decomposition(spark, unruly):
    costs_sql = f"SELECT *, y * rate AS cost FROM {forecasting_sql.DEMAND} JOIN {common_sql.rates()} USING (gpu_type)"
    expected = []
    for gpu_type, series in (
        run_sql(unruly, costs_sql)
        .to_pandas()
        .sort_values("hour_index")
        .groupby("gpu_type")
    ):
        residuals = reference_residuals(series.cost.to_numpy())
        z_scores = (residuals - residuals.mean()) / residuals.std(ddof=1)
        hourly_rows = zip(
            series.hour_index.tolist(),
            series.cost.tolist(),
            residuals.tolist(),
            z_scores.tolist(),
        )
        expected += [(gpu_type, *row) for row in hourly_rows if abs(row[-1]) > 3]
    assert expected
    assert_rows(anomalies.cost_anomalies_stl(spark, unruly), expected)


def test_linear_trend_with_daily_seasonality_has_zero_residuals():
    hours = np.arange(500)
    np.testing.assert_allclose(
        Stl().residuals(3.0 * hours + (hours % 24) ** 2), 0, atol=1e-8
    )


def test_blockwise_decomposition_matches_full_series_decomposition(spark):
    cost = np.random.default_rng(0).gamma(2, 100, size=7_001)
    scored_df = score_hourly_costs(
        make_hourly_costs_df(spark, a=cost), ["key"], block_hours=1_000
    ).orderBy("hour_index")
    np.testing.assert_allclose(
        scored_df.toPandas().residual_krw, Stl().residuals(cost), atol=1e-9
    )


def test_constant_and_short_series_are_not_scored(spark):
    constant_df = score_hourly_costs(
        make_hourly_costs_df(spark, flat=np.full(336, 1e6)), ["key"]
    )
    assert constant_df.where("z_score IS NULL").count() == 336
    assert score_hourly_costs(
        make_hourly_costs_df(spark, short=np.arange(335) % 5), ["key"]
    ).isEmpty()


def make_team_days_df(
    spark, wasteful: set[tuple], spiking: set[tuple], storms: set[tuple] = frozenset()
):
    """Build scored daily costs for 30 stable teams over 60 days, injecting incidents on the given team-days."""
    rng, rows = np.random.default_rng(0), []
    for team_day in [(f"t{team}", day) for team in range(30) for day in range(60)]:
        cost = rng.uniform(900, 1_100) * (8 if team_day in spiking else 1)
        waste = cost * (0.95 if team_day in wasteful else rng.uniform(0.1, 0.2))
        rows.append(
            (
                *team_day,
                30 if team_day in storms else 3,
                cost,
                waste,
                cost / 10,
                0.0,
                cost / 20,
            )
        )
    schema = """
        team string, day_index long, n_jobs long, cost_krw double, waste_cost_krw double, allocated_gpu_hours double,
        failed_gpu_hours double, largest_job_gpu_hours double
    """
    return score_daily_costs(
        fill_gaps(create_small_df(spark, rows, schema), ["team"], "day_index"), ["team"]
    )


INCIDENTS = {
    (f"t{team}", day) for team in range(30) for day in (10 + team, 46 + team % 10)
}


def make_tickets_df(spark, **team_days_by_status: set[tuple]):
    rows = [
        (*team_day, status)
        for status, team_days in team_days_by_status.items()
        for team_day in [*team_days, *team_days]
    ]
    return create_small_df(
        spark, rows, "team string, day_index long, review_status string"
    )


def test_confirmed_ticket_overrides_dismissals_and_open_ticket_leaves_label_null(spark):
    team_days = [("t", day) for day in range(3)]
    labels_df = aggregate_ticket_labels(
        make_tickets_df(
            spark,
            dismissed={*team_days, (None, 0)},
            confirmed={team_days[0]},
            open={team_days[1]},
        )
    )
    assert_rows(labels_df, [("t", 0, True), ("t", 1, None), ("t", 2, False)])


def test_detector_is_not_adopted_when_outlier_fence_performs_equally_well(spark):
    result = detect_incidents(
        make_team_days_df(spark, wasteful=INCIDENTS, spiking=set()),
        make_tickets_df(spark, confirmed=INCIDENTS),
    )
    assert_rows(
        result.evaluation.select(
            "rule_recall", "fence_f1", "combined_recall", "adopted"
        ),
        [(0.0, 1.0, 1.0, False)],
    )


def test_detector_is_adopted_when_both_rules_miss_incidents(spark):
    result = detect_incidents(
        make_team_days_df(spark, set(), set(), storms=INCIDENTS),
        make_tickets_df(spark, confirmed=INCIDENTS),
    )
    assert_rows(
        result.evaluation.select(
            "incidents", "rule_recall", "combined_recall", "adopted"
        ),
        [(30, 0.0, 1.0, True)],
    )
    alerts = result.anomalies.where("alert AND NOT rule_flagged").collect()
    assert {(row.team, row.day_index) for row in alerts} == INCIDENTS
    assert all(
        "jobs" in row.main_signal and row.rule_blind_spot == "total_cost_looks_ordinary"
        for row in alerts
    )


def test_detector_is_not_adopted_when_rule_detects_all_incidents(spark):
    spikes = {
        (f"t{team}", 20 + team if team < 15 else 46 + team % 10) for team in range(30)
    }
    result = detect_incidents(
        make_team_days_df(spark, wasteful=set(), spiking=spikes),
        make_tickets_df(spark, confirmed=spikes),
    )
    assert_rows(
        result.evaluation.select(
            "incidents", "rule_recall", "rule_limits_shown", "adopted"
        ),
        [(15, 1.0, False, False)],
    )
    assert result.anomalies.where("alert AND NOT rule_flagged").isEmpty()


def test_detector_improves_recall_over_rule_on_held_out_days(
    spark, large_sample, tmp_path
):
    flagged_df = anomalies.learned_cost_anomalies(spark, large_sample, str(tmp_path))
    evaluation = Lake(spark, str(tmp_path)).read("detector_evaluation").first()
    assert evaluation.combined_recall > evaluation.rule_recall
    assert (
        evaluation.adopted
        and evaluation.combined_precision > evaluation.every_day_precision
    )
    assert flagged_df.where("learned_flagged AND main_signal IS NULL").isEmpty()


@pytest.mark.parametrize("data", ["worked", "empty"])
def test_insufficient_history_produces_no_anomalies(spark, request, data):
    assert anomalies.learned_cost_anomalies(
        spark, request.getfixturevalue(data)
    ).isEmpty()
