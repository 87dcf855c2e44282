"""Tests for the boosted forecasting model: holdout accuracy, data leakage, and model selection."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from fleetledger.operators import baselines, boosted
from fleetledger.operators.series import fill_gaps
from fleetledger.operators.summaries import create_small_df
from fleetledger.plans import forecasting, forecasting_sql
from fleetledger.session import run_concurrently
from fleetledger.sources.lake import Lake
from tests.clusters import DAY, HOUR, instance, task
from tests.support import assert_matches_sql, assert_rows, rows_of, run_sql, write_lake

HOURS_PER_WEEK = 168


def make_series_df(spark, **values):
    rows = [
        (key, hour, float(y)) for key, ys in values.items() for hour, y in enumerate(ys)
    ]
    return fill_gaps(
        create_small_df(spark, rows, "key string, hour_index long, y double"), ["key"]
    )


def demand(lake_dir: str) -> pd.DataFrame:
    demand_pdf = run_sql(lake_dir, forecasting_sql.HOURLY_DEMAND_SERIES).to_pandas()
    return demand_pdf.pivot(index="hour_index", columns="gpu_type", values="y")


def pinball_loss(error: pd.DataFrame) -> float:
    return np.maximum(0.9 * error, -0.1 * error).to_numpy().sum()


@pytest.mark.parametrize("data, allowed", [("sample", 1.2), ("large_sample", 0.9)])
def test_holdout_error_is_within_allowed_ratio_of_seasonal_naive(
    spark, request, tmp_path, data, allowed
):
    lake_dir = request.getfixturevalue(data)
    forecast = forecasting.forecast_boosted(spark, lake_dir, str(tmp_path)).toPandas()
    forecast = forecast.pivot(index="hour_index", columns="gpu_type")
    history = demand(lake_dir)
    actual = history[-HOURS_PER_WEEK:]
    seasonal_naive = history.shift(HOURS_PER_WEEK)[-HOURS_PER_WEEK:]

    np.testing.assert_allclose(forecast.y, actual)
    assert ((forecast.p50 >= 0) & (forecast.p50 <= forecast.p90)).all(axis=None)
    assert (actual - forecast.p50).abs().to_numpy().sum() <= allowed * (
        actual - seasonal_naive
    ).abs().to_numpy().sum()
    assert pinball_loss(actual - forecast.p90) <= allowed * pinball_loss(
        actual - seasonal_naive
    )
    assert (actual <= forecast.p90).mean(axis=None) >= 0.8
    assert Lake(spark, str(tmp_path)).read(
        "feature_importances"
    ).toPandas().importance.sum() == pytest.approx(1)


def test_holdout_demand_does_not_leak_into_forecasts(spark):
    noise = np.random.default_rng(0).gamma(2, size=4 * HOURS_PER_WEEK)
    surge = np.r_[np.zeros(3 * HOURS_PER_WEEK), np.full(HOURS_PER_WEEK, 500.0)]
    original_df = make_series_df(spark, busy=noise, idle=0 * noise)
    surge_df = make_series_df(spark, busy=noise + surge, idle=surge)

    def predict_boosted(series_df):
        return boosted.forecast_weeks(
            series_df, ["key"], [HOURS_PER_WEEK]
        ).forecasts.drop("y")

    def predict_baseline(series_df):
        return baselines.forecast_quantiles(
            series_df, ["key"], holdout_hours=HOURS_PER_WEEK
        ).drop("y")

    for predict in (predict_boosted, predict_baseline):
        expected = rows_of(predict(original_df))
        assert len(expected) == 2 * HOURS_PER_WEEK and not any(
            None in row for row in expected
        )
        assert_rows(predict(surge_df), expected)


def test_forecast_is_robust_to_single_outlier(spark):
    values = np.random.default_rng(0).uniform(9, 11, size=6 * HOURS_PER_WEEK)
    values[3 * HOURS_PER_WEEK + 20] = 1e6
    forecast = boosted.forecast_weeks(
        make_series_df(spark, a=values), ["key"], [0]
    ).forecasts.toPandas()
    assert len(forecast) == HOURS_PER_WEEK and forecast.p50.between(8, 13).all()


def test_boosted_model_skips_series_shorter_than_four_weeks(spark, empty):
    assert boosted.forecast_weeks(
        make_series_df(spark, a=np.ones(4 * HOURS_PER_WEEK - 1)),
        ["key"],
        [HOURS_PER_WEEK, 0],
    ).forecasts.isEmpty()
    assert forecasting.demand_forecast_run(spark, empty).isEmpty()


def test_model_selection_uses_two_week_rolling_origin_backtest(spark, sample, tmp_path):
    decisions = forecasting.select_model(spark, sample, str(tmp_path)).collect()
    history = demand(sample)
    backtest = (
        Lake(spark, str(tmp_path))
        .read("backtest_forecasts")
        .toPandas()
        .sort_values("hour_index")
    )
    assert {row.gpu_type for row in decisions} == set(history)
    for row in decisions:
        y = history[row.gpu_type].to_numpy()
        train_windows = [y[: -2 * HOURS_PER_WEEK], y[:-HOURS_PER_WEEK]]
        forecasts = {
            "wape_naive": np.repeat(
                [y_train[-1] for y_train in train_windows], HOURS_PER_WEEK
            ),
            "wape_moving_average_24h": np.repeat(
                [y_train[-24:].mean() for y_train in train_windows], HOURS_PER_WEEK
            ),
            "wape_seasonal_naive_168h": y[-3 * HOURS_PER_WEEK : -HOURS_PER_WEEK],
            "wape_learned": backtest[
                backtest.gpu_type == row.gpu_type
            ].learned.to_numpy(),
        }
        for metric, forecast in forecasts.items():
            assert row[metric] == pytest.approx(
                np.abs(y[-2 * HOURS_PER_WEEK :] - forecast).sum()
                / y[-2 * HOURS_PER_WEEK :].sum()
            )
        assert (row.adopted_model == "learned") == (
            row.wape_learned < 0.95 * row.wape_seasonal_naive_168h
        )
    assert Lake(spark, str(tmp_path)).read("model_comparison").count() == 2 * 4 * len(
        decisions
    )


def test_baseline_is_selected_when_not_outperformed(spark, tmp_path):
    weekly_instances = [
        instance("j", "w", week * 7 * DAY, week * 7 * DAY + 9 * HOUR)
        for week in range(6)
    ]
    lake_dir = write_lake(
        tmp_path / "in", trace_tasks=[task("j")], trace_instances=weekly_instances
    )
    out_dir = str(tmp_path / "out")
    forecast_df = forecasting.demand_forecast_run(spark, lake_dir, out_dir)
    quantiles_sql = (
        f"SELECT * EXCLUDE (baseline) FROM ({forecasting_sql.FORECAST_QUANTILES})"
    )
    assert_matches_sql(
        forecast_df.select("gpu_type", "hour_index", "p50", "p90"),
        lake_dir,
        quantiles_sql,
    )
    decisions_df = (
        Lake(spark, out_dir)
        .read("model_decisions")
        .select("adopted_model", "baseline_p90_coverage")
    )
    assert_rows(decisions_df, [("seasonal_naive_168h", 1.0)])


def test_next_week_is_forecast_for_every_series(spark, unruly):
    forecast = forecasting.demand_forecast_run(spark, unruly).toPandas()
    history = demand(unruly)
    expected_wape = (history - history.shift(HOURS_PER_WEEK))[
        -HOURS_PER_WEEK:
    ].abs().sum() / history[-HOURS_PER_WEEK:].sum().replace(0, np.nan)
    for gpu_type, group in forecast.groupby("gpu_type"):
        assert sorted(group.hour_index - history.index[-1]) == list(
            range(1, HOURS_PER_WEEK + 1)
        )
        np.testing.assert_allclose(group.baseline_wape, expected_wape[gpu_type])
    assert set(forecast.gpu_type) == set(history)
    assert (
        (forecast.model_name == "learned")
        == (forecast.learned_wape < 0.95 * forecast.baseline_wape)
    ).all()
    assert (
        np.isfinite(forecast.p90) & (forecast.p50 >= 0) & (forecast.p50 <= forecast.p90)
    ).all()


def test_backtest_rejects_horizon_longer_than_one_week(spark):
    with pytest.raises(ValueError, match="beyond a week"):
        baselines.rolling_origin_backtest(
            make_series_df(spark, a=[1]), ["key"], horizon=HOURS_PER_WEEK + 1
        )


def test_new_gpu_types_get_zero_forecast_and_are_scored_on_all_demand(spark, tmp_path):
    active_hours = {
        "old": (0, 1_008),
        "fifth_week": (700, 800),
        "sixth_week": (900, 1_008),
    }
    instances = [
        instance(gpu_type, "w", start * HOUR, end * HOUR)
        for gpu_type, (start, end) in active_hours.items()
    ]
    lake_dir = write_lake(
        tmp_path,
        trace_tasks=[task(gpu_type, gpu_type=gpu_type) for gpu_type in active_hours],
        trace_instances=instances,
    )
    jobs = (
        forecasting.forecast_boosted,
        forecasting.select_model,
        forecasting.demand_forecast_run,
    )
    results = run_concurrently(spark, [partial(job, spark, lake_dir) for job in jobs])
    holdout, decisions, next_week = (
        df.toPandas().set_index("gpu_type") for df in results
    )

    for forecast in (holdout, next_week):
        assert len(forecast) == 3 * HOURS_PER_WEEK
        assert (
            np.isfinite(forecast.p90)
            & (forecast.p50 >= 0)
            & (forecast.p50 <= forecast.p90)
        ).all()
    assert (holdout.p90["sixth_week"] == 0).all()
    assert (
        decisions.wape_learned["sixth_week"] == 1
        and decisions.wape_learned["fifth_week"] >= 1
    )
    assert (
        set(next_week.learned_wape["sixth_week"]) == {1}
        and next_week.learned_wape["fifth_week"].isna().all()
    )


def test_monitor_reuses_published_forecasts_and_scores_them_against_actuals(
    spark, tmp_path, monkeypatch, caplog
):
    def run_monitor(scenario: str, surge_gpus: int):
        tasks = [
            task("steady"),
            task("surge", plan_gpu=100 * surge_gpus),
            task("new", gpu_type="SLOW"),
        ]
        instances = [
            instance(job, "w", 0 if job == "steady" else 28 * DAY, 36 * DAY)
            for job in ("steady", "surge", "new")
        ]
        lake_dir = write_lake(
            tmp_path / scenario, trace_tasks=tasks, trace_instances=instances
        )
        return forecasting.deployed_forecast_monitor(spark, lake_dir, f"{tmp_path}/out")

    def make_expected_rows(y: float, error: float) -> list[tuple]:
        published = ("seasonal_naive_168h", 1.0, 1.0, 0.0, 0.0)
        return [
            ("FAST", 672, hour, y, *published, error, error, float(y == 1), y > 1)
            for hour in range(672, 840)
        ]

    assert_rows(run_monitor("calm", 0), make_expected_rows(1.0, 0.0))
    monkeypatch.setattr(boosted, "forecast_weeks", None)
    assert_rows(run_monitor("surging", 3), make_expected_rows(4.0, 0.75))
    assert caplog.text.count("FAST from hour 672 drifted") == 1
