"""Forecasting GPU demand, token demand and spot prices."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import (
    HOUR,
    HOURLY,
    HOURS_PER_WEEK,
    TRACE_ORIGIN,
    period_start,
    trace_timestamp,
)
from fleetledger.operators import baselines, boosted
from fleetledger.operators.baselines import (
    BASELINES,
    MOVING_AVERAGE,
    NAIVE,
    SEASONAL_NAIVE,
)
from fleetledger.operators.owners import with_owner
from fleetledger.operators.series import (
    SPOT_SERIES_KEY,
    gpu_demand_series,
    hourly_demand,
    spot_price_series,
    token_demand_series,
)
from fleetledger.operators.summaries import union_with_labels, union_all
from fleetledger.operators.usage import period_usage
from fleetledger.plans.context import output_lake
from fleetledger.session import materialize, run_concurrently
from fleetledger.sources.lake import Lake
from fleetledger.sources.tables import collect_distinct_days

log = logging.getLogger(__name__)

_TYPE = ["gpu_type"]
_SERVICE = ["service_name"]
_PUBLISHED_SCHEMA = """
    gpu_type string, origin_hour long, hour_index long, model_name string, p50 double, p90 double,
    baseline_wape double, backtest_wape double
"""


def _load_demand_series(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return gpu_demand_series(lake.tasks, lake.instances)


def _utc_hour_start() -> Column:
    return period_start(F.col("hour_index"), HOUR).alias("hour_start")


def hourly_demand_series(
    spark: SparkSession, folder: str, origin: datetime = TRACE_ORIGIN
) -> DataFrame:
    """Aggregate the trace into a gap-filled hourly demand series per GPU type."""
    hour_start = trace_timestamp(F.col("hour_index") * HOUR, origin).alias("hour_start")
    return _load_demand_series(spark, folder).select(
        "gpu_type", "hour_index", hour_start, "y"
    )


def baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three one-hour-ahead baseline forecasts of GPU demand."""
    return baselines.forecast_one_hour_ahead(
        _load_demand_series(spark, folder), _TYPE
    ).select("gpu_type", "hour_index", "y", *BASELINES)


def team_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the baselines on each team's hourly demand to measure how predictable it is."""
    lake = Lake(spark, folder)
    hourly_usage = period_usage(
        with_owner(lake.tasks, lake.jobs, lake.tags), lake.instances, HOURLY
    )
    return baselines.score_one_hour_ahead(hourly_demand(hourly_usage, "team"), ["team"])


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build lag, rolling and calendar features for day-ahead demand forecasting, without data leakage."""
    return baselines.forecast_features(_load_demand_series(spark, folder), _TYPE)


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the baselines with a daily rolling origin, using only data available at each origin."""
    return baselines.rolling_origin_backtest(_load_demand_series(spark, folder), _TYPE)


def forecast_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's hourly P50 and P90 demand from the seasonal naive baseline and its residuals."""
    return baselines.forecast_quantiles(_load_demand_series(spark, folder), _TYPE).drop(
        "y"
    )


def _holdout_scores(series: DataFrame, keys: list[str]) -> DataFrame:
    return baselines.score_quantiles(
        baselines.forecast_quantiles(series, keys, holdout_hours=HOURS_PER_WEEK), keys
    )


def quantile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the P50 and P90 demand forecasts on a holdout week using WAPE, pinball loss and coverage."""
    return _holdout_scores(_load_demand_series(spark, folder), _TYPE)


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag drift when the seasonal naive baseline's recent error is well above its backtest error."""
    return baselines.forecast_drift(_load_demand_series(spark, folder), _TYPE)


def hourly_token_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate serving events into a gap-filled hourly token demand series per service."""
    series = token_demand_series(Lake(spark, folder).events)
    return series.select("service_name", _utc_hour_start(), F.col("y").alias("tokens"))


def forecast_token_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's hourly P50 and P90 token demand for every service."""
    forecast = baselines.forecast_quantiles(
        token_demand_series(Lake(spark, folder).events), _SERVICE
    )
    return forecast.select(
        "service_name",
        _utc_hour_start(),
        F.col("baseline").alias("baseline_tokens"),
        "p50",
        "p90",
    )


def token_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each service's token forecast on a holdout week, using the same metrics as ``quantile_scores``."""
    return _holdout_scores(token_demand_series(Lake(spark, folder).events), _SERVICE)


def hourly_spot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample irregular spot ticks into forward-filled hourly price series."""
    series = spot_price_series(Lake(spark, folder).quotes)
    return series.select(
        *SPOT_SERIES_KEY,
        _utc_hour_start(),
        F.col("y").alias("usd_per_gpu_hour"),
        "tick_at",
    )


def forecast_spot_price(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next day's hourly spot price for every instance type and region with the three baselines."""
    last_week = spot_price_series(
        Lake(spark, folder).quotes, trailing_hours=HOURS_PER_WEEK
    )
    return baselines.forecast_future_hours(last_week, SPOT_SERIES_KEY).select(
        *SPOT_SERIES_KEY, _utc_hour_start(), *BASELINES
    )


def spot_price_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each baseline's day-ahead spot price forecasts over the full history of each series."""
    forecasts = baselines.forecast_from_regular_origins(
        spot_price_series(Lake(spark, folder).quotes), SPOT_SERIES_KEY
    )
    return baselines.score_models(forecasts, SPOT_SERIES_KEY).select(
        *SPOT_SERIES_KEY, "model_name", "n_hours", "wape"
    )


def forecast_boosted(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Train one boosted-tree model across all demand series and forecast the final holdout week.

    Writes ``held_out_forecast`` and the model's ``feature_importances``.
    """
    boosted_result = boosted.forecast_weeks(
        _load_demand_series(spark, folder), _TYPE, [HOURS_PER_WEEK]
    )
    tables = {
        "feature_importances": boosted_result.importances,
        "held_out_forecast": boosted_result.forecasts,
    }
    return output_lake(spark, out, "boosted").store_all(tables)["held_out_forecast"]


def select_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare the boosted model with all baselines on the last two weeks, and select it where it is clearly better.

    Writes ``backtest_forecasts``, the weekly ``model_comparison`` and ``model_decisions``.
    """
    series = _load_demand_series(spark, folder)
    boosted_result = boosted.forecast_weeks(
        series, _TYPE, [2 * HOURS_PER_WEEK, HOURS_PER_WEEK]
    )
    backtest = materialize(
        boosted.weekly_backtest(series, _TYPE, boosted_result.forecasts)
    )
    tables = {
        "backtest_forecasts": backtest,
        "model_comparison": baselines.score_models(
            backtest, [*_TYPE, "origin_hour"], boosted.MODELS
        ),
        "model_decisions": boosted.select_model(backtest, _TYPE),
    }
    wape_columns = [
        f"wape_{name}"
        for name in (NAIVE, MOVING_AVERAGE, SEASONAL_NAIVE, boosted.LEARNED)
    ]
    decisions = output_lake(spark, out, "selection").store_all(tables)[
        "model_decisions"
    ]
    return decisions.select("gpu_type", *wape_columns, "adopted_model")


def _build_forecast_tables(series: DataFrame) -> dict[str, DataFrame]:
    boosted_result = boosted.forecast_weeks(series, _TYPE, [HOURS_PER_WEEK, 0])
    backtest = materialize(
        boosted.weekly_backtest(series, _TYPE, boosted_result.forecasts)
    )
    decisions = boosted.select_model(backtest, _TYPE)
    baseline_coverage = _holdout_scores(series, _TYPE).select(
        "gpu_type", F.col("p90_coverage").alias("baseline_p90_coverage")
    )

    candidates = {
        boosted.LEARNED: boosted_result.forecasts.filter(F.col("y").isNull()),
        SEASONAL_NAIVE: baselines.forecast_quantiles(series, _TYPE),
    }
    forecast = (
        union_with_labels(candidates, "adopted_model")
        .join(decisions, [*_TYPE, "adopted_model"])
        .select(
            "gpu_type",
            "hour_index",
            F.col(f"wape_{SEASONAL_NAIVE}").alias("baseline_wape"),
            F.col(f"wape_{boosted.LEARNED}").alias("learned_wape"),
            F.col("adopted_model").alias("model_name"),
            *baselines.QUANTILES,
        )
    )
    return {
        "model_comparison": baselines.score_models(backtest, _TYPE, boosted.MODELS),
        "model_decisions": decisions.join(baseline_coverage, _TYPE),
        "feature_importances": boosted_result.importances,
        "demand_forecast": forecast,
    }


def demand_forecast_run(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Forecast next week's hourly P50 and P90 demand with the selected model and write ``demand_forecast``.

    A backtest on the last observed week selects the boosted model or the seasonal naive baseline. ``model_comparison``
    holds all models' scores for that week, and ``model_decisions`` the selection and both candidates' P90 coverage.
    """
    tables = _build_forecast_tables(_load_demand_series(spark, folder))
    return output_lake(spark, out, "forecast").store_all(tables)["demand_forecast"]


def _forecast_as_of(series: DataFrame, origin: int) -> DataFrame:
    """Build the ``demand_forecast_run`` forecast from data before ``origin``, for GPU types with demand by then."""
    history = series.filter(F.col("hour_index") < origin).withColumn(
        "series_end", F.lit(origin - 1).cast("long")
    )
    training_series = materialize(
        history.join(history.filter(F.col("y") > 0), _TYPE, "left_semi")
    )
    selected_wape = F.when(
        F.col("model_name") == boosted.LEARNED, F.col("learned_wape")
    ).otherwise(F.col("baseline_wape"))
    metadata_columns = {
        "origin_hour": F.lit(origin).cast("long"),
        "backtest_wape": selected_wape,
    }
    return (
        _build_forecast_tables(training_series)["demand_forecast"]
        .withColumns(metadata_columns)
        .drop("learned_wape")
    )


def deployed_forecast_monitor(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Snapshot each week's published forecast, score it against actual demand, and warn of drift.

    Each complete week with four weeks of history gets an immutable forecast in ``published_forecasts``. Later
    runs train only for new weeks. The scores overwrite ``forecast_scores``, and each drifted week is logged.
    """
    monitor_lake = output_lake(spark, out, "monitor")
    series = materialize(_load_demand_series(spark, folder))
    published = monitor_lake.table(
        "published_forecasts", "origin_hour"
    ).create_if_absent(_PUBLISHED_SCHEMA)
    hour = F.col("hour_index")
    is_scorable = hour.between(
        F.col("series_start") + boosted.MIN_SERIES_HOURS,
        F.col("series_end") + 1 - HOURS_PER_WEEK,
    )
    if (
        pending_origins := collect_distinct_days(
            series.filter(is_scorable & (hour % HOURS_PER_WEEK == 0)), "hour_index"
        )
        - published.days()
    ):
        published.append(
            union_all(
                run_concurrently(
                    spark,
                    [
                        partial(_forecast_as_of, series, origin)
                        for origin in pending_origins
                    ],
                )
            )
        )

    scored = baselines.score_deployed(published.read(), series, _TYPE)
    leading_columns = [
        "gpu_type",
        "origin_hour",
        "hour_index",
        "y",
        "model_name",
        "p50",
        "p90",
        "baseline_wape",
        "backtest_wape",
    ]
    scores = monitor_lake.store(
        "forecast_scores",
        scored.select(*leading_columns, *scored.drop(*leading_columns).columns),
    )
    for week in scores.filter(
        F.col("drifted") & (hour == F.col("origin_hour"))
    ).toLocalIterator():
        log_args = (week.gpu_type, week.origin_hour, week.live_wape, week.backtest_wape)
        log.warning(
            "the forecast for %s from hour %d drifted: WAPE %.2f against %.2f in its backtest",
            *log_args,
        )
    return scores
