"""Baseline forecasts that need no training, and utilities for evaluating any forecast.

A learned model is only deployed where it clearly outperforms the weekly baseline.
Each ``series`` argument holds gap-free hourly time series from ``operators.series``, identified by ``keys``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    day_index_from_hour,
)
from fleetledger.functions.measures import is_true, coalesce_zero
from fleetledger.functions.scores import coverage, pinball_loss, wape
from fleetledger.operators.series import with_series_bounds

NAIVE = "naive"
SEASONAL_NAIVE = "seasonal_naive_168h"
MOVING_AVERAGE = "moving_average_24h"
BASELINES = (NAIVE, SEASONAL_NAIVE, MOVING_AVERAGE)
QUANTILES = {"p50": 0.5, "p90": 0.9}
SATURDAY = 5
# Drift is flagged when a model's error exceeds this multiple of its backtest error.
DRIFT_TOLERANCE = 1.2
# Inclusive (min_lag, max_lag) range, in hours before the target, that each baseline averages over.
_LAG_AND_WINDOW_HOURS = {
    NAIVE: (1, 1),
    SEASONAL_NAIVE: (HOURS_PER_WEEK, HOURS_PER_WEEK),
    MOVING_AVERAGE: (1, HOURS_PER_DAY),
}


def time_ordered_window(keys: Sequence[Column | str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``hour_index``."""
    return Window.partitionBy(*keys).orderBy("hour_index")


def hour_of_day() -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod("hour_index", F.lit(HOURS_PER_DAY))


def day_of_week() -> Column:
    """Return the day of the week, where 0 is Monday, the first day of the trace."""
    return F.pmod(day_index_from_hour(), F.lit(DAYS_PER_WEEK))


def trailing_aggregate(
    agg_fn: Callable[[str], Column], hours: int, lag: int, keys: Sequence[str]
) -> Column:
    """Aggregate ``y`` over a window of ``hours`` ending ``lag`` hours back. Return null for incomplete windows."""
    window = time_ordered_window(keys)
    max_lag = lag + hours - 1
    return F.when(
        F.row_number().over(window) > max_lag,
        agg_fn("y").over(window.rowsBetween(-max_lag, -lag)),
    )


def forecast_one_hour_ahead(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a one-hour-ahead forecast column for each baseline."""
    window = time_ordered_window(keys)
    return series.withColumns(
        {
            NAIVE: F.lag("y").over(window),
            SEASONAL_NAIVE: F.lag("y", HOURS_PER_WEEK).over(window),
            MOVING_AVERAGE: trailing_aggregate(F.avg, HOURS_PER_DAY, 1, keys),
        }
    )


def forecast_from_origins(
    series: DataFrame, keys: Sequence[str], origin: Column
) -> DataFrame:
    """Add ``origin_hour`` and each baseline's forecast as of that origin, for horizons of up to a week.

    Only values before the origin are available, so the naive and moving-average forecasts are held constant.
    """
    one_step_forecasts = forecast_one_hour_ahead(series, keys).withColumn(
        "origin_hour", origin
    )
    origin_window = time_ordered_window([*keys, "origin_hour"])
    return one_step_forecasts.withColumns(
        {name: F.first(name).over(origin_window) for name in (NAIVE, MOVING_AVERAGE)}
    )


def forecast_from_regular_origins(
    series: DataFrame, keys: Sequence[str], horizon: int = HOURS_PER_DAY
) -> DataFrame:
    """Run ``forecast_from_origins`` at each multiple of ``horizon``, keeping hours that all baselines can forecast."""
    if not 0 < horizon <= HOURS_PER_WEEK:
        raise ValueError(
            "beyond a week, the weekly baseline would read hours after the origin"
        )
    origin = F.col("hour_index") - F.pmod("hour_index", F.lit(horizon))
    return forecast_from_origins(series, keys, origin).dropna(subset=list(BASELINES))


def forecast_future_hours(
    series: DataFrame, keys: Sequence[str], horizon: int = HOURS_PER_DAY
) -> DataFrame:
    """Return baseline forecasts for the ``horizon`` hours after each series ends; null where history is too short."""
    origin = F.least("hour_index", F.col("series_end") + 1)
    return forecast_from_origins(extend(series, horizon), keys, origin).filter(
        F.col("hour_index") > F.col("series_end")
    )


def extend(series: DataFrame, hours: int) -> DataFrame:
    """Append ``hours`` future rows with null ``y`` to every series."""
    hour = F.col("hour_index")
    end = F.col("series_end")
    sequence_end = F.when(hour == end, end + hours).otherwise(hour)
    extended = series.withColumn(
        "hour_index", F.explode(F.sequence(hour, sequence_end))
    )
    return extended.withColumn("y", F.when(hour <= end, F.col("y")))


def score_models(
    forecasts: DataFrame, keys: Sequence[str], models: Sequence[str] = BASELINES
) -> DataFrame:
    """Return one row per key and model with totals and WAPE. All models are scored on the same hours."""
    y = F.col("y")
    scores = [
        F.struct(
            F.lit(name).alias("model_name"),
            F.count("*").alias("n_hours"),
            F.sum(y).cast("double").alias("actual_total"),
            F.sum(name).cast("double").alias("forecast_total"),
            F.sum(F.abs(y - F.col(name))).cast("double").alias("abs_error"),
            wape(y, F.col(name)).alias("wape"),
        )
        for name in models
    ]
    return (
        forecasts.groupBy(*keys)
        .agg(F.array(*scores).alias("scores"))
        .select(*keys, F.inline("scores"))
    )


def score_one_hour_ahead(demand: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each baseline's WAPE after the first week from ``hourly_demand``, without gap filling.

    Most keys are idle most of the time. In an idle hour the error equals the forecast, so the total idle error
    is the total forecast minus the forecast for active hours. This avoids generating rows for idle hours.
    """
    y = F.col("y")
    hour = F.col("hour_index")
    window = time_ordered_window(keys)
    eval_start = F.col("series_start") + HOURS_PER_WEEK
    eval_end = F.col("series_end")
    forecasts, scores = {}, []
    for name, (min_lag, max_lag) in _LAG_AND_WINDOW_HOURS.items():
        window_size = max_lag - min_lag + 1
        forecasts[name] = (
            coalesce_zero(F.sum(y).over(window.rangeBetween(-max_lag, -min_lag)))
            / window_size
        )
        n_target_hours = F.greatest(
            F.least(hour + max_lag, eval_end)
            - F.greatest(hour + min_lag, eval_start)
            + 1,
            F.lit(0),
        )
        active_correction = F.when(
            hour >= eval_start, F.abs(y - F.col(name)) - F.col(name)
        ).otherwise(0)
        abs_error = F.greatest(
            F.sum(y * n_target_hours / window_size + active_correction), F.lit(0.0)
        )
        model_wape = F.try_divide(abs_error, F.sum(F.when(hour >= eval_start, y)))
        scores.append(
            F.struct(F.lit(name).alias("model_name"), model_wape.alias("wape"))
        )
    active_hours = (
        with_series_bounds(demand).filter(eval_start <= eval_end).withColumns(forecasts)
    )
    by_key = active_hours.groupBy(
        *keys, (eval_end - eval_start + 1).alias("n_hours")
    ).agg(F.array(*scores).alias("scores"))
    return by_key.select("*", F.inline("scores")).select(
        *keys, "model_name", "n_hours", "wape"
    )


def rolling_origin_backtest(
    series: DataFrame, keys: Sequence[str], horizon: int = HOURS_PER_DAY
) -> DataFrame:
    """Score the baselines at each multiple of ``horizon`` that has a week of history and a full horizon of actuals."""
    scores = score_models(
        forecast_from_regular_origins(series, keys, horizon), [*keys, "origin_hour"]
    )
    return scores.filter(F.col("n_hours") == horizon).drop("n_hours")


def forecast_features(
    series: DataFrame, keys: Sequence[str], horizon: int = HOURS_PER_DAY
) -> DataFrame:
    """Build lag, rolling and calendar features using only data from at least ``horizon`` hours before the target."""
    window = time_ordered_window(keys)
    lags = sorted(
        lag
        for lag in {horizon, horizon + HOURS_PER_DAY, HOURS_PER_WEEK}
        if lag >= horizon
    )
    return series.select(
        *keys,
        "hour_index",
        "y",
        *[F.lag("y", lag).over(window).alias(f"lag_{lag}") for lag in lags],
        trailing_aggregate(F.avg, HOURS_PER_DAY, horizon, keys).alias("mean_24"),
        trailing_aggregate(F.max, HOURS_PER_DAY, horizon, keys).alias("max_24"),
        trailing_aggregate(F.avg, HOURS_PER_WEEK, horizon, keys).alias("mean_168"),
        trailing_aggregate(F.stddev_samp, HOURS_PER_WEEK, horizon, keys).alias(
            "std_168"
        ),
        hour_of_day().alias("hour_of_day"),
        day_of_week().alias("day_of_week"),
        (day_of_week() >= SATURDAY).alias("is_weekend"),
    )


def forecast_quantiles(
    series: DataFrame, keys: Sequence[str], holdout_hours: int = 0
) -> DataFrame:
    """Forecast a week of ``p50`` and ``p90`` as the weekly ``baseline`` plus the exact quantiles of its past errors.

    Quantiles are used because capacity provisioned for the mean falls short half of the time. The forecast starts
    ``holdout_hours`` before the series ends, uses only earlier data, and includes the actual ``y`` where known.
    """
    window = time_ordered_window(keys)
    hour = F.col("hour_index")
    origin = F.col("series_end") + 1 - holdout_hours
    errors = series.withColumns(
        {
            "error": F.when(
                hour < origin, F.col("y") - F.lag("y", HOURS_PER_WEEK).over(window)
            ),
            "next_week": F.lead("y", HOURS_PER_WEEK).over(window),
        }
    )
    error_quantiles = F.percentile("error", list(QUANTILES.values())).over(
        Window.partitionBy(*keys)
    )
    last_week = errors.withColumn("margins", error_quantiles).filter(
        F.col("margins").isNotNull() & hour.between(origin - HOURS_PER_WEEK, origin - 1)
    )
    return last_week.select(
        *keys,
        (hour + HOURS_PER_WEEK).alias("hour_index"),
        F.col("next_week").alias("y"),
        F.col("y").alias("baseline"),
        *[
            F.greatest(F.col("y") + F.col("margins")[i], F.lit(0.0)).alias(name)
            for i, name in enumerate(QUANTILES)
        ],
    )


def score_quantiles(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the WAPE of ``p50``, the pinball loss of both quantiles, and the coverage of ``p90``."""
    y = F.col("y")
    p50 = F.col("p50")
    p90 = F.col("p90")
    return forecasts.groupBy(*keys).agg(
        wape(y, p50).alias("wape"),
        pinball_loss(y, p50, QUANTILES["p50"]).alias("pinball_p50"),
        pinball_loss(y, p90, QUANTILES["p90"]).alias("pinball_p90"),
        coverage(y, p90).alias("p90_coverage"),
    )


def forecast_drift(
    series: DataFrame,
    keys: Sequence[str],
    backtest_weeks: int = 2,
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Flag drift at each day's end by comparing the weekly baseline's trailing-week WAPE with its initial backtest."""
    time_window = time_ordered_window(keys)
    offset = F.col("hour_index") - F.col("series_start")
    backtest_end = (1 + backtest_weeks) * HOURS_PER_WEEK
    errors = series.withColumn(
        "error", F.abs(F.col("y") - F.lag("y", HOURS_PER_WEEK).over(time_window))
    )

    def wape_over(window: WindowSpec, condition: Column) -> Column:
        error, demand = (
            F.sum(F.when(condition, F.col(name))).over(window)
            for name in ("error", "y")
        )
        return F.try_divide(error, demand)

    scored = errors.withColumns(
        {
            "backtest_wape": wape_over(
                Window.partitionBy(*keys),
                offset.between(HOURS_PER_WEEK, backtest_end - 1),
            ),
            "recent_wape": wape_over(
                time_window.rowsBetween(1 - HOURS_PER_WEEK, 0), F.lit(True)
            ),
        }
    )
    return scored.filter(
        (hour_of_day() == HOURS_PER_DAY - 1)
        & (offset >= backtest_end + HOURS_PER_WEEK - 1)
    ).select(
        *keys,
        day_index_from_hour().alias("day_index"),
        "backtest_wape",
        "recent_wape",
        is_true(F.col("recent_wape") > tolerance * F.col("backtest_wape")).alias(
            "drifted"
        ),
    )


def score_deployed(
    published: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Join published forecasts to the actual ``y``, add weekly live metrics and flag drift from ``backtest_wape``."""
    y, week_keys = F.col("y"), [*keys, "origin_hour"]
    actuals = forecast_one_hour_ahead(series, keys).select(
        *keys, "hour_index", "y", SEASONAL_NAIVE
    )
    joined = published.join(actuals, [*keys, "hour_index"])
    scores = joined.groupBy(*week_keys).agg(
        wape(y, F.col("p50")).alias("live_wape"),
        wape(y, F.col(SEASONAL_NAIVE)).alias("live_baseline_wape"),
        coverage(y, F.col("p90")).alias("p90_coverage"),
    )
    drifted = is_true(F.col("live_wape") > tolerance * F.col("backtest_wape"))
    return (
        joined.drop(SEASONAL_NAIVE)
        .join(scores, week_keys)
        .withColumn("drifted", drifted)
    )
