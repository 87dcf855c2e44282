"""Week-ahead forecasting with one gradient-boosted tree (GBT) model across all series, plus model selection.

Each series is scaled by its median positive hourly demand and log-transformed, so that large and small series
can share a model. The model predicts each hour's deviation from the same hour in earlier weeks. The ``usual``
values are medians, so a single spike doesn't distort weeks of forecasts. Spark's GBTs have no quantile loss, so
P50 and P90 add per-series residual quantiles to the prediction, which is the shift that minimises pinball loss.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAYS_PER_WEEK, HOURS_PER_WEEK
from fleetledger.functions.measures import is_true, coalesce_zero
from fleetledger.functions.scores import coverage, wape
from fleetledger.operators.baselines import (
    BASELINES,
    QUANTILES,
    SEASONAL_NAIVE,
    day_of_week,
    extend,
    forecast_from_origins,
    hour_of_day,
    time_ordered_window,
)
from fleetledger.operators.summaries import create_small_df, union_all
from fleetledger.session import materialize, run_concurrently

LEARNED = "learned"
MODELS = (*BASELINES, LEARNED)
MIN_SERIES_HOURS = 4 * HOURS_PER_WEEK
# The learned model is selected only if its WAPE is below this fraction of the weekly baseline's.
ADOPTION_RATIO = 0.95

FEATURES = (
    "usual_for_weekday_and_hour",
    "gap_to_usual_for_hour",
    "gap_to_last_week",
    "hour_of_day",
    "day_of_week",
)
TREE_SETTINGS = {
    "maxIter": 8,
    "maxDepth": 3,
    "stepSize": 0.25,
    "minInstancesPerNode": 100,
    "seed": 1,
}
_USUAL_WEEKS, _USUAL_DAYS = 8, 28
# Squared error is sensitive to outliers, so log-scale labels are clipped to this magnitude.
_MAX_LABEL = 1.5
_EXAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class LearnedForecasts:
    """Hourly ``forecasts`` (``p50``, ``p90`` and the actual ``y``) and each model's feature ``importances``."""

    forecasts: DataFrame
    importances: DataFrame


def _is_before_origin() -> Column:
    return F.col("hour_index") < F.col("origin_hour")


def _build_examples(
    series: DataFrame, keys: Sequence[str], holdouts: Sequence[int]
) -> DataFrame:
    """Build features and labels up to a week past each holdout's origin. Demand features lag by at least a week."""
    weekly_window = time_ordered_window([*keys, hour_of_day(), day_of_week()])
    daily_window = time_ordered_window([*keys, hour_of_day()])
    eligible_series = series.filter(
        F.col("series_end") - F.col("series_start") + 1 >= MIN_SERIES_HOURS
    )
    median = F.percentile("y", 0.5)
    positive_history = F.when(_is_before_origin() & (F.col("y") > 0), F.col("y"))
    examples = (
        extend(eligible_series, HOURS_PER_WEEK)
        .withColumns(
            {
                "last_week": F.lag("y").over(weekly_window),
                "weekly": median.over(weekly_window.rowsBetween(-_USUAL_WEEKS, -1)),
                "daily": median.over(
                    daily_window.rowsBetween(
                        1 - DAYS_PER_WEEK - _USUAL_DAYS, -DAYS_PER_WEEK
                    )
                ),
            }
        )
        .withColumn("holdout_hours", F.explode(F.lit(list(holdouts))))
        .withColumn("origin_hour", F.col("series_end") + 1 - F.col("holdout_hours"))
        .withColumn(
            "scale",
            F.percentile(positive_history, 0.5).over(
                Window.partitionBy(*keys, "holdout_hours")
            ),
        )
        .filter(
            F.col("last_week").isNotNull()
            & (F.col("hour_index") < F.col("origin_hour") + HOURS_PER_WEEK)
        )
    )

    def log_scale(name: str) -> Column:
        return F.log1p(F.coalesce(F.try_divide(name, "scale"), F.lit(0.0)))

    baseline = log_scale("weekly")
    deviation = log_scale("y") - baseline
    features = F.array(
        baseline,
        log_scale("daily") - baseline,
        log_scale("last_week") - baseline,
        hour_of_day(),
        day_of_week(),
    )
    return examples.select(
        *keys,
        "holdout_hours",
        "origin_hour",
        "hour_index",
        "y",
        "scale",
        baseline.alias("usual"),
        deviation.alias("departure"),
        F.least(F.greatest(deviation, F.lit(-_MAX_LABEL)), F.lit(_MAX_LABEL)).alias(
            "label"
        ),
        array_to_vector(features).alias("features"),
    )


def forecast_weeks(
    series: DataFrame, keys: Sequence[str], holdouts: Sequence[int]
) -> LearnedForecasts:
    """For each holdout, forecast the week starting that many hours before the series ends; 0 means next week.

    A separate model is trained for each week, using only earlier hours. Series shorter than four weeks are
    excluded, and series with no demand before the origin get a forecast of zero.
    """
    spark = series.sparkSession
    examples = materialize(_build_examples(series, keys, holdouts))

    def fit_and_predict(holdout: int) -> tuple[DataFrame, list[tuple]]:
        fold = examples.filter(F.col("holdout_hours") == holdout)
        # Avoid leakage: a series with no demand before the origin is only present because of later data.
        training_data = fold.filter(_is_before_origin() & F.col("scale").isNotNull())
        n_partitions = math.ceil(training_data.count() / _EXAMPLES_PER_TASK)
        if n_partitions == 0:
            return fold.withColumn("prediction", F.lit(0.0)), []
        # GBTs sample rows to choose split candidates, so fix the partitioning and sort order for reproducibility.
        partitioned = training_data.repartition(
            n_partitions, *keys
        ).sortWithinPartitions(*keys, "hour_index")
        model = GBTRegressor(**TREE_SETTINGS).fit(partitioned)
        weights = model.featureImportances.toArray().tolist()
        return model.transform(fold), [
            (holdout, name, weight) for name, weight in zip(FEATURES, weights)
        ]

    predictions, importances = zip(
        *run_concurrently(
            spark, [partial(fit_and_predict, holdout) for holdout in holdouts]
        )
    )
    residual = F.when(_is_before_origin(), F.col("departure") - F.col("prediction"))
    shifts = F.percentile(residual, list(QUANTILES.values())).over(
        Window.partitionBy(*keys, "holdout_hours")
    )

    def predict_quantile(index: int) -> Column:
        log_forecast = F.col("usual") + F.col("prediction") + F.col("shifts")[index]
        return coalesce_zero("scale") * F.expm1(F.greatest(log_forecast, F.lit(0.0)))

    forecasts = (
        union_all(predictions).withColumn("shifts", shifts).filter(~_is_before_origin())
    )
    return LearnedForecasts(
        forecasts.select(
            *keys,
            "hour_index",
            "y",
            *[predict_quantile(i).alias(name) for i, name in enumerate(QUANTILES)],
        ),
        create_small_df(
            spark,
            list(chain(*importances)),
            "holdout_hours long, feature string, importance double",
        ),
    )


def weekly_backtest(
    series: DataFrame, keys: Sequence[str], learned: DataFrame
) -> DataFrame:
    """Join each held-out hour of the ``learned`` forecasts to the baseline forecasts from the same origin."""
    end_exclusive = F.col("series_end") + 1
    origin = end_exclusive - HOURS_PER_WEEK * F.ceil(
        (end_exclusive - F.col("hour_index")) / HOURS_PER_WEEK
    )
    baselines = forecast_from_origins(series, keys, origin).select(
        *keys, "origin_hour", "hour_index", "y", *BASELINES
    )
    challenger = learned.select(
        *keys,
        "hour_index",
        F.col("p50").alias(LEARNED),
        F.col("p90").alias("learned_p90"),
    )
    return baselines.join(challenger, [*keys, "hour_index"])


def select_model(
    backtest: DataFrame, keys: Sequence[str], ratio: float = ADOPTION_RATIO
) -> DataFrame:
    """Return each model's ``wape_<name>`` and the ``adopted_model`` per series, defaulting to the weekly baseline."""
    y = F.col("y")
    scores = backtest.groupBy(*keys).agg(
        *[wape(y, F.col(name)).alias(f"wape_{name}") for name in MODELS],
        coverage(y, F.col("learned_p90")).alias("learned_p90_coverage"),
    )
    beats_baseline = is_true(
        F.col(f"wape_{LEARNED}") < ratio * F.col(f"wape_{SEASONAL_NAIVE}")
    )
    return scores.withColumn(
        "adopted_model", F.when(beats_baseline, LEARNED).otherwise(SEASONAL_NAIVE)
    )
