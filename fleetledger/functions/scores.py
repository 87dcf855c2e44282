"""Aggregate expressions for forecast accuracy metrics. Null forecasts count as 0, so every hour is scored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.measures import coalesce_zero

COVERAGE_TOLERANCE = 1e-9


def wape(actual: Column, forecast: Column) -> Column:
    """Compute weighted absolute percentage error: total absolute error over total demand, or null with no demand.

    Unlike MAPE, it stays finite when nights and weekends have zero demand.
    """
    return F.try_divide(F.sum(F.abs(actual - coalesce_zero(forecast))), F.sum(actual))


def pinball_loss(actual: Column, forecast: Column, quantile: float) -> Column:
    """Compute the mean quantile loss. At 0.9, under-forecasting costs nine times as much as over-forecasting."""
    error = actual - coalesce_zero(forecast)
    return F.avg(F.greatest(quantile * error, (quantile - 1) * error))


def coverage(actual: Column, forecast: Column) -> Column:
    """Compute the fraction of actual values at or below the forecast; about 0.9 for a well-calibrated P90."""
    return F.avg((actual - coalesce_zero(forecast) <= COVERAGE_TOLERANCE).cast("int"))
