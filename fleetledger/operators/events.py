"""Metering events. They cover different workloads than the trace, so their totals are never added to trace totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    period_floor,
    period_start,
)
from fleetledger.functions.measures import label_nulls, coalesce_zero, total
from fleetledger.operators.joins import broadcast_if_small

ACCEPTED = "accepted"
LATE = "late"
INVALID = "invalid"
ALLOWED_LATENESS_SECONDS = HOUR
SPEND_MEASURES = ("n_events", "gpu_seconds", "spend_krw", "unpriced_events")


def classify_event(allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> Column:
    """Classify an event as accepted, late or invalid from its own columns, independent of processing time."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    is_invalid = (
        F.col("event_time").isNull()
        | F.col("gpu_seconds").isNull()
        | (F.col("gpu_seconds") < 0)
    )
    return (
        F.when(is_invalid, INVALID)
        .when(delay_micros > allowed_lateness_seconds * MICROS, LATE)
        .otherwise(ACCEPTED)
    )


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns`` and deduplicate. Redeliveries are exact copies, so any one can be kept."""
    return events.select("event_id", *columns).distinct()


def filter_serving_events(events: DataFrame) -> DataFrame:
    """Return the model-serving events with a non-null ``event_time``."""
    return events.filter(
        F.col("service_name").isNotNull() & F.col("event_time").isNotNull()
    )


def event_tokens() -> Column:
    """Return the unweighted sum of input and output tokens, treating nulls as 0."""
    return coalesce_zero("input_tokens") + coalesce_zero("output_tokens")


def spend_per_minute(priced_events: DataFrame) -> DataFrame:
    """Aggregate spend per team and minute. Expects deduplicated events with their ``on_demand_krw`` rate."""
    minute_start = period_start(period_floor("event_time", MINUTE), MINUTE).alias(
        "minute_start"
    )
    return priced_events.groupBy(label_nulls("team").alias("team"), minute_start).agg(
        F.count("*").alias("n_events"),
        F.sum("gpu_seconds").alias("gpu_seconds"),
        (total(F.col("gpu_seconds") * F.col("on_demand_krw")) / HOUR).alias(
            "spend_krw"
        ),
        F.count_if(F.col("on_demand_krw").isNull()).alias("unpriced_events"),
    )


def find_budget_overruns(
    spend: DataFrame, budgets: DataFrame, default_budget_krw: float
) -> DataFrame:
    """Return the UTC days on which a team's cumulative ``spend_per_minute`` exceeded budget, and when it first did.

    The running total is per minute, so each team-day window partition has at most 1,440 rows.
    """
    spend_with_budget = spend.join(
        broadcast_if_small(budgets), "team", "left"
    ).withColumns(
        {
            "budget_krw": F.coalesce("budget_krw", F.lit(default_budget_krw)),
            "budget_day": F.date_from_unix_date(
                period_floor("minute_start", DAY).cast("int")
            ),
        }
    )
    daily_window = Window.partitionBy("team", "budget_day").orderBy("minute_start")
    cumulative_spend = spend_with_budget.withColumn(
        "spent", F.sum("spend_krw").over(daily_window)
    )
    return (
        cumulative_spend.filter(F.col("spent") > F.col("budget_krw"))
        .groupBy("team", "budget_day", "budget_krw")
        .agg(
            F.max("spent").alias("spend_krw"),
            F.min("minute_start").alias("crossed_minute"),
        )
    )
