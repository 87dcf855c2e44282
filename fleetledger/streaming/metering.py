"""Streaming jobs for metering events. A daily batch would report an overrun only after the money is spent.

Events may be duplicated, out of order and arbitrarily delayed. Stateful deduplication would drop old
events with a watermark and grow unbounded without one. Instead, events are stored in a table partitioned
by arrival day. Duplicates keep their original arrival time, so each micro-batch is deduplicated against
only the arrival hours it contains.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAY, HOUR, HOURS_PER_DAY, period_floor
from fleetledger.operators.events import (
    ACCEPTED,
    SPEND_MEASURES,
    find_budget_overruns,
    classify_event,
    spend_per_minute,
)
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.plans.context import HOME_REGION, output_lake, load_price_book
from fleetledger.session import materialize, run_concurrently
from fleetledger.sources.assumptions import (
    DEFAULT_BUDGET_SETTING,
    Assumptions,
    team_budgets,
)
from fleetledger.sources.lake import Lake
from fleetledger.sources.tables import Contents, Table, collect_distinct_days
from fleetledger.streaming.batches import TableStreamSource, StreamOptions, run_batches

log = logging.getLogger(__name__)

_ALERT_SCHEMA = """
    team string, budget_day date, budget_krw double, spend_krw double, crossed_minute timestamp, spend_day long
"""
_TEAM_DAY = ["team", "spend_day"]


def _classify_events(events_df: DataFrame) -> DataFrame:
    """Add the ``outcome``, ``arrival_hour`` and ``arrival_day`` columns."""
    return events_df.withColumns(
        {
            "outcome": classify_event(),
            "arrival_hour": period_floor("arrived_at", HOUR),
            "arrival_day": period_floor("arrived_at", DAY),
        }
    )


def _stage_new_events(events_table: Table, events_df: DataFrame) -> Contents:
    """Deduplicate events and stage those not already in ``events_table``, without publishing them."""
    new_events_df = events_df.distinct()
    if events_table.days():
        hours = events_df.agg(F.collect_set("arrival_hour")).first()[0]
        existing_df = events_table.read(
            {hour // HOURS_PER_DAY for hour in hours}
        ).filter(F.col("arrival_hour").isin(hours))
        new_events_df = new_events_df.join(existing_df, "event_id", "left_anti")
    return events_table.stage(new_events_df)


def _commit_staged_events(events_table: Table, staged: Contents) -> None:
    events_table.publish(staged, replacing=())
    events_table.compact(busy_days=staged.days)


def stream_usage_ingest(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest each metering event exactly once into ``accepted_events``, or ``set_aside_events`` if late or invalid."""
    lake = Lake(spark, folder)
    store = output_lake(spark, out, "usage-ingest")
    schema = _classify_events(lake.empty("usage_events")).schema
    accepted_table = store.table("accepted_events", "arrival_day").create_if_absent(
        schema
    )
    quarantine_table = store.table("set_aside_events", "arrival_day").create_if_absent(
        schema
    )

    def append_new_events(events_table: Table, events_df: DataFrame) -> None:
        _commit_staged_events(events_table, _stage_new_events(events_table, events_df))

    def route_events(batch_df: DataFrame, _: str) -> None:
        batch_df = _classify_events(batch_df)
        is_accepted = F.col("outcome") == ACCEPTED
        routes = [
            (accepted_table, batch_df.filter(is_accepted)),
            (quarantine_table, batch_df.filter(~is_accepted)),
        ]
        run_concurrently(
            spark, [partial(append_new_events, table, df) for table, df in routes]
        )

    run_batches(
        TableStreamSource(lake, "usage_events"),
        store,
        "usage_ingest",
        route_events,
        options,
    )
    events_df = accepted_table.read().unionByName(quarantine_table.read())
    return events_df.select(
        "event_id", "event_time", "team", "gpu_type", "gpu_seconds", "outcome"
    )


def _track_spend(
    lake: Lake,
    store: Lake,
    name: str,
    region: str,
    options: StreamOptions,
    on_update: Callable[[DataFrame, str], None] | None = None,
) -> Table:
    """Maintain per-minute team spend in table ``name``. ``on_update`` receives the spend for changed team-days."""
    rates_df = broadcast_if_small(materialize(load_price_book(lake, region).rates()))

    def select_accepted_events(events_df: DataFrame) -> DataFrame:
        columns = [
            "event_id",
            "event_time",
            "team",
            "gpu_type",
            "gpu_seconds",
            "arrival_hour",
            "arrival_day",
        ]
        return (
            _classify_events(events_df)
            .filter(F.col("outcome") == ACCEPTED)
            .select(*columns)
        )

    def aggregate_spend(events_df: DataFrame) -> DataFrame:
        minute_spend_df = spend_per_minute(events_df.join(rates_df, "gpu_type", "left"))
        return minute_spend_df.withColumn(
            "spend_day", period_floor("minute_start", DAY)
        )

    empty_events_df = select_accepted_events(lake.empty("usage_events"))
    spend_table = store.table(name, "spend_day").create_if_absent(
        aggregate_spend(empty_events_df).schema
    )
    events_table = store.table(f"{name}_events", "arrival_day").create_if_absent(
        empty_events_df.schema
    )

    def update_spend(batch_df: DataFrame, label: str) -> None:
        # Commit the events table last, so a batch retried before then identifies the same events as new.
        staged = _stage_new_events(events_table, select_accepted_events(batch_df))
        minute_spend_df = aggregate_spend(events_table.rows_of(staged))
        spend_table.compact(
            busy_days=spend_table.add_up(minute_spend_df, SPEND_MEASURES, label)
        )
        if on_update and staged.folders:
            changed_keys_df = materialize(minute_spend_df.select(*_TEAM_DAY).distinct())
            spend_df = spend_table.read(
                collect_distinct_days(changed_keys_df, "spend_day")
            )
            on_update(
                spend_df.join(
                    broadcast_if_small(changed_keys_df), _TEAM_DAY, "left_semi"
                ),
                label,
            )
        _commit_staged_events(events_table, staged)

    run_batches(
        TableStreamSource(lake, "usage_events"), store, name, update_spend, options
    )
    return spend_table


def stream_burn_rate(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
    region: str = HOME_REGION,
) -> DataFrame:
    """Maintain each team's per-minute GPU spend in ``burn_rate``, using the rates loaded at job start."""
    store = output_lake(spark, out, "burn-rate")
    return (
        _track_spend(Lake(spark, folder), store, "burn_rate", region, options)
        .read()
        .drop("spend_day")
    )


def log_alerts(alerts: DataFrame) -> None:
    """Log a warning for each alert."""
    for alert in alerts.toLocalIterator():
        log.warning(
            "team %s passed its budget of %.0f KRW on %s",
            alert.team,
            alert.budget_krw,
            alert.budget_day,
        )


def stream_budget_alerts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
    region: str = HOME_REGION,
    notify: Callable[[DataFrame], object] = log_alerts,
) -> DataFrame:
    """Upsert one alert per team and UTC day into ``budget_alerts``, in the batch where the budget is exceeded.

    Later events update the alert's spend without triggering it again. ``notify`` receives the stored alerts not
    yet recorded in ``announced_alerts``, so an interrupted notification is retried after a restart.
    """
    lake = Lake(spark, folder)
    store = output_lake(spark, out, "budget-alerts")
    budgets = team_budgets(lake.settings)
    default_budget = Assumptions.read(lake.settings)[DEFAULT_BUDGET_SETTING]
    alerts_table = store.table("budget_alerts", "spend_day").create_if_absent(
        _ALERT_SCHEMA
    )
    notified_table = store.table("announced_alerts", "spend_day").create_if_absent(
        "team string, spend_day long"
    )

    def upsert_and_notify(spend_df: DataFrame, label: str) -> None:
        overruns_df = find_budget_overruns(spend_df, budgets, default_budget)
        updates_df = overruns_df.withColumn(
            "spend_day", period_floor("crossed_minute", DAY)
        )
        days = alerts_table.merge(updates_df, _get_latest_daily_alerts, label)
        pending_df = materialize(
            alerts_table.read(days).join(
                notified_table.read(days), _TEAM_DAY, "left_anti"
            )
        )
        if not pending_df.isEmpty():
            notify(pending_df.drop("spend_day"))
            notified_table.append(pending_df.select(*_TEAM_DAY)).compact()

    _track_spend(lake, store, "budget_spend", region, options, upsert_and_notify)
    return alerts_table.read().drop("spend_day")


def _get_latest_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per team and day. Spend never decreases, so the highest spend is the latest."""
    return alerts.groupBy("team", "budget_day", "spend_day").agg(
        F.max_by("budget_krw", "spend_krw").alias("budget_krw"),
        F.max("spend_krw").alias("spend_krw"),
        F.min("crossed_minute").alias("crossed_minute"),
    )
