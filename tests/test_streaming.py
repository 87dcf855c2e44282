"""Streaming jobs must match the batch result regardless of micro-batch boundaries, input order and restarts."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.plans import ingest, prices
from fleetledger.sources.lake import Lake
from fleetledger.streaming import (
    metering,
    metering_sql,
    quotes,
    quotes_sql,
    trace,
    trace_sql,
)
from fleetledger.streaming.batches import StreamOptions
from tests.clusters import HOUR, PRICING, make_event, edge_case_cluster
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    parse_utc,
    landed,
    fail_before_publishing,
    write_lake,
)

ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)


def append_feed_file(lake_dir: str, feed_name: str, rows: list[dict]) -> None:
    feed_dir = Path(lake_dir) / f"{feed_name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(arrow_table(feed_name, rows), feed_dir / f"{file_index}.parquet")
    # The file source orders files by modification time, so each file needs a distinct mtime.
    os.utime(feed_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))


@pytest.mark.parametrize(
    "job, sql, source, stop_at",
    [
        (
            metering.stream_usage_ingest,
            metering_sql.STREAM_USAGE_INGEST,
            "usage_events",
            "set_aside_events",
        ),
        (
            metering.stream_burn_rate,
            metering_sql.STREAM_BURN_RATE,
            "usage_events",
            "burn_rate_events",
        ),
        (
            metering.stream_budget_alerts,
            metering_sql.STREAM_BUDGET_ALERTS,
            "usage_events",
            "budget_alerts",
        ),
        (
            trace.stream_hourly_usage,
            trace_sql.STREAM_HOURLY_USAGE,
            "trace_instances",
            "hourly_usage",
        ),
        (
            quotes.stream_current_prices,
            quotes_sql.STREAM_CURRENT_PRICES,
            "price_quotes",
            "current_prices",
        ),
    ],
    ids=["ingest", "burn_rate", "budget_alerts", "hourly_usage", "current_prices"],
)
def test_stream_matches_sql_after_out_of_order_batches_and_restart(
    spark, tmp_path, monkeypatch, job, sql, source, stop_at
):
    tables = edge_case_cluster()
    shuffled_rows = random.Random(1).sample(tables[source], len(tables[source]))
    input_dir = write_lake(tmp_path / "in", **tables | {source: None})
    output_dir = tmp_path / "out"
    append_feed_file(input_dir, source, shuffled_rows[0::3])
    append_feed_file(input_dir, source, shuffled_rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped at"
    ):
        fail_before_publishing(patch, stop_at, after=1)
        job(spark, input_dir, str(output_dir), ONE_FILE_PER_BATCH)
    append_feed_file(input_dir, source, shuffled_rows[2::3])
    assert_matches_sql(
        job(spark, input_dir, str(output_dir), ONE_FILE_PER_BATCH), input_dir, sql
    )


def test_replaying_a_written_batch_is_idempotent(spark, tmp_path, unruly, monkeypatch):
    original_run_batches = trace.run_batches

    def fail_after_write(stream, store, name, handle, options):
        original_run_batches(
            stream, store, name, lambda *args: (handle(*args), 1 / 0), options
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(trace, "run_batches", fail_after_write)
        trace.stream_hourly_usage(spark, unruly, str(tmp_path))
    assert_matches_sql(
        trace.stream_hourly_usage(spark, unruly, str(tmp_path)),
        unruly,
        trace_sql.STREAM_HOURLY_USAGE,
    )


def test_budget_alert_fires_immediately_and_only_once(spark, tmp_path):
    input_dir = write_lake(tmp_path / "in", usage_events=None, **PRICING)
    alerted_teams = []

    def process_events(*events: dict):
        append_feed_file(input_dir, "usage_events", list(events))
        alerts_df = metering.stream_budget_alerts(
            spark,
            input_dir,
            f"{tmp_path}/out",
            notify=lambda df: alerted_teams.extend(row.team for row in df.collect()),
        )
        return alerts_df.select("team", "spend_krw", "crossed_minute")

    noon_events = [
        make_event(1, "2024-02-01T12:00:30", 4 * HOUR, "red"),
        make_event(2, "2024-02-01T12:00:30", 4 * HOUR, None),
    ]
    assert_rows(
        process_events(*noon_events),
        [("<NULL>", 4_000.0, parse_utc("2024-02-01T12:00"))],
    )
    morning_events = [
        make_event(3, "2024-02-01T08:00", 2 * HOUR, "red"),
        make_event(4, "2024-02-01T08:00", 4 * HOUR, None),
    ]
    expected = [
        ("<NULL>", 8_000.0, parse_utc("2024-02-01T08:00")),
        ("red", 6_000.0, parse_utc("2024-02-01T12:00")),
    ]
    assert_rows(process_events(*morning_events, *noon_events), expected)
    assert alerted_teams == ["<NULL>", "red"]


def test_event_delayed_exactly_one_hour_is_not_late(spark, tmp_path):
    event_time = "2024-02-01T23:30"
    events = [
        make_event(1, event_time, delay=HOUR),
        make_event(2, event_time, delay=HOUR + 1e-6),
        make_event(3, event_time, 0),
        make_event(4, None),
    ]
    metering.stream_usage_ingest(
        spark, write_lake(tmp_path / "in", usage_events=events), f"{tmp_path}/out"
    )
    output_lake = Lake(spark, f"{tmp_path}/out")
    assert_rows(output_lake.read("accepted_events").select("event_id"), [(1,), (3,)])
    assert_rows(
        output_lake.read("set_aside_events").select("event_id", "outcome"),
        [(2, "late"), (4, "invalid")],
    )


def test_no_events_are_dropped_when_oldest_file_arrives_last(spark, tmp_path):
    input_dir = write_lake(tmp_path, usage_events=None, **PRICING)
    for event_id, day in enumerate(["2024-02-20", "2024-02-25", "2024-02-01"]):
        append_feed_file(input_dir, "usage_events", [make_event(event_id, day)])
    assert_rows(
        metering.stream_burn_rate(spark, input_dir, options=ONE_FILE_PER_BATCH).select(
            "spend_krw"
        ),
        [(1_000.0,)] * 3,
    )


def test_micro_batch_writes_only_its_partial_aggregates(spark, tmp_path):
    input_dir = write_lake(tmp_path / "in", usage_events=None, **PRICING)
    for batch in range(4):
        append_feed_file(
            input_dir,
            "usage_events",
            [
                make_event(2 * batch + n, f"2024-02-01T12:0{batch + n}")
                for n in range(2)
            ],
        )
    metering.stream_burn_rate(spark, input_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH)
    assert_rows(
        Lake(spark, f"{tmp_path}/out").read("burn_rate").select("n_events"),
        [(1,), (2,), (2,), (2,), (1,)],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out/burn_rate").rglob("*.parquet")
        )
        == 8
    )


def test_alert_is_logged_once_after_notification_failure(spark, tmp_path, caplog):
    input_dir = write_lake(
        tmp_path / "in", usage_events=[make_event(1, "2024-02-01", 9 * HOUR)], **PRICING
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        metering.stream_budget_alerts(
            spark, input_dir, f"{tmp_path}/out", notify=lambda _: 1 / 0
        )
    for _ in range(2):
        metering.stream_budget_alerts(spark, input_dir, f"{tmp_path}/out")
    assert caplog.text.count("team red passed its budget") == 1


def test_current_prices_reflect_refreshed_quotes(spark, tmp_path):
    def refresh_spot_price(price: str, day: str):
        tick = dict(
            instance_type="fast.big",
            region="home-1",
            effective=f"{day}T00:00:00Z",
            usd_per_gpu_hour=price,
        )
        write_lake(
            tmp_path / "in",
            landed_files=[landed(f"{day}.jsonl", "spot_history", json.dumps(tick))],
            **PRICING,
        )
        prices.refresh_price_quotes(spark, input_dir, input_dir)
        return (
            quotes.stream_current_prices(spark, input_dir, output_dir)
            .filter("market = 'spot'")
            .select("usd_per_gpu_hour")
        )

    input_dir = write_lake(tmp_path / "in", **PRICING)
    output_dir = f"{tmp_path}/out"
    assert quotes.stream_current_prices(spark, input_dir, output_dir).count() == 2
    assert_rows(refresh_spot_price("0.5", "2024-03-01"), [(0.5,)])
    assert_rows(refresh_spot_price("0.7", "2024-03-02"), [(0.7,)])


def test_hourly_usage_streams_from_bronze_and_fails_on_rewritten_source(
    spark, tmp_path
):
    records = {
        "trace_tasks": "j,worker,1,,,,,,200,FAST",
        "trace_instances": "j,worker,,w,,,0,1800,",
        "trace_sensors": "j,worker,w,,,,,50,,,,,,,,",
    }
    landing_dir = write_lake(
        tmp_path / "in",
        landed_files=[landed(feed, feed, line) for feed, line in records.items()],
    )
    bronze_dir = f"{tmp_path}/bronze"
    output_dir = f"{tmp_path}/out"
    ingest.bronze_ingest(spark, landing_dir, bronze_dir)
    assert_rows(
        trace.stream_hourly_usage(spark, bronze_dir, output_dir),
        [("FAST", 0, 1.0, 1.0, 0.25)],
    )
    ingest.bronze_ingest(spark, landing_dir, bronze_dir, force=True)
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        trace.stream_hourly_usage(spark, bronze_dir, output_dir)
