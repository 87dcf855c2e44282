"""Tests for delivery ingestion, using Python's CSV reader as the reference implementation."""

import csv
import hashlib
import io
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fleetledger.errors import DeliveryError, QualityGateError
from fleetledger.plans import ingest, quality, waste
from fleetledger.sources.delivery import LooseDelivery
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import NUMBER, TRACE_SCHEMAS
from fleetledger.sources.trace_csv import read_trace_csv
from tests.support import (
    SimulatedJobFailure,
    assert_rows,
    landed,
    read_rows,
    rows_of,
    settings,
    fail_before_publishing,
    write_loose_delivery,
    write_lake,
)

# Synthetic test data, some of it deliberately corrupted.
VALID_TASKS_CSV = (
    'j1,"a""b,c",1,Running,+1.5e3,.5,5.,-0,"7",\r\n'
    "\r\n"
    '#j2, 탐색 ,"","",,,,,1E-2,back\\slash\n'
    'j3,it"s,1,\\N,,,,,,""""\n'
    'j3,it"s,1,\\N,,,,,,""""'
)
INVALID_NUMBERS = [
    "NaN",
    "inf",
    " 1",
    "1 ",
    "1d",
    "0x10",
    "1e",
    ".",
    "-",
    "1_0",
    '"1,5"',
    "１",
]
EDGE_CASE_FILES = [
    landed("tasks good+100%.csv", "trace_tasks", VALID_TASKS_CSV),
    landed("tasks-twin.csv", "trace_tasks", VALID_TASKS_CSV, collected="2024-03-08"),
    landed(
        "tasks-lf.csv",
        "trace_tasks",
        VALID_TASKS_CSV.replace("\r", ""),
        digest_of=VALID_TASKS_CSV,
    ),
    landed(
        "tasks-cut.csv", "trace_tasks", VALID_TASKS_CSV[:20], digest_of=VALID_TASKS_CSV
    ),
    landed("tasks-empty.csv", "trace_tasks", ""),
    landed("tasks-lost.csv", "trace_tasks", None),
    landed("tasks-blank.csv", "trace_tasks", "\n\r\n"),
    landed(
        "tasks-header.csv",
        "trace_tasks",
        ",".join(TRACE_SCHEMAS["trace_tasks"].names) + "\n" + VALID_TASKS_CSV,
    ),
    landed(
        "기계.csv",
        "machine_specs",
        "m0,A,1,2,3\n\n" + "".join(f"m,A,1,{text},x\n" for text in INVALID_NUMBERS),
    ),
    landed(
        "shape.csv",
        "group_tags",
        'a,b,c,d\n \na,b,c,d,e,\na,b,"c,d",e\na,b,c,d,e\na,b,"c,d,e\n',
    ),
    landed("_a.csv", "trace_tasks", VALID_TASKS_CSV),
    landed(".hidden-short.csv", "trace_jobs", "\r\nj,i,u,Running,1,2\ntoo,short"),
    landed("_empty.csv", "trace_tasks", ""),
    landed("_lost.csv", "trace_tasks", None),
    landed("notes.txt", "unknown_feed", "not,a,trace"),
]


def parse(file: dict) -> tuple[list[tuple], list[tuple]] | None:
    """Return (records, parse errors) for a trace file, or None for an unknown feed or a failed integrity check."""
    body = file["body"]
    schema = TRACE_SCHEMAS.get(file["feed"])
    if (
        not schema
        or not body
        or hashlib.sha256(body.encode()).hexdigest() != file["listed_sha256"]
    ):
        return None
    records, errors = [], []
    for line_number, line in enumerate(re.split(r"\r?\n", body), 1):
        if not line:
            continue
        raw_values = next(csv.reader([line]))
        cells = [
            (text, field.name, field.dataType == NUMBER)
            for text, field in zip(raw_values, schema)
        ]
        decimal_pattern = r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?"
        invalid_cols = [
            name
            for text, name, is_number in cells
            if is_number and not re.fullmatch(decimal_pattern, text)
        ]
        error_context = (file["file_name"], line_number, file["feed"], len(raw_values))
        if len(raw_values) != len(schema):
            errors.append(
                (
                    *error_context,
                    (
                        "too_few_fields"
                        if len(raw_values) < len(schema)
                        else "too_many_fields"
                    ),
                    None,
                )
            )
        elif invalid_cols:
            errors.append((*error_context, "bad_number", invalid_cols[0]))
        else:
            values = [
                (float(text) if is_number else text) if text else None
                for text, _, is_number in cells
            ]
            records.append((*values, file["file_name"], file["collected_at"]))
    return records, errors


def parse_valid_files(files: list[dict], feed: str) -> list[tuple[dict, list[tuple]]]:
    parsed = [(file, parse(file)) for file in files if file["feed"] == feed]
    return [(file, result[0]) for file, result in parsed if result and not result[1]]


@pytest.fixture(scope="module", params=["packed", "loose"])
def delivery(request, sample, tmp_path_factory) -> tuple[str, list[dict]]:
    files = read_rows(sample, "landed_files") + EDGE_CASE_FILES
    landing_dir = tmp_path_factory.mktemp("landing")
    return (
        write_lake(landing_dir, landed_files=files)
        if request.param == "packed"
        else write_loose_delivery(landing_dir, files)
    ), files


def test_audit_distinguishes_missing_empty_and_modified_files(spark, delivery):
    audit_df = ingest.verify_landed_files(spark, delivery[0])
    verdicts = {
        row.file_name: (row.verdict, row.size_bytes) for row in audit_df.collect()
    }
    assert len(verdicts) == len(delivery[1])
    assert verdicts["tasks good+100%.csv"] == ("ok", len(VALID_TASKS_CSV.encode()))
    assert verdicts["tasks-lf.csv"][0] == "mismatch"
    assert (verdicts["tasks-empty.csv"], verdicts["tasks-lost.csv"]) == (
        ("empty", 0),
        ("missing", None),
    )
    assert [verdicts[name][0] for name in ("_a.csv", "_empty.csv", "_lost.csv")] == [
        "ok",
        "empty",
        "missing",
    ]
    assert not ingest.delivery_passed(audit_df)


def test_malformed_line_numbers_are_preserved_across_input_splits(spark, delivery):
    landing_dir, files = delivery
    expected_errors = [
        error for result in map(parse, files) if result for error in result[1]
    ]
    assert len(expected_errors) > len(INVALID_NUMBERS)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows(ingest.malformed_trace_lines(spark, landing_dir), expected_errors)


def test_bronze_contains_exactly_the_records_from_valid_files(
    spark, delivery, tmp_path, caplog
):
    landing_dir, files = delivery
    report = {
        row.feed: row
        for row in ingest.bronze_ingest(spark, landing_dir, str(tmp_path)).collect()
    }
    assert set(report) == set(TRACE_SCHEMAS)
    for feed, row in report.items():
        valid_files = parse_valid_files(files, feed)
        records = [record for _, records in valid_files for record in records]
        assert_rows(Lake(spark, str(tmp_path)).read(feed), records)
        assert (row.files_loaded, row.files_rejected) == (
            len(valid_files),
            sum(f["feed"] == feed for f in files) - len(valid_files),
        )
        assert (row.n_rows, row.null_cells) == (
            len(records),
            sum(record.count(None) for record in records),
        )
        assert row.csv_mb == pytest.approx(
            sum(len(file["body"].encode()) for file, _ in valid_files) / 1e6
        )
        assert row.parquet_mb == pytest.approx(
            sum(p.stat().st_size for p in (tmp_path / feed).rglob("*.parquet")) / 1e6
        )
        assert row.size_ratio == pytest.approx(
            row.parquet_mb / row.csv_mb if row.csv_mb else 0
        )
    assert "tasks-lost.csv (missing)" in caplog.text


def test_large_files_are_hashed_as_a_stream(spark, tmp_path):
    landing_dir = write_loose_delivery(tmp_path, EDGE_CASE_FILES)
    streamed_audit_df = LooseDelivery(spark, landing_dir, max_buffered_bytes=30).audit()
    assert_rows(streamed_audit_df, rows_of(LooseDelivery(spark, landing_dir).audit()))


def test_strict_mode_loads_nothing_from_invalid_delivery(spark, tmp_path):
    landing_dir = write_lake(tmp_path / "landing", landed_files=EDGE_CASE_FILES)
    with pytest.raises(DeliveryError, match="6 rejected files") as exc_info:
        ingest.verify_landed_files(spark, landing_dir, strict=True)
    assert ("tasks-cut.csv", "mismatch") in rows_of(
        exc_info.value.findings.select("file_name", "verdict")
    )
    with pytest.raises(DeliveryError, match="feeds without files: trace_instances"):
        ingest.bronze_ingest(spark, landing_dir, str(tmp_path / "bronze"), strict=True)
    assert not Lake(spark, str(tmp_path / "bronze")).has("trace_tasks")


def test_load_skips_completed_tables_unless_forced_and_retries_partial_writes(
    spark, tmp_path, monkeypatch
):
    def load(n_files: int, **options) -> int:
        landing_dir = write_lake(
            tmp_path / f"landing{n_files}", landed_files=EDGE_CASE_FILES[:n_files]
        )
        return ingest.bronze_task_rows(
            spark, landing_dir, str(tmp_path / "bronze"), **options
        ).count()

    def simulate_failed_load(n_files: int, **options) -> None:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            fail_before_publishing(patch, "trace_tasks")
            load(n_files, **options)

    simulate_failed_load(1)
    assert list((tmp_path / "bronze" / "trace_tasks").rglob("*.parquet"))
    assert [load(1), load(2), load(2, force=True)] == [4, 4, 8]
    simulate_failed_load(1, force=True)
    assert load(1) == 4


@pytest.mark.parametrize("load", [ingest.bronze_ingest, ingest.convert_csv_tables])
def test_tables_round_trip_through_csv(spark, small_sample, tmp_path, load):
    def to_csv(table_name: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            row.values() for row in read_rows(small_sample, table_name)
        )
        return buffer.getvalue()

    raw_dir = write_loose_delivery(
        tmp_path / "raw",
        [landed(f"{name}.csv", name, to_csv(name)) for name in TRACE_SCHEMAS],
    )
    bronze_dir = str(tmp_path / "bronze")
    assert ingest.delivery_passed(ingest.verify_landed_files(spark, raw_dir))
    counts_df = load(spark, raw_dir, bronze_dir).select("feed", "n_rows")
    assert_rows(
        counts_df,
        [(name, len(read_rows(small_sample, name))) for name in TRACE_SCHEMAS],
    )
    for name, bronze_df in Lake(spark, bronze_dir).trace(lineage=False).items():
        assert_rows(
            bronze_df, [tuple(row.values()) for row in read_rows(small_sample, name)]
        )
    assert_rows(
        waste.waste_completed(spark, bronze_dir),
        rows_of(waste.waste_completed(spark, small_sample)),
    )
    assert (
        quality.data_contract_check(spark, bronze_dir)
        .filter("rule_name = 'schema' AND NOT passed")
        .isEmpty()
    )


def test_csv_conversion_rejects_incomplete_or_malformed_export(spark, tmp_path):
    (tmp_path / "trace_jobs.csv").write_text("too,short\n")
    with pytest.raises(DeliveryError, match="lacks trace_tasks.csv"):
        ingest.convert_csv_tables(spark, str(tmp_path), f"{tmp_path}/bronze")
    for name in TRACE_SCHEMAS:
        (tmp_path / f"{name}.csv").touch()
    with pytest.raises(DeliveryError, match="malformed trace_jobs record: too,short"):
        ingest.convert_csv_tables(spark, str(tmp_path), f"{tmp_path}/bronze")
    assert not Lake(spark, f"{tmp_path}/bronze").has("trace_jobs")


def test_read_trace_csv_fails_on_malformed_records(spark, tmp_path):
    Path(tmp_path / "good.csv").write_text("m0,,1,2,3\n")
    Path(tmp_path / "bad.csv").write_text("m0,A,1,2,3\nm1,A,1,2\n")
    assert_rows(
        read_trace_csv(spark, "machine_specs", f"{tmp_path}/good.csv"),
        [("m0", None, 1.0, 2.0, 3.0)],
    )
    with pytest.raises(PySparkException, match="malformed machine_specs record: m1"):
        read_trace_csv(spark, "machine_specs", f"{tmp_path}/bad.csv").select(
            "machine"
        ).collect()


def test_silver_is_not_published_on_row_count_mismatch(
    spark, worked, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "standardize", lambda df, origin: df.distinct())
    with pytest.raises(QualityGateError, match="row counts"):
        ingest.silver_standardize(spark, worked, str(tmp_path))
    assert not any(Lake(spark, str(tmp_path)).has(name) for name in TRACE_SCHEMAS)
