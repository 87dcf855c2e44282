"""Helpers for building small test tables and comparing results."""

import csv
import hashlib
import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetledger.sources.schemas import MANIFEST_SCHEMA, SCHEMAS
from fleetledger.sources.tables import Table

# Force large-data code paths on any input: disable auto-broadcast joins and lower the hot-key threshold to a few rows.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.fleetledger.hotKeyRows": "3",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with nulls."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_lake(folder: Path, **tables: list[dict] | None) -> str:
    """Write each table in ``SCHEMAS`` and return the folder. Tables default to empty; pass None to skip one."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if (rows := tables.pop(name, [])) is not None:
            pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def landed(
    file_name: str,
    feed: str,
    body: str | None,
    collected: str = "2024-03-07",
    digest_of: str | None = None,
) -> dict:
    """Build a ``landed_files`` row with the SHA-256 checksum of ``digest_of``, which defaults to ``body``."""
    digest = hashlib.sha256((digest_of or body or "").encode()).hexdigest()
    return dict(
        file_name=file_name,
        feed=feed,
        collected_at=parse_utc(collected),
        listed_sha256=digest,
        body=body,
    )


def write_loose_delivery(folder: Path, files: list[dict]) -> str:
    """Write ``landed_files`` rows as individual files with a manifest, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    with open(
        folder / "manifest.csv", "w", newline="", encoding="utf-8"
    ) as manifest_file:
        writer = csv.DictWriter(
            manifest_file, MANIFEST_SCHEMA.names, extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(files)
    for file in files:
        if file["body"] is not None:
            (folder / file["file_name"]).write_bytes(file["body"].encode())
    return str(folder)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_before_publishing(monkeypatch, table_name: str, after: int = 0) -> None:
    """Inject a failure between staging and publishing a table's rows, once ``after`` publishes have succeeded."""
    original_publish = Table.publish
    attempts = itertools.count()

    def publish_or_fail(table, staged, replacing=None):
        if (
            table.folder.path.endswith(f"/{table_name}")
            and staged.folders
            and next(attempts) >= after
        ):
            raise SimulatedJobFailure(f"stopped at {table_name}")
        original_publish(table, staged, replacing)

    monkeypatch.setattr(Table, "publish", publish_or_fail)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples, with timestamp columns cast to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _to_utc(row: tuple) -> tuple:
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: list[tuple], ordered: bool = False) -> None:
    """Assert that the rows match ``expected`` in value and type, comparing doubles to nine significant digits."""
    actual, expected = [_to_utc(row) for row in rows_of(df)], [
        _to_utc(row) for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    expected = run_sql(folder, sql)
    assert df.columns == expected.column_names
    assert_rows(df, rows_of(expected), ordered)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
