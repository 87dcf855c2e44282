"""Read and write the tables in a data lake directory by name."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.errors import MissingTableError
from fleetledger.session import run_concurrently
from fleetledger.sources.folders import Folder
from fleetledger.sources.schemas import (
    MANUALLY_MAINTAINED_TABLES,
    LINEAGE_COLUMNS,
    SCHEMAS,
    CSV_READ_OPTIONS,
    TRACE_SCHEMAS,
)
from fleetledger.sources.tables import ALL_FILES_OPTIONS, Contents, Table


def _cached_table_property(name: str) -> cached_property:
    return cached_property(lambda lake: lake.read(name))


class Lake:
    """A collection of tables stored under one directory.

    A name resolves to the table published by this library at ``<name>``, falling back to a plain Parquet file
    or directory at ``<name>.parquet``. This lets the same queries run on the Bronze layer or on an export.
    The catalog and settings can also be maintained manually as ``<name>.csv`` with a header row.
    """

    jobs = _cached_table_property("trace_jobs")
    tasks = _cached_table_property("trace_tasks")
    instances = _cached_table_property("trace_instances")
    sensors = _cached_table_property("trace_sensors")
    tags = _cached_table_property("group_tags")
    machines = _cached_table_property("machine_specs")
    machine_metrics = _cached_table_property("machine_metrics")
    quotes = _cached_table_property("price_quotes")
    events = _cached_table_property("usage_events")
    catalog = _cached_table_property("gpu_catalog")
    settings = _cached_table_property("cost_settings")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(
        self, name: str, day_column: str | None = None, gathered: bool = False
    ) -> Table:
        """Return a writable handle to the named table."""
        return Table(self.spark, self.folder / name, day_column, gathered)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name).replace(df).read()

    def store_all(
        self,
        dfs_by_name: Mapping[str, DataFrame],
        pre_publish_hook: Callable[[dict[str, DataFrame]], object] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite related tables as ``store`` does, staging all of them before publishing any.

        ``pre_publish_hook`` receives the staged DataFrames and can raise to prevent any from being published.
        """
        tables = {name: self.table(name) for name in dfs_by_name}
        staged = run_concurrently(
            self.spark,
            [partial(tables[name].stage, df) for name, df in dfs_by_name.items()],
        )
        if pre_publish_hook:
            pre_publish_hook(
                {
                    name: tables[name].rows_of(contents)
                    for name, contents in zip(tables, staged)
                }
            )
        for table, contents in zip(tables.values(), staged):
            table.publish(contents)
        return {name: table.read() for name, table in tables.items()}

    def has(self, name: str) -> bool:
        """Return whether the table exists in any format that ``read`` supports."""
        return (
            self.table(name).exists()
            or self.folder.has(f"{name}.parquet")
            or self._has_sheet(name)
        )

    def _has_sheet(self, name: str) -> bool:
        return name in MANUALLY_MAINTAINED_TABLES and self.folder.has(f"{name}.csv")

    def read(self, name: str, as_found: bool = False) -> DataFrame:
        """Read a table. Plain Parquet uses the declared schema, or the file schema if ``as_found`` is set."""
        table, reader = self.table(name), self.spark.read
        if table.exists():
            return table.read()
        if self.folder.has(f"{name}.parquet"):
            reader = (
                reader
                if as_found or name not in SCHEMAS
                else reader.schema(SCHEMAS[name])
            )
            return reader.parquet(self.folder / f"{name}.parquet")
        if self._has_sheet(name):
            return (
                reader.schema(SCHEMAS[name])
                .options(**CSV_READ_OPTIONS)
                .csv(self.folder / f"{name}.csv")
            )
        raise MissingTableError(f"there is no table {name} in {self.folder.path}")

    def trace(
        self, as_found: bool = False, lineage: bool = True
    ) -> dict[str, DataFrame]:
        """Return the seven trace tables by name, optionally with Bronze lineage columns. Raise if any is missing."""
        dfs = run_concurrently(
            self.spark, [partial(self.read, name, as_found) for name in TRACE_SCHEMAS]
        )
        return {
            name: df if lineage else df.drop(*LINEAGE_COLUMNS)
            for name, df in zip(TRACE_SCHEMAS, dfs)
        }

    def register_trace_views(self) -> None:
        """Register each trace table as a temporary view of the same name."""
        for name, df in self.trace().items():
            df.createOrReplaceTempView(name)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return self.table(name).rows_of(Contents([], SCHEMAS[name].json()))

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, falling back to an empty DataFrame with its declared schema."""
        return self.read(name) if self.has(name) else self.empty(name)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read plain Parquet as a stream that picks up new files in its directory."""
        if not self.folder.has(f"{name}.parquet"):
            raise MissingTableError(f"there is no {name}.parquet in {self.folder.path}")
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **ALL_FILES_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file source requires a directory or a glob, so use a glob to support single files too.
        return reader.parquet(self.folder / f"{name}.{{parquet}}")
