"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, so a job that fails
mid-write loses data. Instead, each write goes to a new directory and becomes visible only when a small
pointer file lists it::

    fct_gpu_usage_hourly/
        write_id=w3f.../day_index=20/part-....zstd.parquet
        _published/0000000002.json        the directories in the current snapshot

Directories from earlier runs are never deleted; ``Table.superseded`` lists them for a retention policy.
Pointer files are numbered consecutively and must not be deleted. A table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.errors import ConcurrentWriteError, MissingTableError
from fleetledger.operators.summaries import sum_by
from fleetledger.session import materialize
from fleetledger.sources.folders import Folder

# By default, a file stream silently skips files more than a week older than the newest one.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_WRITE_ID_COLUMN = "write_id"
_POINTER_DIR = "_published"
# Dictionary encoding of IDs and measurements slows writes considerably and saves little space beyond zstd.
_LOW_CARDINALITY_COLUMNS = "task_name status gpu_type gpu_name market source_file collected_at null_cells hour_index".split()
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    **{
        f"parquet.enable.dictionary#{column}": "true"
        for column in _LOW_CARDINALITY_COLUMNS
    },
}


@dataclass(frozen=True)
class Contents:
    """Metadata for a snapshot or staged write: table-relative directories, a JSON schema and a write label.

    The ``summed`` columns hold partial sums, which are aggregated on read by grouping on all other columns.
    """

    folders: list[str]
    schema: str
    label: str | None = None
    summed: Sequence[str] = ()

    @property
    def days(self) -> set[int]:
        """The day partition values of these directories."""
        return {_parse_partition_day(folder) for folder in self.folders}

    def only(self, days: Collection[int]) -> "Contents":
        """Return a copy restricted to the partitions for ``days``."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _parse_partition_day(folder) in days
            ],
        )


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _pointer_path(version: int) -> str:
    return f"{_POINTER_DIR}/{version:010d}.json"


class Table:
    """A versioned table. Partitioning by ``day_column``, a non-null day index, enables per-day overwrites.

    Each write shuffles rows by day, unless ``gathered`` indicates that they are already clustered by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        gathered: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.day_column = day_column
        self._gathered = gathered
        self._last_seen = 0
        self._unpublished: set[str] = set()

    def version(self) -> int:
        """Return the latest version, using exponential search from the last known one to avoid listing files."""
        step = 1
        while step:
            if self.folder.has(_pointer_path(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.folder.has(_pointer_path(1))

    def contents_at(self, version: int) -> Contents:
        """Return the snapshot metadata for ``version``."""
        return Contents(**json.loads(self.folder.read_text(_pointer_path(version))))

    def new_versions(self) -> DataFrame:
        """Return a stream with one row per published ``version``."""
        pointers_df = self.spark.readStream.options(
            **ALL_FILES_OPTIONS, pathGlobFilter="*.json"
        ).text(self.folder / _POINTER_DIR)
        return pointers_df.select(
            F.substring_index("_metadata.file_name", ".", 1)
            .cast("long")
            .alias("version")
        )

    def contents(self) -> Contents:
        """Return the current snapshot metadata."""
        contents = self._published()[1]
        if contents is None:
            raise MissingTableError(
                f"no table has been published at {self.folder.path}"
            )
        return contents

    def days(self) -> set[int]:
        """Return the days that contain data, or an empty set if nothing has been published."""
        return self.contents().days if self.exists() else set()

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the partitions for ``days``."""
        contents = self.contents()
        return self.rows_of(contents if days is None else contents.only(days))

    def rows_of(self, contents: Contents) -> DataFrame:
        """Read the data referenced by ``contents``, whether staged or published."""
        schema = StructType.fromJson(json.loads(contents.schema))
        if not contents.folders:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*[self.folder / path for path in contents.folders]).select(
            *schema.names
        )
        return (
            sum_by(df, contents.summed).select(*schema.names) if contents.summed else df
        )

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the current snapshot's files."""
        return sum(map(self.folder.size, self.contents().folders))

    def superseded(self) -> list[str]:
        """List directories the current snapshot doesn't reference: replaced, unpublished or still being written."""
        active_dirs = set(self.contents().folders)
        active_writes = {path.partition("/")[0] for path in active_dirs}
        unreferenced = [
            write_dir
            for write_dir in self.folder.names(f"{_WRITE_ID_COLUMN}=*")
            if write_dir not in active_writes
        ]
        unreferenced += [
            path
            for write_dir in sorted(active_writes)
            for path in self._day_folders(write_dir)
            if path not in active_dirs
        ]
        return [self.folder / path for path in unreferenced]

    def stage(self, df: DataFrame, label: str | None = None) -> Contents:
        """Write ``df`` without publishing it, so it can be validated before readers see it."""
        write_dir = f"{_WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"
        self._unpublished.add(write_dir)
        if self.day_column is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(self.folder / write_dir)
            return Contents([write_dir], df.schema.json(), label)
        # Rebalancing keeps the file count per day low while splitting partitions too large for one task.
        clustered_df = df if self._gathered else df.hint("rebalance", self.day_column)
        clustered_df.write.options(**_PARQUET_OPTIONS).partitionBy(
            self.day_column
        ).parquet(self.folder / write_dir)
        return Contents(self._day_folders(write_dir), df.schema.json(), label)

    def discard(self, staged: Contents) -> None:
        """Delete an unpublished write staged by this instance."""
        for write_dir in {
            path.partition("/")[0] for path in staged.folders
        } & self._unpublished:
            self.folder.remove(write_dir)

    def publish(
        self, staged: Contents, replacing: Collection[int] | None = None
    ) -> None:
        """Commit a staged write, overwriting the days in ``replacing``, or the whole table if it is None."""
        self._unpublished -= {path.partition("/")[0] for path in staged.folders}
        version, current = self._published()
        retained_dirs = [] if current is None or replacing is None else current.folders
        if replacing:
            retained_dirs = [
                path
                for path in retained_dirs
                if _parse_partition_day(path) not in replacing
            ]
        pointer_json = json.dumps(
            asdict(replace(staged, folders=retained_dirs + staged.folders))
        )
        temp_path = f"{_POINTER_DIR}/{uuid.uuid4().hex}.draft"
        if not self.folder.create_text(
            _pointer_path(version + 1), pointer_json, temp_path
        ):
            raise ConcurrentWriteError(
                f"another writer has just published to {self.folder.path}"
            )

    def replace(self, df: DataFrame, label: str | None = None) -> "Table":
        """Overwrite the whole table with ``df``."""
        self.publish(self.stage(df, label))
        return self

    def replace_days(
        self, df: DataFrame, days: Collection[int], label: str | None = None
    ) -> "Table":
        """Overwrite the partitions for ``days`` with ``df``. Listed days with no rows in ``df`` are cleared."""
        staged = self.stage(df, label)
        if unexpected_days := sorted(day for day in staged.days if day not in days):
            raise ValueError(
                f"rows for days {unexpected_days} lie outside the days being replaced"
            )
        self.publish(staged, replacing=days)
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append ``df`` to the table."""
        self.publish(self.stage(df), replacing=())
        return self

    def add_up(
        self, partial_sums_df: DataFrame, sum_columns: Sequence[str], label: str
    ) -> set[int]:
        """Append partial sums without rewriting existing rows, unless the last write had the same ``label``.

        Returns the affected days.
        """
        if label == self.contents().label:
            return set()
        staged = replace(self.stage(partial_sums_df, label), summed=sum_columns)
        self.publish(staged, replacing=())
        return staged.days

    def create_if_absent(self, schema: StructType | str) -> "Table":
        """Publish an empty table if none exists, so it can be read before any data arrives."""
        if not self.exists():
            self.publish(
                Contents(
                    [],
                    (
                        StructType.fromDDL(schema)
                        if isinstance(schema, str)
                        else schema
                    ).json(),
                )
            )
        return self

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> set[int]:
        """Rewrite the affected day partitions by applying ``merge_fn`` to the union of their rows and ``updates_df``.

        Returns the affected days. For idempotency, the write is skipped if the last one had the same ``label``.
        """
        updates_df = materialize(updates_df)
        days = collect_distinct_days(updates_df, self.day_column)
        if days and (label is None or label != self.contents().label):
            existing_df = self.read(days)
            self.replace_days(
                merge_fn(existing_df.unionByName(updates_df)).select(
                    *existing_df.columns
                ),
                days,
                label,
            )
        return days

    def compact(self, busy_days: Collection[int] = (), min_writes: int = 32) -> None:
        """Compact partitions spanning at least ``min_writes`` writes, except ``busy_days`` still receiving appends."""
        current = self.contents()
        writes_per_day = Counter(map(_parse_partition_day, current.folders))
        if days := {
            day
            for day, count in writes_per_day.items()
            if count >= min_writes and day not in busy_days
        }:
            self.publish(
                replace(current, folders=self.stage(self.read(days)).folders),
                replacing=days,
            )

    def _day_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{partition_dir}"
            for partition_dir in self.folder.names(f"{write_dir}/*=*")
        ]

    def _published(self) -> tuple[int, Contents | None]:
        version = self.version()
        return version, self.contents_at(version) if version else None


def collect_distinct_days(df: DataFrame, day_column: str) -> set[int]:
    """Collect the distinct days in ``df``. The result size is bounded by the date range, not the row count."""
    return set(df.agg(F.collect_set(day_column)).first()[0])
