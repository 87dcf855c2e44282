"""Run streaming queries in micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.errors import StreamSourceError
from fleetledger.session import work_scope
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import SCHEMAS

_POLL_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a streaming job.

    With an ``interval``, such as ``"1 minute"``, the job runs until stopped. Without one, it processes
    all data that has arrived since its last run and returns. ``max_files_per_batch`` prevents a large
    backlog of plain Parquet files from becoming one oversized micro-batch.
    """

    interval: str | None = None
    max_files_per_batch: int = 1_000


class TableStreamSource:
    """A streaming source over a table's published versions, falling back to plain Parquet files.

    Rewriting the table replays its rows. An ``append_only`` source raises ``StreamSourceError`` instead.
    """

    def __init__(self, lake: Lake, name: str, append_only: bool = False):
        self.lake = lake
        self.name = name
        self.append_only = append_only
        self._table = lake.table(name)
        self.is_published = self._table.exists()

    def stream(self, options: StreamOptions) -> DataFrame:
        """Return the source stream. Use ``rows_of`` to resolve its micro-batches to table rows."""
        if self.is_published:
            return self._table.new_versions()
        return self.lake.stream(self.name, options.max_files_per_batch)

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the table rows for a micro-batch."""
        if not self.is_published:
            return batch_df
        min_version, max_version = batch_df.agg(
            F.min("version"), F.max("version")
        ).first()
        previous_dirs = set(
            self._table.contents_at(min_version - 1).folders if min_version > 1 else ()
        )
        current = self._table.contents_at(max_version)
        if not previous_dirs <= set(current.folders):
            self.require_repeats_allowed()
        added = replace(
            current,
            folders=[path for path in current.folders if path not in previous_dirs],
        )
        return self._table.rows_of(added).select(*SCHEMAS[self.name].names)

    def is_superseded(self) -> bool:
        """Return whether a published table has superseded the plain Parquet source being read."""
        return not self.is_published and self._table.exists()

    def require_repeats_allowed(self) -> None:
        """Raise if the source is append-only, since replayed rows would be double-counted."""
        if self.append_only:
            raise StreamSourceError(
                f"{self.name} was rewritten after the stream read it; start anew in another folder"
            )


def run_batches(
    feed: TableStreamSource,
    store: Lake,
    name: str,
    handle: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> None:
    """Pass each micro-batch's rows and label to ``handle``, which must be idempotent if the last batch is replayed.

    The checkpoint is stored alongside the output tables so they are moved or dropped together.
    """
    checkpoint_name = f"{name}-published" if feed.is_published else name
    if feed.is_published and store.folder.has(f"_progress/{name}"):
        feed.require_repeats_allowed()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(store.spark):
            handle(feed.rows_of(batch_df), f"{checkpoint_name}-{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        feed.stream(options).writeStream.trigger(**trigger).foreachBatch(process_batch)
    )
    query = writer.option(
        "checkpointLocation", store.folder / f"_progress/{checkpoint_name}"
    ).start()
    try:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if feed.is_superseded():
                raise StreamSourceError(
                    f"{feed.name} is now a published table; restart the stream to follow it"
                )
    finally:
        query.stop()
