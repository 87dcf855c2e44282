"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetledger.errors import FleetLedgerError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_work_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("fleetledger").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the total size of the sources of ``rows`` is within the session's broadcast threshold.

    That size is an upper bound for any DataFrame with at most one row per source row. The check uses file
    sizes and does not trigger a Spark job.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(str(sources.apply(i).computeStats().sizeInBytes()))
            for i in range(sources.size())
        )
        <= threshold
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise FleetLedgerError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work folder path under the shared folder."""
    folder = f"{shared_folder(spark)}/fleetledger/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_work_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Track the work folders created within the block and delete only those on exit.

    DataFrames built inside the block may read from those folders, so consume or save them before it exits.
    """
    tracked_folders: list[str] = []
    token = _scoped_work_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_work_folders.reset(token)
        for folder in tracked_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read it back, so that downstream steps survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    folder = new_work_folder(rows.sparkSession, "step")
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so that a small step doesn't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
