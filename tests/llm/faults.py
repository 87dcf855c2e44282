"""Fault injection helpers that simulate cluster failures in a running job."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import SparkSession

from fleetledger.llm import tasks


@contextmanager
def failing_first_attempts() -> Iterator[None]:
    """Fail the first attempt on partition 0 of each Python step, after it has yielded all its results."""

    def yield_then_fail(results: Iterable) -> Iterator:
        yield from results
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("a made-up failure")

    with patch.object(tasks, "_then_release_memory", yield_then_fail):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output, with backoff so jobs can finish."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        delay = 0.5
        while not stop_event.wait(delay := 1.15 * delay):
            tracker.removeOutputsOnExecutor(
                spark.sparkContext.getConf().get("spark.executor.id")
            )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
