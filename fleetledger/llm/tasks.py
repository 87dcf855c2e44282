"""Run vectorised Python on the executors in chunks of bounded size."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetledger
from fleetledger.llm.arrays import slice_by_size
from fleetledger.llm.documents import unique_column_name
from fleetledger.session import shared_folder

CHUNK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_sessions_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's executors, whether or not it is installed there."""
    package_dir = Path(fleetledger.__file__).parent
    if spark.sparkContext in _sessions_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{shared_folder(spark)}/fleetledger/code-{uuid.uuid4().hex}.zip"
    )
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _sessions_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Large batches are expensive because each is copied several times off-heap, in the JVM and in the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split an array of strings or numeric lists into chunks of about ``limit`` bytes."""
    if pa.types.is_list(values.type):
        return slice_by_size(
            pc.list_value_length(values).to_numpy(),
            limit // values.type.value_type.byte_width,
        )
    return slice_by_size(pc.binary_length(values).to_numpy(), limit)


def _then_release_memory(results: Iterable) -> Iterator:
    """Yield ``results``, then release unused memory.

    Spark keeps idle workers for reuse, and each would otherwise retain the peak memory of its last task.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def with_computed_columns(
    docs: DataFrame,
    input_col: Column,
    schema: str,
    start: Callable[[], Callable[[pa.Array], Sequence]],
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``, computed from ``input_col`` without a shuffle.

    ``input_col`` must not contain nulls. ``start`` is a factory, called once per task, that returns a function
    mapping a chunk of values to the new columns.
    """
    _prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_columns = start()
        for values in batches:
            for chunk_slice in chunk_slices(values):
                yield pa.record_batch(
                    list(compute_columns(values[chunk_slice])), schema=arrow_schema
                ).to_struct_array()

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _then_release_memory(process_chunks(batches))

    # Mark the UDF nondeterministic, or Spark would push down filters on its result and evaluate it twice.
    temp_col = unique_column_name(docs, "found")
    result = F.arrow_udf(compute, spark_schema).asNondeterministic()(input_col)
    return (
        docs.withColumn(temp_col, result)
        .withColumns({field: F.col(temp_col)[field] for field in spark_schema.names})
        .drop(temp_col)
    )


def map_batches(
    rows: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It must yield lists of columns in ``schema`` order."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _then_release_memory(transform(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)
