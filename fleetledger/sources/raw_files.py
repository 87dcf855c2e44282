"""Stream files on the executors where Spark's built-in readers are unsuitable.

Those readers skip names starting with a dot or underscore, and load a whole file into memory to return its bytes.
"""

import hashlib
import io
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.folders import Folder

# Maps Arrow S3 options to their Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
_BYTES_PER_BATCH = 4 << 20

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RawFileSource:
    """A directory URI and the Hadoop configuration needed to access it."""

    address: str
    settings: dict[str, str]

    def _files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, int, pa.NativeFile]]:
        """Yield the name, size and open input stream of each listed file, skipping missing files."""
        uri = urlsplit(quote(self.address, safe=":/@"))
        if uri.scheme in ("s3", "s3a"):
            options = {
                option: self.settings[key]
                for option, key in _S3_SETTINGS.items()
                if key in self.settings
            }
            filesystem = fs.S3FileSystem(**options)
            base_path = self.address.partition("://")[2]
        elif uri.scheme in ("hdfs", "viewfs"):
            root = f"{uri.scheme}://{uri.netloc}"
            filesystem = fs.HadoopFileSystem(root, 0, extra_conf=self.settings)
            base_path = self.address.removeprefix(root)
        else:
            filesystem, base_path = fs.FileSystem.from_uri(uri.geturl())
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            if (file_info := filesystem.get_file_info(f"{base_path}/{name}")).is_file:
                with filesystem.open_input_stream(
                    file_info.path, compression=None
                ) as stream:
                    yield name, file_info.size, stream

    def digests(self, files_df: DataFrame) -> DataFrame:
        """Compute ``size_bytes`` and the ``actual_sha256`` checksum for each ``file_name`` that exists."""

        def compute_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name, size, stream in self._files(batches):
                sha256 = hashlib.file_digest(stream, "sha256").hexdigest()
                yield pa.record_batch(
                    {
                        "file_name": [name],
                        "size_bytes": [size],
                        "actual_sha256": [sha256],
                    }
                )

        return files_df.select("file_name").mapInArrow(
            compute_checksums, "file_name string, size_bytes long, actual_sha256 string"
        )

    def rows(self, files_df: DataFrame) -> DataFrame:
        """Split each existing ``file_name`` on line feeds into ``value`` rows with a 1-based ``line_number``."""

        def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, _, stream in self._files(batches):
                reader, lines_read = io.BufferedReader(stream), 0
                while lines := [
                    line.removesuffix(b"\n")
                    for line in reader.readlines(_BYTES_PER_BATCH)
                ]:
                    line_numbers = range(
                        lines_read + 1, (lines_read := lines_read + len(lines)) + 1
                    )
                    yield pa.record_batch(
                        {
                            "file_name": [name] * len(lines),
                            "value": lines,
                            "line_number": line_numbers,
                        }
                    )

        lines_df = files_df.select("file_name").mapInArrow(
            read_lines, "file_name string, value binary, line_number long"
        )
        return lines_df.withColumn("value", lines_df["value"].cast("string"))


def create_raw_file_source(spark: SparkSession, path: str) -> RawFileSource:
    """Create a file source for a directory using the session's Hadoop configuration and credentials."""
    uri = Folder(spark, path).uri()
    if uri.startswith("file:"):
        return RawFileSource(uri, {})
    return RawFileSource(
        uri,
        dict(
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getValByRegex(r"^d?fs\.")
        ),
    )
