"""Audit and read a delivery: the set of files listed in a sender's manifest.

A delivery arrives in one of two formats, which produce the same results:

* individual files alongside a ``manifest.csv`` with the header ``file_name,feed,collected_at,listed_sha256``;
* a ``landed_files`` table, which is the manifest with each file's text in a ``body`` column.
"""

import copy
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.errors import DeliveryError
from fleetledger.functions.parsing import split_lines, matches_fully
from fleetledger.operators.joins import broadcast_if_small, lookup_join
from fleetledger.operators.summaries import union_all
from fleetledger.session import materialize, shuffle_partitions
from fleetledger.sources.folders import Folder
from fleetledger.sources.lake import Lake
from fleetledger.sources.raw_files import create_raw_file_source
from fleetledger.sources.schemas import MANIFEST_SCHEMA, CSV_READ_OPTIONS

MANIFEST_FILE = "manifest.csv"
OK = "ok"
FILE_COLUMNS = ["file_name", "feed", "collected_at"]

# Files up to this size are hashed in memory; larger ones are hashed as a stream.
MAX_BUFFERED_BYTES = 32 * 1024 * 1024
_LINES_PER_BLOCK = 2_048


class Delivery(ABC):
    """The files of one delivery. Each method filters to the given ``FEEDS``, and line output omits empty lines."""

    _hashed: DataFrame | None = None

    @abstractmethod
    def _digests(self, feeds: Collection[str] | None) -> DataFrame:
        """Return the manifest with each file's ``size_bytes`` and ``actual_sha256`` (null for missing files)."""

    @abstractmethod
    def intact_documents(self, feeds: Collection[str]) -> DataFrame:
        """Return ``FILE_COLUMNS`` and ``body`` for files that pass the audit. Use for non-line-based formats."""

    @abstractmethod
    def intact_lines(self, feeds: Collection[str], numbered: bool = True) -> DataFrame:
        """Return ``FILE_COLUMNS`` and ``line`` for files that pass the audit.

        If ``numbered`` is set, add a 1-based ``line_number``. Empty lines count toward the numbering.
        """

    def _judged_files(self, feeds: Collection[str] | None) -> DataFrame:
        return (
            _with_verdict(self._digests(feeds))
            if self._hashed is None
            else _filter_by_feeds(self._hashed, feeds)
        )

    def hashed_once(self, feeds: Collection[str]) -> "Delivery":
        """Return a copy limited to ``feeds``, with audit results materialized and partitioned by feed for pruning."""
        audited = copy.copy(self)
        audited._hashed = materialize(self._judged_files(feeds), "feed")
        return audited

    def audit(self, feeds: Collection[str] | None = None) -> DataFrame:
        """Return one row per listed file with its size, checksum and ``verdict``: missing, empty, mismatch or ok."""
        return self._judged_files(feeds).select(
            *FILE_COLUMNS, "size_bytes", "actual_sha256", "verdict"
        )


def load_delivery(spark: SparkSession, path: str) -> Delivery:
    """Load the delivery from a landing folder, detecting its format."""
    landing = Lake(spark, path)
    if landing.folder.has(MANIFEST_FILE):
        return LooseDelivery(spark, landing.folder.path)
    if landing.has("landed_files"):
        return PackedDelivery(landing.read("landed_files"))
    raise DeliveryError(
        f"{path} holds neither {MANIFEST_FILE} nor a landed_files table"
    )


def _filter_by_feeds(files: DataFrame, feeds: Collection[str] | None) -> DataFrame:
    return files if feeds is None else files.filter(F.col("feed").isin(list(feeds)))


def _size_and_checksum_columns(content: Column) -> dict[str, Column]:
    return {
        "size_bytes": F.octet_length(content).cast("long"),
        "actual_sha256": F.sha2(content, 256),
    }


def _with_verdict(files: DataFrame) -> DataFrame:
    size = F.col("size_bytes")
    is_mismatch = ~F.col("actual_sha256").eqNullSafe(F.col("listed_sha256"))
    verdict = (
        F.when(size.isNull(), "missing")
        .when(size == 0, "empty")
        .when(is_mismatch, "mismatch")
        .otherwise(OK)
    )
    return files.withColumn("verdict", verdict)


class PackedDelivery(Delivery):
    """A delivery of many small files, stored as a table with one row per file."""

    def __init__(self, landed_files: DataFrame):
        self._files = landed_files

    def _digests(self, feeds: Collection[str] | None) -> DataFrame:
        return _filter_by_feeds(self._files, feeds).withColumns(
            _size_and_checksum_columns(F.col("body"))
        )

    def intact_documents(self, feeds: Collection[str]) -> DataFrame:
        return (
            self._judged_files(feeds)
            .filter(F.col("verdict") == OK)
            .select(*FILE_COLUMNS, "body")
        )

    def intact_lines(self, feeds: Collection[str], numbered: bool = True) -> DataFrame:
        lines = _split_into_lines(self.intact_documents(feeds))
        return lines if numbered else lines.drop("line_number")


def _split_into_lines(documents: DataFrame) -> DataFrame:
    """Split documents into numbered, non-empty lines.

    Each body is read by a single task, so blocks of lines are rebalanced across tasks before per-line processing.
    """
    lines = F.col("lines")
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(_LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice(lines, start, _LINES_PER_BLOCK)
    )
    line_number = (
        F.col("block").cast("long") * _LINES_PER_BLOCK + F.col("position") + 1
    ).alias("line_number")
    return (
        documents.filter(F.col("body").isNotNull())
        .withColumn("lines", split_lines("body"))
        .select(*FILE_COLUMNS, F.posexplode(blocks).alias("block", "block_lines"))
        .hint("rebalance", "file_name", "block")
        .select(
            *FILE_COLUMNS,
            "block",
            F.posexplode_outer("block_lines").alias("position", "line"),
        )
        .filter(F.col("line") != "")
        .select(*FILE_COLUMNS, "line", line_number)
    )


class LooseDelivery(Delivery):
    """A delivery of files of any size, stored directly in one folder. Line-based feeds are read in parallel splits.

    Files that Spark treats as hidden are looked up by their names in the manifest instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_buffered_bytes: int = MAX_BUFFERED_BYTES,
    ):
        self._max_buffered_bytes = max_buffered_bytes
        self._raw = create_raw_file_source(spark, path)
        self._bytes = spark.read.format("binaryFile").load(path)
        self._text = spark.read.text(path, lineSep="\n")
        self._strings = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        # Scans return no rows for empty files, so detect them from Spark's file listing, which stays in the JVM.
        uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._bytes._jdf.inputFiles()
        )
        listing = DataFrame(
            spark._jsparkSession.createDataset(uris, self._strings).toDF(), spark
        )
        uri_name = F.substring_index("value", "/", -1)
        listing = listing.select(
            _decode_uri_name(uri_name).alias("file_name"), uri_name.alias("uri_name")
        )
        manifest = (
            spark.read.schema(MANIFEST_SCHEMA)
            .options(**CSV_READ_OPTIONS)
            .csv(Folder(spark, path) / MANIFEST_FILE)
        )
        self._files = materialize(manifest.join(listing, "file_name", "left"))

    def _rows_of(self, scan: DataFrame, files: DataFrame) -> DataFrame:
        """Prune the scan to the given files and add ``uri_name`` and ``split_start``. No other file is opened."""
        uri_name = F.col("_metadata.file_name")
        selected_names = getattr(files.select("uri_name").dropna()._jdf, "as")(
            self._strings
        )
        pruned = scan.filter(
            Column(uri_name._jc.isInCollection(selected_names.collectAsList()))
        )
        return pruned.withColumns(
            {"uri_name": uri_name, "split_start": F.col("_metadata.file_block_start")}
        )

    def _intact(self, feeds: Collection[str]) -> DataFrame:
        valid_files = (
            self._judged_files(feeds)
            .filter(F.col("verdict") == OK)
            .select("uri_name", *FILE_COLUMNS)
        )
        return materialize(valid_files) if self._hashed is None else valid_files

    def _digests(self, feeds: Collection[str] | None) -> DataFrame:
        files = _filter_by_feeds(self._files, feeds)
        contents = self._rows_of(self._bytes, files).withColumn(
            "file_name", _decode_uri_name(F.col("uri_name"))
        )
        fits_buffer = F.col("length") <= self._max_buffered_bytes
        size = F.col("length").alias("size_bytes")
        buffered = contents.filter(fits_buffer).select(
            "file_name", size, F.sha2("content", 256).alias("actual_sha256")
        )
        streamed = self._raw.digests(
            union_all(
                [
                    contents.filter(~fits_buffer).select("file_name"),
                    _select_hidden_files(files),
                ]
            )
        )
        empty_file_defaults = _size_and_checksum_columns(
            F.when(F.col("uri_name").isNotNull(), "")
        )
        hashed_files = files.join(buffered.unionByName(streamed), "file_name", "left")
        return hashed_files.withColumns(
            {
                name: F.coalesce(name, value)
                for name, value in empty_file_defaults.items()
            }
        )

    def intact_documents(self, feeds: Collection[str]) -> DataFrame:
        files = self._intact(feeds)
        bodies = self._rows_of(self._bytes, files).select(
            "uri_name", F.col("content").cast("string").alias("body")
        )
        joined_lines = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_number", "value")))["value"],
            "\n",
        )
        hidden_bodies = (
            self._raw.rows(_select_hidden_files(files))
            .groupBy("file_name")
            .agg(joined_lines.alias("body"))
        )
        documents = [
            bodies.join(broadcast_if_small(files), "uri_name"),
            hidden_bodies.join(files, "file_name"),
        ]
        return union_all(documents).select(*FILE_COLUMNS, "body")

    def intact_lines(self, feeds: Collection[str], numbered: bool = True) -> DataFrame:
        files = self._intact(feeds)
        extra_columns = ["line_number"] if numbered else []
        raw_lines = self._rows_of(self._text, files)
        hidden_files = _select_hidden_files(files)
        lines = [
            _join_file_metadata(
                _number_rows(raw_lines) if numbered else raw_lines,
                files,
                "uri_name",
                *extra_columns,
            )
        ]
        if not hidden_files.isEmpty():
            lines.append(
                _join_file_metadata(
                    self._raw.rows(hidden_files), files, "file_name", *extra_columns
                )
            )
        return union_all(lines)


def _select_hidden_files(files: DataFrame) -> DataFrame:
    """Select and repartition the files that Spark's listing skips. Names that point outside the folder are excluded."""
    is_hidden = F.col("uri_name").isNull() & matches_fully(
        F.col("file_name"), r"[._][^/]*|[^/]*\._COPYING_"
    )
    return files.filter(is_hidden).repartition(
        shuffle_partitions(files.sparkSession), "file_name"
    )


def _decode_uri_name(uri_name: Column) -> Column:
    """Decode the URI-encoded file name reported by a scan, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))


def _join_file_metadata(
    df: DataFrame, files: DataFrame, join_key: str, *extra_columns: str
) -> DataFrame:
    text = F.col("value")
    line = (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line")
    )
    lines = df.filter(~text.isin("", "\r")).select(join_key, line, *extra_columns)
    return lookup_join(lines, files, [join_key]).drop("uri_name")


def _number_rows(df: DataFrame) -> DataFrame:
    """Add a per-file ``line_number`` from each row's position in its split and the row counts of preceding splits."""
    indexed = df.withColumn("place", F.monotonically_increasing_id())
    splits = indexed.groupBy("uri_name", "split_start").agg(
        F.max("place").alias("last_place"), F.count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("uri_name").orderBy("split_start")
    )
    offsets = splits.select(
        "uri_name",
        "split_start",
        (cumulative_count - F.col("last_place")).alias("offset"),
    )
    with_offsets = indexed.join(offsets, ["uri_name", "split_start"])
    return with_offsets.withColumn("line_number", F.col("place") + F.col("offset"))
