"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.session import new_work_folder, work_scope

# ASCII whitespace, for use inside a regex character class. A word is a run of any other characters.
WHITESPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Return a non-null key that sorts by ``doc_id``, with a content hash to distinguish texts that share an id."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(docs: DataFrame, annotations: DataFrame, key: Column) -> DataFrame:
    """Left join ``annotations`` to ``docs`` on ``key``. ``annotations`` must have at most one row per ``doc_key``."""
    key_col = unique_column_name(docs, "doc_key")
    annotations = annotations.withColumnRenamed("doc_key", key_col)
    annotation_cols = [column for column in annotations.columns if column != key_col]
    return (
        docs.withColumn(key_col, key)
        .drop(*annotation_cols)
        .join(annotations, key_col, "left")
        .drop(key_col)
    )


def deduplicate_by_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per ``key_col`` value. This needs no extra shuffle after a join on the same key."""
    row_number_col = unique_column_name(docs, "copy")
    numbered = docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(row_number_col)


def remove_lines(docs: DataFrame, indices_col: str) -> DataFrame:
    """Remove from each text the lines whose zero-based indices are listed in ``indices_col``."""
    lines_col = unique_column_name(docs, "lines")
    lines = F.col(lines_col)
    remaining_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices_col),
        lambda i: lines[i],
    )
    with_lines = docs.withColumn(
        lines_col, F.when(F.size(indices_col) > 0, F.split(text_or_empty(), "\n"))
    )
    text = F.when(lines.isNull(), F.col("text")).otherwise(
        F.array_join(remaining_lines, "\n")
    )
    return with_lines.withColumn("text", text).drop(lines_col)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def build_and_materialize(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared storage, and clean up its intermediate shuffle files and tables.

    The returned DataFrame reads the written Parquet files, so its data survives executor loss.
    """
    path = new_work_folder(spark, "step")
    with work_scope(spark), _shuffle_cleanup_enabled(spark):
        df = build()
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an existing DataFrame using ``build_and_materialize``."""
    return build_and_materialize(df.sparkSession, lambda: df)
