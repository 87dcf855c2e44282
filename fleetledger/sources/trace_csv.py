"""Strict parsing of the headerless CSV trace feeds.

Each record is one line with exactly the fields in its table's schema. Empty fields, quoted or not, are
read as null, and numeric fields may only contain a decimal number.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.parsing import (
    DECIMAL,
    parse_csv_fields,
    csv_record_pattern,
    matches_fully,
    split_raw_csv_fields,
    unquoted,
)
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.summaries import union_all
from fleetledger.sources.delivery import OK, Delivery
from fleetledger.sources.schemas import NUMBER, TRACE_SCHEMAS

TRACE_FEEDS = tuple(TRACE_SCHEMAS)
MALFORMED = "malformed"
WELL_FORMED = "well_formed"
NULL_CELLS = "null_cells"
# Added to each record by ``read_feed`` so files can be audited without rereading their data columns.
VALIDATION_COLUMNS = (WELL_FORMED, NULL_CELLS)


def _is_well_formed(feed: str) -> Column:
    return matches_fully(
        F.col("line"),
        csv_record_pattern([field.dataType == NUMBER for field in TRACE_SCHEMAS[feed]]),
    )


def _case_by_feed(
    feeds: Collection[str], build_expr: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *[F.when(F.col("feed") == feed, build_expr(feed)) for feed in feeds]
    )


def _parse_lines(
    lines_df: DataFrame, feed: str, *extra_columns: Column | str
) -> DataFrame:
    """Parse lines, assumed well formed, into typed columns. Use a fast comma split when the field count matches."""
    schema = TRACE_SCHEMAS[feed]
    line = F.col("line")
    tokens = F.col("pieces")
    fields = F.when(F.size(tokens) == len(schema), tokens).otherwise(
        split_raw_csv_fields(line)
    )
    raw_values = [
        F.nullif(unquoted(F.get("fields", position)), F.lit(""))
        for position in range(len(schema))
    ]
    return (
        lines_df.withColumn("pieces", F.split(line, ","))
        .withColumn("fields", fields)
        .select(
            *[
                value.try_cast(field.dataType).alias(field.name)
                for value, field in zip(raw_values, schema)
            ],
            *extra_columns,
        )
    )


def read_trace_csv(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read typed rows from plain CSV files that have no manifest. A malformed line fails the read."""
    lines_df = (
        spark.read.text(path)
        .select(F.col("value").alias("line"))
        .filter(F.col("line") != "")
    )
    parse_error = F.raise_error(F.concat(F.lit(f"malformed {feed} record: "), "line"))
    return _parse_lines(
        lines_df.select(
            F.when(_is_well_formed(feed), F.col("line"))
            .otherwise(parse_error)
            .alias("line")
        ),
        feed,
    )


def read_feed(delivery: Delivery, feed: str, numbered: bool = False) -> DataFrame:
    """Read typed records from a feed's intact files, adding ``source_file`` and ``collected_at``.

    Validation, parsing and the ``null_cells`` count share a single pass. A record's values are only
    meaningful if ``well_formed`` is true.
    """
    lineage = [
        F.col("file_name").alias("source_file"),
        "collected_at",
        *(["line_number"] if numbered else []),
    ]
    records_df = _parse_lines(
        delivery.intact_lines([feed], numbered),
        feed,
        *lineage,
        _is_well_formed(feed).alias(WELL_FORMED),
    )
    return records_df.withColumn(
        NULL_CELLS,
        sum(F.isnull(name).cast("int") for name in TRACE_SCHEMAS[feed].names),
    )


def add_parse_results_to_audit(
    audit_df: DataFrame, record_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Add per-file ``bad_lines`` and ``null_cells`` counts, marking intact files with bad lines as ``malformed``."""
    validation_df = union_all(
        df.select(F.col("source_file").alias("file_name"), *VALIDATION_COLUMNS)
        for df in record_dfs
    )
    counts_df = validation_df.groupBy("file_name").agg(
        F.count_if(~F.col(WELL_FORMED)).alias("bad_lines"),
        F.sum(NULL_CELLS).alias(NULL_CELLS),
    )
    files_df = audit_df.join(counts_df, "file_name", "left").fillna(
        0, ["bad_lines", NULL_CELLS]
    )
    verdict = F.col("verdict")
    return files_df.withColumn(
        "verdict",
        F.when((verdict == OK) & (F.col("bad_lines") > 0), MALFORMED).otherwise(
            verdict
        ),
    )


def exclude_records_from_files(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Remove ``read_feed`` records from the listed files and drop the validation columns.

    ``file_name`` must be unique in ``files_df``.
    """
    excluded_files_df = files_df.select(
        F.col("file_name").alias("source_file"), F.lit(True).alias("unwanted")
    )
    flagged_df = lookup_join(records_df, excluded_files_df, ["source_file"], "left")
    return flagged_df.filter(F.col("unwanted").isNull()).select(
        *records_df.drop(*VALIDATION_COLUMNS).columns
    )


def _first_invalid_numeric_column(feed: str) -> Column:
    """Return the name of the first numeric column whose value in ``fields`` is neither empty nor a decimal."""

    def get_name_if_invalid(value: Column, name: Column) -> Column:
        return F.when(~matches_fully(value, f"(?:{DECIMAL})?"), name)

    numeric_names = [
        field.name if field.dataType == NUMBER else None
        for field in TRACE_SCHEMAS[feed]
    ]
    return F.get(
        F.array_compact(
            F.zip_with(
                "fields",
                F.lit(numeric_names).cast("array<string>"),
                get_name_if_invalid,
            )
        ),
        0,
    )


def find_malformed_lines(
    delivery: Delivery, feeds: Collection[str] = TRACE_FEEDS
) -> DataFrame:
    """Report each malformed line in the intact files with its reason. Only malformed lines are split into fields."""
    malformed_df = delivery.intact_lines(feeds).filter(
        ~_case_by_feed(feeds, _is_well_formed)
    )
    n_fields = F.size("fields").cast("long")
    n_expected = _case_by_feed(feeds, lambda feed: F.lit(len(TRACE_SCHEMAS[feed])))
    reason = (
        F.when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
        .otherwise("bad_number")
    )
    return malformed_df.withColumn("fields", parse_csv_fields(F.col("line"))).select(
        "file_name",
        "line_number",
        "feed",
        n_fields.alias("n_fields"),
        reason.alias("reason"),
        F.when(
            n_fields == n_expected, _case_by_feed(feeds, _first_invalid_numeric_column)
        ).alias("column_name"),
    )
