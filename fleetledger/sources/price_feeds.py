"""Normalize the three price feeds to a price per GPU-hour with its source and collection time.

Each reader returns both valid and rejected entries in a single pass. ``problem`` is null for a valid
price; otherwise it holds the rejection reason for the file, or for the entry at ``position`` within it.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.parsing import (
    parse_csv_fields,
    parse_json_object,
    parse_positive_number,
    parse_utc_date,
    parse_utc_timestamp,
)
from fleetledger.operators.summaries import union_all
from fleetledger.sources.delivery import OK, Delivery
from fleetledger.sources.schemas import LINEAGE_COLUMNS

PRICE_LIST_FIELDS = """
    region string,
    products array<struct<
        instance_type string,
        gpus string,
        terms array<struct<market string, effective string, usd_per_hour string>>
    >>
"""
RATE_CARD_FIELDS = (
    "instance_type",
    "market",
    "region",
    "effective",
    "gpus",
    "krw_per_hour",
)
SPOT_TICK_FIELDS = (
    "instance_type string, region string, effective string, usd_per_gpu_hour string"
)


def select_valid_prices(entries_df: DataFrame) -> DataFrame:
    """Return the entries that passed validation, without the validation columns."""
    return entries_df.filter(F.col("problem").isNull()).drop("position", "problem")


def select_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return the lineage, position and rejection reason of each invalid entry."""
    return entries_df.filter(F.col("problem").isNotNull()).select(
        *LINEAGE_COLUMNS, "position", "problem"
    )


def _build_validated_entries(
    delivery: Delivery,
    feed: str,
    df: DataFrame,
    position: Column,
    parse_error: Column,
    columns: dict[str, Column],
) -> DataFrame:
    """Select ``columns``, flag each row's parse error or first null, and add a row per file that fails the audit."""
    lineage = [F.col("file_name").alias("source_file"), "collected_at"]
    parsed_df = df.select(
        *[column.alias(name) for name, column in columns.items()],
        *lineage,
        position.cast("long").alias("position"),
        parse_error.alias("problem"),
    )
    reason = F.coalesce(
        "problem",
        *[F.when(F.col(name).isNull(), f"no_valid_{name}") for name in columns],
    )
    failed_files_df = (
        delivery.audit([feed])
        .filter(F.col("verdict") != OK)
        .select(*lineage, F.col("verdict").alias("problem"))
    )
    return union_all([parsed_df.withColumn("problem", reason), failed_files_df])


def read_price_lists(delivery: Delivery) -> DataFrame:
    """Read the JSON price lists into one entry per product term. ``position`` is the 1-based product index."""
    terms_df = (
        delivery.intact_documents(["price_list"])
        .select(
            "file_name",
            "collected_at",
            parse_json_object(F.col("body"), PRICE_LIST_FIELDS).alias("document"),
        )
        .select(
            "file_name",
            "collected_at",
            "document.region",
            F.col("document").isNull().alias("not_json"),
            F.posexplode_outer("document.products").alias("index", "product"),
        )
        .withColumn("term", F.explode_outer("product.terms"))
    )
    columns = {
        "instance_type": F.col("product.instance_type"),
        "market": F.col("term.market"),
        "cloud_region": F.col("region"),
        "effective_at": parse_utc_timestamp(F.col("term.effective")),
        "usd_per_gpu_hour": parse_positive_number(F.col("term.usd_per_hour"))
        / parse_positive_number(F.col("product.gpus")),
    }
    return _build_validated_entries(
        delivery,
        "price_list",
        terms_df,
        F.col("index") + 1,
        F.when(F.col("not_json"), "not_json"),
        columns,
    )


def read_rate_cards(delivery: Delivery, usd_krw: float) -> DataFrame:
    """Read one entry per record of the manually maintained KRW rate cards, normalizing spaces, case and commas."""
    records_df = delivery.intact_lines(["rate_card"]).filter(F.col("line_number") > 1)
    records_df = records_df.withColumn(
        "fields", parse_csv_fields(F.col("line"), padded=True)
    )
    fields = {name: F.get("fields", i) for i, name in enumerate(RATE_CARD_FIELDS)}
    krw_per_gpu_hour = parse_positive_number(
        F.replace(fields["krw_per_hour"], F.lit(","))
    ) / parse_positive_number(fields["gpus"])
    columns = {
        "instance_type": fields["instance_type"],
        "market": F.lower(fields["market"]),
        "cloud_region": fields["region"],
        "effective_at": parse_utc_date(fields["effective"]),
        "krw_per_gpu_hour": krw_per_gpu_hour,
        "usd_per_gpu_hour": krw_per_gpu_hour / usd_krw,
    }
    parse_error = F.when(
        F.size("fields") != len(RATE_CARD_FIELDS), "wrong_field_count"
    ).when(reduce(or_, [value == "" for value in fields.values()]), "empty_field")
    return _build_validated_entries(
        delivery, "rate_card", records_df, F.col("line_number"), parse_error, columns
    )


def read_spot_extracts(delivery: Delivery) -> DataFrame:
    """Read one entry per JSON line of the spot-price extracts. Malformed lines are rejected individually."""
    ticks_df = delivery.intact_lines(["spot_history"]).withColumn(
        "tick", parse_json_object(F.col("line"), SPOT_TICK_FIELDS)
    )
    columns = {
        "instance_type": F.col("tick.instance_type"),
        "cloud_region": F.col("tick.region"),
        "effective_at": parse_utc_timestamp(F.col("tick.effective")),
        "usd_per_gpu_hour": parse_positive_number(F.col("tick.usd_per_gpu_hour")),
    }
    parse_error = F.when(F.col("tick").isNull(), "not_json")
    return _build_validated_entries(
        delivery, "spot_history", ticks_df, F.col("line_number"), parse_error, columns
    )
