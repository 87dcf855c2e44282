"""Price feed ingestion jobs. Each job also writes its rejected records to ``<table>_problems``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAY, period_floor
from fleetledger.operators.pricing import deduplicate_ticks
from fleetledger.operators.series import SPOT_SERIES_KEY
from fleetledger.operators.summaries import union_with_labels, union_all
from fleetledger.plans.context import output_lake
from fleetledger.session import materialize, run_concurrently
from fleetledger.sources import price_feeds
from fleetledger.sources.assumptions import Assumptions
from fleetledger.sources.delivery import load_delivery
from fleetledger.sources.lake import Lake
from fleetledger.sources.schemas import LINEAGE_COLUMNS, SCHEMAS


def _load_new_files(entries: DataFrame, output: Lake, table_name: str) -> DataFrame:
    """Append valid prices from files not yet loaded into the table, so that reloading a file is idempotent."""
    entries = materialize(entries)
    table = output.table(table_name)
    prices = price_feeds.select_valid_prices(entries)
    if table.exists():
        loaded_files = table.read().select(*LINEAGE_COLUMNS).distinct()
        prices = prices.join(loaded_files, LINEAGE_COLUMNS, "left_anti").select(
            *prices.columns
        )
    write_rejected = partial(
        output.table(f"{table_name}_problems").replace,
        price_feeds.select_rejected_entries(entries),
    )
    run_concurrently(output.spark, [write_rejected, partial(table.append, prices)])
    return table.read()


def _exchange_rate(landing: Lake, output: Lake) -> float:
    """Read ``usd_krw`` from the delivery's ``cost_settings``, or from the output lake if that table is absent."""
    return Assumptions.read(
        (landing if landing.has("cost_settings") else output).settings
    )["usd_krw"]


def load_price_lists(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load delivered on-demand and reserved price documents into ``list_prices``, as USD per GPU-hour."""
    entries = price_feeds.read_price_lists(load_delivery(spark, folder))
    return _load_new_files(entries, output_lake(spark, out, "prices"), "list_prices")


def load_rate_cards(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    usd_krw: float | None = None,
) -> DataFrame:
    """Load manually collected KRW rate cards into ``rate_card_prices``, normalized to match cloud list prices.

    The exchange rate comes from ``cost_settings`` unless ``usd_krw`` is given.
    """
    output = output_lake(spark, out, "prices")
    usd_krw = usd_krw or _exchange_rate(Lake(spark, folder), output)
    entries = price_feeds.read_rate_cards(load_delivery(spark, folder), usd_krw)
    return _load_new_files(entries, output, "rate_card_prices")


def merge_spot_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert overlapping spot extracts into ``spot_history``, keeping the most recently collected record per tick.

    Providers retain only recent ticks, so the history must be accumulated. The first run seeds it from the
    folder's ``price_quotes``; later runs rewrite only the daily partitions present in their extracts.
    """
    lake = Lake(spark, folder)
    output = output_lake(spark, out, "prices")
    history_table = output.table("spot_history", "effective_day")
    entries = materialize(price_feeds.read_spot_extracts(load_delivery(spark, folder)))
    output.table("spot_history_problems").replace(
        price_feeds.select_rejected_entries(entries)
    )

    def with_effective_day(ticks: DataFrame) -> DataFrame:
        return ticks.withColumn("effective_day", period_floor("effective_at", DAY))

    def select_latest_ticks(ticks: DataFrame) -> DataFrame:
        return with_effective_day(deduplicate_ticks(ticks, SPOT_SERIES_KEY))

    incoming = with_effective_day(price_feeds.select_valid_prices(entries)).drop(
        "source_file"
    )
    if history_table.exists():
        history_table.merge(incoming, select_latest_ticks)
    else:
        seed_quotes = (
            [lake.quotes.filter(F.col("market") == "spot")]
            if lake.has("price_quotes")
            else []
        )
        history_table.replace(select_latest_ticks(union_all([incoming, *seed_quotes])))
    return history_table.read().drop("effective_day")


def refresh_price_quotes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load all three price feeds of a delivery into ``price_quotes``, the table from which costs are computed.

    New quotes are appended to the table in ``out``; the first run seeds it from the quotes in ``folder``.
    Observations are deduplicated, so reruns are idempotent.
    """
    lake = Lake(spark, folder)
    output = output_lake(spark, out, "prices")
    delivery = load_delivery(spark, folder)
    feeds = {
        "price_list": price_feeds.read_price_lists(delivery),
        "rate_card": price_feeds.read_rate_cards(
            delivery, _exchange_rate(lake, output)
        ),
        "spot_history": price_feeds.read_spot_extracts(delivery).withColumn(
            "market", F.lit("spot")
        ),
    }
    entries = materialize(union_with_labels(feeds, "source_name"))
    columns = SCHEMAS["price_quotes"].names
    output.table("price_quotes_problems").replace(
        price_feeds.select_rejected_entries(entries)
    )

    incoming = price_feeds.select_valid_prices(entries).select(*columns)
    quotes_table = output.table("price_quotes")
    if quotes_table.exists():
        recent_quotes = quotes_table.read().filter(
            F.col("collected_at") >= incoming.agg(F.min("collected_at")).scalar()
        )
        return quotes_table.append(
            incoming.distinct().join(recent_quotes, columns, "left_anti")
        ).read()
    seed_quotes = [lake.quotes] if lake.has("price_quotes") else []
    return quotes_table.replace(union_all([incoming, *seed_quotes]).distinct()).read()
