"""Streaming job that updates current cloud prices as new quotes arrive."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.pricing import get_latest_quotes
from fleetledger.plans.context import output_lake
from fleetledger.sources.lake import Lake
from fleetledger.streaming.batches import TableStreamSource, StreamOptions, run_batches


def stream_current_prices(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest quote for each price series into ``current_prices``.

    The table is the job's only state: each micro-batch is merged into it, keeping one quote per series.
    Stale or duplicate quotes have no effect, however late they arrive.
    """
    lake = Lake(spark, folder)
    output = output_lake(spark, out, "current-prices")
    table = output.table("current_prices").create_if_absent(
        get_latest_quotes(lake.empty("price_quotes")).schema
    )

    def upsert(quotes: DataFrame, _: str) -> None:
        current = table.read()
        table.replace(
            get_latest_quotes(current.unionByName(quotes.select(*current.columns)))
        )

    run_batches(
        TableStreamSource(lake, "price_quotes"),
        output,
        "current_prices",
        upsert,
        options,
    )
    return table.read()
