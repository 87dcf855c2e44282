"""Site-specific defaults and lookup helpers shared by the queries."""

from pyspark.sql import SparkSession

from fleetledger.functions.clock import DAY
from fleetledger.operators.pricing import PriceBook
from fleetledger.session import new_work_folder
from fleetledger.sources.assumptions import Assumptions
from fleetledger.sources.lake import Lake

# The cloud region used as the cluster's price benchmark.
HOME_REGION = "home-1"
# The cutoff between observed and predicted runtimes, in trace seconds.
RUNTIME_CUTOFF = 50 * DAY


def load_price_book(
    lake: Lake, region: str = HOME_REGION, assumptions: Assumptions | None = None
) -> PriceBook:
    """Build a ``PriceBook`` from the lake's catalog and quotes, using the configured exchange rate."""
    usd_krw = (assumptions or Assumptions.read(lake.settings))["usd_krw"]
    return PriceBook(lake.catalog, lake.quotes, usd_krw, region)


def output_lake(spark: SparkSession, out: str | None, purpose: str) -> Lake:
    """Return a job's output ``Lake`` at ``out``, defaulting to a new folder under the shared work folder."""
    return Lake(spark, out or new_work_folder(spark, purpose))
