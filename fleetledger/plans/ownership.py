"""Rent-versus-own cost analysis and procurement planning for GPU fleets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOURLY
from fleetledger.functions.measures import total
from fleetledger.operators import ownership
from fleetledger.operators.baselines import forecast_quantiles
from fleetledger.operators.pricing import MARKETS, PriceBook
from fleetledger.operators.procurement import (
    optimize_procurement_mix,
    build_hourly_plan,
    owned_rate,
)
from fleetledger.operators.series import fill_gaps, hourly_demand
from fleetledger.operators.usage import gpu_type_label, period_usage, task_usage
from fleetledger.operators.workloads import classify_tasks
from fleetledger.plans.context import HOME_REGION, output_lake, load_price_book
from fleetledger.plans.disclosure import DisclosedUsage, store_with_disclosure
from fleetledger.plans.forecasting import demand_forecast_run
from fleetledger.session import materialize
from fleetledger.sources.assumptions import OWNERSHIP_ASSUMPTIONS, Assumptions
from fleetledger.sources.lake import Lake

_FLEET = ["gpu_type", "gpu_count", "fleet_utilization"]
_VERDICT = ["breakeven", "verdict"]
_USED_ASSUMPTIONS = ["usd_krw", *OWNERSHIP_ASSUMPTIONS]


class OwnershipInputs:
    """Shared inputs for rent-versus-own comparisons: the lake, cost assumptions and installed fleets."""

    def __init__(self, spark: SparkSession, folder: str, region: str = HOME_REGION):
        self.lake = Lake(spark, folder)
        self.region = region
        self.assumptions = Assumptions.read(self.lake.settings)

    @property
    def prices(self) -> PriceBook:
        """Rental prices for the configured region."""
        return load_price_book(self.lake, self.region, self.assumptions)

    def fleets(self, usage: DataFrame | None = None) -> DataFrame:
        """Return the installed fleets. Unmonitored runs have no measured usage, so by default they are not joined."""
        lake = self.lake
        if usage is None:
            usage = task_usage(
                lake.tasks, lake.instances, lake.sensors, monitored_only=True
            )
        return ownership.installed_fleets(
            usage, lake.machines, lake.instances, lake.catalog, self.assumptions
        )

    def priced_fleets(self, usage: DataFrame | None = None) -> DataFrame:
        """Join fleets to their on-demand rates, dropping GPU types that have no rate."""
        return self.prices.with_rates(self.fleets(usage), how="inner")

    def rent_or_own(self, usage: DataFrame) -> DataFrame:
        """Return the rent-or-own verdicts, raising if a required assumption is missing or undocumented."""
        self.assumptions.require_documented(_USED_ASSUMPTIONS)
        return ownership.rent_or_own(self.priced_fleets(usage), self.assumptions)

    def used_settings(self) -> DataFrame:
        """Return the ``cost_settings`` rows used to compute ownership and rental costs."""
        return self.lake.settings.filter(F.col("setting_name").isin(_USED_ASSUMPTIONS))

    def hourly_usage(self) -> DataFrame:
        """Aggregate allocated, used and spot-eligible GPU-hours by GPU type and hour in one pass over the trace."""
        lake = self.lake
        return materialize(
            period_usage(
                classify_tasks(lake.tasks), lake.instances, HOURLY, lake.sensors
            )
            .withColumn("on_spot", F.when(F.col("spot_eligible"), F.col("allocated")))
            .groupBy(gpu_type_label(), "hour_index")
            .agg(
                *[total(name).alias(name) for name in ("allocated", "used", "on_spot")]
            )
        )

    def procurement_terms(self, hourly_usage: DataFrame) -> DataFrame:
        """Return the spot-eligible share, node size and four rates for each GPU type, given ``hourly_usage``."""
        spot_shares = hourly_usage.groupBy("gpu_type").agg(
            (F.sum("on_spot") / F.sum("allocated")).alias("spot_share")
        )
        terms = self.prices.with_rates(
            ownership.annual_tco(self.fleets(hourly_usage)), MARKETS
        ).join(spot_shares, "gpu_type")
        rate_cols = [
            owned_rate().alias("owned_krw"),
            *[f"{market}_krw" for market in MARKETS],
        ]
        return terms.select("gpu_type", "spot_share", "gpus_per_node", *rate_cols)


def annual_tco(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each GPU fleet's annual total cost of ownership, by component, at its measured utilization."""
    cost_cols = [
        "depreciation_krw",
        "power_krw",
        "maintenance_krw",
        "labor_krw",
        "space_krw",
        "network_krw",
    ]
    return ownership.annual_tco(OwnershipInputs(spark, folder).fleets()).select(
        *_FLEET, *cost_cols, "tco_krw"
    )


def breakeven_utilization(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the utilization above which owning is cheaper than renting, and the verdict, for each GPU type."""
    inputs = OwnershipInputs(spark, folder, region)
    breakeven = ownership.breakeven_utilization(
        inputs.prices.with_rates(inputs.fleets())
    )
    return breakeven.select(*_FLEET, "tco_krw", "on_demand_krw", *_VERDICT)


def breakeven_with_resale(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute break-even utilization adjusted for hardware resale value and per-node power overhead."""
    inputs = OwnershipInputs(spark, folder, region)
    standard = ownership.breakeven_utilization(inputs.priced_fleets())
    standard = standard.withColumnsRenamed(
        {name: f"standard_{name}" for name in _VERDICT}
    )
    adjusted = ownership.breakeven_utilization(
        ownership.with_resale_and_overhead(standard, inputs.assumptions)
    )
    return adjusted.select(
        "gpu_type", "tco_krw", *_VERDICT, "standard_breakeven", "standard_verdict"
    )


def breakeven_by_workload(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the rent-or-own verdict per workload class, assuming a dedicated fleet sized to its peak demand."""
    inputs = OwnershipInputs(spark, folder, region)
    lake = inputs.lake
    hourly_usage = period_usage(
        classify_tasks(lake.tasks), lake.instances, HOURLY, lake.sensors
    )
    fleets = ownership.dedicated_fleets(
        hourly_usage,
        ["workload_class"],
        lake.instances,
        lake.catalog,
        inputs.assumptions,
    )
    breakeven = ownership.breakeven_utilization(
        inputs.prices.with_rates(fleets, how="inner")
    )
    return breakeven.select("workload_class", *_FLEET, "tco_krw", *_VERDICT)


def breakeven_scenarios(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the break-even for three- and five-year depreciation, against same-generation and modern rentals."""
    inputs = OwnershipInputs(spark, folder, region)
    scenarios = ownership.breakeven_scenarios(inputs.fleets(), inputs.prices)
    return scenarios.select(
        "gpu_type", "scenario", "depreciation_years", "tco_krw", "rate_krw", *_VERDICT
    )


def cumulative_cost_curve(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute cumulative ownership and rental costs by month over the hardware's useful life."""
    curve = ownership.cumulative_cost_curve(
        OwnershipInputs(spark, folder, region).priced_fleets()
    )
    return curve.select(
        "gpu_type", "month_number", "own_krw", "rent_krw", "own_is_cheaper"
    )


def breakeven_months(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Find the break-even month for owning, at measured and assumed utilization levels."""
    months = ownership.breakeven_months(
        ownership.expand_utilization_scenarios(
            OwnershipInputs(spark, folder, region).priced_fleets()
        )
    )
    return months.select(
        "gpu_type",
        "scenario",
        F.col("fleet_utilization").alias("utilization"),
        "breakeven_month",
    )


def sensitivity_sweep(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Check whether each verdict changes when one uncertain assumption at a time varies by up to 30%."""
    inputs = OwnershipInputs(spark, folder, region)
    sweep = ownership.sensitivity_sweep(inputs.priced_fleets(), inputs.assumptions)
    return sweep.select(
        "gpu_type", "parameter_name", "multiplier", "tco_krw", *_VERDICT, "flips"
    )


def sensitivity_range(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Compute the break-even range for each uncertain assumption, to show which estimates to refine first."""
    inputs = OwnershipInputs(spark, folder, region)
    sweep = ownership.sensitivity_sweep(inputs.priced_fleets(), inputs.assumptions)
    return ownership.sensitivity_range(sweep, ["gpu_type", "parameter_name"]).select(
        "gpu_type",
        "parameter_name",
        "breakeven_low",
        "breakeven_high",
        (F.col("breakeven_high") - F.col("breakeven_low")).alias("swing"),
        (F.col("flip_parameters") != "").alias("flips"),
    )


def performance_factor_sweep(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Check whether the verdict against modern rentals changes when their performance factor varies by up to 30%."""
    inputs = OwnershipInputs(spark, folder, region)
    sweep = ownership.performance_factor_sweep(inputs.fleets(), inputs.prices)
    return sweep.select(
        "gpu_type", "multiplier", "perf_scaling_factor", "rate_krw", *_VERDICT, "flips"
    )


def rent_or_own_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    region: str = HOME_REGION,
    strict: bool = False,
) -> DataFrame:
    """Write the verdict per GPU type, with its break-even range and the assumptions that could change it.

    The report is written to ``rent_or_own_report``, its input settings and hardware data to
    ``rent_or_own_assumptions`` and ``rent_or_own_hardware``, and its exclusions to ``rent_or_own_disclosure``.
    An assumption that is missing, or lacks its source or confidence, raises ``AssumptionError``. An allocation
    exceeding physical capacity is logged; with ``strict`` it raises ``QualityGateError`` and nothing is published.
    """
    inputs = OwnershipInputs(spark, folder, region)
    output = output_lake(spark, out, "rent-or-own")
    usage = DisclosedUsage.of(inputs.lake)
    tables = {
        "rent_or_own_report": inputs.rent_or_own(usage.runs),
        "rent_or_own_assumptions": inputs.used_settings(),
        "rent_or_own_hardware": inputs.prices.with_rates(inputs.lake.catalog),
        "rent_or_own_disclosure": usage.disclosure(),
    }
    return store_with_disclosure(output, tables, "rent_or_own_disclosure", strict)[
        "rent_or_own_report"
    ]


def procurement_mix(
    spark: SparkSession, folder: str, region: str = HOME_REGION
) -> DataFrame:
    """Choose the cheapest mix of owned, reserved, on-demand and spot GPUs for next week's P90 demand."""
    inputs = OwnershipInputs(spark, folder, region)
    hourly_usage = inputs.hourly_usage()
    forecast = forecast_quantiles(
        fill_gaps(hourly_demand(hourly_usage, "gpu_type"), ["gpu_type"]), ["gpu_type"]
    )
    return optimize_procurement_mix(
        forecast.select("gpu_type", F.col("p90").alias("demand")),
        inputs.procurement_terms(hourly_usage),
    )


def capacity_plan_run(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    region: str = HOME_REGION,
    reuse_forecast: bool = False,
) -> DataFrame:
    """Plan next week's hourly owned, reserved, on-demand and spot GPUs for the selected model's P90 forecast.

    ``demand_forecast_run`` publishes the forecast first; set ``reuse_forecast`` to read the existing one in ``out``
    instead. The plan overwrites ``capacity_plan`` and is stored with its input forecast, rates and assumptions.
    """
    inputs = OwnershipInputs(spark, folder, region)
    output = output_lake(spark, out, "capacity-plan")
    terms = materialize(inputs.procurement_terms(inputs.hourly_usage()))
    if not reuse_forecast:
        demand_forecast_run(spark, folder, output.folder.path)
    forecast = output.read("demand_forecast")
    tables = {
        "capacity_plan_forecast": forecast,
        "capacity_plan_terms": terms,
        "capacity_plan_assumptions": inputs.used_settings(),
        "capacity_plan": build_hourly_plan(
            forecast.select("gpu_type", "hour_index", "model_name", "p90"), terms
        ),
    }
    return output.store_all(tables)["capacity_plan"]
