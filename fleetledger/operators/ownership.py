"""Rent-versus-own analysis: annual total cost of ownership (TCO) and break-even utilization.

A *fleet* is a row with ``gpu_count``, ``fleet_utilization``, its GPU type's catalog columns and one column
per assumption. Scenarios are additional rows, so the same expressions evaluate them all in one pass.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOURS_PER_MONTH, HOURS_PER_YEAR
from fleetledger.functions.measures import coalesce_zero
from fleetledger.operators.fleet import fleet_capacity, with_fleet_utilization
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.operators.pricing import GENERATIONS, PriceBook
from fleetledger.operators.summaries import create_small_df
from fleetledger.operators.usage import gpu_hours_by
from fleetledger.sources.assumptions import OWNERSHIP_ASSUMPTIONS, Assumptions

UPFRONT_COST_COLUMNS = ("depreciation_krw", "network_krw")
OPERATING_COST_COLUMNS = ("power_krw", "maintenance_krw", "labor_krw", "space_krw")
MONTHS_PER_YEAR = 12

# Vary each uncertain assumption by up to 30% in either direction.
SENSITIVITY_MULTIPLIERS = (0.7, 0.85, 1.0, 1.15, 1.3)
# GPUs may become obsolete in three years, or be depreciated over five.
DEPRECIATION_YEARS = (3, 5)
ASSUMED_UTILIZATIONS = {"quarter": 0.25, "half": 0.5, "full": 1.0}


def _with_cost_inputs(
    fleets: DataFrame, catalog: DataFrame, assumptions: Assumptions
) -> DataFrame:
    assumption_columns = {
        name: F.lit(assumptions[name]) for name in OWNERSHIP_ASSUMPTIONS
    }
    default_adjustments = {"resale_share": F.lit(0.0), "overhead_kw": F.lit(0.0)}
    return fleets.join(broadcast_if_small(catalog), "gpu_type").withColumns(
        assumption_columns | default_adjustments
    )


def with_resale_and_overhead(fleets: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Include resale value and non-GPU node power, which the default cost model omits."""
    resale_share = F.lit(assumptions["residual_value_ratio"])
    return fleets.withColumns(
        {"resale_share": resale_share, "overhead_kw": coalesce_zero("node_overhead_kw")}
    )


def installed_fleets(
    usage: DataFrame,
    machines: DataFrame,
    instances: DataFrame,
    catalog: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Return one fleet per installed GPU type in the catalog, with utilization measured from ``usage``."""
    fleets = fleet_capacity(machines).join(
        gpu_hours_by(usage, "gpu_type"), "gpu_type", "left"
    )
    return _with_cost_inputs(
        with_fleet_utilization(fleets, instances), catalog, assumptions
    )


def dedicated_fleets(
    hourly_usage: DataFrame,
    keys: Sequence[str],
    instances: DataFrame,
    catalog: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Return one hypothetical fleet per ``keys`` and GPU type, sized for that group's peak hourly allocation."""
    peak = F.round(F.max("allocated_gpu_hours"), 6)
    fleets = (
        gpu_hours_by(hourly_usage, *keys, "gpu_type", "hour_index")
        .groupBy(*keys, "gpu_type")
        .agg(
            F.greatest(F.ceil(peak), F.lit(1)).alias("gpu_count"),
            F.sum("used_gpu_hours").alias("used_gpu_hours"),
        )
    )
    return _with_cost_inputs(
        with_fleet_utilization(fleets, instances), catalog, assumptions
    )


def _sum_columns(names: Sequence[str]) -> Column:
    return reduce(add, map(F.col, names))


def annual_tco(fleets: DataFrame) -> DataFrame:
    """Add the six annual cost components and their sum, ``tco_krw``.

    An idle GPU still draws ``idle_power_ratio`` of its full power, and ``pue`` accounts for cooling.
    """
    gpus = F.col("gpu_count")
    years = F.col("years")
    idle_ratio = F.col("idle_power_ratio")
    nodes = gpus / F.col("gpus_per_node")
    capex = nodes * F.col("capex_krw")
    gpu_kilowatts = (
        gpus
        * F.col("gpu_tdp_kw")
        * (idle_ratio + (1 - idle_ratio) * F.col("fleet_utilization"))
    )
    kilowatts = (gpu_kilowatts + nodes * F.col("overhead_kw")) * F.col("pue")
    components = {
        "depreciation_krw": capex * (1 - F.col("resale_share")) / years,
        "power_krw": kilowatts
        * HOURS_PER_YEAR
        * F.col("electricity_price_krw_per_kwh"),
        "maintenance_krw": capex * F.col("maintenance_rate_annual"),
        "labor_krw": gpus
        / F.col("gpus_per_engineer")
        * F.col("engineer_cost_annual_krw"),
        "space_krw": MONTHS_PER_YEAR * nodes * F.col("rack_space_krw_per_month"),
        "network_krw": capex * F.col("network_capex_ratio") / years,
    }
    return fleets.withColumns(components).withColumn(
        "tco_krw", _sum_columns(list(components))
    )


def breakeven_utilization(
    fleets: DataFrame, rate_column: str = "on_demand_krw"
) -> DataFrame:
    """Add ``annual_tco``, the break-even utilization against renting at ``rate_column``, and a rent/own ``verdict``.

    A break-even above 1 is valid and means renting is cheaper at any utilization.
    """
    breakeven = F.try_divide(
        "tco_krw", F.col(rate_column) * HOURS_PER_YEAR * F.col("gpu_count")
    )
    is_owning_cheaper = F.col("fleet_utilization") > F.col("breakeven")
    verdict = F.when(is_owning_cheaper, "own").when(~is_owning_cheaper, "rent")
    return (
        annual_tco(fleets)
        .withColumn("breakeven", breakeven)
        .withColumn("verdict", verdict)
    )


def _with_modern_rate(fleets: DataFrame, prices: PriceBook) -> DataFrame:
    modern_rates = prices.rates(rental="modern_instance_type").withColumnRenamed(
        "on_demand_krw", "modern_krw"
    )
    return prices.attach(fleets, modern_rates)


def _performance_adjusted_modern_rate() -> Column:
    return F.try_divide("modern_krw", "perf_scaling_factor")


def breakeven_scenarios(
    fleets: DataFrame,
    prices: PriceBook,
    depreciation_years: Sequence[int] = DEPRECIATION_YEARS,
) -> DataFrame:
    """Compute the break-even per depreciation period, against renting the same GPU and a faster modern one."""
    rate = F.when(
        F.col("scenario") == "modern", _performance_adjusted_modern_rate()
    ).otherwise(F.col("on_demand_krw"))
    scenarios = (
        _with_modern_rate(prices.with_rates(fleets), prices)
        .withColumn("scenario", F.explode(F.lit(list(GENERATIONS))))
        .withColumn(
            "depreciation_years",
            F.explode(F.lit(list(depreciation_years)).cast("array<long>")),
        )
        .withColumns({"years": F.col("depreciation_years"), "rate_krw": rate})
    )
    return breakeven_utilization(scenarios, "rate_krw")


def _depreciation_months() -> Column:
    last_month = F.floor(MONTHS_PER_YEAR * F.col("years"))
    return F.when(last_month >= 1, F.sequence(F.lit(1).cast("long"), last_month))


def _cumulative_ownership_cost(month: Column) -> Column:
    return F.col("years") * _sum_columns(
        UPFRONT_COST_COLUMNS
    ) + month / MONTHS_PER_YEAR * _sum_columns(OPERATING_COST_COLUMNS)


def _cumulative_rental_cost(month: Column) -> Column:
    return (
        month
        * HOURS_PER_MONTH
        * F.col("gpu_count")
        * F.col("fleet_utilization")
        * F.col("on_demand_krw")
    )


def cumulative_cost_curve(priced_fleets: DataFrame) -> DataFrame:
    """Compute cumulative ownership and rental costs for each month of the depreciation period.

    Capital costs are paid up front, while rental costs accrue only for hours used.
    """
    month = F.col("month_number")
    return (
        annual_tco(priced_fleets)
        .withColumn("month_number", F.explode(_depreciation_months()))
        .withColumns(
            {
                "own_krw": _cumulative_ownership_cost(month),
                "rent_krw": _cumulative_rental_cost(month),
            }
        )
        .withColumn("own_is_cheaper", F.col("own_krw") < F.col("rent_krw"))
    )


def breakeven_months(priced_fleets: DataFrame) -> DataFrame:
    """Add the first month of ``cumulative_cost_curve`` in which owning is cheaper; null if there is none."""
    cheaper_months = F.filter(
        _depreciation_months(),
        lambda month: _cumulative_ownership_cost(month)
        < _cumulative_rental_cost(month),
    )
    return annual_tco(priced_fleets).withColumn(
        "breakeven_month", F.array_min(cheaper_months)
    )


def expand_utilization_scenarios(
    fleets: DataFrame, utilizations: Mapping[str, float] = ASSUMED_UTILIZATIONS
) -> DataFrame:
    """Expand each fleet into rows for its measured and assumed utilizations, labeled by ``scenario``."""
    utilization_by_scenario = F.create_map(
        F.lit("measured"),
        "fleet_utilization",
        *[F.lit(item) for pair in utilizations.items() for item in pair]
    )
    other_columns = [name for name in fleets.columns if name != "fleet_utilization"]
    return fleets.select(
        *other_columns,
        F.explode(utilization_by_scenario).alias("scenario", "fleet_utilization")
    )


def _create_parameter_df(fleets: DataFrame, name: str) -> DataFrame:
    return create_small_df(fleets.sparkSession, [(name,)], "parameter_name string")


def _sweep_parameters(
    fleets: DataFrame,
    parameters: DataFrame,
    parameter_columns: Mapping[str, str],
    rate: Column,
    multipliers: Sequence[float],
) -> DataFrame:
    """Recompute the break-even, scaling one parameter at a time.

    ``parameter_columns`` maps each ``parameter_name`` to the column it scales. There is at most one fleet per
    catalog type, so the fleets are collected into an array and attached to each parameter by a scalar subquery.
    """
    baseline = (
        breakeven_utilization(fleets.withColumn("rate_krw", rate), "rate_krw")
        .filter(F.col("verdict").isNotNull())
        .withColumns(
            {
                "unscaled_verdict": F.col("verdict"),
                "unscaled_breakeven": F.col("breakeven"),
            }
        )
    )
    scenarios = (
        parameters.withColumn(
            "fleets", baseline.agg(F.collect_list(F.struct(*baseline.columns))).scalar()
        )
        .select("parameter_name", F.inline("fleets"))
        .withColumn("multiplier", F.explode(F.lit(list(multipliers))))
    )
    scaled_columns = {
        column: F.col(column)
        * F.when(F.col("parameter_name") == name, F.col("multiplier")).otherwise(1.0)
        for name, column in parameter_columns.items()
    }
    sweep = breakeven_utilization(
        scenarios.withColumns(scaled_columns).withColumn("rate_krw", rate), "rate_krw"
    )
    return sweep.withColumn("flips", F.col("verdict") != F.col("unscaled_verdict"))


def sensitivity_sweep(
    priced_fleets: DataFrame,
    assumptions: Assumptions,
    multipliers: Sequence[float] = SENSITIVITY_MULTIPLIERS,
) -> DataFrame:
    """Scale each uncertain assumption and the hardware price in turn, and flag rows where the verdict changes."""
    parameter_columns = {"usd_krw": "on_demand_krw", "capex_krw": "capex_krw"} | {
        name: name for name in OWNERSHIP_ASSUMPTIONS
    }
    parameters = (
        _create_parameter_df(priced_fleets, "capex_krw")
        .union(assumptions.uncertain())
        .distinct()
    )
    return _sweep_parameters(
        priced_fleets,
        parameters,
        parameter_columns,
        F.col("on_demand_krw"),
        multipliers,
    )


def performance_factor_sweep(
    fleets: DataFrame,
    prices: PriceBook,
    multipliers: Sequence[float] = SENSITIVITY_MULTIPLIERS,
) -> DataFrame:
    """Sweep the modern GPU's assumed speedup, the only additional assumption in the modern scenario."""
    factor_column = "perf_scaling_factor"
    priced_fleets = _with_modern_rate(fleets, prices)
    return _sweep_parameters(
        priced_fleets,
        _create_parameter_df(fleets, factor_column),
        {factor_column: factor_column},
        _performance_adjusted_modern_rate(),
        multipliers,
    )


def sensitivity_range(
    sweep: DataFrame, keys: Sequence[str] = ("gpu_type",)
) -> DataFrame:
    """Summarize a sweep: the baseline result, the break-even range and the parameters that change the verdict."""
    flip_parameters = F.sort_array(
        F.collect_set(F.when(F.col("flips"), F.col("parameter_name")))
    )
    baseline_columns = [
        F.col("unscaled_breakeven").alias("breakeven"),
        F.col("unscaled_verdict").alias("verdict"),
    ]
    return sweep.groupBy(*keys, *baseline_columns).agg(
        F.min("breakeven").alias("breakeven_low"),
        F.max("breakeven").alias("breakeven_high"),
        F.array_join(flip_parameters, ",").alias("flip_parameters"),
    )


def rent_or_own(priced_fleets: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Return the verdict per GPU type with its break-even range, payback month and monitored share of allocation.

    Unmonitored work counts as idle, so a low ``monitored_share`` biases the verdict towards renting.
    """
    fleets = breakeven_months(priced_fleets).withColumns(
        {
            "payback_month": F.col("breakeven_month"),
            "monitored_share": F.try_divide(
                "monitored_gpu_hours", "allocated_gpu_hours"
            ),
        }
    )
    keys = ["gpu_type", "fleet_utilization", "payback_month", "monitored_share"]
    return sensitivity_range(sensitivity_sweep(fleets, assumptions), keys).select(
        "gpu_type",
        "fleet_utilization",
        "breakeven",
        "verdict",
        "breakeven_low",
        "breakeven_high",
        "flip_parameters",
        "payback_month",
        "monitored_share",
    )
