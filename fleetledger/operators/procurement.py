"""Find the lowest-cost mix of owned, reserved, on-demand and spot GPUs for a demand forecast.

Owned and reserved GPUs are a fixed cost and serve spot-ineligible demand first. Remaining demand
overflows to spot where eligible, and to on-demand otherwise.

Cost is piecewise linear in committed capacity, with breakpoints at the hourly demand levels. The optimum
therefore lies at a whole GPU or node count adjacent to a breakpoint, and only those candidates are
evaluated. The result is exact, and runtime scales with the forecast horizon rather than the fleet size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.clock import HOURS_PER_YEAR
from fleetledger.functions.measures import coalesce_zero
from fleetledger.operators.summaries import top_k_per_group

# Mixes within this cost tolerance are tied. Ties are broken by fewest owned, then fewest reserved GPUs.
COST_TOLERANCE_KRW = 0.001


def owned_rate() -> Column:
    """Return the hourly cost of an owned GPU, derived from a fleet's ``annual_tco``."""
    return F.col("tco_krw") / (F.col("gpu_count") * HOURS_PER_YEAR)


def optimize_procurement_mix(demand: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the lowest-cost procurement mix for each ``gpu_type``.

    ``demand`` has one row per type and hour, with a ``demand`` column in GPUs. ``terms`` has one row per type with
    ``spot_share``, ``gpus_per_node`` and the hourly ``owned_krw``, ``reserved_krw``, ``on_demand_krw``
    and ``spot_krw``; types with a null in any of them are dropped.
    """
    capacities = _overflow_by_capacity(demand.join(terms.dropna(), "gpu_type"))
    capacity = F.col("level").cast("long")
    gpus_per_node = F.col("gpus_per_node")
    # At a fixed capacity, cost is linear in owned GPUs, so the optimum owns either no nodes or all whole nodes.
    owned_options = F.array_distinct(
        F.array(F.lit(0), capacity - capacity % gpus_per_node)
    )
    fixed_rate = F.col("owned_gpus") * F.col("owned_krw") + F.col(
        "reserved_gpus"
    ) * F.col("reserved_krw")
    overflow_cost = F.col("on_demand_gpu_hours") * F.col("on_demand_krw") + F.col(
        "spot_gpu_hours"
    ) * F.col("spot_krw")
    mixes = (
        capacities.withColumn("owned_gpus", F.explode(owned_options))
        .withColumn("reserved_gpus", capacity - F.col("owned_gpus"))
        .withColumn("total_cost_krw", F.col("hours") * fixed_rate + overflow_cost)
        .withColumn(
            "least_cost_krw",
            F.min("total_cost_krw").over(Window.partitionBy("gpu_type")),
        )
    )
    optimal_mixes = mixes.filter(
        F.col("total_cost_krw") <= F.col("least_cost_krw") + COST_TOLERANCE_KRW
    )
    return top_k_per_group(
        optimal_mixes,
        ["gpu_type"],
        [F.asc("owned_gpus"), F.asc("reserved_gpus")],
        1,
        "choice",
    ).select(
        "gpu_type",
        "spot_share",
        "owned_gpus",
        "reserved_gpus",
        "on_demand_gpu_hours",
        "spot_gpu_hours",
        "total_cost_krw",
    )


def build_hourly_plan(forecast: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the ``optimize_procurement_mix`` commitment, overflow GPUs and cost to each hour of a ``p90`` forecast."""
    demand = F.col("p90")
    committed = F.col("owned_gpus") + F.col("reserved_gpus")
    optimal_mix = optimize_procurement_mix(
        forecast.select("gpu_type", demand.alias("demand")), terms
    )
    on_demand = F.greatest((1 - F.col("spot_share")) * demand - committed, F.lit(0.0))
    overflow_columns = {
        "on_demand_gpus": on_demand,
        "spot_gpus": F.greatest(demand - committed, F.lit(0.0)) - on_demand,
    }
    hourly_plan = forecast.join(
        terms.join(optimal_mix.drop("spot_share"), "gpu_type"), "gpu_type"
    ).withColumns(overflow_columns)
    purchase_options = ("owned", "reserved", "on_demand", "spot")
    return hourly_plan.select(
        *forecast.columns,
        "spot_share",
        *[f"{option}_gpus" for option in purchase_options],
        sum(
            F.col(f"{option}_gpus") * F.col(f"{option}_krw")
            for option in purchase_options
        ).alias("cost_krw"),
        (demand * F.col("on_demand_krw")).alias("on_demand_only_krw"),
    )


def _overflow_by_capacity(hourly_demand: DataFrame) -> DataFrame:
    """Return one row per candidate capacity ``level``, with the GPU-hours that overflow to on-demand and spot.

    Demand levels and candidates are sorted together in descending order. The running count and sum of demand
    above each candidate give its overflow, which avoids a cross join between candidates and hours.
    """
    demand = F.col("demand")
    demand_levels = {"total": demand, "firm": (1 - F.col("spot_share")) * demand}
    candidates = [F.lit(0)] + [
        round_fn(level / step) * step
        for level in demand_levels.values()
        for step in (F.lit(1), F.col("gpus_per_node"))
        for round_fn in (F.floor, F.ceil)
    ]

    def build_point(kind: str, level: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), level.cast("double").alias("level"))

    sweep_points = [
        build_point(kind, level) for kind, level in demand_levels.items()
    ] + [build_point("capacity", level) for level in candidates]
    type_window = Window.partitionBy("gpu_type")
    descending_window = type_window.orderBy(F.desc("level"))

    def compute_overflow(kind: str) -> Column:
        demand_level = F.when(F.col("kind") == kind, F.col("level"))
        demand_above = coalesce_zero(F.sum(demand_level).over(descending_window))
        hours_above = F.count(demand_level).over(descending_window)
        return F.greatest(demand_above - hours_above * F.col("level"), F.lit(0.0))

    overflow_by_level = hourly_demand.select(
        "*", F.inline(F.array_distinct(F.array(*sweep_points)))
    ).withColumns(
        {
            "hours": F.count_if(F.col("kind") == "total").over(type_window),
            "on_demand_gpu_hours": compute_overflow("firm"),
            "spot_gpu_hours": compute_overflow("total") - compute_overflow("firm"),
        }
    )
    return overflow_by_level.filter(F.col("kind") == "capacity")
