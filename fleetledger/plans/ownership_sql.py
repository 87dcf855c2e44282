"""DuckDB SQL equivalents of the ``plans.ownership`` queries."""

from fleetledger.operators.ownership import OWNERSHIP_ASSUMPTIONS
from fleetledger.plans.common_sql import ELAPSED_HOURS, RUN_HOURS, RUNS, rates
from fleetledger.plans.forecasting_sql import FORECAST_QUANTILES

_SETTINGS = ", ".join(
    f"(SELECT amount FROM cost_settings WHERE setting_name = '{name}') AS {name}"
    for name in OWNERSHIP_ASSUMPTIONS
)
_MULTIPLIERS = "unnest([0.7, 0.85, 1.0, 1.15, 1.3]::DOUBLE[]) AS multiplier"


def _with_cost_inputs(fleet_sizes: str) -> str:
    return f"""(
        SELECT *, coalesce(used, 0) / nullif(gpu_count * {ELAPSED_HOURS}, 0) AS fleet_utilization, {_SETTINGS}
        FROM {fleet_sizes} JOIN gpu_catalog USING (gpu_type) LEFT JOIN {rates()} USING (gpu_type)
        LEFT JOIN (SELECT gpu_type, rate AS modern_rate FROM {rates(rental='modern_instance_type')}) USING (gpu_type)
    )"""


def _with_breakeven(fleets: str) -> str:
    return f"""(
        SELECT *, gpu_count / gpus_per_node AS nodes, nodes * capex_krw / years AS depreciation_krw,
            gpu_count * gpu_tdp_kw * pue * (idle_power_ratio + (1 - idle_power_ratio) * fleet_utilization)
                * 8760 * electricity_price_krw_per_kwh AS power_krw,
            nodes * capex_krw * maintenance_rate_annual AS maintenance_krw,
            gpu_count / gpus_per_engineer * engineer_cost_annual_krw AS labor_krw,
            12 * nodes * rack_space_krw_per_month AS space_krw, depreciation_krw * network_capex_ratio AS network_krw,
            depreciation_krw + power_krw + maintenance_krw + labor_krw + space_krw + network_krw AS tco_krw,
            tco_krw / (rate * 8760 * gpu_count) AS breakeven,
            ['rent', 'own'][(fleet_utilization > breakeven)::INT + 1] AS verdict
        FROM {fleets}
    )"""


def _cumulative_cost_curves(fleets: str) -> str:
    return f"""(
        SELECT *, years * (depreciation_krw + network_krw)
                + month_number / 12 * (power_krw + maintenance_krw + labor_krw + space_krw) AS own_krw,
            month_number * 730 * gpu_count * fleet_utilization * rate AS rent_krw, own_krw < rent_krw AS own_is_cheaper
        FROM (SELECT *, unnest(range(1, floor(12 * years)::BIGINT + 1)) AS month_number FROM {_with_breakeven(fleets)})
        WHERE rate IS NOT NULL
    )"""


_FLEETS = _with_cost_inputs(
    f"""(SELECT gpu_type, sum(cap_gpu) AS gpu_count FROM machine_specs GROUP BY gpu_type HAVING gpu_count > 0)
        LEFT JOIN (
            SELECT gpu_type, sum(used) AS used, sum(monitored) / sum(allocated) AS monitored_share,
                sum(if(spot_eligible, allocated, 0)) / sum(allocated) AS spot_share
            FROM {RUNS} GROUP BY gpu_type
        ) USING (gpu_type)"""
)

ANNUAL_TCO = f"""
    SELECT gpu_type, gpu_count, fleet_utilization, depreciation_krw, power_krw, maintenance_krw, labor_krw, space_krw,
        network_krw, tco_krw
    FROM {_with_breakeven(_FLEETS)}
"""

BREAKEVEN_UTILIZATION = f"""
    SELECT gpu_type, gpu_count, fleet_utilization, tco_krw, rate AS on_demand_krw, breakeven, verdict
    FROM {_with_breakeven(_FLEETS)}
"""

BREAKEVEN_WITH_RESALE = f"""
    SELECT gpu_type, refined AS tco_krw, refined / (rate * 8760 * gpu_count) AS breakeven,
        if(fleet_utilization > refined / (rate * 8760 * gpu_count), 'own', 'rent') AS verdict,
        standard.breakeven AS standard_breakeven, standard.verdict AS standard_verdict
    FROM (
        SELECT *, tco_krw + nodes * coalesce(node_overhead_kw, 0) * pue * 8760 * electricity_price_krw_per_kwh
            - depreciation_krw * (SELECT amount FROM cost_settings WHERE setting_name = 'residual_value_ratio')
            AS refined
        FROM {_with_breakeven(_FLEETS)} WHERE rate IS NOT NULL
    ) standard
"""

_CLASS_FLEETS = _with_cost_inputs(f"""(
        SELECT workload_class, gpu_type, greatest(ceil(round(max(held), 6)), 1)::BIGINT AS gpu_count, sum(busy) AS used
        FROM (
            SELECT workload_class, gpu_type, hour_index, sum(allocated) AS held, sum(used) AS busy
            FROM {RUN_HOURS} GROUP BY ALL
        ) GROUP BY workload_class, gpu_type
    )""")

BREAKEVEN_BY_WORKLOAD = f"""
    SELECT workload_class, gpu_type, gpu_count, fleet_utilization, tco_krw, breakeven, verdict
    FROM {_with_breakeven(_CLASS_FLEETS)} WHERE rate IS NOT NULL
"""

_SCENARIOS = f"""(
    SELECT * EXCLUDE (rate, years), if(scenario = 'modern', modern_rate / perf_scaling_factor, rate) AS rate,
        unnest([3, 5]::BIGINT[]) AS years
    FROM (SELECT *, unnest(['contemporary', 'modern']) AS scenario FROM {_FLEETS})
)"""

BREAKEVEN_SCENARIOS = f"""
    SELECT gpu_type, scenario, years AS depreciation_years, tco_krw, rate AS rate_krw, breakeven, verdict
    FROM {_with_breakeven(_SCENARIOS)}
"""

CUMULATIVE_COST_CURVE = f"SELECT gpu_type, month_number, own_krw, rent_krw, own_is_cheaper FROM {_cumulative_cost_curves(_FLEETS)}"

_UTILIZATION_SCENARIOS = f"""(
    SELECT * EXCLUDE (fleet_utilization), unnest(['measured', 'quarter', 'half', 'full']) AS scenario,
        unnest([fleet_utilization, 0.25, 0.5, 1]) AS fleet_utilization
    FROM {_FLEETS}
)"""

BREAKEVEN_MONTHS = f"""
    SELECT gpu_type, scenario, fleet_utilization AS utilization,
        min(month_number) FILTER (own_is_cheaper) AS breakeven_month
    FROM {_cumulative_cost_curves(_UTILIZATION_SCENARIOS)} GROUP BY ALL
"""

_SCALED_PARAMETERS = ", ".join(
    f"{column} * if(parameter_name = '{name}', multiplier, 1) AS {column}"
    for name, column in {
        "usd_krw": "rate",
        **{name: name for name in ("capex_krw", *OWNERSHIP_ASSUMPTIONS)},
    }.items()
)

_SENSITIVITY_SCENARIOS = f"""(
    SELECT * REPLACE ({_SCALED_PARAMETERS}) FROM (
        SELECT *, {_MULTIPLIERS} FROM (
            SELECT *, unnest(list_distinct(list_append(
                (SELECT list(setting_name) FROM cost_settings WHERE sensitivity OR confidence = 'low'), 'capex_krw'
            ))) AS parameter_name
            FROM {_FLEETS}
        )
    )
)"""

_VERDICT_FLIPS = "verdict <> any_value(verdict) FILTER (multiplier = 1) OVER (PARTITION BY gpu_type) AS flips"

SENSITIVITY_SWEEP = f"""
    SELECT gpu_type, parameter_name, multiplier, tco_krw, breakeven, verdict, {_VERDICT_FLIPS}
    FROM {_with_breakeven(_SENSITIVITY_SCENARIOS)} WHERE verdict IS NOT NULL
"""

SENSITIVITY_RANGE = f"""
    SELECT gpu_type, parameter_name, min(breakeven) AS breakeven_low, max(breakeven) AS breakeven_high,
        breakeven_high - breakeven_low AS swing, bool_or(flips) AS flips
    FROM ({SENSITIVITY_SWEEP}) GROUP BY gpu_type, parameter_name
"""

_PERFORMANCE_SCENARIOS = f"""(
    SELECT * REPLACE (perf_scaling_factor * multiplier AS perf_scaling_factor,
        modern_rate / (perf_scaling_factor * multiplier) AS rate)
    FROM (SELECT *, {_MULTIPLIERS} FROM {_FLEETS})
)"""

PERFORMANCE_FACTOR_SWEEP = f"""
    SELECT gpu_type, multiplier, perf_scaling_factor, rate AS rate_krw, breakeven, verdict, {_VERDICT_FLIPS}
    FROM {_with_breakeven(_PERFORMANCE_SCENARIOS)} WHERE verdict IS NOT NULL
"""

RENT_OR_OWN_REPORT = f"""
    SELECT gpu_type, fleet_utilization, breakeven, verdict, breakeven_low, breakeven_high, flip_parameters,
        breakeven_month AS payback_month, monitored_share
    FROM {_with_breakeven(_FLEETS)}
    JOIN (
        SELECT gpu_type, min(breakeven) AS breakeven_low, max(breakeven) AS breakeven_high,
            coalesce(string_agg(DISTINCT parameter_name, ',' ORDER BY parameter_name) FILTER (flips), '')
                AS flip_parameters
        FROM ({SENSITIVITY_SWEEP}) GROUP BY gpu_type
    ) USING (gpu_type)
    LEFT JOIN (FROM ({BREAKEVEN_MONTHS}) WHERE scenario = 'measured') USING (gpu_type)
"""

# Brute-force search over every capacity up to peak demand plus one node, and every owned/reserved split.
PROCUREMENT_MIX = f"""
    WITH terms AS (
        SELECT gpu_type, spot_share, gpus_per_node, tco_krw / (gpu_count * 8760) AS owned,
            f.rate AS on_demand, r.rate AS reserved, s.rate AS spot
        FROM {_with_breakeven(_FLEETS)} f JOIN {rates('reserved')} r USING (gpu_type) JOIN {rates('spot')} s USING (gpu_type)
        WHERE f.rate IS NOT NULL
    ), overflow AS (
        SELECT * EXCLUDE (p90), sum(greatest((1 - spot_share) * p90 - capacity, 0)) AS firm,
            sum(greatest(p90 - capacity, 0)) AS uncovered
        FROM (
            SELECT terms.*, p90,
                unnest(range(ceil(max(p90) OVER (PARTITION BY gpu_type))::BIGINT + gpus_per_node + 1)) AS capacity
            FROM terms JOIN ({FORECAST_QUANTILES}) USING (gpu_type)
        ) GROUP BY ALL
    ), mixes AS (
        SELECT gpu_type, spot_share, owned_gpus, capacity - owned_gpus AS reserved_gpus, firm AS on_demand_gpu_hours,
            uncovered - firm AS spot_gpu_hours,
            168 * (owned_gpus * owned + reserved_gpus * reserved) + firm * on_demand + spot_gpu_hours * spot
                AS total_cost_krw
        FROM (SELECT *, unnest(range(0, capacity + 1, gpus_per_node)) AS owned_gpus FROM overflow)
        QUALIFY total_cost_krw <= min(total_cost_krw) OVER (PARTITION BY gpu_type) + 0.001
    )
    SELECT * FROM mixes QUALIFY row_number() OVER (PARTITION BY gpu_type ORDER BY owned_gpus, reserved_gpus) = 1
"""
