"""DuckDB reference queries for ``plans.cost``."""

from fleetledger.plans.common_sql import (
    PRICED_EVENTS,
    RUN_DAYS,
    RUN_HOURS,
    RUNS,
    USD_KRW,
    DEDUPLICATED_QUOTES,
)
from fleetledger.plans.gold_sql import COST_AGGREGATES, FCT_JOB_COST

SHOWBACK_REPORT = f"""
    SELECT CASE WHEN team IS NULL THEN 'total' WHEN workload_class IS NULL THEN 'team'
                WHEN job_name IS NULL THEN 'workload' ELSE 'job' END AS report_level,
        team, workload_class, job_name, sum(allocated) AS allocated_gpu_hours, {COST_AGGREGATES}
    FROM {RUNS} GROUP BY ROLLUP (team, workload_class, job_name) HAVING count(*) > 0
"""

WASTE_COST_DAILY = f"""
    SELECT day_index, gpu_type, sum(allocated) AS allocated_gpu_hours, sum(allocated - used) AS wasted_gpu_hours,
        sum((allocated - used) * rate) AS waste_cost_krw
    FROM {RUN_DAYS} WHERE has_sensor GROUP BY ALL
"""

EFFECTIVE_GPU_HOUR_COST = f"""
    SELECT team, sum(used) AS used_gpu_hours, sum(allocated * rate) AS cost_krw,
        cost_krw / sum(allocated) AS list_cost_per_gpu_hour_krw, cost_krw / sum(used) AS effective_cost_per_gpu_hour_krw
    FROM {RUNS} WHERE has_sensor AND rate IS NOT NULL GROUP BY team HAVING sum(used) >= 10
"""

TOP_WASTEFUL_JOBS = f"""
    SELECT team, row_number() OVER (PARTITION BY team ORDER BY round(waste_cost_krw) DESC, job_name) AS waste_rank,
        job_name, waste_cost_krw
    FROM ({FCT_JOB_COST}) WHERE round(waste_cost_krw) > 0 QUALIFY waste_rank <= 5
"""

IDLE_GPU_SAVINGS = f"""
    SELECT team, if(task_name = 'ps', 'no_gpu_for_ps', 'stop_idle_notebook') AS advice, count(*) AS n_runs,
        sum(allocated) AS freed_gpu_hours, coalesce(sum(allocated * rate), 0) AS saving_krw
    FROM {RUNS} WHERE task_name = 'ps' OR (task_name = 'JupyterTask' AND gpu_wrk_util < plan_gpu / 20)
    GROUP BY team, advice
"""


def _market_cost(market: str) -> str:
    return f"""sum(allocated * {USD_KRW} * (
        SELECT arg_max(usd_per_gpu_hour, effective_at) FROM {DEDUPLICATED_QUOTES} JOIN gpu_catalog c USING (instance_type)
        WHERE c.gpu_type = h.gpu_type AND market = '{market}' AND cloud_region = 'home-1'
            AND epoch_us(effective_at) <= epoch_us(TIMESTAMP '2024-01-01') + h.hour_index * 3600000000
    ))"""


SPOT_PRICED_USAGE = f"""
    SELECT floor(hour_index / 24)::BIGINT AS day_index, gpu_type, sum(allocated) AS allocated_gpu_hours,
        sum(spot) AS spot_krw, sum(on_demand) AS on_demand_krw, sum(reserved) AS reserved_krw,
        sum(if(spot IS NULL, allocated, 0)) AS no_spot_gpu_hours
    FROM (
        SELECT gpu_type, hour_index, sum(allocated) AS allocated, {_market_cost('spot')} AS spot,
            {_market_cost('on_demand')} AS on_demand, {_market_cost('reserved')} AS reserved
        FROM (SELECT gpu_type, hour_index, sum(allocated) AS allocated FROM {RUN_HOURS} GROUP BY ALL) h
        GROUP BY gpu_type, hour_index
    ) GROUP BY ALL
"""

MAP_GPU_GENERATION = f"""
    WITH cases AS (
        SELECT *, unnest(['exclude', 'separate_bucket', 'map_to_lowest_tier']) AS misc_strategy
        FROM (
            SELECT gpu_type, sum(allocated) AS hours, unnest(['contemporary', 'modern']) AS scenario
            FROM {RUNS} GROUP BY gpu_type
        )
    ), looked_up AS (
        SELECT cases.*, cases.gpu_type = 'MISC' AND misc_strategy = 'separate_bucket' AS apart,
            if(scenario = 'modern', modern_instance_type, instance_type) AS rental,
            if(scenario = 'modern', perf_scaling_factor, 1) AS factor
        FROM cases LEFT JOIN gpu_catalog c ON c.gpu_type = if(cases.gpu_type = 'MISC', (
            SELECT gpu_type FROM gpu_catalog WHERE gpu_type <> 'MISC' AND perf_scaling_factor IS NOT NULL
            ORDER BY perf_scaling_factor DESC, gpu_type LIMIT 1), cases.gpu_type)
        WHERE cases.gpu_type <> 'MISC' OR misc_strategy <> 'exclude'
    )
    SELECT scenario, misc_strategy,
        CASE WHEN apart THEN 'MISC' WHEN rental IS NULL OR factor IS NULL THEN '<NULL>' ELSE rental END
            AS target_instance,
        sum(hours) AS trace_gpu_hours,
        sum(if(apart OR rental IS NULL OR factor IS NULL, hours, hours / factor)) AS mapped_gpu_hours
    FROM looked_up GROUP BY ALL
"""

COST_PER_1K_TOKENS = f"""
    SELECT service_name, date_trunc('hour', make_timestamp(epoch_us(event_time))) AS hour_start,
        sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS tokens,
        sum(gpu_seconds / 3600 * rate) AS serving_cost_krw,
        serving_cost_krw / (nullif(tokens, 0) / 1000) AS cost_per_1k_tokens_krw
    FROM {PRICED_EVENTS} WHERE service_name IS NOT NULL AND event_time IS NOT NULL AND gpu_seconds >= 0 AND rate IS NOT NULL
    GROUP BY service_name, hour_start
"""
