"""DuckDB SQL equivalents of ``plans.gold``."""

from fleetledger.plans.common_sql import (
    CLASSIFIED_TASKS,
    RUN_DAYS,
    RUN_HOURS,
    RUNS,
    DEDUPLICATED_QUOTES,
    rates,
    utc,
)

FCT_GPU_USAGE_HOURLY = f"""
    SELECT job_name, task_name, worker_name, hour_index, floor(hour_index / 24)::BIGINT AS day_index, gpu_type,
        sum(allocated) AS allocated_gpu_hours, sum(hours * gpu_wrk_util / 100) AS used_gpu_hours,
        has_sensor, (gpu_wrk_util > plan_gpu) IS TRUE AS over_request
    FROM {RUN_HOURS} GROUP BY ALL
"""

GATED_DAILY_PUBLISH = f"""
    SELECT day_index, allocated_gpu_hours, cap_ratio, orphan_tasks,
        orphan_tasks = 0 AND (cap_ratio <= 1.05) IS TRUE AS published,
        if(published, allocated_gpu_hours, 0) AS stored_allocated, if(published, used_gpu_hours, 0) AS stored_used
    FROM (
        SELECT day_index, sum(allocated) AS allocated_gpu_hours, sum(used) AS used_gpu_hours,
            sum(allocated) / (SELECT 24 * sum(cap_gpu) FROM machine_specs HAVING sum(cap_gpu) > 0) AS cap_ratio,
            count(DISTINCT (job_name, task_name)) FILTER (job_name NOT IN (SELECT job_name FROM trace_jobs))
                AS orphan_tasks
        FROM {RUN_DAYS} GROUP BY day_index
    )
"""

COST_AGGREGATES = """
    coalesce(sum(allocated * rate), 0) AS cost_krw, coalesce(sum((monitored - used) * rate), 0) AS waste_cost_krw,
    sum(if(rate IS NULL, allocated, 0)) AS unpriced_gpu_hours
"""

FCT_JOB_COST = f"""
    SELECT job_name, team, sum(allocated) AS allocated_gpu_hours, sum(used) AS used_gpu_hours, {COST_AGGREGATES}
    FROM {RUNS} GROUP BY job_name, team
"""

DIM_MACHINE = """
    SELECT machine, gpu_type, cap_cpu, cap_mem, cap_gpu, count(job_name) AS n_instances,
        min(start_time) AS first_start, max(end_time) AS last_end
    FROM machine_specs LEFT JOIN trace_instances USING (machine) GROUP BY ALL
"""

DIM_GPU_TYPE = f"""
    SELECT gpu_type,
        (SELECT count(*) FROM machine_specs WHERE gpu_type = seen.gpu_type) AS machines,
        (SELECT coalesce(sum(cap_gpu), 0) FROM machine_specs WHERE gpu_type = seen.gpu_type) AS total_gpus,
        (SELECT count(*) FROM trace_tasks WHERE gpu_type = seen.gpu_type) AS n_tasks,
        instance_type, modern_instance_type, o.rate AS on_demand_krw, r.rate AS reserved_krw, s.rate AS spot_krw
    FROM (SELECT gpu_type FROM machine_specs UNION SELECT gpu_type FROM trace_tasks) seen
    LEFT JOIN gpu_catalog USING (gpu_type)
    LEFT JOIN {rates('on_demand')} o USING (gpu_type)
    LEFT JOIN {rates('reserved')} r USING (gpu_type)
    LEFT JOIN {rates('spot')} s USING (gpu_type)
    WHERE gpu_type IS NOT NULL
"""

DIM_WORKLOAD = f"""
    SELECT task_name, workload_class, spot_eligible, count(*) AS n_tasks,
        coalesce(sum(requested_gpus), 0) AS requested_gpus
    FROM {CLASSIFIED_TASKS} GROUP BY task_name, workload_class, spot_eligible
"""

DIM_PRICE_POINT = f"""
    SELECT instance_type, market, cloud_region, {utc('effective_at')} AS valid_from,
        lead(valid_from) OVER (PARTITION BY instance_type, market, cloud_region ORDER BY effective_at) AS valid_to,
        usd_per_gpu_hour, {utc('collected_at')} AS collected_at
    FROM {DEDUPLICATED_QUOTES}
"""
