"""DuckDB SQL equivalents of the queries in ``plans.waste``."""

from fleetledger.plans.common_sql import (
    CLASSIFIED_TASKS,
    OBSERVATION_END,
    GPU_INSTANCES,
    RUN_DAYS,
    RUN_HOURS,
    RUNS,
    pieces,
    rounded,
)

_JOINED_USAGE = (
    f"(SELECT * FROM {GPU_INSTANCES} WHERE has_sensor AND start_time IS NOT NULL)"
)
_MONITORED_RUNS = f"(SELECT * FROM {RUNS} WHERE has_sensor)"
_USED_GPU_HOURS = "sum(hours * gpu_wrk_util) / 100"
_WASTE_RATIO = f"1 - {_USED_GPU_HOURS} / nullif(sum(allocated), 0)"
_ALLOCATION_AGGREGATES = (
    f"count(*) AS n, {rounded('sum(allocated)', 0)} AS allocated_gpu_hours"
)
_WASTE_AGGREGATES = f"{_ALLOCATION_AGGREGATES}, {rounded(_USED_GPU_HOURS, 0)} AS used_gpu_hours, {rounded(_WASTE_RATIO, 4)} AS waste_ratio"

USAGE_JOIN = f"""
    SELECT job_name, task_name, worker_name, gpu_wrk_util, cpu_usage, plan_gpu, plan_cpu, asked_type AS gpu_type,
        status, start_time, end_time, end_time IS NULL AS censored, (gpu_wrk_util > plan_gpu) IS TRUE AS over_request,
        hours * plan_gpu / 100 AS allocated_gpu_hours, hours * gpu_wrk_util / 100 AS used_gpu_hours
    FROM (SELECT *, if(end_time > start_time, (end_time - start_time) / 3600, NULL) AS hours FROM {_JOINED_USAGE})
"""

WASTE_COMPLETED = f"SELECT {_WASTE_AGGREGATES} FROM {_MONITORED_RUNS}"

WASTE_CLIPPED = f"""
    SELECT {_WASTE_AGGREGATES}, {rounded('100 * avg((end_time IS NULL)::INT)', 2)} AS censored_pct
    FROM (
        SELECT *, (taken_end - start_time) / 3600 AS hours, hours * plan_gpu / 100 AS allocated
        FROM (SELECT *, coalesce(end_time, {OBSERVATION_END}) AS taken_end FROM {_JOINED_USAGE}) WHERE taken_end >= start_time
    )
"""

WASTE_BY_ROLE = f"""
    SELECT task_name, {_ALLOCATION_AGGREGATES}, {rounded(_WASTE_RATIO, 3)} AS waste_ratio FROM {_MONITORED_RUNS}
    GROUP BY task_name HAVING sum(allocated) > 100 ORDER BY allocated_gpu_hours DESC, task_name
"""

WASTE_BY_GPU_TYPE = f"""
    SELECT gpu_type, {_ALLOCATION_AGGREGATES}, {rounded(_WASTE_RATIO, 3)} AS waste_ratio FROM {_MONITORED_RUNS}
    GROUP BY gpu_type ORDER BY allocated_gpu_hours DESC, gpu_type
"""

WASTE_BY_STATUS = f"""
    SELECT status, {_ALLOCATION_AGGREGATES}, {rounded('100 * sum(allocated) / sum(sum(allocated)) OVER ()', 2)} AS pct_of_allocated,
        {rounded(_WASTE_RATIO, 3)} AS waste_ratio
    FROM {_MONITORED_RUNS} GROUP BY status ORDER BY allocated_gpu_hours DESC, status NULLS LAST
"""

WASTE_BY_REQUEST_SIZE = f"""
    SELECT gpu_type, ['fractional', 'whole', 'multi'][sign(plan_gpu - 100)::INT + 2] AS request_size, count(*) AS n,
        sum(allocated) AS allocated_gpu_hours,
        100 * sum(allocated) / sum(sum(allocated)) OVER (PARTITION BY gpu_type) AS pct_of_type, {_WASTE_RATIO} AS waste_ratio
    FROM {_MONITORED_RUNS} GROUP BY gpu_type, request_size
"""

OVER_REQUEST_PCT = (
    f"(SELECT 100 * avg(((gpu_wrk_util > plan_gpu) IS TRUE)::INT) FROM {_JOINED_USAGE})"
)

OVER_REQUEST_RATE = f"""
    SELECT count(*) AS n, sum(((gpu_wrk_util > plan_gpu) IS TRUE)::INT)::BIGINT AS n_exceed,
        {rounded(OVER_REQUEST_PCT, 2)} AS exceed_pct
    FROM {_JOINED_USAGE}
"""

CPU_MEMORY_WASTE = f"""
    SELECT task_name, count(*) AS n,
        sum(if(plan_cpu > 0, hours * plan_cpu / 100, 0)) AS core_hours,
        1 - sum(hours * coalesce(cpu_usage, 0) / 100) FILTER (plan_cpu > 0) / core_hours AS cpu_waste_ratio,
        sum(if(plan_mem > 0, hours * plan_mem, 0)) AS memory_gb_hours,
        1 - sum(hours * coalesce(avg_mem, 0)) FILTER (plan_mem > 0) / memory_gb_hours AS memory_waste_ratio
    FROM {_MONITORED_RUNS} GROUP BY task_name
"""

WASTE_WITH_DISCLOSURE = f"""
    SELECT workload_class, count(*) AS n,
        count(*) FILTER (fate = 1) AS n_no_request, count(*) FILTER (fate = 2) AS n_no_start,
        count(*) FILTER (fate = 3) AS n_no_end, count(*) FILTER (fate = 4) AS n_no_duration,
        count(*) FILTER (fate = 5) AS n_no_sensor, count(*) FILTER (fate = 6) AS n_counted,
        100 * (n - n_counted) / n AS excluded_pct, 100 * avg(has_sensor::INT) AS sensor_coverage_pct,
        1 - sum(seconds * reading) FILTER (fate = 6) / sum(seconds * plan_gpu) FILTER (fate = 6) AS waste_ratio
    FROM (
        SELECT coalesce(workload_class, '<NULL>') AS workload_class, s.worker_name IS NOT NULL AS has_sensor,
            i.end_time - i.start_time AS seconds, coalesce(gpu_wrk_util, 0) AS reading, plan_gpu,
            CASE WHEN (plan_gpu > 0) IS NOT TRUE THEN 1 WHEN i.start_time IS NULL THEN 2 WHEN i.end_time IS NULL THEN 3
                 WHEN seconds <= 0 THEN 4 WHEN NOT has_sensor THEN 5 ELSE 6 END AS fate
        FROM trace_instances i
        LEFT JOIN trace_tasks USING (job_name, task_name)
        LEFT JOIN {CLASSIFIED_TASKS} USING (job_name, task_name)
        LEFT JOIN trace_sensors s USING (job_name, task_name, worker_name)
    ) GROUP BY workload_class
"""

WASTE_CUBE = f"""
    SELECT team, workload_class, gpu_type, day_index, sum(allocated) AS allocated_gpu_hours,
        sum(used) AS used_gpu_hours, 1 - sum(used) / sum(allocated) AS waste_ratio
    FROM {RUN_DAYS} WHERE has_sensor GROUP BY CUBE (team, workload_class, gpu_type, day_index) HAVING count(*) > 0
"""

CLASSIFY_WORKLOAD = f"SELECT job_name, task_name, workload_class, spot_eligible, requested_gpus FROM {CLASSIFIED_TASKS}"

ATTRIBUTE_OWNER = f"""
    SELECT team, user_name, count(DISTINCT job_name) AS n_jobs, count(*) AS n_runs,
        sum(allocated) AS allocated_gpu_hours, sum(used) AS used_gpu_hours
    FROM {RUNS} GROUP BY ALL
"""

FLEET_UTILIZATION_HOURLY = f"""
    SELECT gpu_type, hour_index, gpu_count, coalesce(sum(allocated), 0) AS allocated_gpu_hours,
        coalesce(sum(used), 0) AS used_gpu_hours, used_gpu_hours / gpu_count AS fleet_utilization
    FROM (
        SELECT gpu_type, sum(cap_gpu) AS gpu_count, unnest((
            SELECT range(floor(min(start_time) / 3600)::BIGINT, ceil(max(end_time) / 3600)::BIGINT)
            FROM trace_instances HAVING min(start_time) < max(end_time))) AS hour_index
        FROM machine_specs WHERE gpu_type IS NOT NULL GROUP BY gpu_type HAVING gpu_count > 0
    ) LEFT JOIN {RUN_HOURS} USING (gpu_type, hour_index)
    GROUP BY gpu_type, hour_index, gpu_count
"""

CROSSCHECK_MACHINE_METRIC = f"""
    SELECT * FROM (
        SELECT machine, hour_index, sum(used) AS sensor_gpus FROM {RUN_HOURS}
        WHERE machine IS NOT NULL AND gpu_wrk_util IS NOT NULL GROUP BY ALL
    ) FULL JOIN (
        SELECT machine, hour_index, sum(hours * machine_gpu / 100) / sum(hours) AS host_gpus
        FROM {pieces('machine_metrics', 'hour_index', 3600)} WHERE machine_gpu IS NOT NULL GROUP BY ALL
    ) USING (machine, hour_index)
"""
