"""Shared SQL fragments for the DuckDB reference queries. They favour clarity over performance."""


def rounded(expression: str, places: int) -> str:
    """Build SQL that rounds half away from zero, even when the nearest double falls just short of the midpoint."""
    return f"round(({expression})::DECIMAL(38, 12), {places})::DOUBLE"


def utc(expression: str) -> str:
    """Build SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expression}))"


JOB_OWNERS = """(
    SELECT job_name, user_name, team FROM trace_jobs
    LEFT JOIN (SELECT inst_id, min(group_name) AS team FROM group_tags GROUP BY inst_id) USING (inst_id)
)"""

CLASSIFIED_TASKS = """(
    SELECT *, workload_class IN ('single_training', 'auxiliary') AS spot_eligible
    FROM (
        SELECT job_name, task_name, plan_gpu / 100 * inst_num AS requested_gpus,
            CASE WHEN task_name = 'JupyterTask' THEN 'interactive'
                 WHEN task_name IN ('TensorboardTask', 'evaluator') THEN 'auxiliary'
                 WHEN task_name IN ('ps', 'worker', 'PyTorchWorker') AND copies > 1 THEN 'distributed_training'
                 WHEN task_name = 'tensorflow' AND inst_num = 1 AND copies IS NULL THEN 'single_training'
                 ELSE 'other' END AS workload_class
        FROM trace_tasks LEFT JOIN (
            SELECT job_name, sum(coalesce(inst_num, 0)) AS copies FROM trace_tasks
            WHERE task_name IN ('ps', 'worker', 'PyTorchWorker') GROUP BY job_name
        ) USING (job_name)
    )
)"""

USD_KRW = "(SELECT amount FROM cost_settings WHERE setting_name = 'usd_krw')"

LATEST_QUOTES = """(
    SELECT * FROM price_quotes QUALIFY row_number() OVER (
        PARTITION BY instance_type, market, cloud_region
        ORDER BY effective_at DESC, collected_at DESC, usd_per_gpu_hour DESC) = 1
)"""

DEDUPLICATED_QUOTES = """(
    SELECT * FROM price_quotes QUALIFY row_number() OVER (
        PARTITION BY instance_type, market, cloud_region, effective_at
        ORDER BY collected_at DESC, usd_per_gpu_hour DESC) = 1
)"""


def rates(market: str = "on_demand", rental: str = "instance_type") -> str:
    """Build a subquery for the latest KRW ``rate`` of each catalog GPU type in ``market``."""
    return f"""(
        SELECT gpu_type, usd_per_gpu_hour * {USD_KRW} AS rate
        FROM gpu_catalog c JOIN {LATEST_QUOTES} q ON q.instance_type = c.{rental}
        WHERE market = '{market}' AND cloud_region = 'home-1'
    )"""


OBSERVATION_END = "(SELECT max(end_time) FROM trace_instances)"
ELAPSED_HOURS = "(SELECT (max(end_time) - min(start_time)) / 3600 FROM trace_instances)"

# Every instance of a GPU task, finished or not, enriched with task, workload, sensor, owner and rate columns.
GPU_INSTANCES = f"""(
    SELECT job_name, task_name, worker_name, i.start_time, i.end_time, i.machine,
        t.status, plan_gpu, plan_cpu, plan_mem, t.gpu_type AS asked_type, coalesce(t.gpu_type, '<NULL>') AS gpu_type,
        gpu_wrk_util, cpu_usage, avg_mem, s.worker_name IS NOT NULL AS has_sensor,
        coalesce(team, '<NULL>') AS team, coalesce(user_name, '<NULL>') AS user_name,
        workload_class, spot_eligible, rate
    FROM trace_instances i
    JOIN trace_tasks t USING (job_name, task_name)
    JOIN {CLASSIFIED_TASKS} USING (job_name, task_name)
    LEFT JOIN trace_sensors s USING (job_name, task_name, worker_name)
    LEFT JOIN {JOB_OWNERS} USING (job_name)
    LEFT JOIN {rates()} r ON r.gpu_type = t.gpu_type
    WHERE plan_gpu > 0
)"""

_GPU_HOURS = """
    hours * plan_gpu / 100 AS allocated, if(has_sensor, allocated, 0) AS monitored,
    hours * coalesce(gpu_wrk_util, 0) / 100 AS used
"""

RUNS = f"(SELECT *, (end_time - start_time) / 3600 AS hours, {_GPU_HOURS} FROM {GPU_INSTANCES} WHERE end_time > start_time)"


def pieces(intervals: str, index: str, seconds: int) -> str:
    """Build a subquery that splits completed intervals into one row per period, with the overlap in ``hours``."""
    return f"""(
        SELECT *, (least(end_time, ({index} + 1) * {seconds}) - greatest(start_time, {index} * {seconds})) / 3600
            AS hours
        FROM (
            SELECT *, unnest(range(floor(start_time / {seconds})::BIGINT, ceil(end_time / {seconds})::BIGINT))
                AS {index}
            FROM {intervals} WHERE end_time > start_time
        )
    )"""


RUN_HOURS = f"(SELECT *, {_GPU_HOURS} FROM {pieces(GPU_INSTANCES, 'hour_index', 3600)})"
RUN_DAYS = f"(SELECT *, {_GPU_HOURS} FROM {pieces(GPU_INSTANCES, 'day_index', 86400)})"


def gap_filled_series(
    source: str, key: str, measure: str, index: str = "hour_index"
) -> str:
    """Build a subquery of zero-filled sums ``y`` per key and period, with the index bounds as ``lo`` and ``hi``."""
    return f"""(
        WITH known AS (SELECT {key}, {index}, sum({measure}) AS y FROM {source} GROUP BY ALL),
        spans AS (SELECT DISTINCT {key}, min({index}) OVER () AS lo, max({index}) OVER () AS hi FROM known)
        SELECT {key}, {index}, coalesce(y, 0) AS y, lo, hi
        FROM (SELECT *, unnest(range(lo, hi + 1)) AS {index} FROM spans) LEFT JOIN known USING ({key}, {index})
    )"""


PRICED_EVENTS = f"(SELECT * FROM (SELECT DISTINCT * FROM usage_events) LEFT JOIN {rates()} USING (gpu_type))"
