"""DuckDB SQL equivalents of the ``plans.ingest`` queries, except those that parse CSV."""

VERIFY_LANDED_FILES = """
    SELECT file_name, feed, strlen(body) AS size_bytes, sha256(body) AS actual_sha256,
        CASE WHEN body IS NULL THEN 'missing' WHEN body = '' THEN 'empty'
             WHEN actual_sha256 <> listed_sha256 THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM landed_files
"""

SILVER_STANDARDIZE = """
    SELECT job_name, task_name, worker_name, TIMESTAMP '2024-01-01' + to_seconds(i.start_time) AS started_at,
        TIMESTAMP '2024-01-01' + to_seconds(i.end_time) AS ended_at, i.end_time IS NULL AS censored,
        (i.end_time - i.start_time) / 3600 AS duration_hours, round(inst_num)::BIGINT AS inst_count,
        plan_gpu / 100 AS plan_gpus, plan_cpu / 100 AS plan_cores, gpu_wrk_util / 100 AS used_gpus,
        cpu_usage / 100 AS used_cores
    FROM trace_instances i
    LEFT JOIN trace_tasks USING (job_name, task_name)
    LEFT JOIN trace_sensors USING (job_name, task_name, worker_name)
"""
