"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from fleetledger.plans.common_sql import (
    ELAPSED_HOURS,
    OBSERVATION_END,
    GPU_INSTANCES,
    utc,
)
from fleetledger.plans.profile_sql import COVERAGE_PCT
from fleetledger.plans.waste_sql import OVER_REQUEST_PCT
from fleetledger.sources.schemas import NUMBER, TRACE_KEYS, TRACE_SCHEMAS

_PRICE_AGE = "(epoch_us(TIMESTAMP '2024-03-07') - epoch_us(max(collected_at))) / 3600e6"


def _allocated_gpu_hours(end_expr: str, condition: str = "true") -> str:
    return f"coalesce(sum(({end_expr} - start_time) * plan_gpu / 360000) FILTER ({end_expr} > start_time AND {condition}), 0)"


PHYSICAL_CAP_CHECK = " UNION ALL ".join(
    f"""SELECT *, if(capacity_gpu_hours > 0, allocated_gpu_hours / capacity_gpu_hours, NULL) AS cap_ratio,
            (cap_ratio > 1.05) IS NOT TRUE AS passed
        FROM (
            SELECT '{policy}' AS policy, '{population}' AS population,
                {_allocated_gpu_hours(end_expr, population_filter)} AS allocated_gpu_hours,
                (SELECT sum(cap_gpu) FROM machine_specs) * {ELAPSED_HOURS} AS capacity_gpu_hours
            FROM {GPU_INSTANCES}
        )"""
    for policy, end_expr in {
        "exclude": "end_time",
        "clip": f"coalesce(end_time, {OBSERVATION_END})",
    }.items()
    for population, population_filter in {
        "all": "true",
        "monitored": "has_sensor",
    }.items()
)

QUALITY_GATE = f"""
    SELECT *, bool_and(passed OR severity <> 'fail') OVER () AS gate_open FROM (
        SELECT check_name, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold, severity,
            (observed > threshold) IS NOT TRUE AS passed
        FROM (
            SELECT 'pct_instances_missing_end_time' AS check_name, 100 * avg((end_time IS NULL)::INT) AS observed,
                35 AS threshold, 'warn' AS severity FROM trace_instances
            UNION ALL SELECT 'pct_util_exceeds_plan', {OVER_REQUEST_PCT}, 5, 'warn'
            UNION ALL SELECT 'pct_instances_without_sensor_data', 100 - {COVERAGE_PCT}, 65, 'warn'
            UNION ALL SELECT 'allocated_gpu_hours_vs_physical_cap', cap_ratio, 1.05, 'fail'
                FROM ({PHYSICAL_CAP_CHECK}) WHERE policy = 'exclude' AND population = 'all'
            UNION ALL SELECT 'pct_workload_tag_filled', 100 * avg((workload IS NOT NULL)::INT), NULL, 'info'
                FROM group_tags
            UNION ALL SELECT 'price_data_freshness_hours', {_PRICE_AGE}, 48, 'fail' FROM price_quotes
            UNION ALL SELECT 'orphan_task_without_job', count(*), 0, 'fail'
                FROM trace_tasks ANTI JOIN trace_jobs USING (job_name)
        )
    )
"""

ORPHAN_RECORDS = """
    SELECT problem, job_name, count(*) AS n_rows, problem = 'task_without_job' AS blocking FROM (
        SELECT 'task_without_job' AS problem, job_name FROM trace_tasks ANTI JOIN trace_jobs USING (job_name)
        UNION ALL SELECT 'instance_without_task', job_name
            FROM trace_instances ANTI JOIN trace_tasks USING (job_name, task_name)
        UNION ALL SELECT 'sensor_without_instance', job_name
            FROM trace_sensors ANTI JOIN trace_instances USING (job_name, task_name, worker_name)
        UNION ALL SELECT 'instance_without_machine', job_name
            FROM trace_instances ANTI JOIN machine_specs USING (machine) WHERE machine IS NOT NULL
    ) GROUP BY problem, job_name
"""

PRICE_FRESHNESS = f"""
    SELECT instance_type, market, cloud_region, {utc('max(collected_at)')} AS last_collected_at,
        {_PRICE_AGE} AS age_hours, age_hours > 48 AS stale
    FROM price_quotes GROUP BY instance_type, market, cloud_region
"""

CENSORED_GROUP_FLAGS = f"""
    SELECT *, dropped_gpu_hours / nullif(kept_gpu_hours + dropped_gpu_hours, 0) AS dropped_share,
        (dropped_share > 0.5) IS TRUE AS flagged
    FROM (
        SELECT team, gpu_type, {_allocated_gpu_hours('end_time')} AS kept_gpu_hours,
            {_allocated_gpu_hours(OBSERVATION_END, 'end_time IS NULL')} AS dropped_gpu_hours
        FROM {GPU_INSTANCES} WHERE has_sensor AND start_time IS NOT NULL GROUP BY team, gpu_type
    )
"""


def _violation_queries(table: str) -> dict[str, str]:
    schema = TRACE_SCHEMAS[table]
    key_columns = TRACE_KEYS[table]
    expected_columns = ", ".join(
        f"('{f.name}', '{'DOUBLE' if f.dataType == NUMBER else 'VARCHAR'}')"
        for f in schema
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return {
        "schema": f"""count(*) FROM (DESCRIBE {table}) FULL JOIN (VALUES {expected_columns}) d(column_name, declared_type)
            USING (column_name) WHERE column_type IS DISTINCT FROM declared_type""",
        "fill_rate": " + ".join(
            f"(2 * count({name}) < count(*))::BIGINT" for name in schema.names
        )
        + f" FROM {table}",
        "key_filled": f"count(*) FROM {table} WHERE NOT ({key_not_null})",
        "key_unique": f"count(*) - count(DISTINCT ({', '.join(key_columns)})) FROM {table} WHERE {key_not_null}",
    }


DATA_CONTRACT_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{rule}' AS rule_name, violations, violations = 0 AS passed
        FROM (SELECT {count_sql}) AS counted(violations)"""
    for table in TRACE_SCHEMAS
    for rule, count_sql in _violation_queries(table).items()
)
