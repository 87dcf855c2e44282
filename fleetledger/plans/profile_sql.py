"""DuckDB SQL equivalents of the ``plans.profile`` queries."""

from fleetledger.plans import waste_sql
from fleetledger.plans.common_sql import rounded
from fleetledger.sources.schemas import NUMBER, TRACE_SCHEMAS


def _count_if(condition: str) -> str:
    return f"sum((({condition}) IS TRUE)::INT)::BIGINT"


def _percent_if(condition: str) -> str:
    return rounded(f"100 * avg((({condition}) IS TRUE)::INT)", 2)


def _frequencies(relation: str, key_col: str, pct_alias: str) -> str:
    pct = rounded(f"100 * count(*) / (SELECT count(*) FROM {relation})", 2)
    return f"SELECT {key_col}, count(*) AS n, {pct} AS {pct_alias} FROM {relation} GROUP BY {key_col} ORDER BY n DESC, {key_col} NULLS LAST"


def _count_distinct_keys(table: str) -> str:
    return f"(SELECT count(DISTINCT (job_name, task_name, worker_name)) FROM {table} WHERE worker_name IS NOT NULL)"


TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, count(*) AS n FROM {table}" for table in TRACE_SCHEMAS
)

OBSERVATION_WINDOW = f"""
    SELECT min(start_time) AS min_start, max(end_time) AS max_end,
        {rounded('(max_end - min_start) / 86400', 2)} AS span_days
    FROM trace_instances
"""

MISSING_END_RATES = " UNION ALL ".join(
    f"""SELECT '{entity}' AS tbl, count(*) AS n, {_count_if('end_time IS NULL')} AS n_null, {_percent_if('end_time IS NULL')} AS pct
        FROM trace_{entity}s"""
    for entity in ("task", "instance", "job")
)

DURATION_ANOMALIES = f"""
    SELECT count(*) AS n_complete, {_count_if('seconds < 0')} AS n_negative, {_count_if('seconds = 0')} AS n_zero_length
    FROM (SELECT end_time - start_time AS seconds FROM trace_instances) WHERE seconds IS NOT NULL
"""

REQUEST_DISTRIBUTION = _frequencies("trace_tasks", "plan_gpu", "pct") + " LIMIT 12"
ROLE_DISTRIBUTION = _frequencies("trace_tasks", "task_name", "pct") + " LIMIT 12"
TAG_DISTRIBUTION = _frequencies(
    "(FROM group_tags WHERE workload IS NOT NULL)", "workload", "pct_of_filled"
)

REQUEST_RANGE = f"""
    SELECT {_count_if('plan_gpu IS NULL')} AS n_null, {_count_if('plan_gpu > 100')} AS n_multi_gpu, count(*) AS n_total
    FROM trace_tasks
"""

TAG_FILL_RATES = f"""
    SELECT count(*) AS n_total, {_percent_if('workload IS NOT NULL')} AS workload_filled_pct,
        {_percent_if('gpu_type_spec IS NOT NULL')} AS gpu_spec_filled_pct
    FROM group_tags
"""

FLEET_COMPOSITION = """
    SELECT gpu_type, count(*) AS machines, round(sum(cap_gpu))::BIGINT AS total_gpus, max(cap_gpu) AS gpus_per_machine
    FROM machine_specs GROUP BY gpu_type ORDER BY total_gpus DESC NULLS LAST, gpu_type NULLS LAST
"""

UTILIZATION_DISTRIBUTION = f"""
    SELECT count(*) AS n, {_percent_if('reading = 0')} AS zero_pct, {rounded('avg(reading)', 2)} AS mean,
        {rounded('quantile_cont(reading, 0.5)', 2)} AS p50, {rounded('quantile_cont(reading, 0.9)', 2)} AS p90,
        {rounded('max(reading)', 2)} AS max
    FROM (SELECT gpu_wrk_util AS reading FROM trace_sensors)
"""

COVERAGE_PCT = f"100 * {_count_distinct_keys('trace_sensors')} / nullif({_count_distinct_keys('trace_instances')}, 0)"

SENSOR_COVERAGE = f"""
    SELECT {_count_distinct_keys('trace_instances')} AS instance_keys, {_count_distinct_keys('trace_sensors')} AS sensor_keys,
        {rounded(COVERAGE_PCT, 2)} AS coverage_pct
"""

_JOIN_COUNT_PREFIX = "SELECT count(*) FROM trace_sensors JOIN trace_instances USING"

JOIN_FANOUT_AUDIT = f"""
    SELECT count(*) AS sensor_rows, ({_JOIN_COUNT_PREFIX} (job_name, task_name, worker_name)) AS joined_3key,
        ({_JOIN_COUNT_PREFIX} (job_name, task_name, worker_name, inst_id, machine)) AS joined_5key
    FROM trace_sensors
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{field.name}' AS column_name, count(*) AS n, n - count({field.name}) AS n_null,
            100 * (n - n_null) / nullif(n, 0) AS filled_pct, count(DISTINCT {field.name}) AS n_distinct,
            min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM {table}"""
    for table, schema in TRACE_SCHEMAS.items()
    for field in schema
    for numeric_expr in [field.name if field.dataType == NUMBER else "NULL::DOUBLE"]
)


def _report_section(
    name: str, query: str, key_col: str | None = None, label_expr: str | None = None
) -> str:
    row_key = f"coalesce({label_expr or key_col}, '<NULL>')" if key_col else "'all'"
    measures = f"COLUMNS(* EXCLUDE ({key_col}))" if key_col else "COLUMNS(*)"
    return f"""
        SELECT '{name}' AS section, row_key, measure, amount
        FROM (SELECT {row_key} AS row_key, {measures}::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
    """


PROFILE_REPORT = " UNION ALL ".join(
    [
        _report_section("table_row_counts", TABLE_ROW_COUNTS, "tbl"),
        _report_section("observation_window", OBSERVATION_WINDOW),
        _report_section("missing_end_rates", MISSING_END_RATES, "tbl"),
        _report_section("duration_anomalies", DURATION_ANOMALIES),
        _report_section(
            "request_distribution",
            REQUEST_DISTRIBUTION,
            "plan_gpu",
            f"printf('%.2f', {rounded('plan_gpu', 2)})",
        ),
        _report_section("request_range", REQUEST_RANGE),
        _report_section("role_distribution", ROLE_DISTRIBUTION, "task_name"),
        _report_section("tag_fill_rates", TAG_FILL_RATES),
        _report_section("tag_distribution", TAG_DISTRIBUTION, "workload"),
        _report_section("fleet_composition", FLEET_COMPOSITION, "gpu_type"),
        _report_section("utilization_distribution", UTILIZATION_DISTRIBUTION),
        _report_section("sensor_coverage", SENSOR_COVERAGE),
        _report_section("join_fanout_audit", JOIN_FANOUT_AUDIT),
        _report_section("waste_clipped", waste_sql.WASTE_CLIPPED),
        _report_section("waste_completed", waste_sql.WASTE_COMPLETED),
        _report_section("waste_by_role", waste_sql.WASTE_BY_ROLE, "task_name"),
        _report_section("waste_by_gpu_type", waste_sql.WASTE_BY_GPU_TYPE, "gpu_type"),
        _report_section("waste_by_status", waste_sql.WASTE_BY_STATUS, "status"),
        _report_section("over_request_rate", waste_sql.OVER_REQUEST_RATE),
    ]
)
