"""DuckDB SQL for the release summary, built from the queries of the individual reports."""

from fleetledger.plans.common_sql import ELAPSED_HOURS
from fleetledger.plans.cost_sql import SHOWBACK_REPORT, WASTE_COST_DAILY
from fleetledger.plans.gold_sql import FCT_GPU_USAGE_HOURLY, FCT_JOB_COST
from fleetledger.plans.ownership_sql import RENT_OR_OWN_REPORT
from fleetledger.plans.profile_sql import COVERAGE_PCT
from fleetledger.plans.waste_sql import WASTE_WITH_DISCLOSURE


def _report_totals(name: str, report_sql: str, condition: str = "true") -> str:
    return f"""
        SELECT '{name}' AS report_name, coalesce(sum(allocated_gpu_hours) FILTER ({condition}), 0) AS allocated_gpu_hours,
            coalesce(sum(waste_cost_krw) FILTER ({condition}), 0) AS waste_cost_krw, count(*) AS n
        FROM ({report_sql})
    """


COST_REPORT_RELEASE = f"""
    WITH judged_types AS MATERIALIZED (SELECT gpu_type FROM ({RENT_OR_OWN_REPORT})), totals AS (
        {_report_totals("fct_job_cost", FCT_JOB_COST)}
        UNION ALL {_report_totals("showback_report", SHOWBACK_REPORT, "report_level = 'job'")}
        UNION ALL {_report_totals("waste_cost_daily", WASTE_COST_DAILY)}
        UNION ALL SELECT 'rent_or_own_report', coalesce(sum(allocated_gpu_hours), 0), NULL,
            (SELECT count(*) FROM judged_types)
        FROM ({FCT_GPU_USAGE_HOURLY}) WHERE gpu_type IN (FROM judged_types)
    ), rated AS (
        SELECT *, (SELECT sum(cap_gpu) FROM machine_specs) * {ELAPSED_HOURS} AS capacity FROM totals
    ), decided AS (
        SELECT *, if(capacity > 0, allocated_gpu_hours / capacity, NULL) AS cap_ratio,
            coalesce(max(cap_ratio) OVER () <= 1.05, true) AS published
        FROM rated
    )
    SELECT report_name, allocated_gpu_hours, waste_cost_krw, cap_ratio,
        (SELECT 100 * avg((end_time IS NULL)::INT) FROM trace_instances) AS missing_end_pct,
        (SELECT 100 - 100 * sum(n_counted) / sum(n) FROM ({WASTE_WITH_DISCLOSURE})) AS excluded_pct,
        {COVERAGE_PCT} AS sensor_coverage_pct, published, if(published, n, 0) AS stored_rows
    FROM decided
"""
