"""DuckDB SQL equivalent of the median baseline in ``plans.runtimes``."""

from fleetledger.plans.common_sql import JOB_OWNERS

RUNTIME_BASELINE = f"""
    WITH tasks AS (
        SELECT job_name, task_name, coalesce(team, '<NULL>') AS team, start_time, end_time,
            if(end_time > start_time, (end_time - start_time) / 3600, NULL) AS hours
        FROM trace_tasks LEFT JOIN {JOB_OWNERS} USING (job_name)
    ), history AS (FROM tasks WHERE hours IS NOT NULL AND end_time < 4320000)
    SELECT job_name, task_name,
        CASE WHEN of_team IS NOT NULL THEN 'team_role' WHEN of_role IS NOT NULL THEN 'role' ELSE 'all' END AS basis,
        coalesce(of_team, of_role, (SELECT median(hours) FROM history)) AS predicted_hours, hours AS actual_hours
    FROM tasks
    LEFT JOIN (SELECT team, task_name, median(hours) AS of_team FROM history GROUP BY ALL HAVING count(*) >= 5)
        USING (team, task_name)
    LEFT JOIN (SELECT task_name, median(hours) AS of_role FROM history GROUP BY ALL HAVING count(*) >= 5)
        USING (task_name)
    WHERE start_time >= 4320000
"""
