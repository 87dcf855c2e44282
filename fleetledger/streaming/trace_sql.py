"""DuckDB SQL equivalent of ``streaming.trace``, computed over all instances in a single batch."""

from fleetledger.plans.common_sql import RUN_HOURS

STREAM_HOURLY_USAGE = f"""
    SELECT gpu_type, hour_index, sum(allocated) AS allocated_gpu_hours, sum(monitored) AS monitored_gpu_hours,
        sum(used) AS used_gpu_hours
    FROM {RUN_HOURS} GROUP BY ALL
"""
