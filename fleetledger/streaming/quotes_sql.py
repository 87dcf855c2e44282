"""DuckDB SQL equivalent of ``streaming.quotes``, computed over all quotes in a single batch."""

from fleetledger.plans.common_sql import LATEST_QUOTES, utc

STREAM_CURRENT_PRICES = f"""
    SELECT instance_type, market, cloud_region, {utc('effective_at')} AS effective_at,
        {utc('collected_at')} AS collected_at, usd_per_gpu_hour
    FROM {LATEST_QUOTES}
"""
