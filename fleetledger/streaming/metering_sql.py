"""DuckDB SQL equivalents of the ``streaming.metering`` jobs, computed over all events in a single batch."""

from fleetledger.plans.common_sql import PRICED_EVENTS, utc

_OUTCOME_SQL = """
    CASE WHEN event_time IS NULL OR (gpu_seconds >= 0) IS NOT TRUE THEN 'invalid'
         WHEN epoch_us(arrived_at) - epoch_us(event_time) > 3600e6 THEN 'late' ELSE 'accepted' END
"""

STREAM_USAGE_INGEST = f"""
    SELECT DISTINCT event_id, {utc('event_time')} AS event_time, team, gpu_type, gpu_seconds, {_OUTCOME_SQL} AS outcome
    FROM usage_events
"""

STREAM_BURN_RATE = f"""
    SELECT coalesce(team, '<NULL>') AS team, date_trunc('minute', {utc('event_time')}) AS minute_start,
        count(*) AS n_events, sum(gpu_seconds)::BIGINT AS gpu_seconds,
        coalesce(sum(gpu_seconds / 3600 * rate), 0) AS spend_krw, count(*) - count(rate) AS unpriced_events
    FROM {PRICED_EVENTS} WHERE {_OUTCOME_SQL} = 'accepted' GROUP BY 1, 2
"""

STREAM_BUDGET_ALERTS = f"""
    SELECT team, budget_day, budget_krw, sum(spend_krw) AS spend_krw,
        min(minute_start) FILTER (so_far > budget_krw) AS crossed_minute
    FROM (
        SELECT *, minute_start::DATE AS budget_day,
            sum(spend_krw) OVER (PARTITION BY team, minute_start::DATE ORDER BY minute_start) AS so_far,
            coalesce(amount, (SELECT amount FROM cost_settings WHERE setting_name = 'daily_budget_krw')) AS budget_krw
        FROM ({STREAM_BURN_RATE}) LEFT JOIN cost_settings ON setting_name = 'daily_budget_krw:' || team
    ) GROUP BY team, budget_day, budget_krw HAVING crossed_minute IS NOT NULL
"""
