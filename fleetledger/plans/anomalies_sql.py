"""DuckDB reference query for the daily anomaly rule in ``plans.anomalies``."""

from fleetledger.plans.common_sql import RUN_DAYS, gap_filled_series

TEAM_COST_ANOMALIES = f"""
    WITH trends AS (
        SELECT team, day_index, y AS cost_krw,
            avg(y) OVER (PARTITION BY team ORDER BY day_index RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS trend_krw
        FROM {gap_filled_series(RUN_DAYS, 'team', 'allocated * rate', 'day_index')} QUALIFY day_index BETWEEN lo + 3 AND hi - 3
    ), residuals AS (
        SELECT *, cost_krw - trend_krw
            - avg(cost_krw - trend_krw) OVER (PARTITION BY team, (day_index % 7 + 7) % 7) AS residual_krw
        FROM trends
    )
    SELECT *, residual_krw / stddev_samp(residual_krw) OVER w AS z_score FROM residuals
    WINDOW w AS (PARTITION BY team) QUALIFY stddev_samp(residual_krw) OVER w >= 0.01 AND abs(z_score) > 3
"""
