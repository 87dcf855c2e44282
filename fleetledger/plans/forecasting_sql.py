"""DuckDB SQL equivalents of ``plans.forecasting``, excluding plans that use trained models."""

from fleetledger.plans.common_sql import (
    RUN_HOURS,
    DEDUPLICATED_QUOTES,
    gap_filled_series,
    utc,
)

DEMAND = gap_filled_series(RUN_HOURS, "gpu_type", "allocated")

_TOKEN_SERIES = gap_filled_series(
    """(SELECT DISTINCT *, floor(epoch(event_time) / 3600)::BIGINT AS hour_index FROM usage_events
        WHERE service_name IS NOT NULL AND event_time IS NOT NULL)""",
    "service_name",
    "coalesce(input_tokens, 0) + coalesce(output_tokens, 0)",
)

_SPOT_KEY = "instance_type, cloud_region"
_HOUR_START = "make_timestamp(hour_index * 3600000000) AS hour_start"

_SPOT_SERIES = f"""(
    WITH ticks AS (SELECT *, epoch_us(effective_at) AS at_us FROM {DEDUPLICATED_QUOTES} WHERE market = 'spot'),
    grid AS (
        SELECT {_SPOT_KEY}, unnest(range(
            ceil(min(at_us) / 3600e6)::BIGINT,
                (SELECT floor(max(at_us) / 3600e6)::BIGINT + 1 FROM ticks))) AS hour_index
        FROM ticks GROUP BY {_SPOT_KEY}
    )
    SELECT {_SPOT_KEY}, hour_index, usd_per_gpu_hour AS y, effective_at, max(hour_index) OVER () AS hi
    FROM (SELECT *, hour_index * 3600000000 AS at_us FROM grid) ASOF JOIN ticks USING ({_SPOT_KEY}, at_us)
)"""


def _rolling_aggregate(aggregate: str, max_lag: int, min_lag: int) -> str:
    frame = f"OVER (w RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"
    return (
        f"if(count(*) {frame} = {max_lag - min_lag + 1}, {aggregate}(y) {frame}, NULL)"
    )


def _one_step_forecasts(series_sql: str, key: str) -> str:
    return f"""(
        SELECT *, lag(y) OVER w AS naive, lag(y, 168) OVER w AS seasonal_naive_168h,
            {_rolling_aggregate('avg', 24, 1)} AS moving_average_24h
        FROM {series_sql} WINDOW w AS (PARTITION BY {key} ORDER BY hour_index)
    )"""


def _day_ahead_forecasts(series_sql: str, key: str) -> str:
    return f"""(
        WITH steps AS {_one_step_forecasts(series_sql, key)}
        SELECT {key}, origin_hour, y, naive, seasonal_naive_168h, moving_average_24h
        FROM (SELECT {key}, floor(hour_index / 24)::BIGINT * 24 AS origin_hour, y, seasonal_naive_168h FROM steps)
        JOIN (SELECT {key}, hour_index AS origin_hour, naive, moving_average_24h FROM steps) USING ({key}, origin_hour)
        WHERE seasonal_naive_168h IS NOT NULL
    )"""


def _quantile_forecasts(series_sql: str, key: str, holdout_hours: int) -> str:
    return f"""(
        WITH steps AS {_one_step_forecasts(series_sql, key)},
        margins AS (
            SELECT {key}, quantile_cont((y - seasonal_naive_168h)::DOUBLE, [0.5, 0.9]) AS q FROM steps
            WHERE hour_index <= hi - {holdout_hours} AND seasonal_naive_168h IS NOT NULL GROUP BY {key}
        )
        SELECT {key}, hour_index, baseline, greatest(baseline + q[1], 0) AS p50, greatest(baseline + q[2], 0) AS p90, y
        FROM (
            SELECT {key}, hour_index + 168 AS hour_index, y AS baseline FROM steps
            WHERE hi - {holdout_hours} - hour_index BETWEEN 0 AND 167
        ) JOIN margins USING ({key}) LEFT JOIN steps USING ({key}, hour_index)
    )"""


def _holdout_scores(series_sql: str, key: str) -> str:
    return f"""
        SELECT {key}, sum(abs(y - p50)) / nullif(sum(y), 0) AS wape, avg(abs(y - p50) / 2) AS pinball_p50,
            avg(if(y > p90, 0.9 * (y - p90), 0.1 * (p90 - y))) AS pinball_p90,
                avg((y - p90 <= 1e-9)::INT) AS p90_coverage
        FROM {_quantile_forecasts(series_sql, key, 168)} GROUP BY {key}
    """


_UNPIVOT_MODELS = "UNPIVOT (forecast FOR model_name IN (naive, seasonal_naive_168h, moving_average_24h))"
_WAPE = "sum(abs(y - forecast)) / nullif(sum(y), 0) AS wape"

HOURLY_DEMAND_SERIES = f"""
    SELECT gpu_type, hour_index, TIMESTAMP '2024-01-01' + to_hours(hour_index) AS hour_start, y FROM {DEMAND}
"""

BASELINE_FORECASTS = (
    f"SELECT * EXCLUDE (lo, hi) FROM {_one_step_forecasts(DEMAND, 'gpu_type')}"
)

TEAM_BASELINE_SCORES = f"""
    SELECT team, model_name, count(*) AS n_hours, {_WAPE}
    FROM (FROM {_one_step_forecasts(gap_filled_series(RUN_HOURS, 'team', 'allocated'), 'team')} WHERE hour_index >= lo + 168) {_UNPIVOT_MODELS}
    GROUP BY team, model_name
"""

FORECAST_FEATURES = f"""
    SELECT gpu_type, hour_index, y, lag(y, 24) OVER w AS lag_24, lag(y, 48) OVER w AS lag_48,
        lag(y, 168) OVER w AS lag_168,
        {_rolling_aggregate('avg', 47, 24)} AS mean_24, {_rolling_aggregate('max', 47, 24)} AS max_24,
        {_rolling_aggregate('avg', 191, 24)} AS mean_168, {_rolling_aggregate('stddev_samp', 191, 24)} AS std_168,
        hour(hour_start) AS hour_of_day, isodow(hour_start) - 1 AS day_of_week, isodow(hour_start) > 5 AS is_weekend
    FROM ({HOURLY_DEMAND_SERIES}) WINDOW w AS (PARTITION BY gpu_type ORDER BY hour_index)
"""

ROLLING_ORIGIN_BACKTEST = f"""
    SELECT gpu_type, origin_hour, model_name, sum(y) AS actual_total, sum(forecast) AS forecast_total,
        sum(abs(y - forecast)) AS abs_error, {_WAPE}
    FROM {_day_ahead_forecasts(DEMAND, 'gpu_type')} {_UNPIVOT_MODELS} GROUP BY gpu_type, origin_hour, model_name HAVING count(*) = 24
"""

FORECAST_QUANTILES = (
    f"SELECT * EXCLUDE (y) FROM {_quantile_forecasts(DEMAND, 'gpu_type', 0)}"
)

QUANTILE_SCORES = _holdout_scores(DEMAND, "gpu_type")

FORECAST_DRIFT = f"""
    WITH errors AS (SELECT *, abs(y - seasonal_naive_168h) AS error FROM {_one_step_forecasts(DEMAND, 'gpu_type')})
    SELECT *, (recent_wape > 1.2 * backtest_wape) IS TRUE AS drifted FROM (
        SELECT gpu_type, floor(hour_index / 24)::BIGINT AS day_index,
            (SELECT sum(error) / nullif(sum(y), 0) FROM errors
             WHERE gpu_type = day_end.gpu_type AND hour_index - lo + 1 BETWEEN 169 AND 504) AS backtest_wape,
            (SELECT sum(error) / nullif(sum(y), 0) FROM errors
             WHERE gpu_type = day_end.gpu_type AND day_end.hour_index - hour_index BETWEEN 0 AND 167) AS recent_wape
        FROM errors day_end WHERE (hour_index + 1) % 24 = 0 AND hour_index - 167 >= lo + 504
    )
"""

HOURLY_TOKEN_SERIES = (
    f"SELECT service_name, {_HOUR_START}, y::BIGINT AS tokens FROM {_TOKEN_SERIES}"
)

FORECAST_TOKEN_DEMAND = f"""
    SELECT service_name, {_HOUR_START}, baseline::BIGINT AS baseline_tokens, p50, p90
    FROM {_quantile_forecasts(_TOKEN_SERIES, 'service_name', 0)}
"""

TOKEN_FORECAST_SCORES = _holdout_scores(_TOKEN_SERIES, "service_name")

HOURLY_SPOT_SERIES = f"""
    SELECT {_SPOT_KEY}, {_HOUR_START}, y AS usd_per_gpu_hour, {utc('effective_at')} AS tick_at FROM {_SPOT_SERIES}
"""

FORECAST_SPOT_PRICE = f"""
    WITH prices AS {_SPOT_SERIES}
    SELECT {_SPOT_KEY}, {_HOUR_START}, naive, seasonal_naive_168h, moving_average_24h FROM (
        SELECT {_SPOT_KEY}, arg_max(y, hour_index) AS naive, if(count(*) = 24, avg(y), NULL) AS moving_average_24h,
            unnest(range(hi + 1, hi + 25)) AS hour_index
        FROM prices WHERE prices.hour_index > hi - 24 GROUP BY {_SPOT_KEY}, hi
    ) LEFT JOIN (
        SELECT {_SPOT_KEY}, hour_index + 168 AS hour_index, y AS seasonal_naive_168h FROM prices
    ) USING ({_SPOT_KEY}, hour_index)
"""

SPOT_PRICE_BACKTEST = f"""
    SELECT {_SPOT_KEY}, model_name, count(*) AS n_hours, {_WAPE}
    FROM {_day_ahead_forecasts(_SPOT_SERIES, _SPOT_KEY)} {_UNPIVOT_MODELS} GROUP BY {_SPOT_KEY}, model_name
"""
