"""DuckDB SQL equivalents of the ``plans.prices`` queries for the JSON feeds."""

from fleetledger.plans.common_sql import utc


def _intact(feed: str) -> str:
    return f"(FROM landed_files WHERE feed = '{feed}' AND body <> '' AND sha256(body) = listed_sha256)"


def _parse_timestamp(expr: str) -> str:
    return f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')"


def _parse_number(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9eE.+-]+'), try_cast({expr} AS DOUBLE), NULL)"


LOAD_PRICE_LISTS = f"""
    SELECT * FROM (
        SELECT product ->> 'instance_type' AS instance_type, term ->> 'market' AS market,
            document ->> 'region' AS cloud_region,
            {_parse_timestamp("term ->> 'effective'")} AS effective_at,
            {_parse_number("term ->> 'usd_per_hour'")} / {_parse_number("product ->> 'gpus'")} AS usd_per_gpu_hour,
            file_name AS source_file, {utc('collected_at')} AS collected_at
        FROM (
            SELECT *, unnest(json_extract(product, '$.terms[*]')) AS term FROM (
                SELECT *, unnest(json_extract(document, '$.products[*]')) AS product
                FROM (SELECT *, try_cast(body AS JSON) AS document FROM {_intact('price_list')})
            )
        ) WHERE {_parse_number("product ->> 'gpus'")} > 0
    ) WHERE COLUMNS(*) IS NOT NULL AND usd_per_gpu_hour > 0
"""

MERGE_SPOT_HISTORY = f"""
    SELECT * FROM (
        SELECT instance_type, cloud_region, {utc('effective_at')} AS effective_at, usd_per_gpu_hour,
            {utc('collected_at')} AS collected_at
        FROM price_quotes WHERE market = 'spot'
        UNION ALL
        SELECT tick ->> 'instance_type', tick ->> 'region', {_parse_timestamp("tick ->> 'effective'")},
            {_parse_number("tick ->> 'usd_per_gpu_hour'")}, {utc('collected_at')}
        FROM (SELECT collected_at, try_cast(unnest(string_split(body, chr(10))) AS JSON)
            AS tick FROM {_intact('spot_history')})
    ) WHERE COLUMNS(*) IS NOT NULL AND usd_per_gpu_hour > 0
    QUALIFY row_number() OVER (
        PARTITION BY instance_type, cloud_region, effective_at ORDER BY collected_at DESC, usd_per_gpu_hour DESC) = 1
"""
