"""Compare every query that has reference SQL against it, on typical data and on worst-case valid data.

The worst-case data also runs with large-data settings (no broadcast joins, hot keys salted), as on a cluster.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from fleetledger.cli import discover_commands
from tests.support import LARGE_DATA_CONF, assert_matches_sql, parse_utc, physical_plan

QUERIES = discover_commands()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
ORDERED_QUERIES = {
    "request_distribution",
    "role_distribution",
    "tag_distribution",
    "fleet_composition",
    "waste_by_role",
    "waste_by_gpu_type",
    "waste_by_status",
}
QUERY_ARGUMENTS = {
    name: {"as_of": parse_utc("2024-03-07")}
    for name in ("quality_gate", "price_freshness")
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle on data this small."""

    sessions = {"small": spark, "large": spark.newSession()}
    for key, value in LARGE_DATA_CONF.items():
        sessions["large"].conf.set(key, value)

    def run_case(folder: str, size: str, name: str) -> None:
        result_df = QUERIES[name](
            sessions[size], folder, **QUERY_ARGUMENTS.get(name, {})
        )
        assert_matches_sql(
            result_df, folder, SQL_STATEMENTS[name], ordered=name in ORDERED_QUERIES
        )
        assert not UNSCALABLE_OPERATORS.search(physical_plan(result_df))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["data"], case["size"], case["name"]) for case in selected_params]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(run_case, request.getfixturevalue(case[0]), *case[1:])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "data, size",
    [("sample", "small"), ("unruly", "small"), ("unruly", "large"), ("empty", "small")],
)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, data, size):
    comparisons[data, size, name].result()
