"""Command-line interface that exposes each query and job as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame

from fleetledger.errors import FleetLedgerError
from fleetledger.plans import (
    anomalies,
    cost,
    forecasting,
    gold,
    incremental,
    ingest,
    ownership,
    prices,
    profile,
    quality,
    release,
    runtimes,
    waste,
)
from fleetledger.session import build_session, work_scope
from fleetledger.streaming import metering, quotes, trace
from fleetledger.streaming.batches import StreamOptions

MODULES = (
    ingest,
    prices,
    profile,
    quality,
    waste,
    gold,
    incremental,
    cost,
    anomalies,
    forecasting,
    runtimes,
    ownership,
    release,
    metering,
    trace,
    quotes,
)


def _utc_moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


OPTIONS = {
    "out": dict(help="folder for the stored tables; without it they aren't kept"),
    "force": dict(action="store_true", help="rebuild tables that are already finished"),
    "refresh": dict(
        action="store_true", help="rebuild and judge days that are already published"
    ),
    "strict": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="fail on bad input (the default)",
    ),
    "region": dict(help="cloud region whose prices apply"),
    "as_of": dict(
        type=_utc_moment,
        help="moment at which freshness is judged, such as 2024-03-07T00:00",
    ),
    "first_day": dict(
        type=int, help="first day to rebuild, counted from the trace's origin"
    ),
    "last_day": dict(type=int, help="last day to rebuild"),
    "cut": dict(type=float, help="trace second from which run times are predicted"),
    "usd_krw": dict(
        type=float, help="exchange rate to use in place of the one in cost_settings"
    ),
    "origin": dict(
        type=_utc_moment, help="moment from which the trace counts its seconds"
    ),
    "interruptions_per_hour": dict(
        type=float, help="spot interruption rate to use in place of the measured ones"
    ),
    "reuse_forecast": dict(
        action="store_true",
        help="plan from the forecast that is already published in --out",
    ),
}


def discover_commands(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the query and job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _build_parser(
    modules: Sequence[ModuleType], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="Usage, cost and capacity of a GPU cluster."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        doc = inspect.getdoc(function)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("folder", help="folder that holds the input tables")
        subparser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to show"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if parameter.name in options:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, **options[parameter.name]
                )
            elif parameter.annotation is StreamOptions:
                subparser.add_argument(
                    "--interval",
                    dest=parameter.name,
                    metavar="INTERVAL",
                    type=StreamOptions,
                    help="keep running and start a batch this often, such as '1 minute'",
                )
    return parser


def main(
    arguments: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = MODULES,
    known_options: Mapping[str, dict] = OPTIONS,
) -> int:
    """Run one command and return its exit code: 0 on success, or 1 if it raises ``FleetLedgerError``."""
    options = vars(_build_parser(modules, known_options).parse_args(arguments))
    command = discover_commands(modules)[options.pop("command")]
    save_path = options.pop("save", None)
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    with work_scope(spark):
        try:
            result_df, exit_code = command(spark, **options), 0
        except FleetLedgerError as error:
            print(f"error: {error}", file=sys.stderr)
            result_df, exit_code = error.findings, 1
        if result_df is not None and save_path:
            result_df.write.parquet(save_path, compression="zstd")
        elif result_df is not None:
            result_df.show(num_rows, truncate=False)
    return exit_code
