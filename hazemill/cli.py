"""Command-line interface.

Each command maps to a library function, and each function parameter maps to an option with the
same name and default, e.g. `alerts --days 3 --threshold tr`. Tables are specified by location.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from hazemill import schemas
from hazemill.commands import ANALYSES, JOBS, STREAMS, TRAILING, database_table
from hazemill.session import session_builder
from hazemill.sources.fact_table import read_readings
from hazemill.sources.tables import read_table, write_table

_COMMANDS = JOBS | ANALYSES | STREAMS
_PARSERS = {int: int, float: float, date: date.fromisoformat}
_INPUT_SCHEMAS = {
    "stations": schemas.STATIONS,
    "sensors": schemas.SENSORS,
    "daily": schemas.DAILY_ROWS,
    "clean": schemas.CLEAN_ROWS,
    "feed": schemas.LIVE_FEED,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazemill").setLevel(logging.INFO)
    try:
        _run_command(session_builder().getOrCreate(), options)
    except ValueError as error:
        parser.exit(2, f"hazemill {options['command']}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("hazemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = add_command(subparsers, name, function)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        if name in ANALYSES:
            subparser.add_argument(
                "--output", help="folder to write all rows to instead"
            )
        if name in STREAMS:
            subparser.add_argument(
                "--interval", help="keep running, such as every '1 minute'"
            )
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--partitions", type=int, help="shuffle and state partitions"
            )
            subparser.add_argument(
                "--export", help="folder to write the result to at the end"
            )
    return parser


def add_command(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand that has an option for each of the function's parameters."""
    docstring = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation is not SparkSession:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_get_option_kwargs(parameter)
            )
    return subparser


def _get_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    hint = parameter.annotation
    if hint is bool:
        return {"action": "store_true"}
    kwargs = {
        "type": next(
            (_PARSERS[t] for t in (hint, *get_args(hint)) if t in _PARSERS), str
        )
    }
    if get_origin(hint) is tuple:
        kwargs["nargs"] = "+" if ... in get_args(hint) else len(get_args(hint))
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "(default: %(default)s)"}


def _run_command(spark: SparkSession, options: dict[str, Any]) -> None:
    name = options["command"]
    function = _COMMANDS[name]
    parameters = inspect.signature(function).parameters.values()
    result = function(
        *[
            _resolve_argument(spark, function, parameter, options)
            for parameter in parameters
        ]
    )
    if name in STREAMS:
        result.run(
            **{
                key: options[key]
                for key in ("interval", "files_per_batch", "partitions")
            }
        )
        _output_result(result.result(), options["export"], options["show"])
    elif name in JOBS:
        print(json.dumps(result.counts))
        _output_result(result.rows, None, options["show"])
        if result.failure:
            raise SystemExit(f"{name}: {result.failure}")
    else:
        _output_result(result, options["output"], options["show"])


def _output_result(df: DataFrame, output_path: str | None, show_limit: int) -> None:
    if output_path:
        print(json.dumps({"rows_written": write_table(df, output_path)}))
    elif show_limit:
        df.show(show_limit, truncate=False)


def _resolve_argument(
    spark: SparkSession,
    function: Callable,
    parameter: inspect.Parameter,
    options: dict[str, Any],
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    value = options[parameter.name]
    if parameter.annotation is not DataFrame:
        return tuple(value) if isinstance(value, list) else value
    if parameter.name in _INPUT_SCHEMAS:
        return read_table(spark, value, _INPUT_SCHEMAS[parameter.name])
    if value.startswith("jdbc:"):
        url, _, table = value.partition("#")
        return database_table(url, table).read(spark)
    last_days = options["days"] if function in TRAILING else None
    return read_readings(spark, value, last_days, options.get("years"))
