"""Command-line interface: ``python -m fieldobs COMMAND --help``.

Each job is exposed as a subcommand, with its keyword arguments as options. ``query`` runs any query by name.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from enum import Enum
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fieldobs.plans import (
    activity,
    atlas,
    confidence,
    density,
    exports,
    full_run,
    incremental,
    ingest,
    maps,
    modelling,
    packages,
    quality,
    ranges,
    releases,
    samples,
    statistics,
    taxonomy,
    updates,
)
from fieldobs.plans.job import job, log
from fieldobs.session import build_session
from fieldobs.sources import inputs
from fieldobs.sources.delimited import write_delimited
from fieldobs.sources.outputs import write_parquet
from fieldobs.streaming import conversion, corrections, live_tables, relays

_MODULES = (
    *(ingest, samples, taxonomy, statistics, maps, density, atlas, packages, full_run),
    *(
        quality,
        updates,
        incremental,
        exports,
        releases,
        ranges,
        activity,
        confidence,
        modelling,
    ),
    *(conversion, relays, live_tables, corrections),
)


def _get_module_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__
    }


_FUNCTIONS = {
    name: function
    for module in _MODULES
    for name, function in _get_module_functions(module).items()
}

QUERIES = {
    name: function
    for name, function in _FUNCTIONS.items()
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


@job
def run_query(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a query over a data folder; store the result as Parquet, or as CSV if the output ends in '.csv'."""
    if name not in QUERIES:
        raise ValueError(f"There is no query {name}; 'query --help' lists them")
    result = QUERIES[name](spark, data_dir)
    if output is None:
        return result
    return (
        write_delimited(result, output, result.columns)
        if output.endswith(".csv")
        else write_parquet(result, output)
    )


COMMANDS = {
    name.removeprefix("run_").replace("_", "-"): function
    for name, function in {**_FUNCTIONS, "run_query": run_query}.items()
    if name.startswith("run_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code. Jobs log their own failures."""
    options = vars(_build_parser().parse_args(argv))
    command, master, rows_to_show, renames = (
        options.pop(name) for name in ("command", "master", "show", "rename")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(master)
    if renames:
        spark.conf.set(inputs.RENAME_SETTING, ",".join(renames))
    try:
        if paths := {
            name: path
            for name, path in options.items()
            if name in inputs.INPUTS_BY_NAME
        }:
            job(inputs.check_inputs)(spark, paths)
        result = COMMANDS[command](spark, **options)
    except Exception:
        log.debug("The failure came from here", exc_info=True)
        return 1
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fieldobs",
        description="Clean, map and analyse machine-identified bird recordings.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_summary(function),
            description=inspect.getdoc(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        subparser.add_argument(
            "--rename",
            nargs="+",
            metavar="OLD=NEW",
            help="columns that the inputs call otherwise",
        )
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit gives one"
        )
    query_help_lines = (
        f"  {name}: {_summary(query)}" for name, query in QUERIES.items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help_lines])
    return parser


def _summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` keyword arguments from a job parameter's annotation and default."""
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(arg_type) is Sequence:
        return options | {"type": get_args(arg_type)[0], "nargs": "+"}
    return options | {
        "type": arg_type,
        "choices": list(arg_type) if issubclass(arg_type, Enum) else None,
    }
