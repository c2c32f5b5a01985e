"""Command-line interface: `python -m millrace JOB DATA_DIR [options]`. Options are derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.plans import (
    analytics,
    browsing,
    clients,
    continuous,
    decoding,
    flows,
    history,
    hub,
    logged,
    loggers,
    monitoring,
    topics,
)
from millrace.session import build_session

_JOB_MODULES = (
    hub,
    loggers,
    logged,
    flows,
    history,
    decoding,
    topics,
    browsing,
    clients,
    monitoring,
    continuous,
    analytics,
)

# argparse options for each supported parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": datetime.fromisoformat},
    "bool": {"action": "store_true"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Jobs are the public functions of the modules in `millrace.plans`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run a telemetry job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if arg_options := _ARGPARSE_OPTIONS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=80)
