"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from shopmart.jobs import Job, discover_jobs
from shopmart.session import build_session, build_local_session
from shopmart.sources.tables import FILE_FORMATS, write_table
from shopmart.sources.warehouse import Warehouse


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Keyword arguments to add_argument for each supported parameter type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {"type": str, "metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    Decimal: {"type": Decimal, "metavar": "NUMBER"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": _parse_minutes, "metavar": "MINUTES"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    for param_type in (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    ):
        if get_origin(param_type) is Sequence:
            return {**_ARGPARSE_OPTIONS_BY_TYPE[get_args(param_type)[0]], "nargs": "*"}
        if options := _ARGPARSE_OPTIONS_BY_TYPE.get(
            get_origin(param_type) or param_type
        ):
            return options
    raise TypeError(
        f"Settings of type {annotation} cannot be given on the command line"
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and source directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.job
    job_kwargs = {
        param.name: getattr(arguments, param.name) for param in _get_job_parameters(job)
    }
    result = job(spark, arguments.source_dir, **job_kwargs)
    if arguments.output:
        write_table(result, arguments.output, file_format=arguments.format)
    else:
        result.show(truncate=False)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the small files that frequent loads leave in a warehouse's tables."""
    warehouse = Warehouse(spark, arguments.warehouse_dir)
    for table in warehouse:
        warehouse.compact(table)
    warehouse.publish()


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the folders that the warehouse's latest release no longer needs."""
    for folder in Warehouse(spark, arguments.warehouse_dir).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="shopmart", description="Run a retail warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, func: Any) -> argparse.ArgumentParser:
        text = inspect.getdoc(func).replace("``", "")
        summary = text.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=text)
        command.add_argument(
            "--cores", type=int, metavar="N", help="run on this machine alone"
        )
        return command

    for name, job in sorted(discover_jobs().items()):
        command = add_command(name, job)
        command.set_defaults(run=_run_job, job=job)
        command.add_argument("source_dir", help="the folder of raw extracts")
        command.add_argument(
            "--output", help="a new folder for the result; else rows are shown"
        )
        command.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        for param in _get_job_parameters(job):
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help="default: %(default)s",
                **_get_argparse_options(param.annotation),
            )
    for name, handler in (("compact", _compact), ("unused", _list_unused_folders)):
        command = add_command(name, handler)
        command.set_defaults(run=handler)
        command.add_argument("warehouse_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shopmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            build_local_session(arguments.cores) if arguments.cores else build_session()
        )
    arguments.run(spark, arguments)
