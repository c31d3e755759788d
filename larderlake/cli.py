"""Command-line interface for running the daily batch, a stream, a SQL statement or a named job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from larderlake.catalog import Job, discover_jobs
from larderlake.commands import COMMANDS
from larderlake.sources.tables import Table

# Keyword arguments for ``add_argument``, keyed by the parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    command, save_to, num_rows = (
        options.pop(name) for name in ("command", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"larderlake {command.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result = command(spark, **options)
    if result is None:
        return
    if save_to:
        output_table = Table(spark, save_to)
        output_table.overwrite(result)
        result = output_table.read()
    result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, derived from its docstring and parameters."""
    parser = argparse.ArgumentParser(prog="larderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*COMMANDS, *discover_jobs().values()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=docstring),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each parameter of ``job`` after the session, plus the output options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
            **_OPTION_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        )
    parser.add_argument(
        "--save-to", help="also store the result as a table at this path"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.set_defaults(command=job)
