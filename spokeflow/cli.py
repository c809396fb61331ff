"""Command-line interface: ``spokeflow JOB DATA_DIR [options]``.

Each job is a subcommand, and its keyword-only parameters are that subcommand's options.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from spokeflow.catalog import Job, get_jobs
from spokeflow.periods import Period
from spokeflow.plans.cubes import Ranks
from spokeflow.session import build_session

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int, "metavar": "N"},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Period: {"type": Period.parse, "metavar": "FIRST/LAST"},
    Ranks: {"type": int, "nargs": 3, "metavar": ("ORIGIN", "DESTINATION", "TIME")},
    DataFrame: {"metavar": "PARQUET"},
}


def _get_option_types(job: Job) -> dict[inspect.Parameter, Any]:
    """Map a job's keyword-only parameters to their types, unwrapping ``T | None`` to ``T``."""
    params = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    )
    return {
        param: (
            get_args(param.annotation)[0]
            if isinstance(param.annotation, UnionType)
            else param.annotation
        )
        for param in params
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Bike-hire flow analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result to a new Parquet folder",
        )
        for param, option_type in _get_option_types(job).items():
            flag = f"--{param.name.replace('_', '-')}"
            help_text = None if param.default is None else "default: %(default)s"
            subparser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[option_type],
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    job, options = get_jobs()[args.job], {}
    for param, option_type in _get_option_types(job).items():
        value = getattr(args, param.name)
        options[param.name] = (
            spark.read.parquet(value) if option_type is DataFrame and value else value
        )
    result_df = job(spark, args.data_dir, **options)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    with build_session() as spark:
        run_job(spark, args)
