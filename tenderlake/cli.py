"""Command-line interface: ``python -m tenderlake JOB DATA_DIR [options]``, with job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import get_args

from tenderlake.jobs import JOBS, Job
from tenderlake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenderlake", description="Run a job of the procurement lakehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=30,
            help="how many rows to print",
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = JOBS[args.job]
    result = job(
        spark,
        args.data_dir,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)}
    )
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = (
        get_args(parameter.annotation)[0]
        if isinstance(parameter.annotation, UnionType)
        else parameter.annotation
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat},
        list[str]: {"nargs": "+"},
    }
    flag = "--" + parameter.name.replace("_", "-")
    kwargs = kwargs_by_type.get(option_type, {"type": option_type})
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
