"""Command-line interface: ``python -m chalkline JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from chalkline.jobs import JOBS, Job
from chalkline.session import build_session
from chalkline.sources.tables import redirect_input
from chalkline.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to ``--output`` or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)

    spark = build_session(settings=dict(args.conf))
    if args.warehouse:
        args.warehouse = Warehouse(spark, args.warehouse, args.prefix)
    for name, catalog_table in args.input:
        redirect_input(spark, name, catalog_table)

    job = JOBS[args.job]
    result_df = job(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_job_parameters(job)},
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chalkline", description="Spark jobs for school listings and reviews."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, _get_job_parameters(job))
    return parser


def _get_job_parameters(job: Job) -> list[str]:
    """Return the job's parameter names after the session and data folder. Each maps to a CLI option of that name."""
    return list(inspect.signature(job).parameters)[2:]


def _add_options(parser: argparse.ArgumentParser, job_params: list[str]) -> None:
    add_arg = parser.add_argument
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    add_arg(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder with the input tables",
    )
    add_arg(
        "--input",
        **key_value_kwargs,
        metavar="NAME=TABLE",
        help="read an input from this catalog table instead",
    )
    add_arg(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    add_arg(
        "--warehouse",
        required="warehouse" in job_params,
        metavar="FOLDER",
        help="where tables and progress are kept",
    )
    add_arg(
        "--prefix", default="", help="put before the names of the warehouse's databases"
    )
    add_arg(
        "--conf",
        **key_value_kwargs,
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the recommended one",
    )
    if "every" in job_params:
        add_arg(
            "--every",
            metavar="INTERVAL",
            help="keep running at an interval such as '1 minute'",
        )
    if "run_id" in job_params:
        add_arg(
            "--run-id",
            required=True,
            help="a new id starts a run, and the same id resumes it",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value
