"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from crossfoot.catalog import JOBS
from crossfoot.session import build_session


def _infer_option_kwargs(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    match default:
        case bool():
            return {"action": argparse.BooleanOptionalAction}
        case date():
            return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        case tuple():
            return {"type": type(default[0]) if default else str, "nargs": "+"}
        case None:
            return {}
    return {"type": type(default)}


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.add_argument("data_dir", help="the folder that holds the tables")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not inspect.Parameter.empty:
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_infer_option_kwargs(default),
            )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print without --save",
    )
    subparser.set_defaults(job=job)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs."""
    parser = argparse.ArgumentParser(
        prog="crossfoot", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job, and save or print its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output_path, num_rows = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("crossfoot").setLevel(logging.INFO)

    result_df = job(build_session(), data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows)
