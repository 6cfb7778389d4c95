"""Command-line interface: ``python -m starmart <job> <source> [options]``. Options come from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from starmart.functions.dates import DateRange
from starmart.jobs import JOBS, Job
from starmart.session import build_session

# argparse settings by parameter annotation. Parameters of other types are only available to Python callers.
OPTION_TYPES = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "bool | None": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "DateRange": {"type": DateRange.parse, "metavar": "FIRST..LAST"},
    "OnViolation": {"choices": ("quarantine", "fail")},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[date]": {
        "nargs": "*",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starmart", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, then write its result as Parquet or print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    result = job(build_session(options.pop("cores")), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "source",
        help="the folder of input tables or, for a report, the root of a warehouse",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation in OPTION_TYPES:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
                **OPTION_TYPES[parameter.annotation],
            )
    parser.add_argument(
        "--output", help="save the whole result as Parquet in this new folder"
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine, not on a cluster",
    )
