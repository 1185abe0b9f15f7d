"""Run a built-in job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime

from tablewise.plans.catalog import all_jobs
from tablewise.session import build_session
from tablewise.sources.files import write_files

# argparse options for each supported job parameter type. Parameters of other types keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Collection[str]: {"nargs": "+"},
    Collection[str] | None: {"nargs": "+"},
    Collection[date]: {"nargs": "+", "type": date.fromisoformat},
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each supported job parameter."""
    parser = argparse.ArgumentParser(prog="tablewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder with the input tables")
    subparser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
            flag = "--" + parameter.name.replace("_", "-")
            options = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to all built-in jobs."""
    options = vars(build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    result_df = job(build_session(), **options)
    if output_path:
        write_files(result_df, output_path, "parquet", mode="errorifexists")
    else:
        result_df.show(truncate=40)
