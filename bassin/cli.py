"""Run a job from the command line. Options are generated from the job function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from bassin.catalogue import get_all_jobs
from bassin.plans.build import ChecksFailedError
from bassin.session import build_session
from bassin.sources.snapshots import StaleSourcesError

log = logging.getLogger(__name__)

# Parameters of types not listed here, such as a service, get no CLI option and can only be passed from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one of `jobs` (default: the full catalogue) and return 1 if a data quality or freshness check fails."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("rows")
    try:
        result = job(build_session(), **options)
    except (ChecksFailedError, StaleSourcesError) as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bassin", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, param in inspect.signature(job).parameters.items():
        param_type = param.annotation
        default = param.default
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if param_type in _ARGPARSE_OPTIONS_BY_TYPE:
            is_required = default is param.empty
            help_text = None if is_required or not default else f"default: {default}"
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                required=is_required,
                default=default,
                help=help_text,
                **_ARGPARSE_OPTIONS_BY_TYPE[param_type],
            )
