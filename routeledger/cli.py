"""CLI: `python -m routeledger JOB [options]`. Options are generated from each job's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from routeledger.catalog import JOBS
from routeledger.periods import Months
from routeledger.session import build_session

log = logging.getLogger("routeledger")

# argparse settings by parameter type annotation. Any other type is parsed as a string.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Months: {"nargs": "+", "metavar": "MM_YYYY"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}
# The wrong tariff period gives plausible but incorrect results, so the CLI never uses a default.
_ALWAYS_REQUIRED = ("period", "periods")


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "routeledger"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = (
                parameter.default is parameter.empty
                or parameter.name in _ALWAYS_REQUIRED
            )
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
        job_parser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "routeledger",
) -> int:
    """Run a job and show or save its result. Return exit code 0 on success or 1 on failure."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = jobs[job_name](build_session(), **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    log.info("%s finished", job_name)
    return 0
