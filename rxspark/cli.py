"""Command-line interface: `python -m rxspark <job> --data-dir <folder> [options]`.

Every entry point in `rxspark.plans` and `rxspark.streaming` is a job, and its parameters of supported
types become options. `@file` reads more options from a file, one per line, which keeps passwords out
of the process list. The exit code is 1 if the job rejected any input or one of its checks failed.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from rxspark import plans, streaming
from rxspark.runtime import checkpoint
from rxspark.session import get_session

Job = Callable[..., DataFrame]

DESCRIPTION = "Load, summarise and check monthly prescribing data."

_LEADING_PARAMETERS = {
    ("spark", "data_dir"),
    ("spark", "jdbc_url"),
    ("spark", "json_log"),
}

# SQL predicates that select the failing rows in each check's result.
FAILURE_CONDITIONS = {
    "delivery_completeness": "missing",
    "ledger_integrity": "NOT ok",
    "measure_freshness": "NOT fresh",
    "monthly_release": "status = 'failed'",
    "raw_vs_loaded": "NOT agrees",
    "reconcile_measures": "status != 'match'",
    "run_smoke_tests": "NOT passed",
    "schema_violations": "true",
    "series_completeness": "NOT complete",
}


class _Pairs(argparse.Action):
    """Parses `KEY=VALUE` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


class _ErrorCountHandler(logging.Handler):
    """Counts the errors that a job logs when it rejects some input and continues processing."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def month(text: str) -> date:
    """Parse a month in `YYYY-MM` or `YYYY_MM` format."""
    return date.fromisoformat(f"{text.replace('_', '-')}-01")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": month, "metavar": "YYYY-MM"},
    datetime: {"type": instant},
    Sequence[str]: {"nargs": "*"},
    Mapping[str, str]: {"nargs": "*", "action": _Pairs, "metavar": "KEY=VALUE"},
}


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take a session and an input location, excluding `load_*` helpers."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_candidate = function.__module__ == module.__name__ and not name.startswith(
            ("_", "load_")
        )
        if (
            is_candidate
            and tuple(inspect.signature(function).parameters)[:2] in _LEADING_PARAMETERS
        ):
            jobs[name] = function
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Discover the entry points of all batch and streaming jobs."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= find_module_jobs(importlib.import_module(module.name))
    return jobs


def build_parser(
    jobs: Mapping[str, Job] | None = None, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `jobs`, which defaults to `discover_jobs()`."""
    parser = argparse.ArgumentParser(
        prog="rxspark", description=description, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            param_type = parameter.annotation
            if isinstance(param_type, UnionType):
                param_type = next(
                    member for member in get_args(param_type) if member is not NoneType
                )
            if param_type in _OPTION_TYPES:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=(
                        None
                        if required or parameter.default is None
                        else f"default: {parameter.default}"
                    ),
                    **_OPTION_TYPES[param_type],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job, save its result or show the first rows, and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logger = logging.getLogger("rxspark")
    error_counter = _ErrorCountHandler()
    logger.addHandler(error_counter)
    try:
        result_df = job(get_session(f"rxspark {job.__name__}"), **options)
        if failure_condition := FAILURE_CONDITIONS.get(job.__name__):
            result_df = checkpoint(result_df)
            if n_failures := result_df.filter(failure_condition).count():
                logger.error("%s has %d rows that fail", job.__name__, n_failures)
    finally:
        logger.removeHandler(error_counter)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
    return int(error_counter.count > 0)
