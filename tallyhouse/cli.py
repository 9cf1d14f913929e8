"""Command-line interface: ``python -m tallyhouse <job> <data_dir> [options]``.

Each public function in the ``jobs`` modules becomes a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, NoneType, UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.config import ConfigError, read_config_file
from tallyhouse.plans.mart import jobs as mart_jobs
from tallyhouse.plans.models import jobs as model_jobs
from tallyhouse.plans.quality import jobs as quality_jobs
from tallyhouse.plans.quality.constraints import ConstraintError
from tallyhouse.plans.reports import jobs as report_jobs
from tallyhouse.plans.warehouse import jobs as warehouse_jobs
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.session import build_session
from tallyhouse.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    mart_jobs,
    warehouse_jobs,
    report_jobs,
    quality_jobs,
    model_jobs,
    streaming_jobs,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from ``modules``, then print or save its result."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    try:
        settings = read_config_file(args.config) if args.config else {}
        spark = build_session(f"tallyhouse {args.job}", settings)
        result_df = job(spark, args.data_dir, **options)
    except ConfigError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    except (AnalysisException, ConstraintError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    elif args.show:
        result_df.show(args.show, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of the bank's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", nargs="?", default="", help="the folder to read"
        )
        subparser.add_argument(
            "--config", metavar="FILE", help="settings in TOML or YAML"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        type_hints = typing.get_type_hints(job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, arg_type: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if arg_type is bool:
        subparser.add_argument(flag, action="store_true")
        return
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    parse, metavar = _ARGUMENT_PARSERS.get(
        typing.get_origin(arg_type) or arg_type, (arg_type, "NUMBER")
    )

    def convert(text: str) -> object:
        try:
            return parse(text)
        except (ArithmeticError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"expected {metavar}, not {text!r}"
            ) from error

    option = subparser.add_argument(
        flag, type=convert, metavar=metavar, default=parameter.default
    )
    if parameter.default is parameter.empty:
        option.required = True
    elif parameter.default is not None:
        option.help = "default: %(default)s"


def _read_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("/")))


_ARGUMENT_PARSERS = {
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (_read_instant, "YYYY-MM-DDTHH:MM"),
    Period: (_read_period, "YYYY-MM-DD/YYYY-MM-DD"),
    Mapping: (json.loads, "JSON"),
}
