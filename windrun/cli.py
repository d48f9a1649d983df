"""Command-line interface: `python -m windrun JOB DATA_DIR [options]`. Options are derived from job signatures."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from windrun.plans import (
    audits,
    chain,
    estimates,
    ingest,
    listings,
    markets,
    picks,
    refresh,
    repairs,
    runs,
    seasons,
    steps,
    weather,
)
from windrun.session import build_session
from windrun.sources.output import FORMAT_OPTIONS
from windrun.streaming import games, lines

Job = Callable[..., DataFrame]

_TABLE_MODULES = (ingest, steps, chain, refresh, repairs, listings)
_ANALYSIS_MODULES = (weather, seasons, markets, audits, picks, runs, estimates)
_STREAM_MODULES = (games, lines)
_MODULES = (*_TABLE_MODULES, *_ANALYSIS_MODULES, *_STREAM_MODULES)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
# Required on the command line because a fixed default would exclude newer data in scheduled runs.
_REQUIRED_OPTIONS = ("end_date", "seasons", "cap")


def find_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Find the public functions that take `spark` and `data_dir` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.getmodule(function) is module
        and _is_job(function)
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="windrun", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        subparser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--save-format", choices=FORMAT_OPTIONS, default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job, and save its result or show the first rows."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job, save_path, save_format = (
        arguments.pop(name) for name in ("job", "save", "save_format")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("windrun").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"windrun {job.__name__}"), **arguments)
    except ValueError as error:
        raise SystemExit(f"windrun: {error}") from error
    if save_path:
        result_df.write.save(
            save_path, format=save_format, **FORMAT_OPTIONS[save_format]
        )
    else:
        result_df.show(truncate=False)


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function):
        return False
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the `add_argument` kwargs for a job parameter, using the first type of a union annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty or (
        parameter.name in _REQUIRED_OPTIONS and parameter.default is not None
    ):
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": parameter.default,
            "help": "default: %(default)s" if parameter.default else None,
        }
    if typing.get_origin(param_type) is Sequence:
        return {**kwargs, "nargs": "+", "type": typing.get_args(param_type)[0]}
    return {**kwargs, "type": _PARSERS.get(param_type, param_type)}
