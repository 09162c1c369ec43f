"""Run a job from the command line: ``python -m adweave <job> <input> [options]``.

CLI options are generated from each job's signature, so the two always stay in sync.
"""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from adweave import plans, streaming
from adweave.jobs import JOBS

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_SCALAR_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def load_jobs() -> JobRegistry:
    """Return all jobs keyed by name. Jobs register themselves when their module is imported."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the argparse options for a job parameter. Rules and settings are passed as JSON."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if param_type in _SCALAR_PARSERS:
        return {"type": _SCALAR_PARSERS[param_type]}
    if (
        get_origin(param_type) is Sequence
        and get_args(param_type)[0] in _SCALAR_PARSERS
    ):
        return {"type": _SCALAR_PARSERS[get_args(param_type)[0]], "nargs": "*"}

    def parse_overrides(text: str) -> Any:
        return dataclasses.replace(parameter.default, **json.loads(text))

    parse = parse_overrides if dataclasses.is_dataclass(param_type) else json.loads
    return {"type": parse, "metavar": "JSON"}


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adweave", description="Run one data job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, function in (jobs or load_jobs()).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            required = parameter.name == "run_date"
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=parameter.default,
                help="as YYYY-MM-DD" if required else "default: %(default)s",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="save the result as new Parquet files"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run the named job, then save its result or show the first rows."""
    jobs = jobs or load_jobs()
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    output_path = arguments.pop("save")
    spark = SparkSession.builder.appName(f"adweave {name}").getOrCreate()
    result_df = jobs[name](spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
