"""Command-line interface: ``python -m wardrisk JOB DATA_DIR [options]``. Options map to job function parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardrisk.plans import (
    comparison,
    effects,
    exchange,
    features,
    hand_off,
    injury,
    preparation,
    profiles,
    records,
    refresh,
    risk,
    score_log,
    selection,
    study,
    validation,
)
from wardrisk.session import build_session
from wardrisk.streaming import backfill

JOB_MODULES = (
    study,
    records,
    selection,
    injury,
    features,
    refresh,
    exchange,
    profiles,
    preparation,
    risk,
    effects,
    comparison,
    validation,
    hand_off,
    score_log,
    backfill,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame | None]]:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    result = discover_jobs(modules)[job_name](
        build_session(f"wardrisk {job_name}"), **options
    )
    if result is None:
        return
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardrisk", description="Run a job over the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in discover_jobs(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, description=description, help=summary)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(flag, required=required, default=argparse.SUPPRESS)
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new folder as Parquet, and do not show it",
        )
    return parser
