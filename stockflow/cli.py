"""Run a job from the command line: ``python -m stockflow JOB DATA_DIR [options]``.

Every function with the signature ``(spark, data_dir, ...)`` in the job modules becomes a subcommand,
and its remaining parameters become options. Default dates are relative to today.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockflow import plans
from stockflow.plans import defaults
from stockflow.session import get_session
from stockflow.streaming import jobs as streaming_jobs


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in (*map(importlib.import_module, module_names), streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    result = job(get_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockflow", description="Batch-level inventory analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the landed tables, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or else print this many rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if isinstance(default, str):
        default = defaults.shift_default_dates(date.today()).get(default, default)
    base_options = {"default": default, "help": "default: %(default)s"}
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        return {**base_options, "action": argparse.BooleanOptionalAction}
    if type_name.startswith("Sequence"):
        return {**base_options, "nargs": "+"}
    return {**base_options, "type": {"int": int, "float": float}.get(type_name, str)}
