"""Command-line interface: ``python -m packcast <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from packcast.plans import (
    backtests,
    diagnostics,
    features,
    loading,
    panels,
    pooled,
    profiling,
    selection,
    shipments,
    streams,
    tuning,
)

_JOB_MODULES = (
    loading,
    profiling,
    panels,
    diagnostics,
    features,
    backtests,
    pooled,
    selection,
    tuning,
    shipments,
    streams,
)


def discover_jobs(
    areas: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the given modules (default: ``packcast.plans``), keyed by name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(areas: Sequence[ModuleType] = _JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="packcast")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(areas).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result", help="a new Parquet folder to hold the result"
        )
        for param in inspect.signature(job, eval_str=True).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=param.default, **_argparse_kwargs(param)
                )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job in a SparkSession configured by ``spark-submit`` or the Spark defaults."""
    options = vars(build_parser(areas).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("packcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"packcast {job_name}").getOrCreate()
    result_df = discover_jobs(areas)[job_name](spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for a boolean flag, JSON config, or one or more typed values."""
    if param.annotation is bool:
        return {"action": "store_true"}
    if hasattr(param.default, "updated"):
        return {
            "type": lambda text: param.default.updated(json.loads(text)),
            "metavar": "JSON",
        }
    if is_dataclass(param.default):
        return {
            "type": lambda text: replace(param.default, **json.loads(text)),
            "metavar": "JSON",
        }
    value_type = (*get_args(param.annotation), param.annotation)[0]
    nargs_kwargs = {"nargs": "+"} if get_origin(param.annotation) is Sequence else {}
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        **nargs_kwargs,
    }
