"""Command-line interface: ``python -m basingrid JOB DATA_DIR [options]``.

Options are generated from each job's keyword arguments, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import reprlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from basingrid import plans, streaming
from basingrid.session import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[float]": {"type": float, "nargs": "+"},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "display.Ramp": {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs() -> JobRegistry:
    """Return jobs by name, from the ``__all__`` of each ``plans`` and ``streaming`` module."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def build_parser(available: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per available job, defaulting to ``discover_jobs()``."""
    parser = argparse.ArgumentParser("basingrid", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((available or discover_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the input tables or files"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = "--" + parameter.name.replace("_", "-")
                help_text = f"default: {reprlib.repr(parameter.default)}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, help=help_text, **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(available).parse_args(argv))
    job, data_dir, output_path = (
        options.pop(name) for name in ("job", "data_dir", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basingrid").setLevel(logging.INFO)
    result_df = job(build_session(), data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
