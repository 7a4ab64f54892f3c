"""Command-line interface: ``python -m monthwise JOB INPUT_FOLDER OUTPUT_FOLDER [options]``.

Each job in ``plans`` and ``streaming`` is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from monthwise.months import Months
from monthwise.operators.windows import Bounds
from monthwise.plans import (
    audits,
    dialogs,
    embeddings,
    estimates,
    geo,
    incremental,
    labels,
    modelling,
    reviews,
    runner,
    samples,
    segments,
    transactions,
)
from monthwise.session import build_session
from monthwise.sources.readers import Inputs
from monthwise.sources.schemas import SCHEMAS
from monthwise.sources.tables import Outputs
from monthwise.streaming import jobs as streams
from monthwise.streaming.runtime import Pace

Job = Callable[..., DataFrame]

_FEATURE_MODULES = (runner, labels, samples, transactions, geo, dialogs, embeddings)
_NON_FEATURE_MODULES = (
    audits,
    estimates,
    segments,
    modelling,
    reviews,
    incremental,
    streams,
)


def _assignments(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


# ``add_argument`` kwargs by parameter type. Parameters of other types are only available from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Months: {"type": Months.parse, "metavar": "YYYY-MM..YYYY-MM"},
    Bounds: {"choices": get_args(Bounds)},
    Pace: {"type": lambda text: Pace(every=text), "metavar": "INTERVAL"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": _assignments, "metavar": "NAME=VALUE,..."},
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions that require only ``spark``, ``inputs`` and possibly ``output_dir``, by name."""
    jobs = {}
    for module in (*_FEATURE_MODULES, *_NON_FEATURE_MODULES):
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                required = {
                    p.name
                    for p in inspect.signature(member).parameters.values()
                    if p.default is p.empty
                }
                if required - {"output_dir"} == {"spark", "inputs"}:
                    jobs[name] = member
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "monthwise", description="Build client-by-month feature tables on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_folder", help="holds the input tables as <table>.parquet"
        )
        subparser.add_argument("output_folder", help="receives the published tables")
        subparser.add_argument(
            "--table",
            nargs="+",
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read one input table from these paths instead",
        )
        for parameter in inspect.signature(job).parameters.values():
            for arg_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items():
                if (
                    parameter.kind is parameter.KEYWORD_ONLY
                    and parameter.annotation in (arg_type, arg_type | None)
                ):
                    flag = f"--{parameter.name.replace('_', '-')}"
                    subparser.add_argument(
                        flag,
                        default=parameter.default,
                        help="default: %(default)s",
                        **kwargs,
                    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the job does not write its own output, write its result under the job's name."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_folder = options.pop("output_folder")
    table_paths = {name: paths for name, *paths in options.pop("table")}
    if not table_paths.keys() <= SCHEMAS.keys() or not all(table_paths.values()):
        parser.error(f"--table takes one of {', '.join(SCHEMAS)} and at least one path")
    inputs = Inputs(options.pop("input_folder"), table_paths)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("monthwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, inputs, output_folder, **options)
    else:
        Outputs(spark, output_folder).sink_parquet(
            job.__name__, job(spark, inputs, **options)
        )
