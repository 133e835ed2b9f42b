"""Run a job from the command line: ``python -m loanflow <job> <input folder> <output folder>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.probabilities import amount_error, log_loss
from loanflow.ml.options import MatrixOptions
from loanflow.ml.recipes import BUDGETS, THOROUGH
from loanflow.plans import (
    audits,
    backtests,
    cash,
    features,
    forecasts,
    ingest,
    models,
    monitoring,
    preparation,
    reports,
    splits,
    updates,
)
from loanflow.session import create_session
from loanflow.sources.storage import replace_table

_JOB_MODULES = (
    ingest,
    audits,
    features,
    preparation,
    splits,
    models,
    forecasts,
    cash,
    backtests,
    reports,
    monitoring,
    updates,
)
_METRICS = {"log_loss": log_loss, "amount_error": amount_error}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions exported by the job modules, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per supported keyword argument."""
    parser = argparse.ArgumentParser(
        prog="loanflow", description="Forecast loan repayments."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("input_dir", help="folder of the job's input")
        subparser.add_argument(
            "output_dir", help="folder for the result and the job's files"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key) for key in ("job", "input_dir", "output_dir")
    )
    job = get_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    spark = create_session(f"loanflow {name}")
    result = job(spark, input_dir, **build_job_arguments(spark, options))
    is_stored = name in updates.__all__
    (result if is_stored else replace_table(result, output_dir, name)).show(10)


def build_job_arguments(spark: SparkSession, parsed_args: dict) -> dict:
    """Convert parsed options to job keyword arguments, omitting unset ones so defaults apply."""
    converters = {
        "budget": BUDGETS.get,
        "metric": _METRICS.get,
        "weights": spark.read.parquet,
        "file_names": dict,
    }
    kwargs = {name: value for name, value in parsed_args.items() if value is not None}
    kwargs |= {
        name: convert(kwargs[name])
        for name, convert in converters.items()
        if name in kwargs
    }
    matrix_kwargs = {
        f.name: kwargs.pop(f.name) for f in fields(MatrixOptions) if f.name in kwargs
    }
    return kwargs | (
        {"options": MatrixOptions(**matrix_kwargs)} if matrix_kwargs else {}
    )


def _parse_table_and_file(text: str) -> tuple[str, str]:
    table, file = text.split("=", 1)
    return table, file


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if name == "budget":
        parser.add_argument(
            flag, choices=BUDGETS, help="default: LOANFLOW_BUDGET, or thorough"
        )
    elif name == "metric":
        parser.add_argument(flag, choices=_METRICS, default="log_loss", help=help_text)
    elif name == "weights":
        parser.add_argument(
            flag, metavar="PATH", help="Parquet table of listing_id and weight"
        )
    elif name == "file_names":
        parser.add_argument(
            flag, nargs="+", type=_parse_table_and_file, metavar="TABLE=FILE"
        )
    elif name == "max_trials":
        parser.add_argument(flag, type=int, help="default: no limit")
    elif isinstance(default, MatrixOptions):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
    elif name == "model":
        parser.add_argument(
            flag, choices=THOROUGH.estimators(), default=default, help=help_text
        )
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        parser.add_argument(flag, action=action, default=default, help=help_text)
    elif isinstance(default, (int, float, str)):
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
