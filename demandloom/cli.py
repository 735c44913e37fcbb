"""Command-line interface. Each job is a subcommand whose options are its keyword arguments."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from demandloom.exceptions import EmptyTrainingSetError
from demandloom.operators.seasonal import Order
from demandloom.plans import (
    calibration,
    dashboard,
    evaluation,
    exploration,
    forecasting,
    ingestion,
    maintenance,
    monitoring,
    point_in_time,
    preparation,
    retraining,
    serving,
    stocking,
    training,
)
from demandloom.schemas import PANEL_KEY
from demandloom.session import build_session
from demandloom.sources import files
from demandloom.sources.tables import read_panel
from demandloom.sources.workspace import Workspace
from demandloom.streaming import closing, demand, service

log = logging.getLogger(__name__)

_JOB_MODULES = (
    ingestion,
    preparation,
    point_in_time,
    dashboard,
    exploration,
    forecasting,
    training,
    calibration,
    stocking,
    serving,
    evaluation,
    monitoring,
    maintenance,
    retraining,
    demand,
    closing,
    service,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Order: {"nargs": 4, "type": int},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("demandloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        arguments.run(spark, arguments)
    except (FileNotFoundError, EmptyTrainingSetError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="demandloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option, option_type, default in _iter_job_options(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[option_type]
            )
        subparser.set_defaults(run=_run_job, job=job)

    description = "Check any CSV or Parquet panels for drift, and assess a known MAPE."
    subparser = subparsers.add_parser(
        "monitor", help=description, description=description
    )
    subparser.add_argument("--reference", required=True, help="the training data")
    subparser.add_argument(
        "--current", help="new data; without it, drift is not checked"
    )
    subparser.add_argument(
        "--mape", type=float, help="the live model's error in percent"
    )
    subparser.add_argument(
        "--output-dir", help="the workspace that receives the reports"
    )
    subparser.set_defaults(run=_run_monitor)
    return parser


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _iter_job_options(job: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield each option's name, type and default. A dataclass yields one option per field."""
    for parameter in _get_keyword_only_params(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            yield parameter.name, parameter.annotation, parameter.default


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options, job_kwargs = vars(arguments), {}
    for parameter in _get_keyword_only_params(arguments.job):
        if dataclasses.is_dataclass(parameter.default):
            field_names = [
                field.name for field in dataclasses.fields(parameter.default)
            ]
            field_values = {name: options[name] for name in field_names}
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **field_values
            )
        elif parameter.name in options:
            job_kwargs[parameter.name] = options[parameter.name]
    arguments.job(spark, arguments.data_dir, **job_kwargs).show(
        arguments.show, truncate=60
    )


def _run_monitor(spark: SparkSession, arguments: argparse.Namespace) -> None:
    current_df = None
    if arguments.current and files.exists(spark, arguments.current):
        current_df = _read_monitor_input(spark, arguments.current)
    elif arguments.current:
        log.warning("%s does not exist, so drift is not checked.", arguments.current)
    workspace = Workspace(spark, arguments.output_dir)
    reference_df = _read_monitor_input(spark, arguments.reference)
    result = monitoring.monitor(workspace, reference_df, current_df, arguments.mape)
    print(json.dumps(result.summary, indent=2, default=str))


def _read_monitor_input(spark: SparkSession, path: str) -> DataFrame:
    panel_df = read_panel(spark, path)
    # Deduplicate only if the full key is present; otherwise identical rows may be distinct records.
    return panel_df.distinct() if set(PANEL_KEY) <= set(panel_df.columns) else panel_df
