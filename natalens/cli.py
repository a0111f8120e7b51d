"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from natalens import catalog, domain
from natalens.operators.slices import NoRecordsError
from natalens.selection import Selection


def main(argv: Sequence[str] | None = None) -> None:
    jobs = catalog.discover_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    try:
        arguments = _build_job_arguments(jobs[job_name], options)
        spark = (
            SparkSession.builder.appName(f"natalens {job_name}")
            .config("spark.ui.enabled", "false")
            .getOrCreate()
        )
        result = jobs[job_name](spark, **arguments)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        NoRecordsError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{error}\n")
    if output_path:
        result.write.parquet(output_path)
    elif num_rows:
        (result.orderBy("row_no") if "row_no" in result.columns else result).show(
            num_rows, truncate=50
        )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="natalens", description="Fetal and infant mortality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="folder of the raw tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            default=None,
            metavar="FOLDER",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            default=20,
            type=int,
            metavar="ROWS",
            help="or else print this many rows",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = None if parameter.default is None else f"default: {parameter.default}"
    if parameter.annotation is Selection:
        _add_selection_options(subparser)
    elif parameter.name == "terms":
        subparser.add_argument(
            "--search",
            dest="terms",
            nargs=2,
            action="append",
            metavar=("COLUMN", "TERM"),
        )
    elif parameter.annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, help=help_text
        )
    else:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        subparser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            help=help_text,
        )


def _add_selection_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("selection")
    group.add_argument("--death-type", choices=domain.STORED_TYPES_BY_CHOICE)
    group.add_argument("--year", type=int)
    group.add_argument("--level", choices=domain.PLACE_KEYS)
    group.add_argument("--state")
    group.add_argument("--municipality")
    for flag, choices in [
        ("--regions", domain.REGIONS),
        ("--weight-bands", domain.WEIGHT_BANDS),
        ("--races", domain.RACES),
        ("--causes", domain.CAUSE_KEYS),
    ]:
        group.add_argument(
            flag,
            nargs="*",
            choices=choices,
            metavar="NAME",
            help=f"any of: {', '.join(choices)}",
        )


def _build_job_arguments(job: Callable[..., DataFrame], options: dict) -> dict:
    arguments = dict(options)
    if "selection" in inspect.signature(job).parameters:
        selection_fields = [
            field.name
            for field in dataclasses.fields(Selection)
            if field.name in arguments
        ]
        arguments["selection"] = Selection(
            **{name: arguments.pop(name) for name in selection_fields}
        )
    if "terms" in arguments:
        arguments["terms"] = dict(arguments["terms"])
    return arguments
