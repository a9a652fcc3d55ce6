"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Sequence
from decimal import Decimal
from typing import Any, get_args

from pyspark.sql import SparkSession

from tallymart.functions.measures import MEASURES
from tallymart.functions.money import DiscountUnit
from tallymart.jobs import Job, discover_jobs
from tallymart.plans.cleaning import DuplicatePolicy
from tallymart.plans.rules import DateMatch
from tallymart.session import build_session
from tallymart.sources.scans import FORMAT_OPTIONS, save_table
from tallymart.sources.upkeep import compact_tables, list_folder_usage
from tallymart.sources.warehouse import Warehouse

OPTIONS: dict[str, dict[str, Any]] = {
    "output_dir": {
        "help": "folder for the tables written (default: a new scratch folder)"
    },
    "run_id": {
        "help": "name of the run; repeat it to resume (default: from the input files)"
    },
    "duplicates": {
        "choices": get_args(DuplicatePolicy),
        "help": "what to do with repeated orders",
    },
    "date_match": {
        "choices": get_args(DateMatch),
        "help": "what a sale's date key must match",
    },
    "ignore_case": {
        "action": argparse.BooleanOptionalAction,
        "help": "ignore case and trailing spaces in ids",
    },
    "strict": {"action": "store_true", "help": "fail on unreadable date text"},
    "trial_batches": {
        "type": int,
        "help": "batches to load before the rest is worked on",
    },
    "year": {"type": int, "nargs": "+", "help": "only sales of these years"},
    "category": {"nargs": "+", "help": "only products of these categories"},
    "state": {"nargs": "+", "help": "only customers in these states"},
    "region": {"nargs": "+", "help": "only customers in these regions"},
    "published": {
        "action": "store_true",
        "help": "read the published sales, not the fact",
    },
    "by": {"nargs": "*", "help": "columns of the fact or its dimensions to group by"},
    "measures": {
        "nargs": "+",
        "choices": MEASURES,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "discount_unit": {
        "choices": get_args(DiscountUnit),
        "help": "how discounts are stated",
    },
    "max_delivery_days": {"type": int, "help": "longest delivery that is believable"},
    "count": {"type": int, "help": "number of rows"},
    "places": {"type": int, "help": "places to list at each extreme"},
    "lapse_months": {
        "type": int,
        "help": "months without a sale after which a customer is lost",
    },
    "min_share": {
        "type": float,
        "help": "share of the rows from which an id is listed",
    },
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "gigabytes_per_batch": {"type": float, "help": "most input in one micro-batch"},
    "interval": {
        "help": "keep running, looking for files this often, such as '1 minute'"
    },
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "help": "first day of the later period",
    },
    "months": {"type": int, "help": "months to look ahead"},
    "segments": {"type": int, "help": "number of segments"},
    "levels": {
        "type": Decimal,
        "nargs": "+",
        "help": "discounts to choose from, as fractions",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="tallymart", description="Run a sales warehouse job."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=_run_job, job=job)
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="file format of --save",
        )
        for option in _get_option_names(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])

    folders_parser = subparsers.add_parser(
        "folders", help="List the written folders, in use or not."
    )
    folders_parser.set_defaults(run=_list_folders)
    compact_parser = subparsers.add_parser(
        "compact", help="Fold many small writes into one version."
    )
    compact_parser.set_defaults(run=_compact)
    compact_parser.add_argument(
        "--min-writes", type=int, default=10, help="skip tables with fewer"
    )
    for subparser in (folders_parser, compact_parser):
        subparser.add_argument("data_dir", help="folder that jobs have written to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(
        build_session(settings=dict(pair.split("=", 1) for pair in args.conf)), args
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(
        spark, args.data_dir, **_build_job_arguments(args.job, vars(args))
    )
    if args.save:
        save_table(result, args.save, args.format)
    else:
        result.show(truncate=40)


def _list_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for path, size, in_use in list_folder_usage(Warehouse(spark, args.data_dir)):
        print("in_use" if in_use else "unused", size, path, sep="\t")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for name in compact_tables(Warehouse(spark, args.data_dir), args.min_writes):
        print("compacted", name)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_option_names(job: Job) -> list[str]:
    """Return the job's option names, expanding dataclass parameters (e.g. slicers) into fields."""
    names = []
    for parameter in _get_job_parameters(job):
        is_dataclass = dataclasses.is_dataclass(parameter.default)
        names += list(vars(parameter.default)) if is_dataclass else [parameter.name]
    return names


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                name: options[name]
                for name in vars(parameter.default)
                if name in options
            }
            arguments[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments
