"""Command-line interface: ``python -m orderlake <job> --option value``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake.commands import COMMANDS
from orderlake.errors import OrderLakeError
from orderlake.session import job_session

log = logging.getLogger(__name__)

OPTION_HELP = {
    "carry_undeclared": "also publish every other field of a record, in the variant 'undeclared'",
    "checkpoint": "folder in which the stream keeps its progress and state",
    "database": "catalog database of the tables raw and orders",
    "date_formats": "Spark datetime patterns for order dates, in the order to try them",
    "history_path": "folder of the table with all check outcomes",
    "job_name": "name under which the job bookmarks the files it has processed",
    "max_rows_per_file": "most rows that a compacted file may hold",
    "name": "name of the query, as the job 'queries' lists it",
    "notice_folder": "folder that gets each warning and failure notice as a JSON file",
    "orders_path": "folder of the table with each order's current state",
    "output_folder": "folder under which the CSV result is saved",
    "output_path": "folder that receives the output as Parquet",
    "quarantine_path": "folder that receives unusable lines",
    "raw_folder": "raw zone: JSON Lines under region=<region>/date=<upload day>",
    "report_folder": "folder of the JSON quality reports",
    "rules_path": "JSON Lines file of rules to run in place of the seven standard checks",
    "side_path": "folder that receives the removed rows",
    "snapshot": "folder with one <table>.parquet for each table that has no live folder",
    "source_database": "catalog database of the table to clean",
    "source_table": "name of the table to clean",
    "table": "name of the table, usually raw or orders",
    "target_path": "curated table: Parquet under region=/year=/month=",
    "text": "the SQL statement",
    "totals_path": "folder of the table with live daily revenue",
    "upload_folders": "the folders to withdraw, each as <region>/<upload day>",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 if it raises ``OrderLakeError``."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or job_session(f"orderlake {job_name}")
    try:
        command(**options)
    except OrderLakeError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake", description="Jobs for a lake of orders."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = OPTION_HELP[parameter.name]
    if parameter.annotation is bool:
        parser.add_argument(option, help=help_text, action="store_true")
        return
    parser.add_argument(
        option,
        help=help_text,
        type=int if parameter.annotation is int else str,
        nargs="+" if parameter.annotation == Sequence[str] else None,
        required=parameter.default is parameter.empty,
        default=parameter.default,
    )
