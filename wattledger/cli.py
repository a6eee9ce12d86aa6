"""Command-line interface: ``python -m wattledger JOB --source FOLDER [--target FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import discover_jobs
from wattledger.session import build_session
from wattledger.streaming.runner import TriggerConfig

# Job-specific options, added only when the job function has a parameter of the same name.
_JOB_OPTIONS = {
    "target": {"required": True, "help": "folder that the job stores its tables in"},
    "files": {
        "help": "path or pattern of landed files within the source, instead of a table"
    },
    "staging": {
        "help": "path of a stored staging table within the source, to start from"
    },
    "as_of": {
        "help": "end of the exported week: now, or a time like 2024-02-11T15:00+00:00"
    },
    "limit": {"type": int, "help": "give only this many of the first rows"},
    "batch_ends": {"nargs": "*", "help": "arrival times at which batches end"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Meter and market analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        parameters = inspect.signature(job).parameters
        for option, spec in _JOB_OPTIONS.items():
            if option in parameters:
                command.add_argument(f"--{option.replace('_', '-')}", **spec)
        if "pace" in parameters:
            command.add_argument(
                "--interval", help="keep running and look for files this often"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most files per micro-batch"
            )
        command.add_argument(
            "--output", help="new folder for the result, instead of a preview"
        )
        command.add_argument("--master", help="Spark master, such as local[8]")
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line arguments."""
    arg_values = vars(args)
    options = {
        name: arg_values[name]
        for name in _JOB_OPTIONS
        if arg_values.get(name) is not None
    }
    if "interval" in arg_values:
        options["pace"] = TriggerConfig(args.interval, args.files_per_batch)
    return args.job(spark, args.source, **options)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    result = run(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
