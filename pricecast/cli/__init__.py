"""Command-line interface with one subcommand per job, for use with any scheduler.

Jobs print one JSON line per stage. Skipped jobs succeed; rejected or failed jobs exit non-zero.
"""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import SparkSession

from pricecast.cli.commands import COMMANDS
from pricecast.cli.options import Run, add_options
from pricecast.plans import get_all_plans
from pricecast.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="pricecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__),
            options,
        )

    subparsers.add_parser("plans", help="List the ready-made plans.")
    plan_parser = subparsers.add_parser(
        "plan", help="Run a ready-made plan over a dataset."
    )
    plan_parser.add_argument("name", choices=list(get_all_plans()), metavar="NAME")
    plan_parser.add_argument(
        "--data", required=True, help="a folder with one <table>.parquet per table"
    )
    plan_parser.add_argument(
        "--output", help="a new folder for the result; by default, show its start"
    )
    plan_parser.add_argument(
        "--run-ts", type=datetime.fromisoformat, help="for plans with a run time"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, creating a Spark session if needed and ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in get_all_plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
    elif args.command == "plan":
        _run_plan(spark or build_session(), args)
    else:
        for report in (
            COMMANDS[args.command].job(Run(spark or build_session(), args)) or ()
        ):
            print(json.dumps(asdict(report)))


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    plan = get_all_plans()[args.name]
    use_run_ts = (
        args.run_ts is not None and "run_ts" in inspect.signature(plan).parameters
    )
    result = (
        plan(spark, args.data, run_ts=args.run_ts)
        if use_run_ts
        else plan(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
