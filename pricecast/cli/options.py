"""Shared command-line options and the job run context built from them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricecast.forecasting import METHODS
from pricecast.schemas import MEASURES, Columns
from pricecast.settings import RunSettings
from pricecast.sources.datasets import read_with_schema
from pricecast.storage import Layers, Warehouse
from pricecast.storage.warehouse import DEFAULT_BUCKETS
from pricecast.streaming import StreamOptions

_OPTIONS = {
    "--symbols": {"help": "a JSON array or a comma-separated list"},
    "--watchlist": {
        "help": "Parquet files with a column 'symbol', instead of --symbols"
    },
    "--run-ts": {
        "type": datetime.fromisoformat,
        "help": "the time of the run; by default, now",
    },
    "--lookback-days": {"type": int, "help": "days of history before the run date"},
    "--horizon": {"type": int, "help": "days to predict"},
    "--method": {"choices": list(METHODS), "help": "the forecasting method"},
    "--on-error": {
        "choices": ["skip", "abort"],
        "help": "what to do about a bad series",
    },
    "--model": {"help": "the name to store the fitted model under"},
    "--target": {
        "choices": MEASURES,
        "help": "the column to forecast; by default, close",
    },
    "--label": {
        "help": "the model name of the predictions; by default, from method and target"
    },
    "--model-name": {
        "default": "DRIFT",
        "help": "the model whose forecasts are published",
    },
    "--first-run": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to fill",
    },
    "--input": {"required": True, "help": "the location of the incoming files"},
    "--bars": {"required": True, "help": "the location where staged bars land"},
    "--output": {"required": True, "help": "a folder that does not exist yet"},
    "--runs": {"help": "the location of the log of fetch runs"},
    "--replace": {
        "action": "store_true",
        "help": "discard the stored bars instead of upserting",
    },
    "--file-type": {
        "choices": ["csv", "jsonl"],
        "help": "by default, each file's suffix",
    },
    "--all": {
        "action": "store_true",
        "help": "load every symbol and date that the files have",
    },
    "--holidays": {
        "type": date.fromisoformat,
        "nargs": "*",
        "default": (),
        "help": "closed days",
    },
    "--date-column": {"default": "Date", "help": "the column that holds the dates"},
    "--date-format": {
        "help": "a Spark pattern, for dates that are not written as yyyy-MM-dd"
    },
    "--quarantine": {"required": True, "help": "a folder for malformed lines"},
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}
SYMBOL_OPTIONS = ("--symbols", "--watchlist")
LOOKBACK_OPTIONS = ("--run-ts", "--lookback-days")
WINDOW_OPTIONS = (*SYMBOL_OPTIONS, *LOOKBACK_OPTIONS)
MODEL_OPTIONS = (
    "--horizon",
    "--method",
    "--on-error",
    "--model",
    "--target",
    "--label",
)
STREAM_OPTIONS = ("--input", "--checkpoint", "--interval")


def add_options(parser: ArgumentParser, options: Sequence[str]) -> None:
    """Add the common warehouse options and the given ``options`` to a subcommand parser."""
    parser.add_argument("--warehouse", required=True, help="the location of the tables")
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="symbol buckets in each new table",
    )
    for option in options:
        parser.add_argument(option, **_OPTIONS[option])
    for layer in fields(Layers):
        parser.add_argument(
            f"--{layer.name}-layer", default=layer.default, metavar="NAME"
        )


class Run:
    """Context for one job run: its ``warehouse``, ``settings`` and parsed ``args``."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        overrides = {
            field.name: vars(args).get(field.name) for field in fields(RunSettings)
        }
        if vars(args).get("watchlist"):
            overrides["symbols"] = spark.read.parquet(args.watchlist)
        layers = Layers(args.raw_layer, args.model_layer, args.analytics_layer)
        self.spark = spark
        self.args = args
        self.settings = RunSettings(
            **{k: v for k, v in overrides.items() if v is not None}
        )
        self.warehouse = Warehouse(spark, args.warehouse, layers, buckets=args.buckets)

    def read_input(self, columns: Columns) -> DataFrame:
        """Read the Parquet files at ``--input`` with the given schema."""
        return read_with_schema(self.spark, self.args.input, columns)

    @property
    def stream_options(self) -> StreamOptions:
        """The checkpoint location and trigger interval for a streaming query."""
        return StreamOptions(self.args.checkpoint, self.args.interval)
