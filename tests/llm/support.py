"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Texts = Mapping[int, str | None]

# Column names that the operators add to their output or use internally.
CONFLICTING_COLUMNS = (
    "anchor",
    "best",
    "block",
    "bytes",
    "component_id",
    "content",
    "count",
    "decoded",
    "digest",
    "edit",
    "epoch",
    "fingerprint",
    "host",
    "id",
    "ids",
    "key",
    "line",
    "matches",
    "n_bytes",
    "n_lines_removed",
    "n_tokens",
    "others",
    "page",
    "part",
    "rank",
    "row",
    "rule",
    "salt",
    "score",
    "vector",
    "verdict",
    "weight",
    "with.dot",
)


def corpus(spark: SparkSession, texts: Texts | Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from an ID-to-text mapping or pairs."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to share word sequences with that of other seeds."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiouéü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table_rows(dataset: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(dataset / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
