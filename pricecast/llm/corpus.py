"""Shared input normalization and column helpers for corpus operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the array elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null ``key``.

    Rows with a null id are dropped. Among rows with the same id, the one whose JSON representation
    sorts first is kept. Only the ids are shuffled unless there are duplicates.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if (
        non_null.select(F.col(key).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null
    packed = non_null.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    return (
        packed.groupBy("id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same name."""
    temp_name = _temp_column_name()
    packed = df.withColumn(temp_name, struct_col)
    fields = packed.schema[temp_name].dataType.names
    return packed.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_edits(docs: DataFrame, edits: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``edits`` on ``doc_id``; return the result and the temporary name of ``edit``.

    Expects at most one edit per document. A shuffle hash join avoids sorting the texts.
    """
    temp_name = _temp_column_name()
    projected = edits.select("doc_id", F.col("edit").alias(temp_name)).hint(
        "shuffle_hash"
    )
    return (
        docs.join(projected, "doc_id", "left").select(docs["*"], temp_name),
        temp_name,
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
