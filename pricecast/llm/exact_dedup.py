"""Exact deduplication that avoids skew when one text makes up much of the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.corpus import WHITESPACE, deduplicate_by_id, text_or_empty
from pricecast.llm.scale import salted_join, materialize
from pricecast.session import get_shuffle_partitions

_ID_RANGE = f"{2**64}BD"
_MIN_ID = -(2**63)


def without_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line breaks, vertical tabs and form feeds from ``text``."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents with identical normalized text and select one to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every document.
    The longest original text (in code points) is kept, with ties broken by smallest id. Contents
    are compared in full, so ``digest`` collisions cost time but never merge different texts.

    Null, empty and blank texts form one group, and text length is unlimited. Null and duplicate
    ids follow :func:`deduplicate_by_id`. Other columns are ignored. Empty input returns no rows.
    """
    normalized = (
        deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
        .select(
            "doc_id",
            _precedence().alias("best"),
            normalize(text_or_empty()).alias("content"),
        )
        .withColumn("digest", digest(F.col("content")))
    )
    groups = materialize(_aggregate_duplicates(normalized)).rows
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # No hash collisions, so join on the digest alone to avoid shuffling the content again.
        members = materialize(normalized.select("doc_id", "digest")).rows
        join_keys = ["digest"]
    else:
        members = normalized
        join_keys = ["digest", "content"]
        groups = groups.join(
            normalized.select(F.col("doc_id").alias("keep_id"), "content"), "keep_id"
        )
    return salted_join(members, groups, join_keys, ["doc_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest",
    )


def _aggregate_duplicates(normalized: DataFrame) -> DataFrame:
    """Aggregate identical content per task, then per salt, then across salts.

    All rows in a task share a salt, so partial aggregation before the first shuffle emits one row
    per content and task, and the second shuffle receives one row per content and salt.
    """
    salt = F.spark_partition_id() % get_shuffle_partitions(normalized.sparkSession)
    salted_groups = (
        normalized.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.min("best").alias("best"), F.count("*").alias("size"))
    )
    keep_id = (F.pmod(F.min("best"), F.expr(_ID_RANGE)) + _MIN_ID).cast("long")
    return (
        salted_groups.groupBy("digest", "content")
        .agg(keep_id.alias("keep_id"), F.sum("size").alias("group_size"))
        .drop("content")
    )


def _precedence() -> Column:
    """Encode (length desc, id asc) as one number, since ``min`` over structs requires a sort."""
    unsigned_id = F.col("doc_id").cast("decimal(20, 0)") - _MIN_ID
    return unsigned_id - F.length(text_or_empty()) * F.expr(_ID_RANGE)
