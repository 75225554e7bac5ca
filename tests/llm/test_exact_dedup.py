import hashlib

import pytest
from pyspark.sql import functions as F

from pricecast.llm import queries, queries_sql
from pricecast.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_sample_matches_sql(spark, sample_dataset):
    result = queries.query_exact_duplicates(spark, str(sample_dataset))
    assert_matches_sql(result, sample_dataset, queries_sql.EXACT_DUPLICATES)


@pytest.mark.parametrize("digest", [sha256, lambda content: F.length(content) % 2])
def test_keeps_longest_text_then_lowest_id_despite_hash_collisions(spark, digest):
    long_text = generate_text(1, 200_000)
    texts = {
        HIGHEST: "a \t\n\x0b\x0c\rb",
        LOWEST: "é x",
        1: "ab",
        2: "éx ",
        3: "a\u00a0b",
        4: "AB",
        5: None,
        6: "",
        7: " ",
        8: long_text,
        9: long_text + "\n",
        10: long_text + "!",
    }
    result = find_exact_duplicates(
        with_conflicting_columns(corpus(spark, texts)), digest=digest
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (LOWEST, LOWEST, 2, True),
        (1, HIGHEST, 2, False),
        (2, LOWEST, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (HIGHEST, HIGHEST, 2, True),
    ]


def test_heavily_skewed_text_forms_single_group(spark):
    text = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(0, 9_000, 1, 16).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    duplicate_groups = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert collect_sorted_rows(duplicate_groups) == [(1, 3_000, 3_000)]


def test_drops_null_ids_and_counts_duplicate_ids_once(spark):
    docs = corpus(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "a")])
    digest = hashlib.sha256(b"a").hexdigest()
    assert collect_sorted_rows(find_exact_duplicates(docs)) == [
        (1, 1, 2, True, digest),
        (2, 1, 2, False, digest),
    ]
    assert collect_sorted_rows(find_exact_duplicates(corpus(spark, {}))) == []
