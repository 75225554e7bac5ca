import pytest
from pyspark.sql import functions as F

from pricecast.llm import queries, queries_sql, url_filter
from pricecast.llm.bloom_cascade import BloomCascade
from pricecast.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://Example.NET/en/a?x=/de/": (
        "example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    "https://a.b.example.net/EN/": ("a.b.example.net", "/EN/", "net/", BLOCK),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "http://example.net:80/x": ("example.net:80", "/x", None, ALLOW),
    "http://internet/": ("internet", "/", None, ALLOW),
    "x://m.example.com/de/\n#://org/fr/": (
        "m.example.com",
        "/de/\n",
        "example.com/de/",
        BLOCK,
    ),
    "http://example.com/de": ("example.com", "/de", None, ALLOW),
    "://É.ORG/fr/": ("É.org", "/fr/", "org/fr/", ALLOW),
    f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", BLOCK),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", [(None, url) for url in urls])


def test_sample_matches_sql_without_join_or_shuffle(spark, sample_dataset):
    result = queries.query_url_verdicts(spark, str(sample_dataset))
    assert_matches_sql(result, sample_dataset, queries_sql.URL_VERDICTS)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Join", "Exchange", "Python")
    )


@pytest.mark.parametrize("rules_per_pass", [2, 100])
def test_handles_edge_case_urls_in_single_or_multiple_passes(
    spark, monkeypatch, rules_per_pass
):
    monkeypatch.setattr(url_filter, "MAX_RULES_PER_PASS", rules_per_pass)
    duplicated_df = with_conflicting_columns(pages(spark, [*CASES, *CASES]))
    rows = apply_url_rules(
        duplicated_df, create_rules_df(spark, queries.URL_RULES)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert [row.best for row in rows] == ["mine"] * 2 * len(CASES)


def test_handles_ties_and_edge_case_rules(spark):
    rules = [
        (ALLOW, "A.example", "/"),
        (BLOCK, "example", "/ab"),
        (ALLOW, "both.example", None),
        (BLOCK, "both.example", ""),
        (ALLOW, None, "/"),
        ("maybe", "c.example", "/"),
    ]
    pages_df = pages(spark, ["x://a.example/ab", "x://both.example", "x://c.example/"])
    result = apply_url_rules(pages_df, create_rules_df(spark, rules), default=BLOCK)
    assert collect_sorted_rows(result, "host", "rule", "verdict") == [
        ("a.example", "a.example/", ALLOW),
        ("both.example", "both.example", BLOCK),
        ("c.example", None, BLOCK),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(pages(spark, []), create_rules_df(spark, queries.URL_RULES))
        )
        == []
    )
    result = apply_url_rules(pages(spark, ["x://net/"]), create_rules_df(spark, []))
    assert collect_sorted_rows(result, "rule", "verdict") == [(None, ALLOW)]


def test_bloom_cascade_corrects_first_level_false_positives(spark):
    universe = spark.range(60_000).select(
        "id", F.concat(F.lit("site"), "id").alias("key")
    )
    is_member = F.col("id") % 12 == 0
    cascade = BloomCascade.of(
        universe.filter(is_member).select("key"), universe.select("key")
    )
    assert len(cascade.levels) >= 3
    assert (
        universe.filter(
            cascade.levels[0].might_contain(F.col("key")) != is_member
        ).count()
        > 100
    )
    assert universe.filter(cascade.contains(F.col("key")) != is_member).count() == 0
    assert sum(len(level.words) for level in cascade.levels) * 64 < 5_000 * 16
