"""URL allowlists and blocklists, applied without joining or shuffling the pages."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.bloom_cascade import BloomCascade
from pricecast.llm.corpus import ascii_lower, let
from pricecast.llm.scale import materialize

ALLOW, BLOCK = "allow", "block"
# The cascade is serialized with every task. This many rules take under 10 MB for a trillion keys.
MAX_RULES_PER_PASS = 1_000_000

_URL = r"://([^/?#]*)([^?#]*)"
_ADDED = ("host", "path", "rule", "verdict")


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Convert a short list of (verdict, host, path) to a DataFrame for :func:`apply_url_rules`."""
    rules_array = F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    fields = (
        F.col("col")[i].alias(name)
        for i, name in enumerate(["verdict", "host", "path"])
    )
    return spark.tvf.explode(rules_array).select(*fields)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path matches every path. The longest rule takes
    precedence, with ties broken by the longer host, and a rule listed with both verdicts blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rules that lack a host or
    a known verdict, or whose path does not start with a slash, are ignored.

    Each host suffix and path prefix that a page could match forms a candidate key. A Bloom filter
    cascade over those keys gives an exact membership test. Lists longer than
    :data:`MAX_RULES_PER_PASS` are applied in multiple passes, materializing the pages in between.

    A URL that is null, empty or lacks ``://`` has an empty host and path and matches no rule. URLs
    may have any length. Every row is evaluated, including duplicates. Existing columns with the
    output names are overwritten, and empty input returns an empty DataFrame.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    rule_set = materialize(_normalize_rules(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    base_pages = pages.drop(*_ADDED)
    result = base_pages.select(
        F.struct("*").alias("page"),
        ascii_lower(F.regexp_extract(url, _URL, 1)).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
    )
    n_passes = max(1, math.ceil(rule_set.count / MAX_RULES_PER_PASS))
    for i in range(n_passes):
        if i:
            result = materialize(result).rows
        best = _match_best_rule(
            result, rule_set.rows.filter(F.pmod(F.xxhash64("key"), n_passes) == i)
        )
        result = result.withColumn("best", F.greatest("best", best) if i else best)
    verdict = F.coalesce("best.verdict", F.lit(default))
    return result.select(
        "page.*", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
    )


def _match_best_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the best matching rule as a struct that sorts by precedence, or null if none match."""
    keys = _candidate_keys(rules)
    rule_filter = BloomCascade.of(
        rules.select("key"), urls.select(F.explode(keys).alias("key"))
    )
    block_rules = rules.filter(F.col("verdict") == BLOCK)
    block_filter = BloomCascade.of(block_rules.select("key"), rules.select("key"))

    def to_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            F.when(block_filter.contains(key), BLOCK).otherwise(ALLOW).alias("verdict"),
        )

    return F.array_max(
        F.transform(F.filter(keys, lambda key: rule_filter.contains(key)), to_match)
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build lookup keys by truncating a URL to each rule shape (host label count, path length)."""
    shapes = rules.agg(
        F.to_json(F.collect_set(F.struct("labels", "characters")))
    ).first()[0]
    shapes = F.from_json(F.lit(shapes), "array<struct<labels int, characters int>>")

    def build_keys(n_labels: Column) -> Column:
        applicable_shapes = F.filter(
            shapes,
            lambda shape: (shape.labels <= n_labels)
            & (shape.characters <= F.length("path")),
        )
        return F.transform(
            applicable_shapes,
            lambda shape: F.concat(
                F.call_function("substring_index", "host", F.lit("."), -shape.labels),
                F.left("path", shape.characters),
            ),
        )

    return let(F.size(F.split("host", r"\.")), build_keys)
