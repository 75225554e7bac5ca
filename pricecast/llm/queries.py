"""Corpus operator queries over full dataset tables, each taking ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import bpe
from pricecast.llm.exact_dedup import find_exact_duplicates, sha256
from pricecast.llm.licenses import scan_licenses
from pricecast.llm.line_dedup import dedup_lines
from pricecast.llm.mixing import mix_sources
from pricecast.llm.neighbours import build_index, nearest_neighbours
from pricecast.llm.simhash import find_near_duplicates
from pricecast.llm.substring_dedup import remove_repeats
from pricecast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pricecast.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from pricecast.operators.skew import lookup_join
from pricecast.sources.datasets import read_table

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
TOXIC_SCORE = 0.7
QUERY_SPACING = 100
TOKENIZER_FILE = "word_bpe_49k.json"


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all draws of a temperature-sampled source mix the same size as the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents")).draws


def query_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal stats and output hashes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def query_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`URL_RULES` to every page. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def query_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(build_index(vectors), queries).withColumnRenamed(
        "distance", "score"
    )


def query_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's literal license matches, all matched labels and top score."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.filter("matches", lambda match: match.literal))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def query_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and line sequences that already appear earlier in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the one-third holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def query_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate component."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def query_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        docs, get_tokenizer_path(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the one-third holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", "toxic")
    )
    return fit_toxicity(lookup_join(docs, labels, ["doc_id"], ["doc_id"], "inner"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to :data:`TOKENIZER_FILE`. The directory defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
