"""Temperature sampling: flatten a corpus's source distribution and sample to a token budget."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.corpus import WHITESPACE, deduplicate_by_id, text_or_empty
from pricecast.llm.scale import materialize
from pricecast.operators.skew import lookup_join

# Fraction of the gap between corpus entropy and uniform entropy to close when no target is given.
DEFAULT_EVENNESS = 0.9

_BISECTIONS_PER_JOB = 6
_BISECTION_JOBS = 5


@dataclass(frozen=True)
class Mixture:
    """Result of :func:`mix_sources`.

    ``weights`` has ``source``, ``n_docs``, ``source_tokens``, ``weight`` and ``quota`` in tokens.
    ``draws`` has a row for each time a document is sampled: ``doc_id``, ``source``, ``n_tokens``,
    a zero-based ``epoch``, the source's ``weight`` and a ``position`` from 0 to 1. Sorting by
    position interleaves the sources, so any contiguous range approximates the target weights.
    """

    exponent: float
    weights: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens, weighting each ``source`` by its token share raised to a power.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` (in bits) or the
    smallest source would exceed ``max_epochs`` epochs. The budget defaults to the corpus size and
    is capped at ``max_epochs`` times that size. ``tokens`` is the per-row token count and defaults
    to the word count.

    Each source is hashed into blocks, which are read in a different order each epoch until the
    source's quota is reached. The last document is included if at least half of it fits. Sampling
    order and tie-breaking depend only on the ids and ``seed``.

    Null is treated as a separate source. Documents with no tokens, such as null or empty texts,
    are never sampled, and long documents are never split. Null and duplicate ids follow
    :func:`deduplicate_by_id`. Other columns are ignored. Empty input returns no rows.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+"))
    counts = deduplicate_by_id(docs).select(
        "doc_id", "source", tokens.cast("long").alias("n_tokens")
    )
    doc_sizes = materialize(counts).rows.filter("n_tokens > 0")
    sources = materialize(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("source_tokens")
        ),
        total=F.sum("source_tokens"),
        entropy=_entropy(F.col("source_tokens")),
    )
    total_tokens = sources.measures["total"] or 0
    budget = min(
        total_tokens if budget is None else budget,
        math.floor(max_epochs * total_tokens),
    )

    exponent = 1.0
    if sources.count > 1:
        if target_entropy is None:
            entropy = sources.measures["entropy"]
            target_entropy = entropy + DEFAULT_EVENNESS * (
                math.log2(sources.count) - entropy
            )

        def is_within_limits(raw_weight: Column) -> Column:
            epochs = (
                budget * F.max(raw_weight / F.col("source_tokens")) / F.sum(raw_weight)
            )
            return (_entropy(raw_weight) <= target_entropy) & (epochs <= max_epochs)

        exponent = _bisect(sources.rows, is_within_limits)

    raw_weight = F.pow("source_tokens", exponent)
    weight = raw_weight / (sources.rows.agg(F.sum(raw_weight)).first()[0] or 1.0)
    quota = F.least(
        F.round(weight * budget), F.floor(max_epochs * F.col("source_tokens"))
    )
    weights = sources.rows.withColumns({"weight": weight, "quota": quota.cast("long")})
    return Mixture(exponent, weights, _sample_to_quota(doc_sizes, weights, seed))


def get_sampled_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampled rows of ``docs``, each repeated as many times as it was sampled."""
    sampled_ids = mixture.draws.select("doc_id").hint("shuffle_hash")
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(sampled_ids, "doc_id").select(unique_docs["*"])


def _entropy(raw_weight: Column) -> Column:
    """Compute the entropy, in bits, of the distribution proportional to ``raw_weight``."""
    return F.log2(F.sum(raw_weight)) - F.sum(raw_weight * F.log2(raw_weight)) / F.sum(
        raw_weight
    )


def _bisect(sources: DataFrame, predicate: Callable[[Column], Column]) -> float:
    """Find the smallest exponent up to 1 whose raw weights satisfy the aggregate ``predicate``.

    The predicate must be monotonic in the exponent. There may be one source per web host, so the
    sources are not collected to the driver. To reduce the job count, each job evaluates every
    midpoint that the next few bisection steps could reach.
    """
    low, high = 0.0, 1.0
    steps = 2**_BISECTIONS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        midpoints = [low + (high - low) * step / steps for step in range(1, steps)]
        is_feasible = dict(
            sources.select(
                "source_tokens", F.explode(F.lit(midpoints)).alias("exponent")
            )
            .groupBy("exponent")
            .agg(predicate(F.pow("source_tokens", "exponent")))
            .collect()
        )
        for _ in range(_BISECTIONS_PER_JOB):
            mid = (low + high) / 2
            low, high = (low, mid) if is_feasible[mid] else (mid, high)
    return high


def _sample_to_quota(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Concatenate each source's epochs and keep the documents that fall within its token quota.

    A source's ``n`` documents are hashed into about ``sqrt(n)`` blocks, so each cumulative sum,
    within or across blocks, sorts only about that many of the source's rows in one task.
    """
    source_key = F.unhex(F.sha2(F.to_json(F.struct("source")), 256))
    quotas = weights.filter("quota > 0").withColumn("key", source_key).drop("source")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    docs = lookup_join(
        doc_sizes.withColumn("key", source_key), quotas, ["key"], ["doc_id"], "inner"
    )
    docs = docs.withColumn("block", F.pmod(doc_hash, F.ceil(F.sqrt("n_docs"))))

    def sum_preceding_tokens(keys: list[str], *order_by: Column | str) -> Column:
        running_total = F.sum("n_tokens").over(
            Window.partitionBy(*keys).orderBy(*order_by)
        )
        return running_total - F.col("n_tokens")

    last_epoch = F.expr("(quota - 1) div source_tokens").cast("int")
    block_hash = F.xxhash64(F.lit(seed), "key", "epoch", "block")
    offset_in_epoch = sum_preceding_tokens(["key", "epoch"], block_hash, "block")
    block_offsets = (
        docs.groupBy("key", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block_start", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .filter("block_start < quota")
        .select("key", "block", "epoch", "block_start")
    )
    doc_midpoint = F.col("block_start") + F.col("in_block") + F.col("n_tokens") / 2
    return (
        docs.withColumn(
            "in_block", sum_preceding_tokens(["key", "block"], doc_hash, "doc_id")
        )
        .join(block_offsets, ["key", "block"])
        .withColumn("position", doc_midpoint / F.col("quota"))
        .filter("position <= 1")
        .select("doc_id", "source", "n_tokens", "epoch", "weight", "position")
    )
