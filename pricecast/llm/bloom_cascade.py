"""Exact set membership as a column expression, for keys from a universe that is known in advance.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers",
IEEE Symposium on Security and Privacy, 2017.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.scale import materialize

# A rate of 1/2 would minimize cascade size but need six times the levels, at two Spark jobs each.
MAX_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in 64-bit ``words``; a key sets one bit for each of the ``seeds``."""

    seeds: range
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, first_seed: int
    ) -> "BloomFilter":
        """Build a filter from ``n_keys`` values of ``key``, collecting only bits to the driver."""
        seeds = range(first_seed, first_seed + math.ceil(-math.log2(error_rate)))
        words = [0] * math.ceil(n_keys * len(seeds) / math.log(2) / 64)
        word_idx, bit_idx = _hash_position(F.col("key"), F.col("seed"), len(words))
        word_masks = (
            keys.select("key", F.explode(F.lit(list(seeds))).alias("seed"))
            .select(word_idx.alias("word"), bit_idx.alias("bit"))
            .groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")))
        )
        for index, bits in word_masks.collect():
            words[index] = bits
        return cls(seeds, words)

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership, with possible false positives but no false negatives."""
        # Pass a single string literal, which Spark constant-folds into an array during planning.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(seed: Column) -> Column:
            word_idx, bit_idx = _hash_position(key, seed, len(self.words))
            return F.bit_get(F.get(words, word_idx), bit_idx) == 1

        return F.forall(F.lit(list(self.seeds)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter of the member keys, followed by filters of each level's false positives."""

    levels: list[BloomFilter]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build the cascade from two DataFrames of non-null ``key`` values; duplicates are allowed.

        The universe is only scanned, never shuffled. The first level yields about as many false
        positives as there are members, so ``n`` keys out of ``u`` take about ``1.44 n log2(u / n)``
        bits in that level, and about ``18 n`` in all other levels combined.
        """
        included = materialize(members.distinct())
        excluded = universe
        n_excluded = universe.count()
        levels: list[BloomFilter] = []
        while included.count:
            error_rate = min(MAX_ERROR_RATE, included.count / max(n_excluded, 1))
            first_seed = levels[-1].seeds.stop if levels else 0
            levels.append(
                BloomFilter.of(included.rows, included.count, error_rate, first_seed)
            )
            candidates = excluded.filter(levels[-1].might_contain(F.col("key")))
            false_positives = materialize(
                candidates.distinct().exceptAll(included.rows)
            )
            included, excluded, n_excluded = (
                false_positives,
                included.rows,
                included.count,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership; the result is exact for members and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _hash_position(key: Column, seed: Column, n_words: int) -> tuple[Column, Column]:
    """Return word and bit indices, hashing the seed first so collisions differ between seeds."""
    return F.pmod(F.xxhash64(seed, key), n_words).cast("int"), F.pmod(
        F.hash(seed, key), 64
    )
