"""Approximate nearest neighbour search using one vantage-point tree per shard."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.arrays import list_at, to_single_row_list
from pricecast.llm.corpus import deduplicate_by_id
from pricecast.llm.scale import materialize
from pricecast.llm.vp_tree import VpTree
from pricecast.operators.skew import lookup_join
from pricecast.session import get_shuffle_partitions

# Sizes are measured in vector components, so task memory is independent of the dimension.
NUMBERS_PER_SHARD = 1 << 19
NUMBERS_PER_QUERY_BLOCK = 1 << 16
# Maximum trees (64 MB in total) per ``grove``, a group of trees sharing one copy of the queries.
MAX_TREES_PER_GROVE = 16

_TREES = "dimension int, part long, ids array<long>, points array<double>, radii array<double>"


def build_index(vectors: DataFrame) -> DataFrame:
    """Build a persistable index with one tree per shard of the ``vec_id``/``embedding`` rows.

    Vectors are sharded by id hash, so duplicate vectors cause no skew. Null, empty and zero vectors
    are dropped, as are those with a null or non-finite component. Null and duplicate ids follow
    :func:`deduplicate_by_id`. Other columns are ignored.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        points = (
            shard["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        tree = VpTree.of(shard["vec_id"].to_numpy(), points)
        arrays = {
            name: to_single_row_list(values) for name, values in tree._asdict().items()
        }
        return pa.table(
            {"dimension": shard["dimension"][:1], "part": shard["part"][:1], **arrays}
        )

    shards = _partition_vectors(vectors, NUMBERS_PER_SHARD).groupBy("dimension", "part")
    return materialize(shards.applyInArrow(build_tree, _TREES)).rows


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = 1.5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the Euclidean ``distance``.
    ``queries`` follows the input rules of :func:`build_index`. Each query is compared with vectors
    of the same dimension, excluding its own id. If there are fewer than ``k`` candidates, all are
    returned. Ties are broken by smallest id. Empty input on either side returns no rows.

    A ``relaxation`` of 1 gives exact results. Higher values prune more of each tree, and the
    distance at each rank is then at most ``relaxation`` times that of the true neighbour.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    n_partitions = get_shuffle_partitions(index.sparkSession)
    n_trees = F.max("part") + 1
    n_groups = F.greatest(
        F.least(n_trees, F.lit(n_partitions)), F.ceil(n_trees / MAX_TREES_PER_GROVE)
    )
    group_counts = materialize(
        index.groupBy("dimension").agg(n_groups.alias("groves"))
    ).rows
    trees = lookup_join(index, group_counts, ["dimension"], ["part"], "inner").select(
        "dimension", F.pmod("part", "groves").alias("grove"), *VpTree._fields
    )
    query_blocks = (
        _partition_vectors(queries, NUMBERS_PER_QUERY_BLOCK)
        .groupBy("dimension", "part")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("block"))
    )
    replicated = lookup_join(
        query_blocks, group_counts, ["dimension"], ["part"], "inner"
    ).select(
        "dimension",
        F.explode(F.sequence(F.lit(0), F.col("groves") - 1)).alias("grove"),
        F.col("block.vec_id").alias("query_ids"),
        F.flatten("block.vector").alias("queries"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, dimension in enumerate(batch["dimension"].to_pylist()):
                ids, points, radii, query_ids, block = (
                    list_at(batch, name, row)
                    for name in (*VpTree._fields, "query_ids", "queries")
                )
                tree = VpTree(ids, points.reshape(-1, dimension), radii)
                neighbours = tree.nearest(
                    query_ids, block.reshape(-1, dimension), k, relaxation
                )
                yield pa.record_batch(
                    list(neighbours), ["query_id", "vec_id", "distance"]
                )

    # Search is CPU-heavy relative to its input size, so assign tree groups round-robin. Hash
    # partitioning would leave some tasks idle, and Spark would coalesce the partitions.
    def repartition(df: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.col("dimension") + F.col("grove"), n_partitions).cast(
            "int"
        )
        return df.withColumn("task", partition_id).repartitionById(n_partitions, "task")

    joined = repartition(replicated).join(
        repartition(trees).hint("merge"), ["task", "dimension", "grove"]
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        joined.mapInArrow(search, "query_id long, vec_id long, distance double")
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(F.col("rank") <= k)
    )


def _partition_vectors(vectors: DataFrame, components_per_partition: int) -> DataFrame:
    """Return valid vectors with their ``dimension`` and a per-dimension hash partition ``part``."""
    vector = F.col("embedding").cast("array<double>")
    # NaN is greater than infinity in Spark, and a null component makes the predicate null.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    valid_vectors = (
        deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
        .filter(is_finite & F.exists(vector, lambda component: component != 0))
        .select(
            F.col("vec_id").cast("long"),
            vector.alias("vector"),
            F.size(vector).alias("dimension"),
        )
    )
    n_partitions = F.ceil(F.sum("dimension") / components_per_partition).alias("parts")
    partition_counts = materialize(
        valid_vectors.groupBy("dimension").agg(n_partitions)
    ).rows
    return lookup_join(
        valid_vectors, partition_counts, ["dimension"], ["vec_id"], "inner"
    ).select(
        "dimension",
        F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
        "vec_id",
        "vector",
    )
