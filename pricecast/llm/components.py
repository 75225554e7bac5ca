"""Distributed connected components for graphs too large for a single machine.

Alternates small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014). Small-star runs union-find on the outgoing edges of each node partition.
Large-star uses a salted join, so the children of a high-degree node never end up in one task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.scale import salted_join, materialize
from pricecast.session import get_shuffle_partitions

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_PARTITION = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component_id``, the smallest reachable node."""
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    current = materialize(links.select(*endpoints))
    n_partitions = max(
        get_shuffle_partitions(links.sparkSession),
        math.ceil(current.count / EDGES_PER_PARTITION),
    )
    links = current.rows
    while True:
        grouped = links.withColumn(
            "part", F.pmod(F.xxhash64("node"), n_partitions)
        ).groupBy("part")
        stars = materialize(grouped.applyInArrow(_small_star, EDGE_SCHEMA))
        current.discard()
        current = materialize(
            _large_star(stars.rows), unsettled=F.count_if("unsettled")
        )
        stars.discard()
        links = current.rows.select("node", F.explode("parents").alias("parent"))
        if not current.measures["unsettled"]:
            roots = links.select("parent", "parent").distinct()
            return links.union(roots).toDF("node", "component_id")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's sorted distinct nodes and the smallest node reachable from each."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return nodes, nodes[root]


def _small_star(links: pa.Table) -> pa.Table:
    """Link a partition's nodes and their parents to the smallest node in their local component."""
    nodes, roots = find_local_components(
        links["node"].to_numpy(), links["parent"].to_numpy()
    )
    return pa.table({"node": nodes, "parent": roots}).filter(nodes != roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent and collect ``parents`` per node.

    A node has at most one parent per partition. It has converged once its only parent is a root.
    """
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    parents = F.collect_set(F.coalesce("grandparent", "parent"))
    not_converged = (F.size(parents) > 1) | (F.count("grandparent") > 0)
    return (
        salted_join(links, grandparents, ["parent"], ["node"], "left")
        .groupBy("node")
        .agg(parents.alias("parents"), not_converged.alias("unsettled"))
    )
