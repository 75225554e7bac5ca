"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", WWW 2007.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.arrays import list_at, to_single_row_list
from pricecast.llm.bk_tree import BkTree
from pricecast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
)
from pricecast.llm.corpus import deduplicate_by_id, text_or_empty
from pricecast.llm.scale import MaterializedTable, salted_join, materialize
from pricecast.operators.skew import lookup_join

SEED = 42
MAX_RADIUS = 7
# Average number of fingerprints per BK-tree, and the maximum that one bucket may contribute.
KEYS_PER_SHARD = 2_048
MAX_BUCKET_KEYS = 32_768
# Broadcast the trees up to this total key count (6 MB). Above it, shuffle-join them to the probes.
MAX_BROADCAST_KEYS = 250_000

_PROBE_BLOCKS = 4
_PROBES_AT_ONCE = 128
_SHINGLES_AT_ONCE = 65_536


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's shingles, including duplicate shingles.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle; null, empty or blank text has fingerprint 0.
    A bit is set if it is set in the XXH64 hash of more than half the shingles.
    """

    def simhash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        bit_votes = np.zeros(64, np.int64)
        while block := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
            bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(simhash_text(content.as_py() or b"") for content in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` for every document.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``radius``. The component ID is the smallest document ID in the connected component, including
    the document's own, so there are no ties.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are
    not truncated. Null and duplicate IDs are handled by :func:`deduplicate_by_id`. Other columns
    are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), fingerprint_col
    )
    return group_fingerprints(materialize(fingerprints).rows, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the lowest-ID row of each :func:`find_near_duplicates` component, unchanged."""
    groups = find_near_duplicates(docs, shingle_words, radius)
    canonical_ids = (
        groups.filter("doc_id = component_id").select("doc_id").hint("shuffle_hash")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(canonical_ids, "doc_id", "left_semi").select(
        unique_docs["*"]
    )


def group_fingerprints(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Add ``component_id`` to a materialized table with one ``fingerprint`` per ``doc_id``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = nodes.rows.join(
        connected_components(_build_edges(nodes, radius)), "node", "left"
    )
    component_ids = components.withColumn(
        "component_id", F.coalesce("component_id", "node")
    ).drop("node")
    grouped = salted_join(fingerprints, component_ids, ["fingerprint"], ["doc_id"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def _build_edges(nodes: MaterializedTable, radius: int) -> DataFrame:
    """Build a sparse edge list with the same connectivity as all pairs within ``radius``."""
    n_shards = max(1, math.ceil(nodes.count * (radius + 1) / KEYS_PER_SHARD))
    entries = _assign_buckets(nodes.rows, radius).select(
        F.pmod("bucket", n_shards).alias("shard"), "fingerprint", "node"
    )
    tree_schema = "shard long, keys array<long>, edges array<long>, nodes array<long>"
    trees = materialize(
        entries.groupBy("shard").applyInArrow(_build_tree, tree_schema),
        n=F.sum(F.size("keys")),
    )
    can_broadcast = (trees.measures["n"] or 0) <= MAX_BROADCAST_KEYS
    probes = (
        entries.groupBy("shard", F.pmod(F.xxhash64("node"), _PROBE_BLOCKS))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("probes"))
        .select("shard", "probes.fingerprint", "probes.node")
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _search_tree(batch, row, radius)

    hinted_trees = (
        F.broadcast(trees.rows) if can_broadcast else trees.rows.hint("merge")
    )
    return probes.join(hinted_trees, "shard").mapInArrow(search_batches, EDGE_SCHEMA)


def _assign_buckets(nodes: DataFrame, radius: int) -> DataFrame:
    """Replicate fingerprints into bounded-size buckets so any pair within ``radius`` shares one.

    When split into ``radius + 1`` blocks, such a pair matches on at least one whole block, which
    serves as the bucket key. The same holds for the remaining bits, so oversized buckets are split
    again. Fingerprints are distinct, so no bucket can be oversized once few bits remain.
    """
    pending, masks, finalized = (
        nodes.withColumn("pinned", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        refined_masks = F.create_map(
            *(
                F.lit(item)
                for mask in masks
                for item in (mask, _refine_masks(mask, radius + 1))
            )
        )
        bucket = F.xxhash64("pinned", F.col("fingerprint").bitwiseAND(F.col("pinned")))
        entries = pending.select(
            "fingerprint",
            "node",
            F.explode(refined_masks[F.col("pinned")]).alias("pinned"),
        ).withColumn("bucket", bucket)
        bucket_sizes = entries.groupBy("pinned", "bucket").count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max(MAX_BUCKET_KEYS, 2**radius))
        )
        if not oversized.count:
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = lookup_join(
            entries, oversized.rows, ["pinned", "bucket"], ["node"], "left"
        )
        finalized.append(flagged.filter("count is null").drop("count"))
        pending = materialize(flagged.filter("count is not null")).rows
        masks = [
            row.pinned for row in oversized.rows.select("pinned").distinct().collect()
        ]


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits into blocks and return ``mask`` with each block set, as signed int64."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _build_tree(shard: pa.Table) -> pa.Table:
    keys, first_idx = np.unique(shard["fingerprint"].to_numpy(), return_index=True)
    tree = BkTree.of(keys)
    nodes = shard["node"].to_numpy()[first_idx[np.searchsorted(keys, tree.keys)]]
    list_cols = {
        "keys": to_single_row_list(tree.keys),
        "edges": to_single_row_list(tree.edges),
        "nodes": to_single_row_list(nodes),
    }
    return pa.table({"shard": shard["shard"][:1], **list_cols})


def _search_tree(batch: pa.RecordBatch, row: int, radius: int) -> pa.RecordBatch:
    """Query a BK-tree with a block of probes and reduce the matches to a spanning forest."""
    tree = BkTree(list_at(batch, "keys", row), list_at(batch, "edges", row))
    key_nodes = list_at(batch, "nodes", row)
    probes = list_at(batch, "fingerprint", row)
    probe_nodes = list_at(batch, "node", row)
    node = parent = np.zeros(0, np.int64)
    for start in range(0, len(probes), _PROBES_AT_ONCE):
        probe_idx, key_idx = tree.within(
            probes[start : start + _PROBES_AT_ONCE], radius
        )
        endpoints = np.append(node, probe_nodes[start + probe_idx]), np.append(
            parent, key_nodes[key_idx]
        )
        node, parent = find_local_components(*endpoints)
        node, parent = node[node != parent], parent[node != parent]
    return pa.record_batch({"node": node, "parent": parent})
