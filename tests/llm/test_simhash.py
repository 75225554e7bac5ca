import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.llm import queries, simhash
from pricecast.llm.bk_tree import BkTree
from pricecast.llm.components import EDGE_SCHEMA, connected_components
from pricecast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

nearby_key_strategy = st.integers(-200, 200)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted([components[left], components[right]], key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(fingerprints, radius):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def test_sample_matches_brute_force(spark, sample_dataset, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    assert collect_sorted_rows(
        queries.query_simhash_components(spark, str(sample_dataset))
    ) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints, 2).items()
    )


@pytest.mark.parametrize(
    ("radius", "crowded"), [(0, False), (2, False), (2, True), (3, False)]
)
def test_dense_clusters_and_chains_match_brute_force(
    spark, monkeypatch, radius, crowded
):
    if crowded:
        monkeypatch.setattr(simhash, "MAX_BUCKET_KEYS", 100)
        monkeypatch.setattr(simhash, "KEYS_PER_SHARD", 20)
        monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(radius)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    values = [flip_random_bits(2**64 - 1, rng.randrange(6)) for _ in range(500)]
    for _ in range(400):
        values.append(flip_random_bits(values[-1], rng.choice([2] * 20 + [3, 4])))
    fingerprints = dict(
        zip(rng.sample(range(-5_000, 5_000), len(values)), values, strict=True)
    )
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", zip(fingerprints, map(signed, values))
    )
    components = collect_sorted_rows(
        group_fingerprints(fingerprints_df, radius), "doc_id", "component_id"
    )
    assert dict(components) == brute_force_clusters(fingerprints, radius)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(8, 70_000)
    texts = [None, "", " \t", "One", "one  TWO", "ONE two", "É b c d", "é b\u00a0c d"]
    texts += [long_text, long_text + " x"]
    docs = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), (3, "One"), (None, "One")])
    )
    component_ids = [0, 0, 0, 3, 4, 4, 6, 7, 8, 8]
    assert collect_sorted_rows(find_near_duplicates(docs)) == [
        (doc_id, signed(reference_simhash(text)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        sorted(set(zip(component_ids))),
    )
    assert collect_sorted_rows(find_near_duplicates(corpus(spark, {}))) == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    path = rng.sample(range(1_000), 1_000)
    edges = list(zip(path, path[1:])) + [(2_500, node) for node in range(2_000, 2_500)]
    edges += [tuple(rng.sample(range(3_000, 4_000), 2)) for _ in range(600)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == sorted(expected.items())


@settings(deadline=None)
@given(
    st.sets(nearby_key_strategy, min_size=1),
    st.lists(nearby_key_strategy),
    st.integers(0, 4),
)
def test_bk_tree_finds_all_keys_within_radius(keys, probes, radius):
    tree = BkTree.of(np.array(list(keys)))
    probe_indices, node_indices = tree.within(np.array(probes, np.int64), radius)
    assert sorted(zip(probe_indices, tree.keys[node_indices], strict=True)) == [
        (i, key)
        for i, probe in enumerate(probes)
        for key in sorted(keys)
        if ((key ^ probe) % 2**64).bit_count() <= radius
    ]
