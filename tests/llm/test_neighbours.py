import math
from functools import partial

import numpy as np
import pytest

from pricecast.llm import neighbours, queries, vp_tree
from pricecast.llm.neighbours import build_index, nearest_neighbours
from pricecast.llm.vp_tree import VpTree
from tests.llm.support import get_physical_plan, table_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        ]
    return rows


def test_recall_on_sample(spark, sample_dataset):
    vectors = dict(table_rows(sample_dataset, "embeddings", "vec_id", "embedding"))
    expected = brute_force_knn(vectors, [i for i in vectors if i % 100 == 0])
    actual = collect_sorted_rows(
        queries.query_embedding_neighbours(spark, str(sample_dataset))
    )
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


@pytest.mark.parametrize("shard_size", [1_500, 30], ids=["four trees", "full groves"])
def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(
    spark, monkeypatch, as_if_large, shard_size
):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_SHARD", shard_size)
    monkeypatch.setattr(neighbours, "NUMBERS_PER_QUERY_BLOCK", 60)
    grid = np.random.default_rng(1).integers(1, 9, (2_000, 3)).astype(float)
    grid[::3] = grid[0]
    vectors = dict(enumerate(grid.tolist(), -1_000))
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    result = nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 25 = 0"),
        relaxation=1,
    )
    assert_same_rows(
        collect_sorted_rows(result), brute_force_knn(vectors, range(-1_000, 1_000, 25))
    )


def test_trees_and_queries_are_copartitioned_without_extra_shuffle(
    spark, sample_dataset
):
    plan = get_physical_plan(
        queries.query_embedding_neighbours(spark, str(sample_dataset))
    )
    exchanges = [
        line for line in plan.splitlines() if "Exchange" in line and "task#" in line
    ]
    assert len(exchanges) == 2 and not any(
        "hashpartitioning" in line for line in exchanges
    )


def test_relaxation_reduces_distance_computations_with_bounded_error(monkeypatch):
    points = np.random.default_rng(2).normal(size=(8_000, 6))
    ids = np.arange(8_000)
    tree, distance_counts = VpTree.of(ids, points), []

    def count_distances(distance_fn, left, right):
        distances = distance_fn(left, right)
        distance_counts[-1] += distances.size
        return distances

    def search(relaxation):
        distance_counts.append(0)
        return tree.nearest(ids[:100], points[:100], 10, relaxation)

    for name in ("_distances", "_distance_floors"):
        monkeypatch.setattr(
            vp_tree, name, partial(count_distances, getattr(vp_tree, name))
        )
    exact = search(1)
    relaxed = search(1.5)
    most_relaxed = search(4)
    assert (
        100 * 8_000 / 2 > distance_counts[0] > distance_counts[1] > distance_counts[2]
    )
    assert len(set(zip(*exact[:2])) & set(zip(*relaxed[:2]))) >= 950
    assert (exact[2] <= most_relaxed[2]).all() and (
        most_relaxed[2] <= 4 * exact[2]
    ).all()


@pytest.mark.parametrize(
    ("unit", "centre"), [(1, 0), (1, 2**40), (2.0**-530, 0), (2.0**500, 2**20)]
)
def test_search_is_exact_despite_matmul_rounding_and_overflow(unit, centre):
    grid = np.random.default_rng(3).integers(0, 7, (600, 5))
    points = (grid + centre) * float(unit)
    ids = np.arange(600)
    _, neighbour_ids, _ = VpTree.of(ids, points).nearest(ids[:40], points[:40], 10, 1)
    squared_distances = ((grid[:40, None] - grid) ** 2).sum(axis=2) + 1_000 * np.eye(
        40, 600
    )
    assert (
        neighbour_ids.tolist()
        == np.argsort(squared_distances, kind="stable")[:, :10].ravel().tolist()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [0, 1]), (1, [0, 1]), (2, [3, 5]), (None, [0, 1]), (3, [1, 1, 1])]
    rows += [(4, [1] * 40_000), (5, [2] * 40_000), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows))
    empty_df = make_df(spark, EMBEDDING_SCHEMA, [])
    assert collect_sorted_rows(nearest_neighbours(index := build_index(df), df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
        (4, 1, 5, 200.0),
        (5, 1, 4, 200.0),
    ]
    assert collect_sorted_rows(nearest_neighbours(index, empty_df)) == []
    assert collect_sorted_rows(nearest_neighbours(build_index(empty_df), df)) == []
