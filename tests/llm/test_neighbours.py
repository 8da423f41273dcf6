"""Test vantage-point tree nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.neighbours import build_index, nearest_neighbours, compute_recall
from tillhouse.llm.vantage_tree import Points, NearestNeighbourSearch, build_tree
from tillhouse.session import create_local_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    def cosine_similarity(a, b) -> float:
        return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    rows = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        nearest = sorted(
            (-cosine_similarity(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        for rank, (neg_score, vec_id) in enumerate(nearest, start=1):
            rows.append((query_id, rank, vec_id, pytest.approx(-neg_score, abs=1e-12)))
    return rows


def test_factor_one_is_exact_and_higher_factor_prunes_more_within_error_bound():
    points = Points.of(np.arange(4000), np.random.default_rng(0).normal(size=(4000, 5)))
    order, radii = build_tree(points, leaf_rows=8)
    query_points = points.take(slice(0, 200))
    cosines = query_points.cosines(points)
    np.fill_diagonal(cosines, -np.inf)
    exact, approximate = (
        NearestNeighbourSearch(points.take(order), radii, query_points, 5, factor)
        for factor in (1, 3)
    )
    assert (exact.ids == np.argsort(-cosines, axis=1)[:, :5]).all()
    assert approximate.comparisons < exact.comparisons / 2 < cosines.size / 8
    assert (1 - approximate.scores <= 3**2 * (1 - exact.scores)).all()


def test_duplicate_high_dimensional_vectors_tie_regardless_of_tree_position():
    distinct_vectors = np.random.default_rng(2).normal(size=(7, 67))
    points = Points.of(np.arange(1400), distinct_vectors[np.arange(1400) % 7])
    order, radii = build_tree(points, leaf_rows=37)
    search = NearestNeighbourSearch(points.take(order), radii, points, 3, 1)
    assert search.ids.tolist() == [
        [n for n in range(query_id % 7, 35, 7) if n != query_id][:3]
        for query_id in range(1400)
    ]


def test_exact_search_across_shards_and_blocks_handles_ties_and_invalid_vectors(spark):
    random_vectors = (
        np.random.default_rng(1).normal(size=(200, 4)).astype(np.float32).tolist()
    )
    valid_vectors = dict(
        enumerate(
            [[1.0, 2.0, 3.0, 4.0]] * 100
            + random_vectors
            + [[1.0, 0.0], [0.0, 1.0], [1.0]]
        )
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [1.0, math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 400),
        (None, [1.0] * 4),
        (150, valid_vectors[150]),
        (151, [9.0] * 4),
    ]
    vectors = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    )
    actual = nearest_neighbours(
        build_index(vectors, shard_rows=64, leaf_rows=4), vectors, 3, 1, block_rows=100
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_neighbours(
        valid_vectors, valid_vectors, 3
    )
    assert compute_recall(
        actual.filter("rank = 1 and query_id < 300"), actual.filter("query_id < 300")
    ) == pytest.approx(1 / 3)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df, 5).isEmpty()


def test_recall_meets_threshold_on_sample(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = dict(
        queries.table(spark, sf_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    actual = queries.nearest_vectors(spark, sf_dir).collect()
    assert len(actual) == len(expected)
    assert sum(
        expected.get((row.query_id, row.vec_id)) == row.score for row in actual
    ) >= 0.9 * len(expected)
