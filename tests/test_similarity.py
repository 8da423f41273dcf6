"""Test similarity search against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_matches_sql
from tillhouse.operators.similarity import (
    is_valid_embedding,
    find_most_similar_earlier,
    find_nearest_entries,
    with_probe_cells,
)
from tillhouse.plans.retrieval import EXAMPLE_MIN_SCORE, EXAMPLE_QUOTAS, SCHEMA_QUOTAS
from tillhouse.queries.question_service_sql import EXAMPLE_CONTEXT, SCHEMA_CONTEXT
from tillhouse.session import create_local_dataframe
from tillhouse.sources.dataset import Dataset


def assert_finds_earlier_matches(matches, keys, vectors, share) -> None:
    """Assert no false positives and a top-1 recall of at least ``share``. ``keys`` must be ordered oldest first."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.tril(unit_vectors @ unit_vectors.T, -1)
    best_scores = scores.max(axis=1, initial=0)
    index_by_key = {key: index for index, key in enumerate(keys)}
    assert len({key for key, _, _ in matches}) == len(matches)
    for key, earlier_key, score in matches:
        assert score >= 0.9 and score == pytest.approx(
            scores[index_by_key[key], index_by_key[earlier_key]], abs=1e-9
        )
    assert sum(
        score > best_scores[index_by_key[key]] - 1e-6 for key, _, score in matches
    ) >= share * np.sum(best_scores >= 0.9)


def run_similarity_search(spark, vectors, **options):
    embeddings_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id int, embedding array<double>"
    )
    return find_most_similar_earlier(
        embeddings_df, "id", ["id"], 0.9, **options
    ).collect()


def test_valid_embedding_must_be_complete_finite_and_nonzero(spark):
    invalid = [
        None,
        [],
        [1],
        [1, 1, 1],
        [0, 0],
        [-0.0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    valid = [[0, 1], [-1, 0], [1e-40, 0], [3e38, -3e38]]
    embeddings_df = create_local_dataframe(
        spark, enumerate(valid + invalid), "id int, embedding array<float>"
    )
    assert sorted(
        row.id for row in embeddings_df.filter(is_valid_embedding(2)).collect()
    ) == list(range(len(valid)))


@pytest.mark.parametrize(
    ("quotas", "min_score", "sql"),
    [
        (SCHEMA_QUOTAS, -math.inf, SCHEMA_CONTEXT),
        (EXAMPLE_QUOTAS, EXAMPLE_MIN_SCORE, EXAMPLE_CONTEXT),
    ],
    ids=["schema", "examples"],
)
def test_nearest_entries_match_sql_when_index_is_too_large_to_broadcast(
    spark, datasets, quotas, min_score, sql
):
    dataset = Dataset(spark, datasets["odd"])
    questions_df, entries_df = (
        dataset.table(name).filter(is_valid_embedding(64))
        for name in ("bi_questions", "context_entries")
    )
    result_df = find_nearest_entries(
        questions_df, entries_df, "question_id", quotas, min_score, broadcast_entries=7
    )
    assert_matches_sql(result_df, datasets["odd"], sql)


def test_comparison_count_scales_near_linearly_with_rows_for_fixed_clusters(spark):
    def count_comparisons(row_count: int) -> int:
        rng = np.random.default_rng(0)
        centroids = rng.standard_normal((20, 64))
        vectors = centroids[
            rng.integers(20, size=row_count)
        ] + 0.7 * rng.standard_normal((row_count, 64))
        vectors[1::5] = vectors[::5] + 0.15 * rng.standard_normal((row_count // 5, 64))
        embeddings_df = spark.createDataFrame(
            pa.table({"id": np.arange(row_count), "embedding": list(vectors)})
        ).repartition(8)
        assigned_df = with_probe_cells(
            embeddings_df, "id", ["id"], min_score=0.9, recall=0.98, cell_size=256
        ).sort("id")
        cells = np.stack(assigned_df.select("_cells").toArrow()["_cells"].to_numpy())
        assert (cells[1::5] == cells[::5, :1]).any(axis=1).mean() >= 0.95
        return np.bincount(cells[:, 0], minlength=cells.max() + 1)[cells].sum()

    assert count_comparisons(50_000) < 14 * count_comparisons(5000)


def test_recall_stays_high_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1500, 64))
    vectors = np.vstack(
        [originals, originals + 0.45 * rng.standard_normal(originals.shape)]
    )
    assert_finds_earlier_matches(
        run_similarity_search(spark, vectors, recall=0.995, cell_size=64),
        range(3000),
        vectors,
        share=0.98,
    )


def test_finds_all_matches_in_dense_cluster_of_duplicates_and_near_duplicates(spark):
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(64)
    dense_cluster = [
        np.outer(rng.choice([1, 1, 0.3, 7], 500), centroid),
        centroid + 0.02 * rng.standard_normal((500, 64)),
    ]
    vectors = rng.permutation(
        np.vstack([*dense_cluster, rng.standard_normal((500, 64))])
    )
    assert_finds_earlier_matches(
        run_similarity_search(spark, vectors, recall=1, cell_size=32),
        range(1500),
        vectors,
        share=1,
    )
