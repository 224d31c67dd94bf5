"""Test collision-counting nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loadstone.llm.jobs import nearest_embeddings
from loadstone.llm.neighbours import (
    CollisionSearchConfig,
    ProjectionIndex,
    find_nearest_neighbours,
)
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset
from tests.llm.corpus import stored, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(results, vectors: np.ndarray, query_ids) -> float:
    """Validate scores and ranks, and return recall@10. IDs are row indices into `vectors`."""
    hits = 0
    for query_id in query_ids:
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(exact_distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(exact_distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(data_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )


@pytest.mark.parametrize("length", [1, 3, 200])
def test_recall_across_blocks_with_duplicate_vectors(spark, length):
    vectors = (
        np.random.default_rng(length)
        .normal(1000, 50, (1500, length))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    actual_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        CollisionSearchConfig(block_rows=400, block_queries=30),
    )
    assert (
        validate_and_compute_recall(actual_df.collect(), vectors, range(0, 1500, 20))
        >= 0.95
    )


def test_computes_exact_distances_for_small_fraction_of_vectors():
    vectors = np.random.default_rng(7).normal(size=(8000, 64))
    index = ProjectionIndex(np.arange(8000), vectors, CollisionSearchConfig())
    assert np.mean(~np.isnan(index.distances(np.arange(20), vectors[:20], 10))) < 0.1


def test_handles_edge_case_rows(any_spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (4, [4, 4]),
        (5, [1, 0, 0]),
        (None, [1, 0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [1, math.nan]),
        (11, [-math.inf, 1]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(any_spark, rows, VECTOR_SCHEMA)
    )
    actual_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4)"), 3
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (1, 1, 2, 2),
            (1, 2, 3, 2),
            (1, 3, 4, 5),
            (2, 1, 1, 2),
            (2, 2, 1, 2),
            (2, 3, 3, 4),
        ]
    )
    assert (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 4")).count()
        == 4
    )
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
