"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.graphs import reference_connected_components
from tests.llm.texts import with_conflicting_columns
from tripyard.llm import embeddings, queries
from tripyard.llm.embeddings import (
    Quantised,
    find_near_duplicate_vectors,
    find_candidate_pairs,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimension: int, count: int) -> np.ndarray:
    """Generate five clusters of vectors with varied norms and many cosine similarities near 0.95."""
    rng = np.random.default_rng(dimension)
    centroids = rng.standard_t(3, (5, dimension))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(0, 0.23 / math.sqrt(dimension), (count, dimension))
    return (centroids[rng.integers(5, size=count)] + noise) * rng.lognormal(
        0, 3, (count, 1)
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_respect_error_bound(
    dimension, monkeypatch
):
    monkeypatch.setattr(embeddings, "_PRODUCTS_SIDE", 128)
    vectors = make_clustered_vectors(dimension, 400)
    similarities = cosine_similarity_matrix(vectors)
    quantised = Quantised.of(vectors)
    pair_counts = np.zeros_like(similarities)
    for left_indices, right_indices in find_candidate_pairs(quantised, quantised, 0.95):
        pair_counts[left_indices, right_indices] += 1
    assert (pair_counts[np.triu(similarities >= 0.95, 1)] == 1).all() and not np.tril(
        pair_counts
    ).any()
    assert similarities[pair_counts > 0].min() > 0.95 - 5 * quantised.errors.max()


def test_link_counts_and_clusters_match_brute_force(spark):
    vectors = make_clustered_vectors(16, 200)
    vectors = np.concatenate((vectors, vectors[:20], np.tile(vectors[0], (100, 1))))
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = with_conflicting_columns(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        "id",
        "vector",
        "kept",
    )
    result_df = find_near_duplicate_vectors(vectors_df, block_bytes=500)
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), root, root == n) for n, root in components.items()
    ]


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1e300, 0]), (21, [3, 4]), (22, [0, 1e-300]), (23, [3, -4.0000001])],
        *[(30, [1, 0, 0]), (30, [1, 0, 0]), (None, [1, 0, 0])],
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA), threshold=0.6)
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False), (23, 0, 23, True)],
        *[(30, 1, 30, True)] * 2,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_embedding_dedup_query_returns_link_count_for_every_vector(spark, data_dir):
    sf_dir = data_dir("0.001")
    ids, vectors = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{sf_dir}/embeddings.parquet").drop("label")
        )
    )
    link_counts = (cosine_similarity_matrix(np.array(vectors)) >= 0.95).sum(axis=1) - 1
    assert collect_sorted_rows(
        queries.embedding_dedup(spark, sf_dir), "vec_id", "n_links"
    ) == [*zip(ids, link_counts)]
