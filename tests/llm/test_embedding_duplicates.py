"""Tests for product-quantised search against exact all-pairs cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.embedding_duplicates import find_similar_vectors, measure_recall
from tallyhouse.llm.product_quantiser import PqIndex
from tallyhouse.llm.tables import EMBEDDINGS
from tallyhouse.sources.tables import local_table
from tests.builders import collect_tuples
from tests.llm.corpus import (
    reference_connected_components,
    sort_nulls_first,
    with_conflicting_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_adjacency_matrix(vectors, labels):
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    return local_table(spark, rows, EMBEDDINGS.schema).coalesce(2)


def test_recall_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.025, originals.shape)])
    vectors = vectors.astype(np.float32)
    labels = np.arange(3000) % 3
    embeddings = table(spark, vectors, labels)
    result = find_similar_vectors(embeddings, sample_rows=1000)

    actual_degrees = np.array(sorted(collect_tuples(result, "vec_id", "n_links")))[:, 1]
    exact_degrees = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    assert 1000 < exact_degrees.sum() < 2500 and (actual_degrees <= exact_degrees).all()
    assert actual_degrees.sum() / exact_degrees.sum() >= 0.98
    assert (
        measure_recall(embeddings, result)
        == actual_degrees[::20].sum() / exact_degrees[::20].sum()
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_dense_clusters_and_duplicates_are_counted_exactly_across_blocks(spark):
    rng = np.random.default_rng(1)
    centre = normalize_vectors(rng.normal(size=(1, 20)))
    cluster = centre + rng.normal(size=(300, 20)) * rng.uniform(0.005, 0.05, (300, 1))
    vectors = np.vstack(
        [cluster, cluster[:40], 3 * cluster[:10], rng.normal(size=(300, 20))]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = rng.integers(0, 2, 650)
    result = find_similar_vectors(
        table(spark, vectors, labels), probe_deviations=99, block_rows=30
    )

    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = reference_connected_components(
        range(650), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(650)
    ]
    assert sorted(collect_tuples(result)) == expected


def test_pq_distances_are_within_quantisation_error_and_probes_skip_most_lists():
    unit_vectors = normalize_vectors(np.random.default_rng(2).normal(size=(2000, 32)))
    index = PqIndex.fit(
        RaggedArray.from_lengths(unit_vectors.ravel(), [32] * 2000), 10_000, 0.98, 3
    )
    list_ids, probes = index.route(unit_vectors)
    codes, errors = index.encode(unit_vectors, list_ids)
    exact = np.linalg.norm(unit_vectors[:, None] - unit_vectors[list_ids == 0], axis=2)
    approximate = index.distances(unit_vectors, 0, codes[list_ids == 0])
    assert (abs(approximate - exact) < errors[list_ids == 0] + 1e-4).all()
    assert probes.lengths.mean() < len(index.centroids) / 5


def test_handles_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -infinity]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0] + [0.0] * 30, 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 0.0], 1)] * 2 + [(30, [3e38, 1.0], 1), (None, [1e-40, 0.0], 1)]
    linked = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    embeddings = with_conflicting_columns(local_table(spark, rows, EMBEDDINGS.schema))
    assert sort_nulls_first(
        collect_tuples(find_similar_vectors(embeddings))
    ) == sort_nulls_first(singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(local_table(spark, [], EMBEDDINGS.schema)).isEmpty()
