"""Tests for the multi-index and embedding deduplication against brute-force results."""

import math

import numpy as np
import pytest

from packcast.llm.components import spanning_edges
from packcast.llm.embedding_dedup import (
    SearchConfig,
    evaluate_link_recall,
    group_similar_vectors,
)
from packcast.llm.multi_index import MultiIndex, normalize_rows
from packcast.runtime import create_local_df, stored
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support import collect_sorted_rows


def _table(spark, rows, element_type="float"):
    return add_conflicting_columns(
        create_local_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def _generate_vector_clusters(cluster_sizes, noise):
    """Return noisy copies of random vectors and their adjacency matrix at cosine >= 0.95."""
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    vectors = (vectors + rng.normal(0, noise, vectors.shape)).astype(np.float32)
    vectors[-5:] = vectors[0]
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return vectors, (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def _get_actual_and_expected_link_counts(spark, vectors, search_config):
    """Return the link count of each vector from the index search and from brute force."""
    vectors = vectors.astype(np.float32)
    groups_df = group_similar_vectors(
        _table(spark, enumerate(vectors)), search=search_config
    )
    expected = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95).sum(
        axis=1
    ) - 1
    return np.array([row[1] for row in collect_sorted_rows(groups_df)]), expected


def test_cells_are_probed_in_distance_order():
    rng = np.random.default_rng(0)
    first_codebook = rng.normal(size=(5, 3))
    second_codebook = rng.normal(size=(4, 4))
    vectors = normalize_rows(rng.normal(size=(50, 7)))
    centroids = np.array([[*a, *b] for a in first_codebook for b in second_codebook])
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for n_probes in (1, 3, 20):
        probed_cells = MultiIndex(
            first_codebook, second_codebook, n_probes
        ).nearest_cells(vectors)
        assert np.array_equal(probed_cells, cells_by_distance[:, :n_probes])


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 0.1, 0.5, 1])
def test_spanning_edges_preserve_connected_components(density):
    rng = np.random.default_rng(0)
    for _ in range(20):
        rows, columns = np.split(rng.permutation(70), [rng.integers(1, 70)])
        adjacency = rng.random((len(rows), len(columns))) < density
        all_edges = [(int(rows[i]), int(columns[j])) for i, j in np.argwhere(adjacency)]
        reduced_edges = spanning_edges(rows, columns, adjacency).T.tolist()
        assert len(reduced_edges) < 70
        assert find_connected_components(
            range(70), reduced_edges
        ) == find_connected_components(range(70), all_edges)


def test_skewed_cell_has_exact_link_counts_with_small_tiles(spark):
    vectors, adjacency = _generate_vector_clusters(
        [150, 40, *[2] * 20, *[1] * 70], noise=0.22
    )
    components = find_connected_components(range(300), np.argwhere(adjacency).tolist())
    # An unreachable recall target forces every vector to probe every cell.
    search_config = SearchConfig(
        target_recall=1.1, cell_size=40, residents_per_tile=40, visitors_per_tile=100
    )
    groups_df = group_similar_vectors(
        _table(spark, enumerate(vectors)), search=search_config
    )
    assert collect_sorted_rows(groups_df) == [
        (n, adjacency[n].sum(), components[n], n == components[n]) for n in range(300)
    ]


def test_recall_near_threshold_meets_target(spark):
    vectors, adjacency = _generate_vector_clusters([4] * 1000, noise=0.21)
    embeddings_df = _table(spark, enumerate(vectors))
    search_config = SearchConfig(cell_size=30)
    groups_df = stored(group_similar_vectors(embeddings_df, search=search_config))
    actual = np.array([row[1] for row in collect_sorted_rows(groups_df)])
    expected = adjacency.sum(axis=1)
    assert (actual <= expected).all() and 0.97 * expected.sum() <= actual.sum()
    sample_totals = actual[::50].sum(), expected[::50].sum()
    assert evaluate_link_recall(embeddings_df, groups_df).first() == (
        80,
        *sample_totals,
        pytest.approx(sample_totals[0] / sample_totals[1]),
    )


def test_large_near_duplicate_cluster_keeps_recall_with_small_cells(spark):
    vectors, _ = _generate_vector_clusters([1500, *[1] * 1500], noise=0.1)
    actual, expected = _get_actual_and_expected_link_counts(
        spark, vectors, SearchConfig(cell_size=4)
    )
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.98


def test_observed_links_increase_probes_when_cluster_spans_many_cells(
    spark, monkeypatch
):
    vectors, _ = _generate_vector_clusters([1000, *[2] * 400], noise=0.1)
    fragmented_index = MultiIndex(*np.hsplit(normalize_rows(vectors[::60]), 2))
    assert (
        len(np.unique(fragmented_index.nearest_cells(normalize_rows(vectors[:1000]))))
        > 100
    )
    monkeypatch.setattr(MultiIndex, "fit", lambda *_: fragmented_index)
    actual, expected = _get_actual_and_expected_link_counts(
        spark, vectors, SearchConfig()
    )
    assert (actual <= expected).all()
    for rows in (slice(1000), slice(1000, -5)):
        assert actual[rows].sum() / expected[rows].sum() >= 0.98


def test_builds_separate_index_per_embedding_dimension(spark, monkeypatch):
    def fit_spy(sample, *args, original_fit=MultiIndex.fit):
        index_by_dim[sample.shape[1]] = original_fit(sample, *args)
        return index_by_dim[sample.shape[1]]

    index_by_dim, (full_vectors, _) = {}, _generate_vector_clusters(
        [3] * 400, noise=0.1
    )
    monkeypatch.setattr(MultiIndex, "fit", fit_spy)
    mixed_vectors = [
        vector for pair in zip(full_vectors, full_vectors[:, :24]) for vector in pair
    ]
    groups_df = group_similar_vectors(
        _table(spark, enumerate(mixed_vectors)), search=SearchConfig(cell_size=20)
    )
    link_counts = np.array([row[1] for row in collect_sorted_rows(groups_df)])
    for actual, vectors in (
        (link_counts[::2], full_vectors),
        (link_counts[1::2], full_vectors[:, :24]),
    ):
        expected = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95).sum(
            axis=1
        ) - 1
        assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
        assert (
            index_by_dim[vectors.shape[1]].n_probes
            < index_by_dim[vectors.shape[1]].n_cells / 2
        )


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = _table(
        spark, enumerate([[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0]])
    )
    for threshold, n_links in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        assert [
            row[1]
            for row in collect_sorted_rows(
                group_similar_vectors(embeddings_df, threshold)
            )
        ] == [n_links] * 2


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *[(1, [1e300, 0.0]), (2, [1e-300, 0.0]), (2, [1e-300, 0.0]), (3, [-1.0, 0.0])],
        *[(4, [1.0, 0.0, 0.0]), (5, [2.0, 0.1, 0.0]), (6, [1.0]), (None, [1.0, 0.0])],
        *enumerate(invalid_vectors * 2, 10),
    ]
    assert collect_sorted_rows(
        group_similar_vectors(_table(spark, rows, "double"))
    ) == [
        *[(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True)],
        *[(4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)],
        *((vec_id, 0, vec_id, True) for vec_id in [*range(10, 22), None]),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(_table(spark, [])).isEmpty()
