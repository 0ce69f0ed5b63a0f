"""Test Shapley values against a brute-force reference, along with tree model prediction."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from packcast.models import trees
from packcast.runtime import create_local_df
from packcast.sources.tables import NODES_TYPE, read_table
from tests.awkward_tables import generate_random_tree


def _coalition_value(nodes, row, coalition, node_idx=0):
    node = nodes[node_idx]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = node["left_pos"], node["right_pos"]
    if node["feature"] not in coalition:
        weighted_values = (
            nodes[child]["cover"] * _coalition_value(nodes, row, coalition, child)
            for child in children
        )
        return sum(weighted_values) / node["cover"]
    value = row[node["feature"]]
    is_missing = value is None or math.isnan(value)
    go_left = node["missing_left"] if is_missing else value <= node["threshold"]
    return _coalition_value(nodes, row, coalition, children[not go_left])


def _brute_force_shapley_value(forest, row, features, feature):
    other_features = [name for name in features if name != feature]
    return sum(
        (
            _coalition_value(nodes, row, {*subset, feature})
            - _coalition_value(nodes, row, subset)
        )
        / (len(features) * math.comb(len(other_features), size))
        for size in range(len(features))
        for subset in combinations(other_features, size)
        for nodes in forest
    )


@pytest.mark.parametrize("max_nodes", [10_000, 60])
def test_deep_trees_match_brute_force_with_and_without_chunking(spark, max_nodes):
    rng, features = random.Random(2), list("abcde")
    forest = [generate_random_tree(rng, depth, features) for depth in (0, 3, 8, 9)]
    samples = [
        dict(zip(features, rng.choices([None, 0.0, 2.0, 3.5, 9.0], k=5)))
        for _ in range(4)
    ]
    schema = "id int, " + ", ".join(f"{name} double" for name in features)
    features_df = create_local_df(
        spark, [(i, *row.values()) for i, row in enumerate(samples)], schema
    )
    model_df = create_local_df(
        spark, enumerate(forest), f"tree_id bigint, nodes {NODES_TYPE}"
    )

    shapley_rows = trees.compute_shapley_values(
        features_df, model_df, features, max_nodes
    ).collect()
    assert len(shapley_rows) == 20
    for row in shapley_rows:
        expected = _brute_force_shapley_value(
            forest, samples[row.id], features, row.feature
        )
        assert row.contribution == pytest.approx(expected, abs=1e-10)
        assert row.base_value == pytest.approx(
            sum(_coalition_value(nodes, {}, ()) for nodes in forest)
        )
    for row in trees.predict(features_df, model_df, max_nodes).collect():
        assert row.forecast == sum(
            _coalition_value(nodes, samples[row.id], features) for nodes in forest
        )


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_large_batch_uses_lookup_table_and_matches_traversal(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    features = list("abcd")
    n_nodes = 2 ** (depth + 1) - 1
    node_indices = np.arange(n_nodes)
    is_split = node_indices < n_nodes // 2
    cover = rng.integers(1, 50, n_nodes)
    for node in node_indices[is_split][::-1]:
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    tree = trees.Tree(
        np.where(is_split, rng.integers(0, 4, n_nodes), -1),
        *(
            rng.random(n_nodes),
            rng.random(n_nodes) < 0.5,
            2 * node_indices + 1,
            2 * node_indices + 2,
        ),
        *(rng.normal(size=n_nodes), cover),
    )
    inputs = np.where(rng.random((4, 300)) < 0.2, np.nan, rng.random((4, 300)))
    traversal_values, lookup_values = np.zeros((2, 5, 300))
    with monkeypatch.context() as patch:
        patch.setattr(trees, "_MAX_TABLED_DEPTH", 0)
        trees._add_shapley_values(tree, inputs, traversal_values)
    monkeypatch.setattr(trees, "_add_by_walking", None)
    trees._add_shapley_values(tree, inputs, lookup_values)
    np.testing.assert_allclose(lookup_values, traversal_values, atol=1e-12)

    named_tree = tree._replace(feature=[[*features, None][i] for i in tree.feature])
    nodes = [dict(zip(tree._fields, node)) for node in zip(*named_tree)]
    row = dict(zip(features, inputs[:, 0]))
    expected = [
        _brute_force_shapley_value([nodes], row, features, name) for name in features
    ]
    np.testing.assert_allclose(lookup_values[:4, 0], expected, atol=1e-10)


def test_predict_raises_on_missing_feature_column(spark, awkward_dir):
    features_df = read_table(spark, awkward_dir, "fold_features").drop("f_b")
    with pytest.raises(ValueError, match="f_b"):
        trees.predict(features_df, read_table(spark, awkward_dir, "model_trees"))
