"""Forecasts and Shapley contributions from boosted trees that are stored as a table.

The table has one row per tree: ``tree_id`` and ``nodes``, a list with the root first. A split sends
a row left if its feature is at most ``threshold``, or is missing and the split has
``missing_left``. Tree outputs are summed. If the table has a ``fold`` column it holds one model per
fold, and each row is scored by the trees of its own fold.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from packcast.functions.batched import to_arrow
from packcast.runtime import checkpointed
from packcast.sources.tables import NODES_TYPE

# About 100 MB. Larger models are broadcast in chunks of this size, one pass over the rows each.
MAX_BROADCAST_NODES = 2_000_000

# Up to this tree depth, Shapley values for large batches come from per-path lookup tables.
_MAX_TABLED_DEPTH = 8

_ERRORS_SCHEMA = "fold int, split_name string, tree_id bigint, squared double, n bigint"


class Tree(NamedTuple):
    """A tree's nodes as parallel arrays. ``feature`` is a column index, or -1 at a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left_pos: np.ndarray
    right_pos: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    def goes_left(self, node: int | np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values <= self.threshold[node]) | (
            np.isnan(values) & self.missing_left[node]
        )


def predict(
    rows: DataFrame, trees_df: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Add ``forecast``, which is null for a fold without trees. The rows are not shuffled."""
    scored_df = _sum_over_trees(
        rows, trees_df, None, _add_leaf_values, lambda _: 1, max_nodes
    )
    return scored_df.withColumn("forecast", F.col("sums")[0]).drop("sums")


def compute_shapley_values(
    rows: DataFrame,
    trees_df: DataFrame,
    features: Sequence[str],
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``contribution`` and ``base_value``.

    These are the exact path-dependent TreeSHAP values of Lundberg et al. (2018): the base value and
    a row's contributions sum to its forecast. Rows of a fold without trees are dropped.
    """
    scored_df = _sum_over_trees(
        rows, trees_df, features, _add_shapley_values, lambda n: n + 1, max_nodes
    )
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in features]
    base_value = get("sums", len(features))
    contributions = when(base_value.isNotNull(), F.slice("sums", 1, len(features)))
    per_feature = posexplode(contributions).alias("feature", "contribution")
    exploded_df = scored_df.select(
        *passthrough_cols, per_feature, base_value.alias("base_value")
    )
    return exploded_df.withColumn("feature", lit(list(features))[F.col("feature")])


def compute_error_curves(
    rows: DataFrame,
    trees_df: DataFrame,
    features: Sequence[str],
    label: str = "sold",
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return the ensemble's ``rmse`` after each ``tree_id``, per ``fold`` and ``split_name``.

    Unlabelled rows are ignored. Squared errors are pre-aggregated within each task, so the input
    rows are not shuffled.
    """
    inputs = (f"double(`{name}`) as x{i}" for i, name in enumerate(features))
    residual_df = rows.dropna(subset=label).withColumn(
        label, F.col(label).cast("double")
    )
    columns = ["fold", "split_name", label, *inputs]
    curves = []
    tree_sizes = sorted(
        trees_df.groupBy("tree_id").agg(F.sum(size("nodes"))).collect()
    ) or [(0, 0)]
    tree_ids, n_nodes = np.transpose(tree_sizes)
    for chunk_ids in np.split(
        tree_ids, np.flatnonzero(np.diff(n_nodes.cumsum() // max_nodes)) + 1
    ):
        chunk_df = trees_df.where(
            F.col("tree_id").between(*chunk_ids[[0, -1]].tolist())
        )
        forests = rows.sparkSession.sparkContext.broadcast(
            _collect_forests(chunk_df, list(features))
        )
        sse_df = residual_df.selectExpr(*columns).mapInArrow(
            partial(_sum_squared_errors, forests), _ERRORS_SCHEMA
        )
        rmse = sqrt(F.sum("squared") / F.sum("n")).alias("rmse")
        curves.append(
            checkpointed(sse_df.groupBy("fold", "split_name", "tree_id").agg(rmse))
        )
        forests.unpersist()
        if chunk_ids[-1] < tree_ids[-1]:
            residual = F.col(label) - coalesce("forecast", lit(0))
            residual_df = checkpointed(
                predict(residual_df, chunk_df, max_nodes).withColumn(label, residual)
            )
    return reduce(DataFrame.union, curves)


def create_forest_df(
    spark: SparkSession,
    forest: Sequence[Tree],
    drawn: Sequence[Sequence[int]],
    features: Sequence[str],
) -> DataFrame:
    """Convert trees to this module's table format, listing the ``features`` sampled for each."""
    schema = StructType.fromDDL(
        f"tree_id bigint, features array<string>, nodes {NODES_TYPE}"
    )
    all_nodes = Tree(*map(np.concatenate, zip(*forest)))
    is_leaf = all_nodes.feature < 0
    feature_idx, *split_fields = (
        pa.array(field, mask=is_leaf) for field in all_nodes[:-2]
    )
    names = pa.array(features).take(feature_idx)
    values = pa.array(all_nodes.leaf_value, mask=~is_leaf)
    nodes = pa.StructArray.from_arrays(
        [names, *split_fields, values, all_nodes.cover], Tree._fields
    )
    columns = [
        range(len(forest)),
        [sorted(features[i] for i in sampled) for sampled in drawn],
        pa.ListArray.from_arrays(
            np.cumsum([0, *(len(tree.cover) for tree in forest)]), nodes
        ),
    ]
    return spark.createDataFrame(pa.table(columns, schema.names), schema)


def _sum_over_trees(
    rows: DataFrame,
    trees_df: DataFrame,
    features: Sequence[str] | None,
    add_tree: Callable[[Tree, np.ndarray, np.ndarray], None],
    get_width: Callable[[int], int],
    max_nodes: int,
) -> DataFrame:
    """Add a ``sums`` array column that accumulates ``add_tree`` over the row's fold's trees."""
    nodes_df = trees_df.select(explode("nodes.feature").alias("feature"))
    nodes_per_feature = dict(nodes_df.groupBy("feature").count().collect())
    required = sorted(name for name in nodes_per_feature if name is not None)
    features = required if features is None else list(features)
    if missing := [
        name for name in required if name not in features or name not in rows.columns
    ]:
        raise ValueError(f"The model needs features that the input lacks: {missing}.")

    n_chunks = max(math.ceil(sum(nodes_per_feature.values()) / max_nodes), 1)
    fold = F.col("fold") if "fold" in trees_df.columns else lit(0)
    trees_df = trees_df.select(fold.alias("fold"), "tree_id", "nodes")
    for chunk in range(n_chunks):
        chunk_df = trees_df.where(
            pmod(xxhash64("fold", "tree_id"), lit(n_chunks)) == chunk
        )
        forests = rows.sparkSession.sparkContext.broadcast(
            _collect_forests(chunk_df, features)
        )
        sums = _forest_sums_column(
            forests, fold, features, add_tree, get_width(len(features))
        )
        if chunk:
            sums = zip_with("sums", sums, lambda a, b: coalesce(a + b, a, b))
        rows = rows.withColumn("sums", sums)
        if chunk < n_chunks - 1:
            rows = checkpointed(rows)
            forests.unpersist()
    return rows


def _forest_sums_column(
    forests: Broadcast,
    fold_col: Column,
    features: list[str],
    add_tree: Callable,
    width: int,
) -> Column:
    def sum_trees(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        folds = folds.to_numpy(zero_copy_only=False)
        inputs = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        inputs = inputs.reshape(len(columns), len(folds))
        result = np.full((len(folds), width), np.nan)
        for fold in forests.value.keys() & set(np.unique(folds).tolist()):
            mask = folds == fold
            fold_inputs = np.ascontiguousarray(inputs[:, mask])
            sums = np.zeros((width, mask.sum()))
            for tree in forests.value[fold].values():
                add_tree(Tree(*tree), fold_inputs, sums)
            result[mask] = sums.T
        return to_arrow(result, pa.list_(pa.float64()))

    inputs = (F.col(f"`{name}`").cast("double") for name in features)
    return arrow_udf(sum_trees, "array<double>")(fold_col, *inputs)


def _sum_squared_errors(
    forests: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds, splits, *numeric_cols = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        for fold, split_name in set(zip(folds.tolist(), splits)):
            mask = (folds == fold) & (splits == split_name)
            labels, *inputs = (column[mask] for column in numeric_cols)
            inputs = np.array(inputs)
            errors = -labels[None]
            records = []
            for tree_id, tree in forests.value.get(fold, {}).items():
                _add_leaf_values(Tree(*tree), inputs, errors)
                keys = {
                    "fold": np.int32(fold),
                    "split_name": split_name,
                    "tree_id": tree_id,
                }
                records.append(
                    keys | {"squared": np.square(errors).sum(), "n": len(labels)}
                )
            if records:
                yield pa.RecordBatch.from_pylist(records)


def _collect_forests(
    trees_df: DataFrame, features: list[str]
) -> dict[int, dict[int, tuple]]:
    table = trees_df.toArrow().sort_by("tree_id")
    node_lists = table["nodes"].combine_chunks()
    nodes = node_lists.flatten()
    feature_idx = pc.index_in(
        nodes.field("feature"), pa.array(features, pa.string())
    ).fill_null(-1)
    other_fields = (nodes.field(name) for name in Tree._fields[1:])
    fields = [
        feature_idx,
        *(field.fill_null(pa.scalar(0).cast(field.type)) for field in other_fields),
    ]
    offsets = np.cumsum(node_lists.value_lengths().to_numpy())
    per_tree = zip(
        *(np.split(field.to_numpy(zero_copy_only=False), offsets) for field in fields)
    )
    forests = defaultdict(dict)
    for key, tree in zip(table.select(["fold", "tree_id"]).to_pylist(), per_tree):
        forests[key["fold"]][key["tree_id"]] = tree
    return dict(forests)


def _add_leaf_values(tree: Tree, inputs: np.ndarray, sums: np.ndarray) -> None:
    node = np.zeros(inputs.shape[1], dtype=int)
    active_rows = np.flatnonzero(tree.feature[node] >= 0)
    while len(active_rows):
        current = node[active_rows]
        left = tree.goes_left(current, inputs[tree.feature[current], active_rows])
        node[active_rows] = np.where(
            left, tree.left_pos[current], tree.right_pos[current]
        )
        active_rows = active_rows[tree.feature[node[active_rows]] >= 0]
    sums[0] += tree.leaf_value[node]


def _add_shapley_values(tree: Tree, inputs: np.ndarray, sums: np.ndarray) -> None:
    """Add each feature's Shapley values to its row of ``sums``, and the base value to the last row.

    Conditioning on a feature scales a leaf's cover fraction by a ratio ``r``: 0 if the row leaves
    the path, else the inverse of the path's cover fraction at that feature's splits. The Shapley
    value is then the integral over ``t`` in 0..1 of the polynomial
    ``(r - 1) * product(1 + (other r - 1) * t)``, which Gauss-Legendre quadrature evaluates exactly
    with a few points in one tree traversal.
    """
    depth = _tree_depth(tree)
    is_leaf = tree.feature < 0
    points, weights = np.polynomial.legendre.leggauss(min(depth, len(inputs)) // 2 + 1)
    use_lookup = 0 < depth <= _MAX_TABLED_DEPTH and inputs.shape[1] > 2**depth
    add_contributions = _add_shapley_from_lookup if use_lookup else _add_by_walking
    add_contributions(tree, inputs, sums, (points[:, None] + 1) / 2, weights / 2)
    sums[-1] += tree.leaf_value[is_leaf] @ tree.cover[is_leaf] / tree.cover[0]


def _add_shapley_from_lookup(
    tree: Tree,
    inputs: np.ndarray,
    sums: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add Shapley values from lookup tables indexed by each row's decision pattern (Yang 2021).

    The integral is computed once per leaf and pattern. Bit ``n`` of a pattern is set if the row
    would go left at the path's split at depth ``n``.
    """
    patterns = np.arange(2 ** _tree_depth(tree))

    def visit(
        node: int, bit: int, decisions: np.ndarray, product: np.ndarray, path: dict
    ) -> None:
        feature, tables = tree.feature[node], []
        decisions = (
            decisions + tree.goes_left(node, inputs[feature]).view(np.uint8) * bit
        )
        prev_ratio, prev_factor, _ = path.get(feature, (1.0, 1.0, 0.0))
        product = product / prev_factor
        left = (patterns & bit) > 0
        for child, on_path in (
            (tree.left_pos[node], left),
            (tree.right_pos[node], ~left),
        ):
            ratio = prev_ratio * on_path * (tree.cover[node] / tree.cover[child])
            factor = 1 + (ratio - 1) * points
            child_path = {**path, feature: (ratio, factor, (ratio - 1) / factor)}
            if tree.feature[child] >= 0:
                visit(child, 2 * bit, decisions, product * factor, child_path)
            else:
                value = tree.leaf_value[child] * tree.cover[child] / tree.cover[0]
                coefs = np.array([coef for _, _, coef in child_path.values()])
                tables.append(weights @ (coefs * (product * factor * value)))
        if tables:
            indices = decisions.astype(np.intp)
            for path_feature, table in zip(child_path, sum(tables)):
                sums[path_feature] += table.take(indices, mode="wrap")

    visit(0, 1, np.zeros(inputs.shape[1], np.uint8), np.ones_like(points), {})


def _add_by_walking(
    tree: Tree,
    inputs: np.ndarray,
    sums: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> None:
    def visit(node: int, product: np.ndarray, path: dict) -> np.ndarray:
        feature = tree.feature[node]
        if feature < 0:
            return product * (tree.leaf_value[node] * tree.cover[node] / tree.cover[0])
        prev_ratio, prev_factor, prev_coef = path.get(feature, (1.0, 1.0, 0.0))
        product = product / prev_factor
        left = tree.goes_left(node, inputs[feature])
        total = 0.0
        for child, on_path in (
            (tree.left_pos[node], left),
            (tree.right_pos[node], ~left),
        ):
            ratio = prev_ratio * on_path * (tree.cover[node] / tree.cover[child])
            factor = 1 + (ratio - 1) * points
            coef = (ratio - 1) / factor
            subtree_sum = visit(
                child, product * factor, {**path, feature: (ratio, factor, coef)}
            )
            sums[feature] += weights @ (subtree_sum * (coef - prev_coef))
            total += subtree_sum
        return total

    visit(0, np.ones_like(points), {})


def _tree_depth(tree: Tree, node: int = 0) -> int:
    if tree.feature[node] < 0:
        return 0
    return 1 + max(
        _tree_depth(tree, tree.left_pos[node]), _tree_depth(tree, tree.right_pos[node])
    )
