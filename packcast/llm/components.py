"""Connected components of a graph stored as an edge list.

Each task first contracts a bounded number of edges locally. The resulting partial components are
merged by the large-star and small-star steps of Kiveris et al. (2014), which need only a
logarithmic number of iterations even for a long chain. Edges of high-degree nodes are salted to
avoid skew, and the result of every iteration is materialised.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from packcast.operators.skew import with_group_totals
from packcast.runtime import stored

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``parent``.

    ``edge_list`` has two id columns and is evaluated once. Edge direction, duplicates, self-loops
    and edges with a null endpoint are ignored. The smallest node of a component has no output row.
    """
    edges = stored(_orient_edges(edge_list))
    while True:
        n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
        edges = stored(
            edges.coalesce(n_tasks).mapInArrow(
                _make_contractor(links_per_task), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = stored(_small_star(_large_star(edges)))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[roots] != nodes
    return nodes[has_parent], nodes[roots[has_parent]]


def spanning_edges(
    rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return a small edge list, of shape (2, n), with the same components as ``adjacency``.

    Each node first selects one of its edges, as in a step of Boruvka's algorithm. In a dense matrix
    this leaves very few edges between components, and only those need to be enumerated.
    """
    n_rows = len(rows)
    nodes = np.concatenate([rows, columns])
    neighbors = np.concatenate(
        [n_rows + adjacency.argmax(axis=1), adjacency.argmax(axis=0)]
    )
    has_edge = np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])
    children, parents = contract_to_stars(np.flatnonzero(has_edge), neighbors[has_edge])
    roots = np.arange(len(nodes), dtype=np.int32)
    roots[children] = parents
    cross_edges = np.flatnonzero(adjacency & (roots[:n_rows, None] != roots[n_rows:]))
    root_edges = contract_to_stars(
        roots[cross_edges // len(columns)], roots[n_rows + cross_edges % len(columns)]
    )
    return nodes[np.hstack([[children, parents], root_edges])]


def _make_contractor(chunk_size: int):
    def contract_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(contract_to_stars(*np.hstack(buffer))), ["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            endpoints = np.array([column.to_numpy() for column in batch.columns])
            for chunk in np.hsplit(
                endpoints, range(chunk_size, len(batch), chunk_size)
            ):
                buffer.append(chunk)
                n_buffered += chunk.shape[1]
                if n_buffered >= chunk_size:
                    yield contract_buffer(buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield contract_buffer(buffer)

    return contract_partition


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    endpoints = [col(name).cast("long") for name in ("one", "other")]
    edges = edge_list.toDF("one", "other").where(endpoints[0] != endpoints[1])
    return edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) as (node, neighbor)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("neighbor").alias("lowest"))
    return degrees.where("lowest < node and degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_node = F.min(least("node", "neighbor"))
    with_min = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbor", lowest=min_node
    )
    return with_min.where("neighbor > node").selectExpr(
        "neighbor as node", "lowest as parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest of those parents."""
    with_min = with_group_totals(edges, "node", "parent", lowest=F.min("parent"))
    reparented = with_min.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    )
    return reparented.distinct()
