"""Group embeddings whose cosine similarity reaches a threshold.

Identical vectors are deduplicated into one point with a count. Each point is indexed as a candidate
in one cell of an inverted multi-index and probes its nearest cells as a query. Queries are compared
with candidates exactly, in tiles of bounded size, so a skewed cell is split across many tasks. Each
tile outputs link counts and a spanning forest instead of individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    try_divide,
)

from packcast.functions.batched import to_arrow
from packcast.llm.components import (
    contract_to_stars,
    connected_components,
    spanning_edges,
)
from packcast.llm.multi_index import (
    MultiIndex,
    first_collision_steps,
    normalize_rows,
    probe_mask,
)
from packcast.operators.skew import salted_join
from packcast.runtime import broadcast_if_small, stored

_MIN_SAMPLES_PER_CODEWORD = 8
_QUERIES_PER_MATMUL = 256
_MATCH_SCHEMA = "point bigint, node bigint, parent bigint, n_links bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate nearest-neighbour search.

    The codebooks are trained on at most ``sample_size`` distinct vectors, sampled by hash; all
    vectors are then indexed, about ``cell_size`` per cell. The probe count is increased until it
    reaches ``target_recall`` both on random pairs right at the threshold and on the true links
    between ``n_queries`` vectors and the whole table. ``residents_per_tile`` and
    ``visitors_per_tile`` set the candidates and queries per tile and do not affect the result.
    """

    target_recall: float = 0.98
    cell_size: int = 256
    sample_size: int = 20_000
    residents_per_tile: int = 1_024
    visitors_per_tile: int = 16_384
    seed: int = 7
    n_queries: int = 2_000


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    A link is a pair found by the index whose cosine similarity, in double precision, is at least
    ``threshold``. ``n_links`` counts a row's direct links, ``component_id`` is the smallest
    ``vec_id`` in its connected component, and ``kept`` is true for that vector.

    A row has no links if its ``vec_id`` is null, or if its ``embedding`` is null, empty, all zeros
    or has a null or non-finite element. Only vectors of the same dimension are linked, and each
    dimension has its own index. Rows with a duplicate ``vec_id`` each count as a vector and share
    one component. Empty input gives empty output, and other columns are ignored. Memory use per
    tile and for the training sample grows with the dimension; :class:`SearchConfig` sizes both.
    """
    rows = _with_digest(vectors)
    points = stored(_build_points(rows))
    indexed = stored(
        points.withColumn("cells", _assign_cells(points, threshold, search))
    )
    candidates = indexed.withColumn("cell", col("cells")[0])
    queries = indexed.withColumn("cell", explode("cells"))
    queries = queries.withColumn("cells", F.slice("cells", 1, 1))
    tiles = _group_into_tiles(candidates, queries, search)
    matches = stored(
        tiles.applyInArrow(lambda tile: _link_tile(tile, threshold), _MATCH_SCHEMA)
    )

    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    point_stats = points.join(link_counts, "point", "left").selectExpr(
        "digest", "vec_id as first_copy", "coalesce(n_links, 0) + copies - 1 as n_links"
    )
    members = stored(
        salted_join(rows.drop("embedding"), point_stats, ["digest"], "vec_id", "left")
    )
    edges = matches.select("node", "parent").union(
        members.select("vec_id", "first_copy")
    )
    parents = connected_components(edges).withColumnRenamed("node", "vec_id")
    return members.join(parents, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(parent, vec_id) as component_id",
        "parent is null as kept",
    )


def evaluate_link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    threshold: float = 0.95,
    query_stride: int = 50,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Measure the link recall of ``groups`` against a brute-force search.

    Returns one row with ``n_queries``, the ``found`` and ``exact`` link counts, and ``recall``.
    The queries are the vectors whose id is divisible by ``query_stride``. They are compared with
    all rows, block by block. Recall is null if they have no links.
    """
    rows = (
        _with_digest(vectors)
        .dropna(subset="digest")
        .withColumn("cell", size("embedding"))
    )
    tiles = _group_into_tiles(
        rows, rows.where(col("vec_id") % query_stride == 0), search
    )

    def count_links(tile: pa.Table) -> pa.Table:
        candidates, queries = _split_tile(tile)
        counts = np.zeros(len(queries), np.int64)
        for query_slice, link_mask in _iter_similarity_masks(
            candidates, queries, threshold
        ):
            counts[query_slice] = link_mask.sum(axis=1)
        return pa.table({"vec_id": queries["vec_id"], "close": counts})

    tile_counts = tiles.applyInArrow(count_links, "vec_id bigint, close bigint")
    exact_counts = tile_counts.groupBy("vec_id").agg(
        (F.sum("close") - 1).alias("exact")
    )
    return exact_counts.join(groups, "vec_id").agg(
        F.count("*").alias("n_queries"),
        F.sum("n_links").alias("found"),
        F.sum("exact").alias("exact"),
        try_divide(F.sum("n_links"), F.sum(exact_counts["exact"])).alias("recall"),
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and its 128-bit ``digest`` (null for invalid rows)."""
    is_valid = (
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    digest = "array(xxhash64(1, embedding), xxhash64(2, embedding))"
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.selectExpr(
        "vec_id", "embedding", f"if({is_valid}, {digest}, null) as digest"
    )


def _build_points(rows: DataFrame) -> DataFrame:
    grouped = rows.dropna(subset="digest").groupBy("digest", "embedding")
    points = grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    return points.withColumn("point", monotonically_increasing_id())


def _assign_cells(points: DataFrame, threshold: float, search: SearchConfig) -> Column:
    """Return a column of each point's nearest cells in the index for its dimension.

    Cell ids are unique across indexes. A dimension with at most ``cell_size`` points uses a single
    cell and needs no fitted index.
    """
    dim_col = size("embedding")
    indexes = {}
    n_cells = 0
    dim_counts = points.groupBy(dim_col).count().where(col("count") > search.cell_size)
    for dim, count in sorted(dim_counts.collect()):
        index = _fit_index(points.where(dim_col == dim), count, threshold, search)
        indexes[dim], n_cells = (index, n_cells), n_cells + index.n_cells

    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        chunks = []
        for dim, count in zip(*np.unique(dims, return_counts=True)):
            cells = np.full((count, 1), -dim)
            if dim in indexes:
                (index, offset), subset = indexes[dim], embeddings.filter(dims == dim)
                cells = offset + index.nearest_cells(normalize_rows(_to_matrix(subset)))
            chunks.append(to_arrow(cells, pa.list_(pa.int32())))
        return pa.concat_arrays(chunks).take(dims.argsort(kind="stable").argsort())

    return arrow_udf(nearest_cells, "array<int>")("embedding")


def _fit_index(
    points: DataFrame, n_points: int, threshold: float, search: SearchConfig
) -> MultiIndex:
    sample_df = points.orderBy("digest").limit(search.sample_size)
    sample = normalize_rows(
        _to_matrix(sample_df.select("embedding").toArrow()["embedding"])
    )
    target_codewords = math.sqrt(n_points / search.cell_size)
    n_codewords = math.ceil(
        min(target_codewords, len(sample) / _MIN_SAMPLES_PER_CODEWORD)
    )
    index = MultiIndex.fit(
        sample, n_codewords, threshold, search.target_recall, search.seed
    )
    return _calibrate_probes(index, points, threshold, search)


def _calibrate_probes(
    index: MultiIndex, points: DataFrame, threshold: float, search: SearchConfig
) -> MultiIndex:
    """Return the index with enough probes to reach the target recall on true links.

    Queries are sampled by hash, weighted by duplicate count. They are bucketed by the order of
    magnitude of their link count and every bucket must meet the target, so that a large cluster
    cannot mask poor recall on small ones.
    """
    priority = F.abs(col("digest")[1].cast("double")) / col("copies")
    queries = points.orderBy(priority, "digest").limit(search.n_queries).toArrow()
    while index.n_probes < index.n_cells:
        trial_index = replace(index, n_probes=min(4 * index.n_probes, index.n_cells))
        cum_links = _count_links_by_step(
            trial_index, points, queries, threshold
        ).cumsum(axis=1)
        cum_links = cum_links[cum_links[:, -1] > 0]
        buckets = np.log10(cum_links[:, -1]).astype(int)
        meets_target = np.ones(trial_index.n_probes, bool)
        for bucket in np.unique(buckets):
            bucket_links = cum_links[buckets == bucket].sum(axis=0)
            meets_target &= bucket_links[:-1] >= search.target_recall * bucket_links[-1]
        if meets_target.any():
            return replace(
                index, n_probes=max(index.n_probes, int(meets_target.argmax()) + 1)
            )
        index = trial_index
    return index


def _count_links_by_step(
    index: MultiIndex, points: DataFrame, queries: pa.Table, threshold: float
) -> np.ndarray:
    """Count each query's links to all other points, by the probe step that first finds them.

    The last column counts the links that the index misses.
    """
    query_vectors = normalize_rows(_to_matrix(queries["embedding"]))
    query_cells = index.nearest_cells(query_vectors)
    shape = (len(query_vectors), index.n_probes + 1)
    query_points, query_copies = (
        queries[name].to_numpy() for name in ("point", "copies")
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for block in pa.table(batch).to_batches(_QUERIES_PER_MATMUL):
                vectors = normalize_rows(_to_matrix(block["embedding"]))
                link_mask = query_vectors @ vectors.T >= threshold
                link_mask &= query_points[:, None] != block["point"].to_numpy()
                query_idx, match_idx = (
                    np.flatnonzero(link_mask.any(axis=axis)) for axis in (1, 0)
                )
                steps = first_collision_steps(
                    query_cells[query_idx], index.nearest_cells(vectors[match_idx])
                )
                i, j = np.nonzero(link_mask[np.ix_(query_idx, match_idx)])
                n_links = (
                    query_copies[query_idx[i]]
                    * block["copies"].to_numpy()[match_idx[j]]
                )
                np.add.at(counts, (query_idx[i], steps[i, j]), n_links)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "n_links": counts[counts > 0]}
        )

    partial_counts = points.select("point", "copies", "embedding").mapInArrow(
        count_links, "slot bigint, n_links bigint"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("n_links").alias("n_links")).toArrow()
    )
    link_counts = np.zeros(shape, np.int64)
    link_counts.flat[totals["slot"].to_numpy()] = totals["n_links"].to_numpy()
    return link_counts


def _group_into_tiles(candidates: DataFrame, queries: DataFrame, search: SearchConfig):
    """Group rows so that each query-candidate pair in a ``cell`` lands in exactly one tile."""
    rows = candidates.withColumn("resident", lit(True)).unionByName(
        queries.withColumn("resident", lit(False))
    )
    grid_sizes = rows.groupBy("cell").agg(
        ceil(count_if("resident") / search.residents_per_tile).alias("n_columns"),
        ceil(count_if(~col("resident")) / search.visitors_per_tile).alias("n_rows"),
    )
    skewed_cells = broadcast_if_small(grid_sizes.where("n_rows * n_columns > 1"))
    rows = rows.join(skewed_cells, "cell", "left").fillna(1, ["n_rows", "n_columns"])
    column = "pmod(digest[0], n_columns)"
    row_start = "pmod(digest[0], n_rows) * n_columns"
    column_tiles = f"sequence({column}, n_rows * n_columns - 1, n_columns)"
    row_tiles = f"sequence({row_start}, {row_start} + n_columns - 1)"
    tiled = rows.withColumn(
        "tile", expr(f"explode(if(resident, {column_tiles}, {row_tiles}))")
    )
    return tiled.drop("digest", "n_rows", "n_columns").groupBy("cell", "tile")


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked point in a tile with its link count and its tile-local component root.

    Counts and spanning edges are computed directly on the adjacency matrix. In a large cluster of
    near-duplicates almost all pairs are links, and materialising them would cost many times more
    than finding them.
    """
    candidates, queries = _split_tile(tile)
    rows = pa.concat_tables([candidates, queries])
    points, ids, copies = (
        rows[name].to_numpy() for name in ("point", "vec_id", "copies")
    )
    counts = np.zeros(len(rows), np.int64)
    forest = [np.empty((2, 0), np.int64)]
    primary_cells = pc.list_element(rows["cells"], 0).to_numpy()
    for query_slice, link_mask in _iter_similarity_masks(
        candidates, queries, threshold
    ):
        query_idx, match_idx = (
            np.flatnonzero(link_mask.any(axis=axis)) for axis in (1, 0)
        )
        if not len(query_idx):
            continue
        link_mask = link_mask[query_idx].take(match_idx, axis=1)
        query_idx += len(candidates) + query_slice.start
        # Points that probe each other's cells are compared twice. Count the pair only when the
        # query has the lower point id.
        is_mutual = probe_mask(
            _to_matrix(candidates["cells"])[match_idx], primary_cells[query_idx]
        )
        link_mask &= ~is_mutual | (points[query_idx, None] < points[match_idx])
        counts[query_idx] += np.einsum("gh,h->g", link_mask, copies[match_idx])
        counts[match_idx] += np.einsum("gh,g->h", link_mask, copies[query_idx])
        forest.append(spanning_edges(query_idx, match_idx, link_mask))
    roots = np.arange(len(rows))
    children, parents = contract_to_stars(*np.hstack(forest))
    roots[children] = parents
    matches = pa.table(
        {"point": points, "node": ids, "parent": ids[roots], "n_links": counts}
    )
    return matches.filter(counts > 0)


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["resident"]), tile.filter(pc.invert(tile["resident"]))


def _iter_similarity_masks(
    candidates: pa.Table, queries: pa.Table, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and a mask of the candidates that reach ``threshold``."""
    if len(candidates) and len(queries):
        candidate_vectors = normalize_rows(_to_matrix(candidates["embedding"]))
        query_vectors = _to_matrix(queries["embedding"])
        for start in range(0, len(query_vectors), _QUERIES_PER_MATMUL):
            query_slice = slice(start, start + _QUERIES_PER_MATMUL)
            yield query_slice, normalize_rows(
                query_vectors[query_slice]
            ) @ candidate_vectors.T >= threshold


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
