"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are linked by fingerprint, and only one of them is processed
   further.
2. LSH banding of SetSketch registers assigns similar documents to shared buckets.
3. Every bucket member is compared with the bucket's leader (its smallest ``doc_id``). This
   resolves a near-duplicate group of any size with a few comparisons per document.
4. Buckets that still span several connected components are compared pairwise in tiles of bounded
   size, so no candidate is lost and the list of pairs is never materialized.

Each comparison estimates the similarity from the registers by likelihood, then computes the exact
overlap of the full sets unless the estimate rules out a link.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    xxhash64,
)

from packcast.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from packcast.llm.selection import filter_by_ids, exclude_ids
from packcast.llm.set_sketch import SetSketch
from packcast.llm.texts import hash_ngrams, hash_words, per_text, split_words
from packcast.operators.ranking import add_running_total
from packcast.operators.skew import salted_join, with_group_totals
from packcast.runtime import stored

# Each document counts as at least this many shingles when sizing tiles.
_MIN_WEIGHT = 512

# An extra leader tile only costs one more copy of the leader, so these tiles are kept smaller.
_LEADER_TILES_PER_BLOCK = 8


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity criteria and search sizing for near-duplicate detection.

    Two documents are linked if their Jaccard similarity is at least ``threshold``. For a pair at
    the threshold, banding and estimation each have a false negative rate of at most ``miss_rate``.
    A tile holds about ``block_shingles`` shingles per side; this setting does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 250_000
    sketch: SetSketch = SetSketch()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text still produces one full shingle.
        n_pad = self.shingle_words - 1
        padded = np.zeros(len(words) + n_pad * len(texts), np.uint64)
        padded[np.arange(len(words)) + n_pad * text_indices] = hash_words(words)
        shingles = hash_ngrams(padded, self.shingle_words)
        n_words = np.bincount(text_indices, minlength=len(texts))
        starts = np.cumsum(n_words + n_pad) - (n_words + n_pad)
        ends = starts + np.maximum(n_words - n_pad, n_words > 0)
        return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]

    def _sign(self, texts: pa.Array) -> list[tuple]:
        sets = self.shingle_sets(texts)
        band_shape = self.sketch.band_shape(self.threshold, self.miss_rate)
        buckets = self.sketch.band_hashes(self.sketch.registers(sets), *band_shape)
        return list(zip(map(len, sets), map(xxhash.xxh3_128_digest, sets), buckets))

    def _expand(self, texts: pa.Array) -> list[tuple]:
        sets = self.shingle_sets(texts)
        return [
            (a.tobytes(), b.tobytes())
            for a, b in zip(sets, self.sketch.registers(sets))
        ]

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare the two sides of a tile, or all pairs of rows in a one-sided tile.

        Pairs already known to be connected are skipped, and only a spanning forest is returned.
        """
        sets = [
            np.frombuffer(value, np.uint64) for value in tile["shingles"].to_numpy()
        ]
        registers = np.frombuffer(b"".join(tile["registers"].to_numpy()), np.uint16)
        registers = registers.reshape(len(tile), -1)
        sizes = np.array(list(map(len, sets)))
        bitsets = _shared_element_bitsets(sets)
        threshold = Fraction(str(self.threshold))
        is_first_side = tile["first_side"].to_numpy()
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        is_pending = ~is_first_side | is_first_side.all()
        for row in np.flatnonzero(is_first_side):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[row]))
            estimate = self.sketch.compare(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(self.threshold, self.miss_rate)]
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            labels[np.isin(labels, labels[matches])] = labels[row]
        return pa.table(
            list(contract_to_stars(initial_labels, labels)), ["node", "parent"]
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and that document is marked ``kept``.

    A text shorter than one shingle produces a single shingle. Null, empty or blank texts have no
    shingles; they and rows with a null ``doc_id`` are never linked and are kept. Rows that share a
    ``doc_id`` are treated as one document, linked through any of its texts. Empty input produces
    empty output, and other columns are ignored. Texts are compared in full regardless of length,
    using 8 bytes per shingle in a tile.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    signature_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    signature = per_text(config._sign, signature_schema, col("text")).alias("signature")
    signatures = stored(
        docs.select("doc_id", signature).select("doc_id", "signature.*")
    )
    linkable = signatures.where("n_shingles > 0 and doc_id is not null")

    exact_duplicates = stored(
        _assign_leaders(linkable.select("doc_id", "fingerprint"), "fingerprint")
    )
    representatives = linkable.join(exact_duplicates, ["doc_id", "fingerprint"], "anti")
    followers = stored(_bucket_followers(representatives))
    shingles = stored(_load_candidate_shingles(docs, followers, config))

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(shingles, "doc_id").groupBy("tile_row", "tile_column")
        return tiles.applyInArrow(lambda tile: config._link_tile(tile), EDGE_SCHEMA)

    leader_components = connected_components(
        find_edges(_assign_leader_tiles(followers, config))
    )
    unresolved = stored(_find_unresolved_buckets(followers, leader_components))
    edges = leader_components.union(exact_duplicates.select("doc_id", "leader"))
    if not unresolved.isEmpty():
        edges = edges.union(find_edges(_assign_block_tiles(unresolved, config)))
    parents = connected_components(edges).withColumnRenamed("node", "doc_id")
    return signatures.join(parents, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("parent", "doc_id").alias("component_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` are deduplicated to one. Rows with a null ``doc_id`` or no words
    are never treated as near-duplicates.
    """
    groups = find_near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    affected_ids = stored(groups.where("not kept or `count` > 1"))
    min_hash_row = min_by(struct("*"), xxhash64("text")).alias("row")
    deduped = (
        filter_by_ids(docs, affected_ids.where("kept"))
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select("row.*")
    )
    return exclude_ids(docs, affected_ids).union(deduped)


def _assign_leaders(df: DataFrame, key: str) -> DataFrame:
    """Return rows that share ``key`` with a smaller ``doc_id``, with the smallest as ``leader``."""
    id_bounds = {"leader": F.min("doc_id"), "last": F.max("doc_id")}
    has_multiple_docs = col("leader") < col("last")
    members = with_group_totals(df, key, "doc_id", has_multiple_docs, **id_bounds)
    return members.where("doc_id > leader").drop("last")


def _bucket_followers(signatures: DataFrame) -> DataFrame:
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = signatures.select("doc_id", weight, explode("buckets").alias("bucket"))
    return _assign_leaders(members, "bucket")


def _load_candidate_shingles(
    docs: DataFrame, followers: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compute shingles and registers only for documents that share a bucket."""
    candidate_ids = followers.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    shingle_data = per_text(
        config._expand, "shingles binary, registers binary", col("text")
    )
    candidates = filter_by_ids(docs, stored(candidate_ids))
    return candidates.select("doc_id", shingle_data.alias("full")).select(
        "doc_id", "full.*"
    )


def _assign_leader_tiles(followers: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Split each leader's followers from all bands into bounded tiles that include the leader."""
    pairs = followers.groupBy("leader", "doc_id").agg(F.max("weight").alias("weight"))
    n_tiles = ceil(F.sum("weight") * _LEADER_TILES_PER_BLOCK / config.block_shingles)
    assignments = with_group_totals(
        stored(pairs), "leader", "doc_id", n_tiles=n_tiles
    ).selectExpr(
        "leader as tile_row",
        "pmod(xxhash64(doc_id), n_tiles) as tile_column",
        "stack(2, leader, true, doc_id, false) as (doc_id, first_side)",
    )
    return assignments.distinct().withColumn("component", col("doc_id"))


def _find_unresolved_buckets(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return the followers of buckets that span several components.

    ``stray`` flags followers outside their bucket's largest component.
    """
    labeled = followers.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.selectExpr(
        "bucket", "doc_id", "weight", "coalesce(parent, doc_id) as component"
    )
    component_sizes = labeled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        count("*").alias("n_components"),
        F.min("component").alias("anchor"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    unresolved = salted_join(
        labeled, bucket_stats.where("n_components > 1"), ["bucket"], "doc_id"
    )
    return unresolved.selectExpr(
        *labeled.columns, "anchor", "component != largest as stray"
    )


def _assign_block_tiles(unresolved: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Build two-block tiles that pair each ``stray`` row with all other followers in its bucket.

    Each document belongs to one block, colocated with documents it shares buckets with, so a pair
    is compared once no matter how many bands match. A document is only replicated to tiles whose
    other block contains one of its candidates.
    """
    docs = unresolved.groupBy("doc_id", "component").agg(
        F.min("anchor").alias("anchor"), F.max("weight").alias("weight")
    )
    cumulative = add_running_total(
        docs, col("weight"), "so_far", ["anchor", "component", "doc_id"]
    )
    blocks = cumulative.selectExpr(
        "doc_id", f"so_far div {config.block_shingles} as block"
    )
    with_blocks = stored(unresolved.drop("anchor", "weight").join(blocks, "doc_id"))
    # Encode block ids as bitmasks, 64 per row, until each document's bands are aggregated.
    block_bit = "shiftleft(1L, int(block % 64))"
    bucket_masks = with_blocks.groupBy("bucket", expr("block div 64 as word")).agg(
        expr(f"bit_or({block_bit}) as occupied"),
        expr(f"bit_or(if(stray, {block_bit}, 0)) as with_strays"),
    )
    bucket_masks = bucket_masks.selectExpr(
        "bucket",
        "word",
        "stack(2, true, occupied, false, with_strays) as (stray, bits)",
    )
    candidate_masks = salted_join(
        with_blocks, bucket_masks.where("bits != 0"), ["bucket", "stray"], "doc_id"
    )
    block_pairs = (
        candidate_masks.groupBy("doc_id", "component", "block", "word")
        .agg(bit_or("bits").alias("bits"))
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), at -> getbit(bits, at) = 1)) as at"
        )
        .withColumn("other", col("word") * 64 + col("at"))
    )
    return block_pairs.selectExpr(
        "least(block, other) as tile_row",
        "greatest(block, other) as tile_column",
        "doc_id",
        "block <= other as first_side",
        "component",
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _shared_element_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitset per set, with a bit for each element that occurs in at least two sets."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    bit_indices = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]].astype(np.uint64)
    bitsets = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (set_indices, bit_indices >> 6), np.uint64(1) << (bit_indices & 63)
    )
    return bitsets
