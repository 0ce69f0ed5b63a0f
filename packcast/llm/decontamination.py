"""Detect benchmark passages in documents using spaced seeds, tolerating word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and
Li 2002). The masks form a lossless family (Kucherov, Noe and Roytberg 2005): wherever the
substitutions fall in a window, at least one mask avoids them all. Benchmark seeds are joined to
document seeds, and each hit is verified by comparing the surrounding words.

Only built-in Spark functions are used. The corpus is scanned, but only the hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from packcast.llm.selection import exclude_ids
from packcast.operators.skew import salted_join
from packcast.runtime import stored

# About 250 MB. A larger seed index is broadcast in chunks, at one corpus scan per chunk.
MAX_BROADCAST_SEEDS = 1_000_000

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and matching thresholds for overlap detection.

    An overlap is ``window`` aligned words, of which at most ``max_substitutions`` differ. An item
    shorter than the window must match in full, with at most one of those substitutions. An item
    shorter than the first mask, which has no zeros, is *short* and must match exactly.

    Items of any length are searched, but a short one may just be an everyday phrase. A short item
    is *common*, and not treated as contamination, if it occurs in more than ``max_rare_documents``
    documents and in more than ``max_rare_share`` of the corpus. Duplicate documents are counted
    separately, so deduplicate first.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    max_rare_documents: int = 10
    max_rare_share: float = 1e-4

    def __post_init__(self) -> None:
        if "0" in self.masks[0]:
            raise ValueError("The first mask must be solid.")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.positions
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask finds a window whose words {replaced} are replaced."
                )

    @property
    def positions(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return max(self.window - min(map(len, self.masks)), (self.window - 1) // 2)

    def substitutions(self, item_size: Column) -> Column:
        """Return the number of substitutions allowed for an item of ``item_size`` words."""
        return (
            when(item_size >= self.window, self.max_substitutions)
            .when(item_size >= len(self.masks[0]), min(self.max_substitutions, 1))
            .otherwise(0)
        )

    def piece_size(self, item_size: Column) -> Column:
        """Return the contiguous seed length for an item shorter than the window, otherwise null.

        The seed is the whole item. If a substitution is allowed, each half is a seed instead, since
        at least one half must match exactly.
        """
        size = floor(item_size / (self.substitutions(item_size) + 1))
        return when(item_size.between(1, self.window - 1), size)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``doc_start``, ``item_start`` and ``n_words``.
    Words are lower-cased runs of letters and digits, indexed from 0. Windows that overlap or are
    adjacent in both texts are merged into one row.

    Null and empty texts never match, rows with a null ``doc_id`` are skipped, and duplicate rows
    have no effect. The result is empty if either input is empty. Other columns are ignored. Texts
    of any length are searched in full, using about 50 bytes per word.
    """
    return _find_overlaps(docs, benchmark, seeds, max_broadcast_seeds).drop("is_short")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` for each input row.

    Common short items are not contamination and are counted separately in ``n_common_items``. The
    other counts are 0 for a clean document. Null, empty and duplicate inputs are matched as in
    :func:`find_benchmark_overlaps`.
    """
    match_stats = (
        _matched_items(docs, benchmark, seeds)
        .groupBy("doc_id")
        .agg(
            count_if(~col("is_common")).alias("n_items"),
            F.max(when(~col("is_common"), col("n_words"))).alias("longest"),
            count_if("is_common").alias("n_common_items"),
        )
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "longest is not null as contaminated",
            "coalesce(n_items, 0) as n_items",
            "coalesce(longest, 0) as longest_overlap",
            "coalesce(n_common_items, 0) as n_common_items",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags, preserving all columns."""
    contaminated = _matched_items(docs, benchmark, seeds).where("not is_common")
    return exclude_ids(docs, stored(contaminated.select("doc_id").distinct()))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, max_broadcast_seeds: int
) -> DataFrame:
    items = _hash_words(benchmark.select("item_id", "text").distinct(), "item_id")
    masks = [*seeds.positions, *_short_item_masks(items, seeds)]
    index = stored(_build_seed_index(items, seeds, masks))
    n_chunks = max(math.ceil(index.count() / max_broadcast_seeds), 1)
    chunk_id = pmod(xxhash64("item_id", "item_at", "around"), lit(n_chunks))
    hashed_docs = _hash_words(docs.where("doc_id is not null"), "doc_id")
    probes = _explode_seeds(hashed_docs, "doc_id", masks).drop("mask")
    hits = (
        probes.join(broadcast(index.where(chunk_id == i)), "seed")
        for i in range(n_chunks)
    )
    *earlier_chunks, last_chunk = (
        _verify_hits(chunk_hits, seeds) for chunk_hits in hits
    )
    # Materialise the earlier chunks; a single query plan would broadcast all chunks at once.
    return _merge_windows(
        reduce(DataFrame.union, map(stored, earlier_chunks), last_chunk)
    )


def _matched_items(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the longest overlap and an ``is_common`` flag for each ``doc_id`` and ``item``."""
    overlaps = _find_overlaps(docs, benchmark, seeds, MAX_BROADCAST_SEEDS)
    by_item = overlaps.groupBy("doc_id", struct("item_id", "is_short").alias("item"))
    matches = stored(by_item.agg(F.max("n_words").alias("n_words")))
    short_matches = matches.where("item.is_short")
    long_matches = matches.where("not item.is_short")
    long_matches = long_matches.withColumn("is_common", lit(False))
    if short_matches.isEmpty():
        return long_matches
    max_doc_frequency = max(
        seeds.max_rare_documents, seeds.max_rare_share * docs.count()
    )
    item_flags = short_matches.groupBy("item").agg(
        (count("*") > max_doc_frequency).alias("is_common")
    )
    return long_matches.unionByName(
        salted_join(short_matches, item_flags, ["item"], "doc_id")
    )


def _hash_words(df: DataFrame, id_col: str) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return df.select(
        id_col, transform(words, lambda word: xxhash64(word)).alias("words")
    )


def _short_item_masks(items: DataFrame, seeds: SpacedSeeds) -> list[range]:
    """Return contiguous masks for items shorter than the window.

    Only seed lengths that occur in the benchmark are included, to avoid unnecessary probes.
    """
    sizes = items.select(seeds.piece_size(F.size("words"))).dropna().distinct()
    return [range(size) for (size,) in sorted(sizes.collect())]


def _explode_seeds(
    hashed_df: DataFrame, id_col: str, masks: Sequence[Sequence[int]]
) -> DataFrame:
    """Return one row per word position ``at`` and ``mask``, with its ``seed`` and hashed ``words``.

    Spark's generated code passes the array along without copying it. Using ``posexplode_outer``
    stops Spark from inferring a filter that would tokenise every text a second time.
    """
    positions = hashed_df.selectExpr(
        id_col, "words", "posexplode_outer(words) as (at, word)"
    )
    word_exprs = (
        ", ".join(f"get(words, at + {offset})" for offset in offsets)
        for offsets in masks
    )
    hash_exprs = ", ".join(
        f"xxhash64({mask_id}, {args})" for mask_id, args in enumerate(word_exprs)
    )
    return positions.selectExpr(
        id_col, "words", "at", f"posexplode(array({hash_exprs})) as (mask, seed)"
    )


def _build_seed_index(
    items: DataFrame, seeds: SpacedSeeds, masks: Sequence[Sequence[int]]
) -> DataFrame:
    """Return the benchmark's seeds, each with a fixed-size array of context words in ``around``."""
    span = lit([offsets[-1] + 1 for offsets in masks])[col("mask")]
    piece_size = seeds.piece_size(F.size("words"))
    is_piece_mask = col("mask") >= len(seeds.masks)
    is_required = when(piece_size.isNull(), ~is_piece_mask).otherwise(
        is_piece_mask & (span == piece_size) & col("at").isin(lit(0), piece_size)
    )
    item_seeds = _explode_seeds(items, "item_id", masks).where(is_required)
    context_exprs = ", ".join(
        f"get(words, at + {offset})" for offset in range(-seeds.reach, seeds.window)
    )
    return item_seeds.where(col("at") + span <= F.size("words")).selectExpr(
        "seed",
        "item_id",
        "at as item_at",
        "size(words) as item_size",
        f"array({context_exprs}) as around",
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the windows around each hit that fit in both texts and meet the substitution limit."""
    max_lookback, window = seeds.reach, seeds.window
    bitmask_expr = " + ".join(
        f"if(get(words, at + {bit - max_lookback}) = around[{bit}], {1 << bit}L, 0L)"
        for bit in range(max_lookback + window)
    )
    compared = hits.selectExpr(
        "*",
        "size(words) as doc_size",
        f"least(item_size, {window}) as width",
        f"{bitmask_expr} as agreeing",
    ).drop("words", "around")
    windows = compared.withColumn("back", explode(sequence(lit(0), lit(max_lookback))))
    match_count_expr = f"bit_count(shiftright(agreeing, {max_lookback} - back) & (shiftleft(1L, width) - 1))"
    return (
        windows.where(
            expr(f"width - {match_count_expr}") <= seeds.substitutions(col("item_size"))
        )
        .where("at - back between 0 and doc_size - width")
        .where("item_at - back between 0 and item_size - width")
        .selectExpr(
            *("doc_id", "item_id", "at - item_at as shift"),
            *("at - back as first", "at - back + width as end"),
            f"item_size < {len(seeds.masks[0])} as is_short",
        )
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    alignment_keys = ("doc_id", "item_id", "is_short", "shift")
    window_spec = Window.partitionBy(*alignment_keys).orderBy("first", "end")
    has_gap = col("first") > lag("end").over(window_spec)
    runs = windows.distinct().withColumn("apart", has_gap)
    runs = runs.withColumn("run", count_if("apart").over(window_spec))
    merged = runs.groupBy(*alignment_keys, "run").agg(
        F.min("first").alias("doc_start"),
        (F.min("first") - col("shift")).alias("item_start"),
        (F.max("end") - F.min("first")).alias("n_words"),
    )
    return merged.drop("shift", "run")
