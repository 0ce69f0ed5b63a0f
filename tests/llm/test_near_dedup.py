"""Tests for SetSketch, connected components and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from packcast.llm import jobs
from packcast.llm.components import connected_components
from packcast.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from packcast.llm.set_sketch import SetSketch
from packcast.runtime import create_local_df
from packcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    get_shingles,
    find_connected_components,
)
from tests.support import collect_sorted_rows

SKETCH = SetSketch()


def _generate_hashes(seed, count):
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def _brute_force_dedup(texts, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    groups = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), groups[doc_id], doc_id == groups[doc_id])
        for doc_id in shingles
    )


@pytest.mark.parametrize("size", [2, 30, 5000])
def test_merged_registers_equal_union_registers(size):
    hashes = _generate_hashes(size, size)
    left, right, union, empty = SKETCH.registers(
        [hashes[::2], hashes[1:], hashes, hashes[:0]]
    )
    assert np.array_equal(SKETCH.merge(left, right), union) and not empty.any()
    assert np.array_equal(SKETCH.registers([hashes[::-1]])[0], union)


@pytest.mark.parametrize(
    ("shared", "own", "other"), [(17, 0, 3), (850, 75, 75), (100, 0, 400)]
)
def test_joint_estimate_is_unbiased_and_no_noisier_than_counting_equal_registers(
    shared, own, other
):
    true_jaccard = shared / (shared + own + other)
    trials = []
    for seed in range(200):
        hashes = _generate_hashes(seed, shared + own + other)
        left, right = SKETCH.registers([hashes[: shared + own], hashes[own:]])
        comparison = SKETCH.compare(
            left, shared + own, right[None], np.array([shared + other])
        )
        trials.append(
            [
                comparison.jaccard(),
                comparison.equal / 256,
                comparison.may_reach(0.85, 1e-6),
            ]
        )
    likelihood_estimates, count_estimates, is_candidate = np.array(trials)[:, :, 0].T
    assert likelihood_estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood_estimates.std() <= 1.01 * count_estimates.std()
    assert set(is_candidate) == {true_jaccard >= 0.85}


def test_uses_widest_lsh_bands_within_false_negative_rate():
    assert SKETCH.band_shape(0.85, 1e-6) == (36, 7)
    with pytest.raises(ValueError, match="more registers"):
        SKETCH.band_shape(0.01, 1e-6)


def test_connected_components_with_edges_split_across_tasks(spark):
    nodes = random.Random(0).sample(range(-40, 400), 60)
    edges = [
        *zip(nodes[:14], nodes[1:15]),
        *((nodes[20], leaf) for leaf in nodes[20:50]),
    ]
    edges = random.Random(1).sample(edges, len(edges)) * 2
    edges_df = create_local_df(spark, [*edges, (None, nodes[0])], "a bigint, b bigint")
    expected = [
        item
        for item in find_connected_components(nodes, edges).items()
        if item[0] != item[1]
    ]
    assert collect_sorted_rows(
        connected_components(edges_df, links_per_task=20)
    ) == sorted(expected)


def test_skewed_buckets_do_not_miss_duplicates(spark):
    """Group variants of one text with near-threshold similarity, in buckets far larger than a tile."""
    rng = random.Random(3)
    base_words = generate_words(1, 90)
    texts = list(EDGE_CASE_TEXTS * 2)
    for i in range(120):
        variant = list(base_words)
        for pos in rng.sample(range(0, 90, 6), rng.randint(2, 3)):
            variant[pos] = rng.choice(["x", "y", f"own{i}"])
        texts.append(" ".join(variant))
    chain_words = generate_words(2, 200)
    long_words = generate_words(3, 60_000)
    boundary_words = generate_words(4, 24)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:-5000]),
        " ".join(long_words[:30_000] + generate_words(5, 30_000)),
    ]
    # A pair exactly at the threshold (17 of 20 shingles), then pairs that differ in case, whitespace or a non-ASCII letter.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        "A  b\nc",
        "a b C",
        "É b",
        "é b",
    ]
    texts = dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))

    config = NearDedupConfig(0.85, block_shingles=8_000)
    expected = _brute_force_dedup(texts, 85)
    assert 60 < sum(is_kept for *_, is_kept in expected) < len(texts) - 20
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(create_docs_df(spark, texts.items()), config)
        )
        == expected
    )


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        jobs.group_near_duplicates(spark, small_dir)
    ) == _brute_force_dedup(texts, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 50))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (2, None),
        (3, None),
    ]
    deduped_df = drop_near_duplicates(create_docs_df(spark, rows))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        create_docs_df(spark, [rows[0], *rows[3:]])
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).isEmpty()
