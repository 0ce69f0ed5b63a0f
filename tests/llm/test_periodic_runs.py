"""Tests for periodic run detection against a brute-force search. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from packcast.llm import jobs
from packcast.llm.periodic_runs import (
    RepetitionRule,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from packcast.llm.suffixes import WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_runs_brute_force,
    create_docs_df,
    generate_words,
    remove_repeats,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def _find_runs(symbols, rule=RepetitionRule()):
    return list(map(tuple, rule.runs_in(np.array([*symbols, -1])).tolist()))


def _generate_nested_repeats(rng, depth):
    """Generate nested repeats over a small alphabet, randomly truncating each and appending noise."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in _generate_nested_repeats(rng, depth - 1)
    ]
    repeated = (unit * rng.randint(2, 9))[rng.randrange(len(unit)) :][:1500]
    return repeated + rng.choices(range(4), k=rng.randint(0, 2))


@pytest.mark.parametrize("size", [1, 2, 63, 64, 65, 500])
def test_range_successor_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    lower_bounds = rng.integers(0, 2 * size + 2, 300)
    ranges = np.sort(rng.integers(0, size + 1, (2, 300)), axis=0)
    expected = [
        min((value for value in values[start:end] if value >= bound), default=size)
        for start, end, bound in zip(*ranges, lower_bounds)
    ]
    assert WaveletTree(values).successor(ranges, lower_bounds).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=120), st.integers(1, 13), st.integers(3, 4))
def test_binary_sequences_match_brute_force_for_any_rule(
    symbols, min_words, min_repeats
):
    expected = find_runs_brute_force(symbols, min_words, min_repeats)
    assert _find_runs(symbols, RepetitionRule(min_words, min_repeats)) == expected


def test_nested_runs_match_brute_force():
    for seed in range(150):
        symbols = _generate_nested_repeats(random.Random(seed), 1 + seed % 4)
        assert _find_runs(symbols) == find_runs_brute_force(symbols), seed


@pytest.mark.parametrize("period", [1, 7, 8, 9, 15, 16, 17, 33])
def test_finds_min_length_run_at_every_offset_and_ignores_shorter_runs(period):
    length = max(24, 3 * period)
    for offset in range(33):
        symbols = [*range(100, 100 + offset), *(i % period for i in range(length))]
        assert (
            _find_runs(symbols) == [(offset, length, period)]
            and _find_runs(symbols[:-1]) == []
        )


def test_find_runs_matches_brute_force_without_shuffle(spark):
    short_repeat = " ".join(generate_words(1, 4) * 4)
    texts = [
        *EDGE_CASE_TEXTS,
        short_repeat,
        short_repeat,
        short_repeat,
        "Ha ha " * 12,
        "é é " * 30,
    ]
    texts += [
        " ".join(
            map("abcd".__getitem__, _generate_nested_repeats(random.Random(seed), 3))
        )
        for seed in range(40)
    ]
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    ).coalesce(2)
    runs_df = find_runs(docs_df)
    assert len(rows := runs_df.collect()) == len(
        texts
    ) + 2 and "Exchange" not in get_physical_plan(runs_df)
    for doc_id, n_words, runs, collapsed in rows:
        words = split_words(text := texts[-1 if doc_id is None else doc_id])
        assert (n_words, runs) == (len(words), find_runs_brute_force(words))
        assert split_words(collapsed) == remove_repeats(words, runs) and (
            runs or collapsed == text
        )


def test_handles_long_text_with_long_period(spark):
    prefix = generate_words(1, 150_000)
    unit = [*generate_words(2, 70_000), "end"]
    text = " ".join([*prefix, *unit * 3, *["x"] * 50_000])
    (row,) = find_runs(create_docs_df(spark, [(1, text)])).collect()
    assert row.runs == [(150_000, 210_003, 70_001), (360_003, 50_000, 1)]
    assert row.collapsed == " ".join([*prefix, *unit, "x"])


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    input_texts = [" Title\n\n" + "buy\tnow\n" * 15 + "\nThe end. ", None, "", "plain"]
    expected_texts = [" Title\n\nbuy\tnow\n\nThe end. ", *input_texts[1:]]
    docs_df, expected_df = (
        create_docs_df(spark, zip([1, 1, None, 3], texts)).withColumn(
            "n_chars", F.length("text")
        )
        for texts in (input_texts, expected_texts)
    )
    assert collect_sorted_rows(collapse_runs(docs_df)) == collect_sorted_rows(
        expected_df
    )
    assert collapse_runs(docs_df).dtypes == docs_df.dtypes
    assert (
        collapse_runs(docs_df.limit(0)).isEmpty()
        and find_runs(docs_df.limit(0)).isEmpty()
    )


def test_most_repeated_run_returns_first_on_tie(spark):
    texts = ["a b c " * 8 + "d e " * 12 + "f g h " * 12, "none"]
    runs_df = find_runs(create_docs_df(spark, enumerate(texts)))
    top_run_df = runs_df.select("doc_id", most_repeated_run(col("runs")))
    assert collect_sorted_rows(top_run_df) == [(0, (24, 24, 2)), (1, None)]


def test_job_processes_every_document(spark, small_dir):
    assert jobs.find_periodic_runs(spark, small_dir).where("n_words > 0").count() == 200


def test_rejects_rule_that_could_miss_runs():
    with pytest.raises(ValueError, match="three periods"):
        RepetitionRule(min_repeats=2)
