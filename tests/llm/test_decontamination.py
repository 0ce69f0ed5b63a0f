"""Tests for spaced-seed decontamination against a brute-force search. All texts are synthetic."""

import random
import re
from itertools import combinations

import pytest

from packcast.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from packcast.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def _create_benchmark_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def _find_overlaps(text, item):
    """Return ``(doc_start, item_start, n_words)`` for each run of matching windows."""
    doc, item = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    runs = []
    for shift in range(-len(item), len(doc)) if window_size else ():
        for pos in range(
            max(shift, 0), min(len(doc), len(item) + shift) - window_size + 1
        ):
            if (
                sum(doc[pos + k] != item[pos - shift + k] for k in range(window_size))
                <= max_mismatches
            ):
                extends_run = runs and runs[-1][0] == shift and pos <= runs[-1][2]
                runs.append(
                    (shift, runs.pop()[1] if extends_run else pos, pos + window_size)
                )
    return [(start, start - shift, end - start) for shift, start, end in runs]


def test_window_matches_with_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    ]
    benchmark_df = _create_benchmark_df(spark, [(7, " ".join(item))])
    flags_df = flag_contaminated(create_docs_df(spark, enumerate(texts)), benchmark_df)
    expected = [
        (True, 1, 13, 0) if len(positions) == 2 else (False, 0, 0, 0)
        for positions in substitutions
    ]
    assert [row[1:] for row in collect_sorted_rows(flags_df)] == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(flags_df))


def test_short_items_match_exactly_or_with_one_substitution_from_seven_words(spark):
    items = {size: [f"w{size}n{i}" for i in range(size)] for size in range(1, 13)}
    texts, expected = [], []
    for size, item in items.items():
        for positions in (
            combo for n in range(3) for combo in combinations(range(size), n)
        ):
            prefix = generate_words(1, len(texts) % 3)
            suffix = generate_words(2, len(texts) % 2)
            if len(positions) <= (size >= 7):
                expected.append((len(texts), size, len(prefix), 0, size))
            variant = ["x" if i in positions else word for i, word in enumerate(item)]
            texts.append(" ".join(prefix + variant + suffix))
    benchmark_df = _create_benchmark_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(
                create_docs_df(spark, enumerate(texts)), benchmark_df
            )
        )
        == expected
    )


def test_overlaps_match_brute_force_with_chunked_benchmark(spark):
    rng = random.Random(2)
    items = [
        *(" ".join(generate_words(n, n)) for n in (6, 7, 12, 14, 30, 60)),
        "la " * 20,
        None,
        "",
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 15]
    for i in range(80):
        words = rng.choice(items[:6]).split()[rng.choice([0, 0, 1, 9]) :]
        words = [
            "x" if rng.random() < 0.12 else rng.choice([w, f"{w.upper()},"])
            for w in words
        ]
        texts.append(
            " ".join(
                generate_words(100 + i, i % 7) + words + generate_words(200, i % 3)
            )
        )
    expected = [
        (doc_id, item_id, *run)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for run in _find_overlaps(text, item)
    ]
    docs_df = create_docs_df(spark, [*enumerate(texts)] * 2)
    benchmark_df = _create_benchmark_df(spark, [*enumerate(items)] * 2)
    assert len(expected) > 30
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark_df, max_broadcast_seeds=150)
    ) == sorted(expected)


def test_drops_only_contaminated_documents(spark):
    item = " ".join(generate_words(1, 20))
    long_text = " ".join(generate_words(2, 100_000))
    clean_rows = [
        (2, long_text),
        (None, item),
        *enumerate(EDGE_CASE_TEXTS, 3),
        (3, None),
    ]
    docs_df = create_docs_df(spark, [(1, f"{long_text} {item}"), *clean_rows])
    benchmark_df = _create_benchmark_df(spark, [(None, item)])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(create_docs_df(spark, clean_rows))
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(clean_rows) + 1
    )
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_short_item_counts_as_contamination_only_if_rare(spark):
    passage = " ".join(generate_words(99, 7))
    injected_phrases = [
        *["a"] * 25,
        *["right at ten"] * 10,
        *["a a a a a a a a"] * 2,
        *[passage] * 12,
    ]
    injected_phrases += ["a quixotic zeugma", ""]
    texts = [
        " ".join([*generate_words(i, 9), phrase])
        for i, phrase in enumerate(injected_phrases)
    ]
    docs_df = create_docs_df(spark, enumerate(texts))
    benchmark_df = _create_benchmark_df(
        spark, enumerate(["A", "Right at ten.", "Quixotic zeugma?", passage])
    )
    assert [
        row[1:] for row in collect_sorted_rows(flag_contaminated(docs_df, benchmark_df))
    ] == [
        *[(False, 0, 0, 1)] * 25 + [(True, 1, 3, 0)] * 10 + [(False, 0, 0, 1)] * 2,
        *[(True, 1, 7, 0)] * 12 + [(True, 1, 2, 1), (False, 0, 0, 0)],
    ]
    assert drop_contaminated(docs_df, benchmark_df).count() == 28
    share_based_config = SpacedSeeds(max_rare_documents=0, max_rare_share=0.1)
    assert drop_contaminated(docs_df, benchmark_df, share_based_config).count() == 38


def test_plan_broadcasts_only_one_benchmark_chunk(spark):
    item = " ".join(generate_words(1, 30))
    docs_df = create_docs_df(spark, [(1, item)])
    benchmark_df = _create_benchmark_df(spark, [(2, item)])
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df, max_broadcast_seeds=25)
    assert get_physical_plan(overlaps_df).count(
        "BroadcastExchange"
    ) == 1 and collect_sorted_rows(overlaps_df) == [(1, 2, 0, 0, 30)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask"):
        SpacedSeeds(max_substitutions=3)
