"""Find and collapse periodic runs: spans of text that repeat the same sequence of words.

A run of period ``q`` contains an aligned block of about ``q`` words (a power of two) that recurs
``q`` words later. For each such block, a suffix index finds its occurrences in the adjacent window.
These form an arithmetic progression, which leaves a few candidate periods, and each candidate is
extended in both directions. Words are compared exactly, and there is no limit on the period.

Texts are indexed a few MB at a time in the task that reads them, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from packcast.llm.suffixes import SuffixIndex
from packcast.llm.texts import per_text, split_words, replace_text

_RESULT_TYPE = (
    "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>,"
    " shortened: string>"
)

# Matches a word with its leading whitespace, or the trailing whitespace of the text.
_WORD_WITH_WHITESPACE = re.compile(r"\s*+\S+|\s+", re.ASCII)


@dataclass(frozen=True)
class RepetitionRule:
    """Minimum run length in words (``min_words``) and in smallest periods (``min_repeats``)."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "Only a run of three periods is sure to hold a whole block twice."
            )

    def runs_in(self, symbols: np.ndarray) -> np.ndarray:
        """Return a (start, length, period) row for each run, sorted by start and then period."""
        index = SuffixIndex(symbols)
        run_batches = [np.empty((0, 3), int)]
        min_level = max(self.min_words // 3, 1).bit_length() - 1
        for blocks, matches in _iter_candidates(index, min_level):
            left_extents = index.agreement_before(blocks, matches)
            periods = matches - blocks
            lengths = left_extents + periods + index.agreement_from(blocks, matches)
            is_run = lengths >= np.maximum(self.min_words, self.min_repeats * periods)
            run_batches.append(
                np.column_stack([blocks - left_extents, lengths, periods])[is_run]
            )
        runs = np.concatenate(run_batches)
        # Deduplicate: a run is found from many blocks and with multiples of its smallest period.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _find_runs(self, texts: pa.Array) -> list[tuple]:
        words, text_indices = split_words(texts)
        n_words = np.bincount(text_indices, minlength=len(texts))
        encoded = words.dictionary_encode()
        # Give each text its own symbol range and a unique sentinel so matches cannot span texts.
        symbols = -1 - np.arange(len(words) + len(texts))
        word_symbols = (
            text_indices.astype(int) * len(encoded.dictionary)
            + encoded.indices.to_numpy()
        )
        symbols[np.arange(len(words)) + text_indices] = word_symbols
        text_starts = np.cumsum(n_words + 1) - (n_words + 1)
        runs = self.runs_in(symbols)
        results = [(count, [], None) for count in n_words.tolist()]
        for i, text_runs in enumerate(
            np.split(runs, np.searchsorted(runs[:, 0], text_starts[1:]))
        ):
            if local_runs := list(
                map(tuple, (text_runs - [text_starts[i], 0, 0]).tolist())
            ):
                results[i] = (
                    results[i][0],
                    local_runs,
                    _collapse_text(texts[i].as_py(), local_runs),
                )
        return results


def find_runs(docs: DataFrame, rule: RepetitionRule = RepetitionRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``, and cannot be extended in either direction. Runs may overlap or be
    nested, and are sorted by start and then period. The collapsed text omits every word after the
    first period of any run, along with that word's leading whitespace.

    Null or empty texts have no runs and are unchanged. Duplicate rows and rows with a null
    ``doc_id`` are each processed, empty input produces empty output, and other columns are ignored.
    Texts are searched in full regardless of length, in ``O(n log n)`` time and with up to 200 bytes
    of task memory per word.
    """
    with_runs = docs.select("doc_id", "text", _detect_runs(rule).alias("found"))
    collapsed = coalesce("found.shortened", "text").alias("collapsed")
    return with_runs.select("doc_id", "found.n_words", "found.runs", collapsed)


def collapse_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Replace ``text`` with the collapsed text of :func:`find_runs`, keeping all rows and columns."""
    return replace_text(docs, coalesce(_detect_runs(rule)["shortened"], col("text")))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _detect_runs(rule: RepetitionRule) -> Column:
    return per_text(rule._find_runs, _RESULT_TYPE, col("text"))


def _iter_candidates(
    index: SuffixIndex, min_level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per level, the start positions of blocks and of candidate matches one period later.

    Blocks of ``size`` words cover periods from ``size`` to ``2 * size``, and the smallest blocks
    also cover shorter periods. Multiple matches in one window overlap, so both they and the block
    lie in periodic spans whose period is the step of the progression. A longer period must then
    align either the starts or the ends of the block's span and the matches' span.
    """
    for level in range(min_level, index.n_levels):
        size, (blocks, occurrences) = 2**level, index.repeated_blocks(level)
        window_end = np.minimum(blocks + 2 * size, index.size)
        first = index.next_of(occurrences, blocks + size)
        second = index.next_of(occurrences, first + 1)
        matches = [first, second]
        if level == min_level:
            matches.append(index.next_of(occurrences, blocks + 1))
        has_multiple = second < window_end
        match_pair = first[has_multiple], second[has_multiple]
        block_pair = blocks[has_multiple], (blocks + second - first)[has_multiple]
        for sign, match_length in (
            (1, index.agreement_from),
            (-1, index.agreement_before),
        ):
            aligned = window_end.copy()
            aligned[has_multiple] = match_pair[0] + sign * (
                match_length(*match_pair) - match_length(*block_pair)
            )
            matches.append(aligned)
        matches = np.array(matches)
        in_window = (blocks < matches) & (matches < window_end)
        yield np.broadcast_to(blocks, matches.shape)[in_window], matches[in_window]


def _collapse_text(text: str, runs: list[tuple[int, int, int]]) -> str:
    tokens = _WORD_WITH_WHITESPACE.findall(text)
    for start, length, period in runs:
        tokens[start + period : start + length] = [""] * (length - period)
    return "".join(tokens)
