"""Clean documents line by line, then reject short, repetitive or heavily filtered documents.

Filtering lines first preserves an article that appears below a menu, where a document-level rule
would have to keep or drop both (Raffel et al. 2020, Penedo et al. 2023). The rules count
punctuation and symbols, so they apply to any space-delimited language; only the phrase lists are
English. Each text is evaluated independently, so no shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, struct

from packcast.llm.texts import per_text, split_words, replace_text

# A line that fails several rules is attributed to the first one in this order.
LINE_RULES = ("navigation", "boilerplate", "punctuation")
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Link and button labels. A line consisting of only one of these is classified as navigation.
NAVIGATION_PHRASES = (
    *(
        "back to top",
        "contact us",
        "home",
        "load more",
        "log in",
        "menu",
        "next",
        "next page",
    ),
    *(
        "previous",
        "previous page",
        "print",
        "read more",
        "search",
        "share",
        "sign in",
        "sign up",
    ),
    "skip to content",
)

# Standard site notices. A short line containing one of these is classified as boilerplate.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "follow us on",
        "lorem ipsum",
    ),
    *(
        "privacy policy",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
    ),
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_SEPARATOR = r"[|¦•·→]+|^[>»›/]+$"
_OPENING_QUOTE = r"^[«‹]$"
_COUNTER = (
    r"[0-9][0-9.,]*k? (?:comments?|likes?|replies|shares?|views?)|page [0-9]+ of [0-9]+"
)
_CONSECUTIVE_SYMBOLS = r"[!?#*$%&@^~=|<>]{2}"
_SENTENCE_END = r"""[.!?…:؟।][\p{Pe}\p{Pf}"'*_]*$|[。！？]"""

# Shorter lines are assumed not to be word-wrapped, so the next line is not a continuation.
_MIN_WRAPPED_WORDS = 6
_REPEAT_WINDOW = 3

_REMOVAL_METRICS = (*(f"{rule}_lines" for rule in LINE_RULES), "lost_chars")
_REPORT_TYPE = ", ".join(
    [*(f"{name} bigint" for name in (*METRICS, *_REMOVAL_METRICS)), "cleaned string"]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for line-level and document-level quality filtering.

    A non-blank line is removed as

    * ``navigation``, if two or more separators such as ``|`` split it into entries averaging at
      most ``max_entry_words`` words, or if it is only a counter or one of the ``link_texts``;
    * ``boilerplate``, if it has at most ``max_notice_words`` words and contains one of the
      ``notices``, or if it duplicates an earlier line of three or more words;
    * ``punctuation``, if at least two and more than ``max_piled_percent`` of its words contain
      consecutive symbols such as ``!!``, or if it has more than ``max_sentence_words`` words per
      sentence terminator. Wrapped lines, where the next starts in lowercase, are counted together.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is rejected if the
    removed lines contained more than ``max_lost_percent`` of its word characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_entry_words: int = 4
    max_notice_words: int = 30
    max_piled_percent: int = 30
    max_sentence_words: int = 200
    link_texts: tuple[str, ...] = NAVIGATION_PHRASES
    notices: tuple[str, ...] = BOILERPLATE_PHRASES

    def _inspect(self, texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts)
        failed_rule = np.select(self._failures(lines), range(len(LINE_RULES)), -1)
        is_removed = failed_rule >= 0
        line_metrics = (
            *(lines.n_words, lines.word_chars, lines.count(_SYMBOL), lines.is_repeat),
            lines.summed(lines.in_repeated_window()),
            *(failed_rule == rule_idx for rule_idx in range(len(LINE_RULES))),
            is_removed * lines.word_chars,
        )
        fields = [*map(lines.per_text, line_metrics), lines.joined_without(is_removed)]
        return pa.StructArray.from_arrays(
            fields, [*METRICS, *_REMOVAL_METRICS, "cleaned"]
        )

    def _failures(self, lines: _LineBatch) -> list[np.ndarray]:
        """Return a boolean mask of failing lines for each rule in ``LINE_RULES``."""
        n_words = lines.n_words
        # Guillemets that close a quotation are not separators.
        n_separators = lines.count(_SEPARATOR) - lines.count(_OPENING_QUOTE)
        has_short_entries = n_words - n_separators <= self.max_entry_words * (
            n_separators + 1
        )
        link_pattern = rf"^[^\pL\pN]*(?i:{_build_phrase_pattern(self.link_texts)}|{_COUNTER})[^\pL\pN.!?]*$"
        is_short = n_words <= self.max_notice_words
        is_notice = lines.match(
            rf"\b(?:{_build_phrase_pattern(self.notices)})\b", among=is_short
        )
        n_noisy_words = lines.count(_CONSECUTIVE_SYMBOLS, once_per_word=True)
        is_noisy = (n_noisy_words > 1) & (
            100 * n_noisy_words > self.max_piled_percent * n_words
        )
        excess_words = n_words - self.max_sentence_words * lines.count(_SENTENCE_END)
        return [
            (n_separators > 1) & has_short_entries
            | lines.match(link_pattern, among=is_short),
            is_notice | lines.is_repeat & (n_words >= _REPEAT_WINDOW),
            is_noisy | (lines.with_wrapped(excess_words) > 0),
        ]

    def _verdicts(self, report: Column) -> tuple[Column, Column]:
        """Return boolean columns for whether a document fails the base checks and is kept."""
        n_words = report["n_words"]
        is_repetitive = (
            100 * report["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | is_repetitive
        within_loss_limit = (
            100 * report["lost_chars"] <= self.max_lost_percent * report["word_chars"]
        )
        return base_failed, ~base_failed & within_loss_limit


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, pass/fail flags and the ``cleaned`` text for each row.

    Words are split on ASCII whitespace and lines on line feeds. Metrics describe the original
    text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words
    in a trigram that occurs at least twice). ``base_failed`` is derived from these, and ``kept``
    also depends on the ``lost_chars`` of removed lines. ``<rule>_lines`` counts removals per rule.

    A null or empty text has all-zero metrics, is left unchanged and is not kept. Thresholds are
    inclusive. Duplicate rows and rows with a null ``doc_id`` are each evaluated, empty input
    produces empty output, and other columns are ignored. Texts are never truncated and need about
    100 bytes of memory per word.
    """
    reports_df = docs.select("doc_id", "text", _quality_report(rules).alias("report"))
    base_failed, is_kept = rules._verdicts(col("report"))
    return reports_df.select(
        *("doc_id", *(f"report.{name}" for name in METRICS)),
        *(base_failed.alias("base_failed"), is_kept.alias("kept")),
        *(f"report.{name}" for name in _REMOVAL_METRICS),
        coalesce("report.cleaned", "text").alias("cleaned"),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all columns and cleaned ``text``."""
    # The explode blocks predicate pushdown, which would evaluate the UDF again for the filter.
    report_col = explode(array(_quality_report(rules))).alias("report")
    reports_df = docs.select(struct("*").alias("row"), report_col)
    valid_df = reports_df.where(rules._verdicts(col("report"))[1])
    temp_col_name = "_" * max(map(len, docs.columns)) + "cleaned"
    cleaned_df = valid_df.select(
        "row.*", coalesce("report.cleaned", "row.text").alias(temp_col_name)
    )
    return replace_text(cleaned_df, col(temp_col_name)).drop(temp_col_name)


def _quality_report(rules: QualityRules) -> Column:
    return per_text(rules._inspect, _REPORT_TYPE, col("text"))


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex matching any of the phrases, or nothing if there are none."""
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"


class _LineBatch:
    """The flattened lines of a batch of texts. Word-level regexes run once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self._n_texts = len(texts)
        self._lines = line_lists.flatten()
        self._text_of = pc.list_parent_indices(line_lists).to_numpy().astype(int)
        words, self._line_of = split_words(self._lines)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self.n_words = self.summed(None)
        self.word_chars = self.summed(
            pc.utf8_length(self._vocabulary).to_numpy()[self._words]
        )
        line_codes = self._lines.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(
            self._text_of * len(line_codes) + line_codes, return_index=True
        )
        self.is_repeat = self.n_words > 0
        self.is_repeat[first_indices] = False

    def summed(self, word_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self._line_of, word_values, len(self._lines)).astype(int)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text_of, line_values, self._n_texts).astype(int)

    def count(self, pattern: str, once_per_word: bool = False) -> np.ndarray:
        counts = pc.count_substring_regex(self._vocabulary, pattern).to_numpy()
        return self.summed((counts > 0 if once_per_word else counts)[self._words])

    def match(self, pattern: str, among: np.ndarray) -> np.ndarray:
        is_match = among.copy()
        is_match[among] = pc.match_substring_regex(self._lines.filter(among), pattern)
        return is_match

    def with_wrapped(self, line_values: np.ndarray) -> np.ndarray:
        """Sum values over each group of wrapped lines and return the group total for every line."""
        may_wrap = (self.n_words[:-1] >= _MIN_WRAPPED_WORDS) & (
            np.diff(self._text_of) == 0
        )
        group_ids = np.cumsum(
            ~self.match(r"^\s*\p{Ll}", among=np.append(False, may_wrap))
        )
        return np.bincount(group_ids, line_values)[group_ids]

    def in_repeated_window(self) -> np.ndarray:
        """Flag words in repeated n-grams, extending by one word and pruning unique prefixes each step."""
        text_ids = np.append(self._text_of[self._line_of], [-1] * _REPEAT_WINDOW)
        starts = np.flatnonzero(
            text_ids[:-_REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 : -1]
        )
        group_ids = text_ids[starts]
        for offset in range(_REPEAT_WINDOW):
            prefix_keys = (
                group_ids * len(self._vocabulary) + self._words[starts + offset]
            )
            _, group_ids, counts = np.unique(
                prefix_keys, return_inverse=True, return_counts=True
            )
            is_repeated = counts[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        word_mask = np.zeros(len(self._words), bool)
        word_mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
        return word_mask

    def joined_without(self, is_removed: np.ndarray) -> pa.Array:
        """Rebuild each text without its removed lines, returning null for unchanged texts."""
        offsets = np.append(0, np.cumsum(self.per_text(~is_removed))).astype(np.int32)
        is_unchanged = pa.array(self.per_text(is_removed) == 0)
        remaining_lines = pa.ListArray.from_arrays(
            offsets, self._lines.filter(~is_removed), mask=is_unchanged
        )
        return pc.binary_join(remaining_lines, pa.scalar("\n", self._lines.type))
