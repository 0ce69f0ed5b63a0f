"""Detect and redact credentials in documents.

Three regexes match common credential formats. In addition, assignments are lexed and each literal
is scored by the most sensitive name it flows into, directly or through constants. This detects
passwords containing spaces or symbols, secrets assigned to non-sensitive names and secrets split
into parts. Each text is scanned independently, so no shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from packcast.llm.assignments import Assignment, lex_assignments
from packcast.llm.texts import per_text, replace_text

MIN_SCORE = 0.5
REDACTED = "[REDACTED]"

# Matches values assigned to well-known names, cloud access key IDs and long hex strings. Each kind
# maps to (regex, minimum secret length); the last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
KINDS = (*PATTERNS, "literal", "constant")

# Sensitivity weights for keywords, including two-word compounds, found in variable or key names.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "accesskey": 0.9,
    "signingkey": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "dbpass": 0.9,
    "pwd": 0.8,
    "token": 0.8,
    "authorization": 0.8,
    "pass": 0.7,
    "auth": 0.6,
    "key": 0.5,
}

# Keywords that also match as suffixes, as in PGPASSWORD. "pass" is omitted as it would match "compass".
_SENSITIVE_SUFFIX = re.compile(
    r"(?:passw(?:or)?d|passphrase|secret|(?:api|private|access)key|(?<!old)pwd|token)\Z"
)

# Names at or below this sensitivity, and a bare "pass", are also common in prose and data, so
# plain-word values assigned to them are not treated as secrets.
_COMMON_WORD_SENSITIVITY = 0.6
_PLAIN_WORDS = re.compile(
    r"(?:(?:[^\W\d_][^\W\d_A-Z]*+|[A-Z]++)(?:[ ,.:_'/-]++|[!?]?\Z))++"
)

# Names ending in one of these hold metadata about a secret rather than the secret itself.
NON_SECRET_SUFFIXES = frozenset(
    "count dir endpoint env expiry field file format header hint id label length message name"
    " path policy prefix prompt size timeout type uri url".split()
)

_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|\{\{.*\}\}|%\(\w+\)s"
    r"|(?:your|my|insert|replace)(?:[ _-][a-z]+){0,4}[ _-](?:here|key|me|password|secret|token)"
    r"|change_?me|example|dummy|placeholder|redacted|todo|none|null|nil|true|false"
)
_IDENTIFIER = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*\W?")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Entropy bounds in bits: values below the first score zero, and the score saturates at the second.
_FEWEST_BITS, _AMPLE_BITS = 12, 64

# Any text that can produce a finding matches this pattern, so other texts skip the full scan.
_PREFILTER_PATTERN = (
    f"(?i:{'|'.join(SENSITIVE_WORDS)})|://[^/ ]*@|AKIA|[0-9a-f]{{{PATTERNS['hex'][1]}}}"
)

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, name: string,"
    " score: double>>"
)


class Span(NamedTuple):
    """A finding as code point offsets, ``end`` exclusive. The secret begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None
    score: float


def secret_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return all findings in a text as an array of :class:`Span`, sorted by start, then ``KINDS``.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap.
    A ``literal`` is assigned directly to a sensitive ``name``; a ``constant`` flows into one through
    other names. A null or empty text has no findings. Texts are never truncated.
    """
    return per_text(partial(_find_secrets, min_score), _SPANS_TYPE, text)


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace every secret in ``text`` with ``[REDACTED]`` and update ``n_chars``.

    Overlapping secrets are merged into one marker. All rows, including duplicates, and all other
    columns are preserved. Null texts remain null, and empty input produces empty output.
    """
    redacted = per_text(partial(_redact, min_score), "string", col("text"))
    return replace_text(docs, when(col("text").isNotNull(), redacted))


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the sorted findings for a single text."""
    spans = [*_pattern_spans(text), *_assignment_spans(text, min_score)]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or key with this name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in NON_SECRET_SUFFIXES or "public" in words:
        return 0.0
    compounds = [
        prev_word + word for prev_word, word in zip(words, words[1:]) if word == "key"
    ]
    suffixes = [match[0] for match in map(_SENSITIVE_SUFFIX.search, words) if match]
    stems = [word.removesuffix("key") for word in words]
    return max(
        SENSITIVE_WORDS.get(word, 0.0) for word in words + compounds + suffixes + stems
    )


def _pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if (
                match.end() - (secret_start := match.start(match.lastindex))
                >= min_length
            ):
                name = match[1] if match.lastindex > 1 else None
                yield Span(kind, *match.span(), secret_start, name, 1.0)


def _assignment_spans(text: str, min_score: float) -> Iterator[Span]:
    """Accumulate entropy in a forward pass, then propagate scores backward to dependencies."""
    assignments, entropies = lex_assignments(text), []
    for assignment in assignments:
        entropies.append(
            min(
                _literal_entropy(text, assignment)
                + sum(entropies[dep] for dep in assignment.uses),
                _AMPLE_BITS,
            )
        )
    propagated = [(0.0, "")] * len(assignments)
    for idx, assignment in reversed(list(enumerate(assignments))):
        entropy_weight = (
            0.6 + 0.4 * entropies[idx] / _AMPLE_BITS
            if entropies[idx] >= _FEWEST_BITS
            else 0.0
        )
        direct = (name_sensitivity(assignment.name) * entropy_weight, assignment.name)
        kind = "literal" if direct[0] >= propagated[idx][0] else "constant"
        score, name = direct if kind == "literal" else propagated[idx]
        if score >= min_score:
            yield from (
                Span(kind, start, end, start, name, score)
                for start, end in assignment.literals
            )
            for dep in assignment.uses:
                propagated[dep] = max(propagated[dep], (score, name))


def _literal_entropy(text: str, assignment: Assignment) -> float:
    """Return the literals' total entropy in bits, or 0 for placeholders, identifiers and prose."""
    value = "".join(text[start:end] for start, end in assignment.literals)
    if (
        _PLACEHOLDER.fullmatch(value)
        or not assignment.quoted
        and _IDENTIFIER.fullmatch(value)
    ):
        return 0.0
    name = assignment.name
    is_common_name = (
        name.lower() == "pass" or 0 < name_sensitivity(name) <= _COMMON_WORD_SENSITIVITY
    )
    if is_common_name and _PLAIN_WORDS.fullmatch(value):
        return 0.0
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )


def _prefilter_texts(texts: pa.Array) -> tuple[pa.Array, list[str]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    return candidate_mask, texts.filter(candidate_mask).to_pylist()


def _find_secrets(min_score: float, texts: pa.Array) -> list[list[Span]]:
    candidate_mask, candidates = _prefilter_texts(texts)
    findings = (find_spans(text, min_score) for text in candidates)
    return [
        next(findings) if is_candidate else []
        for is_candidate in candidate_mask.to_numpy(zero_copy_only=False)
    ]


def _redact(min_score: float, texts: pa.Array) -> pa.Array:
    candidate_mask, candidates = _prefilter_texts(texts)
    redacted = [_redact_spans(text, find_spans(text, min_score)) for text in candidates]
    return pc.replace_with_mask(texts, candidate_mask, pa.array(redacted, texts.type))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
