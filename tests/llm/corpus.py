"""Synthetic test documents and reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from packcast.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "words",
    "count",
    "parent",
    "part",
    "host",
    "label",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 東京 😀 a\u00a0b \u2003 c\x00d",
    "<|endoftext|> x",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate deterministic pseudo-words from random syllables."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "lu", "mon", "ri", "sta", "vel", "zo"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def checksum(ids: Sequence[int]) -> int:
    """Return the CRC-32 of ``ids`` packed as little-endian 32-bit integers."""
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def get_shingles(text: str | None) -> set[tuple]:
    """Return the five-word shingles of a text."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return the start, length and smallest period of each periodic run by trying every period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.pad(word_ids[period:] == word_ids[:-period], 1)
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if (length := end - start + period) >= max(min_words, min_repeats * period):
                periods.setdefault((start, length), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words: Sequence[str], runs: Iterable[tuple]) -> list[str]:
    """Remove the words that follow the first period of each run."""
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]
