"""Hierarchical packing of documents into training sequences of several lengths.

Based on Wang et al. (2025), "Hierarchical Balance Packing". Each task packs its own partition in
blocks of bounded size, so no text or tokens are shuffled and no source can overload a task. Only
three numbers per sequence are then sorted to build balanced training steps across the corpus.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packcast.llm.texts import bounded_slices, sanitize_utf8
from packcast.llm.tokenizing import TextEncoder, tokenizer_path
from packcast.operators.ranking import add_row_number

CONTEXT_WINDOWS = (128, 256, 512, 1024)
BLOCK_TOKENS = 2_000_000

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, window int, cost bigint, ids array<int>, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A contiguous span of tokens from the document at index ``doc`` in a block."""

    length: int
    doc: int
    start: int


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    windows: Sequence[int] = CONTEXT_WINDOWS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id``, its tier's ``window``, ``cost``, ``ids`` and
    ``pieces``. Every token belongs to exactly one piece. All sequences are full, except at most one
    per block of about ``block_tokens`` tokens. ``cost`` is the cost of attention within each piece:
    the sum of squared piece lengths. Sequence ids are unique but not consecutive. They depend on
    the input partitioning, so materialize the result before reusing it.

    A null or empty text is encoded as just the end-of-document token. Rows with a null or duplicate
    ``doc_id`` are packed normally, and empty input produces no sequences. Other columns are ignored.
    """
    if not windows or min(windows) < 1:
        raise ValueError("Packing needs at least one window, and all must be positive.")
    # Sort so that a retried task sees its documents in the same order.
    sorted_docs = docs.select(col("doc_id").cast("long"), "text")
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text")
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    pack_fn = partial(
        _pack_partition, encoder, sorted(set(windows)), block_tokens, schema
    )
    return sorted_docs.withColumn("text", sanitize_utf8("text")).mapInArrow(
        pack_fn, _SEQUENCE_SCHEMA
    )


def plan_sequences(
    lengths: Sequence[int], windows: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the window and pieces of each sequence, given the document lengths.

    Long documents are first split into full sequences of the largest window. Each remainder or
    short document belongs to the tier of the smallest window that fits it; ``windows`` must be
    ascending. Tiers are packed from largest to smallest. Each sequence greedily takes the longest
    piece that fits, from its own tier or a smaller one. If none fits, the shortest piece is split
    to fill the remaining space.
    """
    max_window, pending = windows[-1], []
    for doc, length in enumerate(lengths):
        aligned_length = length - length % max_window
        yield from (
            (max_window, [Piece(max_window, doc, start)])
            for start in range(0, aligned_length, max_window)
        )
        if aligned_length < length:
            pending.append(Piece(length - aligned_length, doc, aligned_length))
    pending.sort()
    for window, smaller_window in pairwise([*reversed(windows), 0]):
        while pending and pending[-1].length > smaller_window:
            yield window, _fill_gap(window, pending)


def balance_steps(
    sequences: DataFrame, ranks: int = 8, tokens_per_rank: int = 4096
) -> DataFrame:
    """Assign each ``sequence_id`` a ``step`` within its window and a ``rank`` within that step.

    In each step, every data-parallel rank gets as many sequences of one window as fit in
    ``tokens_per_rank``, and at least one. Sequences of similar cost share a step and are assigned
    to ranks in snake order to avoid stragglers. Only a window's last step can be incomplete.
    """
    costs = sequences.select("sequence_id", "window", "cost")
    numbered = add_row_number(
        costs, "place", [desc("cost"), "sequence_id"], within=["window"]
    )
    round_expr = f"((place - 1) div {ranks})"
    slot_expr = f"((place - 1) % {ranks})"
    return numbered.selectExpr(
        "sequence_id",
        f"{round_expr} div greatest({tokens_per_rank} div window, 1) as step",
        f"int(if({round_expr} % 2 = 0, {slot_expr}, {ranks - 1} - {slot_expr})) as rank",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of ``ids`` and its sequence's other columns."""
    other_columns = [name for name in sequences.columns if name != "pieces"]
    piece_token_ids = F.slice(
        "ids", (col("offset") + 1).cast("int"), col("length").cast("int")
    )
    return sequences.select(inline("pieces"), *other_columns).withColumn(
        "ids", piece_token_ids
    )


def load_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the byte-level BPE encoder for training sequences, where token 0 ends a document."""
    return TextEncoder.load(
        spark, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def _fill_gap(gap: int, pending: list[Piece]) -> list[Piece]:
    """Pop pieces from the sorted ``pending`` list until they fill ``gap`` or none are left."""
    selected = []
    while gap and pending:
        n_fitting = bisect_right(pending, gap, key=attrgetter("length"))
        piece = pending.pop(max(n_fitting - 1, 0))
        if piece.length > gap:
            insort(pending, Piece(piece.length - gap, piece.doc, piece.start + gap))
            piece = piece._replace(length=gap)
        selected.append(piece)
        gap -= piece.length
    return selected


def _pack_partition(
    encoder: TextEncoder,
    windows: list[int],
    block_tokens: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for doc_ids, token_ids in _iter_encoded_blocks(encoder, block_tokens, batches):
        rows = []
        for window, pieces in plan_sequences(list(map(len, token_ids)), windows):
            offsets = accumulate((piece.length for piece in pieces), initial=0)
            piece_metadata = [
                (doc_ids[doc], start, length, len(token_ids[doc]), offset)
                for (length, doc, start), offset in zip(pieces, offsets)
            ]
            spans = [
                token_ids[doc][start : start + length] for length, doc, start in pieces
            ]
            cost = sum(piece.length**2 for piece in pieces)
            rows.append(
                (
                    next_id + len(rows),
                    window,
                    cost,
                    np.concatenate(spans),
                    piece_metadata,
                )
            )
        next_id += len(rows)
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _iter_encoded_blocks(
    encoder: TextEncoder, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, token_ids, n_tokens = [], [], 0
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice]).to_numpy(
                zero_copy_only=False
            )
            for doc_id, doc_tokens in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                doc_ids.append(doc_id)
                token_ids.append(doc_tokens)
                n_tokens += len(doc_tokens)
                if n_tokens >= block_tokens:
                    yield doc_ids, token_ids
                    doc_ids, token_ids, n_tokens = [], [], 0
    if token_ids:
        yield doc_ids, token_ids
