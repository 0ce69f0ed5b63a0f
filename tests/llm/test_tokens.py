"""Tests for tokenization, token files and sequence packing, checked against full-text encoding."""

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from packcast.llm import jobs
from packcast.llm.packing import (
    CONTEXT_WINDOWS,
    balance_steps,
    pack_documents,
    plan_sequences,
    explode_pieces,
    load_training_encoder,
)
from packcast.llm.token_files import TokenFileLayout, write_token_files
from packcast.llm.tokenizing import TextEncoder, tokenizer_path
from packcast.runtime import create_local_df
from packcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, checksum, create_docs_df, generate_words
from tests.support import get_physical_plan, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(n, n)) for n in (*range(1, 400, 7), 50_000)),
]

_TEXT_FRAGMENTS = [
    *" \n\t\r.,'!aZs1éßà×д*Ġ东😀İΣ\u00a0\u2003\u0085\u0301\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def _encode_text(text, name=BYTE_BPE, end_id=0):
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return load_training_encoder(spark)


@pytest.fixture(scope="module")
def small_texts(spark, small_dir):
    return dict(
        collect_sorted_rows(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = TextEncoder.load(spark, tokenizer_path(name), end_id=0)
    assert encoder.by_word

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            _encode_text(text, name) for text in texts
        ]

    assert_matches_reference()


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 1, "a b": 2}, "?")).save(
        str(tmp_path / "whole.json")
    )
    encoder = TextEncoder.load(spark, str(tmp_path / "whole.json"), end_id=0)
    assert encoder.encode(pa.array(["a b", "a", ""])).to_pylist() == [
        [2, 0],
        [1, 0],
        [0],
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_with_full_and_range_reads(
    spark, encoder, tmp_path, encoding, stored_as
):
    rows = [(None, "no id"), (-3, "a"), (-3, "a"), (-3, "b"), *enumerate(TEXTS)]
    layout = TokenFileLayout(
        encoding, row_group_bytes=8_000, page_bytes=4_000, shards=3
    )
    docs_df = create_docs_df(spark, random.Random(0).sample(rows, len(rows)))
    files = write_token_files(docs_df, encoder, str(tmp_path), layout)

    ids = [_encode_text(text) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert sorted(files.documents().collect(), key=lambda row: row.start) == expected
    assert "ids" not in get_physical_plan(files.metadata())
    token_stream = list(chain.from_iterable(ids))
    for start, end in [(-5, 4), (700, 20_000), (len(token_stream) - 2, 10**9), (9, 9)]:
        pieces = collect_sorted_rows(
            files.token_range(start, end).select("start", "ids")
        )
        assert [id_ for _, piece in pieces for id_ in piece] == token_stream[
            max(start, 0) : end
        ]

    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(footers) == 3 and footers[1].num_row_groups > 1
    doc_id_column, ids_column = (footers[1].row_group(0).column(i) for i in (0, 4))
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and stored_as in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_export_token_ids_returns_offsets_and_checksums(spark, small_dir, small_texts):
    ids = [_encode_text(text, WORD_BPE, 2) for text in small_texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(small_texts, starts, map(len, ids), map(checksum, ids)))
    assert collect_sorted_rows(jobs.export_token_ids(spark, small_dir)) == expected


def test_long_windows_are_backfilled_from_shorter_tiers():
    plan = plan_sequences([21, 11, 4, 3, 3], [4, 16])
    assert [
        (window, [tuple(piece) for piece in pieces]) for window, pieces in plan
    ] == [
        (16, [(16, 0, 0)]),
        (16, [(11, 1, 0), (5, 0, 16)]),
        (4, [(4, 2, 0)]),
        (4, [(3, 4, 0), (1, 3, 0)]),
        (4, [(2, 3, 1)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3000), max_size=80))
def test_plan_has_at_most_one_partial_sequence(lengths):
    sizes = [
        (w, sum(p.length for p in pieces))
        for w, pieces in plan_sequences(lengths, CONTEXT_WINDOWS)
    ]
    assert sum(size for _, size in sizes) == sum(lengths)
    assert (
        all(size <= w for w, size in sizes) and sum(size < w for w, size in sizes) <= 1
    )


def _assert_packed(pieces, texts):
    """Assert that pieces cover each document and sequence contiguously; return sequence lengths."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_lengths[piece.doc_id]
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.window - piece.length
        )
        assert piece.doc_tokens == doc_lengths[piece.doc_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(_encode_text(text)) for doc_id, text in texts.items()
    }
    return list(sequence_lengths.values())


def test_packed_sequences_contain_each_token_exactly_once(spark, encoder):
    texts = {None: "no id", **dict(enumerate(TEXTS))}
    packed_df = pack_documents(
        create_docs_df(spark, texts.items()).coalesce(2), encoder, block_tokens=9_000
    )
    pieces = explode_pieces(packed_df).collect()
    _assert_packed(pieces, texts)
    ids = {doc_id: _encode_text(text) for doc_id, text in texts.items()}
    assert all(
        piece.ids == ids[piece.doc_id][piece.start :][: piece.length]
        for piece in pieces
    )
    assert len({piece.window for piece in pieces}) > 1


def test_packing_preserves_duplicate_rows(spark, encoder):
    (sequence,) = pack_documents(
        create_docs_df(spark, [(1, "a")] * 2).coalesce(1), encoder
    ).collect()
    assert sequence.ids == _encode_text("a") * 2 and (
        sequence.window,
        sequence.cost,
    ) == (128, 8)


def test_pack_sequences_job_pads_at_most_one_sequence(spark, small_dir, small_texts):
    pieces = jobs.pack_sequences(spark, small_dir).collect()
    lengths = _assert_packed(pieces, small_texts)
    assert sum(length not in CONTEXT_WINDOWS for length in lengths) <= 1
    ids = {doc_id: _encode_text(text) for doc_id, text in small_texts.items()}
    assert all(
        p.ids_crc32 == checksum(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )


def test_steps_balance_tokens_and_cost_across_ranks(spark):
    window_costs = [*((4, cost) for cost in range(9)), (8, 50), (8, 50), (16, 1)]
    rows = [
        (sequence_id, *window_cost)
        for sequence_id, window_cost in enumerate(window_costs)
    ]
    sequences_df = create_local_df(
        spark, rows, "sequence_id bigint, window int, cost bigint"
    )
    assigned_df = sequences_df.join(
        balance_steps(sequences_df, ranks=2, tokens_per_rank=8), "sequence_id"
    )
    assert collect_sorted_rows(
        assigned_df.groupBy("window", "step", "rank").sum("cost")
    ) == [
        *[(4, 0, 0, 13), (4, 0, 1, 13), (4, 1, 0, 5), (4, 1, 1, 5), (4, 2, 0, 0)],
        *[(8, 0, 0, 50), (8, 0, 1, 50), (16, 0, 0, 1)],
    ]


def test_empty_input_produces_no_tokens(spark, encoder, tmp_path):
    files = write_token_files(create_docs_df(spark, []), encoder, str(tmp_path))
    assert files.documents().isEmpty() and files.token_range(0, 9).isEmpty()
    assert pack_documents(create_docs_df(spark, []), encoder).isEmpty()
