"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from packcast.llm import jobs
from packcast.llm.quality import (
    FtrlConfig,
    HashedNgrams,
    QualityModel,
    filter_by_quality_score,
    train_quality_model,
)
from packcast.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def _generate_labelled_text(doc_id):
    """Return a synthetic (text, label) pair. Every fourth text is corrupted in one of three ways."""
    words = generate_words(doc_id, 20 + doc_id % 90)
    corrupted = [
        [words[0]] * len(words),
        [f"{w.upper()}!!" for w in words],
        [f"{w} |" for w in words],
    ]
    return (" ".join(words), 1) if doc_id % 4 else (" ".join(corrupted[doc_id % 3]), 0)


LABELLED_TEXTS = {doc_id: _generate_labelled_text(doc_id) for doc_id in range(400)}


def _create_labels_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int")
    )


def test_ftrl_without_regularization_matches_adagrad():
    config = FtrlConfig(alpha=0.3, beta=1.0, l1=0.0, l2=0.0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    grad_sq_sums = np.zeros(6)
    for _ in range(50):
        features = rng.choice(6, 3, replace=False)
        values = rng.random(3)
        label = rng.integers(2)
        config.learn(state, features, values, label)
        gradient = (1 / (1 + np.exp(-weights[features] @ values)) - label) * values
        grad_sq_sums[features] += gradient**2
        weights[features] -= 0.3 / (1 + np.sqrt(grad_sq_sums[features])) * gradient
    np.testing.assert_allclose(config.weights(*state), weights)
    assert not FtrlConfig(l1=100.0).weights(*state).any()


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["a b b", "", "b", "b c"]
    ngrams = HashedNgrams()
    batched = ngrams.of(pa.array(texts))
    per_text = [ngrams.of(pa.array([text])) for text in texts]
    assert np.array_equal(
        batched.features, np.concatenate([result.features for result in per_text])
    )
    assert np.add.reduceat(batched.values**2, batched.starts) == pytest.approx(
        [2, 1, 2, 2]
    )


def _splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to a 64-bit integer."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def _reference_features(text, bits):
    words = [word.encode() for word in split_words(text)]
    shapes = []
    counts = Counter()
    for prev_word, word in zip([None, *words], words):
        shape = re.sub(
            rb"[a-z\x80-\xff]", b"a", re.sub(b"[A-Z]", b"A", re.sub(rb"\d", b"0", word))
        )
        shapes.append(
            _splitmix64_finalize(512 * shape[0] + 2 * shape[-1] + (word == prev_word))
        )
    for tokens in (list(map(xxhash.xxh3_64_intdigest, words)), shapes):
        for ngram in [*zip(tokens), *zip(tokens, tokens[1:])]:
            ngram_hash = len(ngram)
            for token in ngram:
                ngram_hash = (ngram_hash * 0x9E3779B97F4A7C15 + token) % 2**64
            counts[_splitmix64_finalize(ngram_hash) >> 64 - bits] += 1
    return {idx: math.sqrt(count / counts.total()) for idx, count in counts.items()} | {
        2**bits: 1
    }


def test_features_training_and_scores_match_reference(spark):
    def compute_weight(z, n):
        return -math.copysign(max(abs(z) - config.l1, 0), z) / (
            (config.beta + n**0.5) / config.alpha + config.l2
        )

    def predict(state, text):
        margin = sum(
            compute_weight(*state[idx]) * x
            for idx, x in _reference_features(text, 10).items()
        )
        return 1 / (1 + math.exp(-margin))

    config, state = FtrlConfig(epochs=2, shards=3), defaultdict(lambda: np.zeros(2))
    rows = [(doc_id, LABELLED_TEXTS[doc_id][0]) for doc_id in [*range(30), 4, 4, 5]]
    docs_df = create_docs_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100)])
    hashed_ids = collect_sorted_rows(
        docs_df.where("doc_id < 30").select(xxhash64("doc_id"), "doc_id")
    )
    for _ in range(config.epochs):
        shards = [state.copy() for _ in range(config.shards)]
        for id_hash, doc_id in hashed_ids:
            shard, (text, label) = (
                shards[id_hash % config.shards],
                LABELLED_TEXTS[doc_id],
            )
            error = predict(shard, text) - label
            for idx, x in _reference_features(text, 10).items():
                (z, n), g = shard[idx], error * x
                sigma = (math.sqrt(n + g * g) - math.sqrt(n)) / config.alpha
                shard[idx] = np.array([z + g - sigma * compute_weight(z, n), n + g * g])
        state |= {
            idx: sum(shard[idx] for shard in shards) / config.shards
            for idx in range(1025)
        }

    labels_df = _create_labels_df(
        spark, [(doc_id, LABELLED_TEXTS[doc_id][1]) for doc_id in range(30)]
    )
    model = train_quality_model(
        docs_df, labels_df, ngrams=HashedNgrams(bits=10), settings=config
    )
    for text, actual in docs_df.select("text", model.score(col("text"))).collect():
        assert actual == pytest.approx(predict(state, text))


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in LABELLED_TEXTS
    }
    # Flip the held-out labels so that leaking them into training would fail the test.
    labels = [
        (doc_id, label ^ held_out[doc_id])
        for doc_id, (_, label) in LABELLED_TEXTS.items()
    ]
    docs_df = create_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in LABELLED_TEXTS.items()]
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        _create_labels_df(spark, labels).toArrow(), tmp_path / "labels.parquet"
    )
    predictions = collect_sorted_rows(
        jobs.score_quality(spark, str(tmp_path)).drop("score")
    )
    assert predictions == [
        (doc_id, held_out[doc_id], label)
        for doc_id, (_, label) in LABELLED_TEXTS.items()
    ]


def test_learns_from_few_negative_examples_per_corruption_type(spark):
    docs_df = create_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in LABELLED_TEXTS.items()]
    )
    labels = [
        (doc_id, label)
        for doc_id, (_, label) in LABELLED_TEXTS.items()
        if doc_id < (200 if label else 48)
    ]
    filtered_df = filter_by_quality_score(
        docs_df, train_quality_model(docs_df, _create_labels_df(spark, labels))
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in LABELLED_TEXTS if LABELLED_TEXTS[doc_id][1]
    ]


def test_model_ignores_row_order_and_invalid_labels_and_reloads(spark, tmp_path):
    texts = [(doc_id, text) for doc_id, (text, _) in LABELLED_TEXTS.items()] + [
        (-1, None),
        (None, "no id"),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in LABELLED_TEXTS.items()] + [
        (-1, 0)
    ]
    invalid_labels = [(None, 1), (3, None), (5, 7), (999, 0), *labels[:9]]
    config = FtrlConfig(epochs=2, shards=2, max_examples=300)
    model, retrained_model = (
        train_quality_model(
            create_docs_df(spark, doc_rows),
            _create_labels_df(spark, label_rows),
            settings=config,
        )
        for doc_rows, label_rows in [
            (texts, labels),
            (texts[::-1], invalid_labels + labels[::-1]),
        ]
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    model.save(spark, str(tmp_path / "model"))
    model = QualityModel.load(spark, str(tmp_path / "model"))

    good_text = " ".join(generate_words(7, 300_000))
    bad_text = " ".join(generate_words(8, 50) + ["new"] * 300_000)
    filtered_df = filter_by_quality_score(
        create_docs_df(spark, [(1, good_text), (2, bad_text)]), model
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        create_docs_df(spark, [(1, good_text)])
    )
    edge_case_df = create_docs_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in collect_sorted_rows(edge_case_df)]
    assert all(0 < score < 1 for score in scores) and len(set(scores[:3])) == 1


def test_empty_training_set_keeps_all_documents(spark):
    model = train_quality_model(
        create_docs_df(spark, []),
        _create_labels_df(spark, []),
        settings=FtrlConfig(epochs=1),
    )
    docs_df = create_docs_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(
        filter_by_quality_score(docs_df, model)
    ) == collect_sorted_rows(docs_df)
