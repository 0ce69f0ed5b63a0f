"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al. 2013). Shards of the training set are
processed in parallel, and their states are averaged after each epoch (McDonald et al. 2010).
Scoring is one sparse dot product per text with a fixed-size weight vector and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from packcast.llm.texts import (
    bounded_slices,
    get_string_buffers,
    hash_ngrams,
    hash_words,
    per_text,
    sanitize_utf8,
    mix64,
    split_words,
)
from packcast.runtime import checkpointed, create_local_df

_STATE_SCHEMA = "feature int, gradient_sum double, squared_sum double"


class SparseRows(NamedTuple):
    """Non-zero features in a CSR-like layout, where text ``i`` begins at offset ``starts[i]``."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of up to ``order`` words, hashed to ``2 ** bits`` features plus a final bias term.

    Each n-gram is counted once verbatim and once by its word shapes: the classes of each word's
    first and last byte, and whether it repeats the previous word. Shapes generalize to words not
    seen in training. Values are square roots of relative frequencies, so all texts have equal norm.
    """

    bits: int = 18
    order: int = 2

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> SparseRows:
        """Extract features from each full text. A text with no words has only the bias term."""
        words, text_indices = split_words(texts)
        hashes = hash_words(words)
        bias_index = self.size - 1
        row_offsets = np.arange(len(texts)) << (self.bits + 1)
        keys = [row_offsets + bias_index]
        for tokens in (hashes, _hash_word_shapes(words, hashes, text_indices)):
            for order in range(1, self.order + 1):
                ngram_ids = (hash_ngrams(tokens, order) >> (64 - self.bits)).view(
                    np.int64
                )
                in_same_text = (
                    text_indices[: len(ngram_ids)] == text_indices[order - 1 :]
                )
                keys.append(
                    (row_offsets[text_indices[: len(ngram_ids)]] + ngram_ids)[
                        in_same_text
                    ]
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        starts = np.searchsorted(keys, row_offsets)
        features = keys & (2 * bias_index - 1)
        totals = np.maximum(np.add.reduceat(counts, starts) - 1, 1)[
            keys >> (self.bits + 1)
        ]
        return SparseRows(
            starts,
            features,
            np.where(features == bias_index, 1, np.sqrt(counts / totals)),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. A feature's learning rate is ``alpha / (beta + gradient norm)``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    The model depends on the number of ``shards``, but not on the cluster or the row order.
    Averaging dilutes updates from only a few shards, so ``alpha`` is higher than for one learner.
    """

    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-2
    epochs: int = 3
    shards: int = 8
    max_examples: int = 20_000

    def weights(self, gradient_sum: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularised FTRL objective for past gradients."""
        thresholded = np.sign(gradient_sum) * np.maximum(
            np.abs(gradient_sum) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(squared_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ):
        """Update the two accumulator rows of ``state`` in place with one training example."""
        gradient_sum, squared_sum = state[:, features]
        weights = self.weights(gradient_sum, squared_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squared_sum = squared_sum + gradient**2
        sigma = (np.sqrt(new_squared_sum) - np.sqrt(squared_sum)) / self.alpha
        state[:, features] = gradient_sum + gradient - sigma * weights, new_squared_sum


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null, empty or blank texts use only the bias term."""
        return per_text(self._probabilities, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = (self.ngrams.bits, self.ngrams.order, self.weights)
        create_local_df(
            spark, [row], "bits int, order int, weights array<double>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a saved model."""
        row = spark.read.parquet(path).first()
        return cls(HashedNgrams(row.bits, row.order), np.array(row.weights))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        starts, features, values = self.ngrams.of(texts)
        return _sigmoid(np.add.reduceat(self.weights[features] * values, starts))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    ngrams: HashedNgrams = HashedNgrams(),
    settings: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model to predict ``label_col`` from text, joining ``labels`` on ``doc_id``.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Null texts
    are treated as empty. Duplicate labels count once, while duplicate documents each count. With no
    training examples, every score is 0.5. Other columns of both tables are ignored.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.where("label in (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    hashed_labels = valid_labels.distinct().withColumn("draw", xxhash64("doc_id"))
    sample = hashed_labels.orderBy("draw", "label").limit(settings.max_examples)
    examples = checkpointed(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("shard", pmod("draw", lit(settings.shards)))
        .repartition(settings.shards, "shard")
        .sortWithinPartitions("shard", "draw", "label", "text")
        .select("shard", "label", sanitize_utf8("text").alias("text"))
    )
    state = np.zeros((2, ngrams.size))
    for _ in range(settings.epochs):
        deltas = examples.mapInArrow(
            partial(_train_epoch, state, ngrams, settings), _STATE_SCHEMA
        )
        summed_deltas = (
            deltas.groupBy("feature").sum("gradient_sum", "squared_sum").toArrow()
        )
        features, *sums = (column.to_numpy() for column in summed_deltas.columns)
        state[:, features] += np.array(sums) / settings.shards
    return QualityModel(ngrams, settings.weights(*state))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, keeping all columns."""
    return docs.where(model.score(col("text")) >= min_score)


def _train_epoch(
    start: np.ndarray,
    ngrams: HashedNgrams,
    settings: FtrlConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard in a partition for one epoch and yield its state delta from ``start``."""
    for _, examples in groupby(_iter_examples(batches, ngrams), itemgetter(0)):
        state = start.copy()
        for _, *example in examples:
            settings.learn(state, *example)
        changed_features = np.flatnonzero((state != start).any(axis=0))
        columns = [
            changed_features.astype(np.int32),
            *np.take(state - start, changed_features, axis=1),
        ]
        yield pa.record_batch(columns, ["feature", "gradient_sum", "squared_sum"])


def _iter_examples(
    batches: Iterator[pa.RecordBatch], ngrams: HashedNgrams
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            chunk = batch[row_slice]
            starts, features, values = ngrams.of(chunk["text"])
            vectors = np.split(features, starts[1:]), np.split(values, starts[1:])
            yield from zip(
                chunk["shard"].to_numpy(), *vectors, chunk["label"].to_numpy()
            )


def _hash_word_shapes(
    words: pa.Array, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    data, offsets = get_string_buffers(words)
    shapes = (
        byte_classes[data[offsets[:-1]]] << 9 | byte_classes[data[offsets[1:] - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    return mix64(shapes)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
