"""Run NumPy and Arrow routines on whole texts, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from packcast.runtime import session_settings

# Bytes of text per call of a routine. A short text counts as more, for what any row costs.
SLICE_BYTES = 2 << 20
MIN_ROW_BYTES = 2 << 10
MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The golden ratio as a 64-bit fraction, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def limit_text_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Send texts to Python a few MB at a time in a block, unless the session sets its own limit.

    Spark's default is 64 MB, of which the JVM and each worker hold several copies off the heap.
    """
    return session_settings(
        spark,
        {BATCH_BYTES_CONF: spark.conf.get(BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))},
    )


def set_text_batch_limit(spark: SparkSession) -> None:
    """Keep the limit of :func:`small_batches` in the session, for frames computed later."""
    spark.conf.set(
        BATCH_BYTES_CONF, spark.conf.get(BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))
    )


def sanitize_utf8(text: Column | str) -> Column:
    """A text that Python can read: null becomes empty, and broken UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and, where it changes, bring a column ``n_chars`` up to date."""
    changes = {"text": text}
    if kind := dict(docs.dtypes).get("n_chars"):
        recounted = when(text != col("text"), length(text).cast(kind))
        changes["n_chars"] = recounted.otherwise(col("n_chars"))
    return docs.withColumns(changes)


def per_text(
    kernel: Callable[[pa.Array], pa.Array | list], returns: str, text: Column
) -> Column:
    """Apply ``kernel``, which maps an array of readable texts to one result each."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(texts: pa.Array) -> pa.Array:
        results = (kernel(texts[rows]) for rows in bounded_slices(texts))
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    on_batch.__name__ = getattr(kernel, "func", kernel).__name__.strip("_")
    return arrow_udf(on_batch, spark_type)(sanitize_utf8(text))


def bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that exceed ``SLICE_BYTES`` by at most one text.

    A worker outlives its task, so the memory that the runs needed is then given back.
    """
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), MIN_ROW_BYTES)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    yield from (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))
    pa.default_memory_pool().release_unused()


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs between ASCII white space, and the position of the text that each is from."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word. Each distinct word is hashed once."""
    coded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, order: int) -> np.ndarray:
    """A hash of every run of ``order`` hashes, by the position at which it starts."""
    count = max(len(hashes) - order + 1, 0)
    combined = np.full(count, order, np.uint64)
    for at in range(order):
        combined *= GOLDEN_GAMMA
        combined += hashes[at : at + count]
    return mix64(combined)


def mix64(bits: np.ndarray) -> np.ndarray:
    """Turn 64-bit numbers into random-looking ones, one to one and in place."""
    for shift, mixer in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= mixer
    bits ^= bits >> 31
    return bits
