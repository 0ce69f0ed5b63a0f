"""Encode full texts to token IDs using a ``tokenizers`` library file."""

import os
import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, islice, pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from packcast.llm.texts import get_string_buffers

# About 70 MB per Python worker. Once the cache is full, new words are encoded but not cached.
MAX_CACHED_WORDS = 500_000

_WORDS_PER_RUN = 200
_TEXTS_PER_CALL = 8

# If this text gets the same IDs whole and pre-tokenized, the tokenizer encodes words independently.
_PROBE_TEXT = "It's 12 345.6, isn't  it?\n\n A\tcafé, «naïve» 東京 e.g. x.y,z*** да!! à b\n ... \r\n  end "


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes full texts without the tokenizer's special tokens and appends ``end_id`` to each.

    Most tokenizers encode words independently. For those, texts are split at boundaries the
    tokenizer would also use and each worker encodes a distinct word only once, which gives the same
    IDs several times faster. The word cache lives in the broadcast variable because workers retain
    it across tasks.
    """

    shared: Broadcast
    end_id: int
    by_word: bool
    max_words: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        end_id: int,
        max_words: int = MAX_CACHED_WORDS,
    ) -> Self:
        """Load a tokenizer file on the driver and broadcast it; executors do not need the file."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cached_tokenizer = _CachedTokenizer.of(tokenizer)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        ids_per_word = cached_tokenizer.encode_words(
            _pretokenize(pa.array([probe]))[0].to_pylist()
        )
        by_word = [b"".join(ids_per_word)] == list(
            cached_tokenizer.encode_each([probe])
        )
        return cls(
            spark.sparkContext.broadcast(tuple(cached_tokenizer)),
            end_id,
            by_word,
            max_words,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Texts must not be null."""
        cached_tokenizer = _CachedTokenizer(*self.shared.value)
        if self.by_word:
            words, text_offsets = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            packed_ids = cached_tokenizer.recall(distinct_words, self.max_words).take(
                dict_encoded.indices
            )
        else:
            packed_ids = pa.array(
                list(cached_tokenizer.encode_each(texts.to_pylist())), pa.large_binary()
            )
            text_offsets = np.arange(len(texts) + 1)
        data, offsets = get_string_buffers(packed_ids)
        offsets = offsets[text_offsets] // 4
        ids = np.insert(data.view("<i4"), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), ids
        )


def ids_checksum(ids: Column) -> Column:
    """Return the unsigned CRC-32 of the IDs as little-endian int32; 0 for a null or empty array."""

    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(crc32, "long")(ids)


class _CachedTokenizer(NamedTuple):
    """A tokenizer with masks of its word-start and word-end tokens and a cache of encoded words.

    Token IDs are passed around as bytes of packed 32-bit integers.
    """

    tokenizer: Tokenizer
    opens_word: np.ndarray
    closes_word: np.ndarray
    remembered: dict[str, bytes]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self:
        """Wrap a tokenizer, detecting word boundaries by end-of-word suffix or leading-space marker."""
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        tokens = [tokenizer.id_to_token(token_id) or "" for token_id in ids]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
        is_word_start = [
            not suffix and token.startswith(("Ġ", "▁")) for token in tokens
        ]
        return cls(
            tokenizer,
            np.array(is_word_start),
            np.array([t.endswith(suffix) for t in tokens]),
            {},
        )

    def recall(self, words: np.ndarray, max_words: int) -> pa.Array:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        packed_ids = np.fromiter(map(self.remembered.get, words), object, len(words))
        misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[misses] = np.fromiter(
            self.encode_words(words[misses].tolist()), object, len(misses)
        )
        remaining_capacity = max_words - len(self.remembered)
        self.remembered.update(
            islice(zip(words[misses], packed_ids[misses]), remaining_capacity)
        )
        return pa.array(packed_ids, pa.large_binary())

    def encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        """Return the token IDs of each word.

        Per-call overhead is about the cost of encoding one word, so space-prefixed alphabetic words
        are concatenated into runs, encoded together and split at word boundaries.
        """
        alphabetic_words = (
            word for word in words if word[0] == " " and word[1:].isalpha()
        )
        runs = list(batched(alphabetic_words, _WORDS_PER_RUN))
        ids_by_word = {}
        for run, data in zip(runs, self.encode_each(map("".join, runs))):
            ids = np.frombuffer(data, "<i4")
            split_offsets = 4 + 4 * np.flatnonzero(
                self.closes_word[ids[:-1]] | self.opens_word[ids[1:]]
            )
            if len(split_offsets) == len(run) - 1:
                bounds = pairwise([0, *split_offsets.tolist(), len(data)])
                ids_by_word.update(zip(run, [data[start:end] for start, end in bounds]))
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self.encode_each(remaining_words)))
        return map(ids_by_word.get, words)

    def encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            data = np.fromiter(chain.from_iterable(ids), "<i4").tobytes()
            offsets = accumulate((4 * len(text_ids) for text_ids in ids), initial=0)
            yield from (data[start:end] for start, end in pairwise(offsets))


def _byte_lookup_table(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# ASCII letters and the UTF-8 lead bytes of two-byte Latin and Cyrillic letters. Those ranges also
# contain the multiplication and division signs, and a capital whose lowercase form ends in a
# combining mark.
_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_LETTER_LEAD_BYTE = _byte_lookup_table([*range(0xC3, 0xCA), 0xD0, 0xD1])
_IS_SIGN_LAST_BYTE = _byte_lookup_table([sign.encode()[-1] for sign in "×÷İ"])
_IS_SPACE_LAST_BYTE = _byte_lookup_table(
    [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)
_IS_BREAK = _byte_lookup_table(b" \n,.!?:;*#$%&")


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space that does not follow whitespace, and before punctuation ending a word.

    Returns the pieces as a zero-copy array, and the offsets that delimit each text's pieces.
    """
    data, offsets = get_string_buffers(texts)
    breaks = np.flatnonzero(_IS_BREAK.take(data))
    prev_byte = data.take(breaks - 1, mode="clip")
    prev2_byte = data.take(breaks - 2, mode="clip")
    after_letter = (
        _IS_LETTER[prev_byte]
        | _IS_LETTER_LEAD_BYTE[prev2_byte] & ~_IS_SIGN_LAST_BYTE[prev_byte]
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[breaks] = (
        after_letter | (data[breaks] == ord(" ")) & ~_IS_SPACE_LAST_BYTE[prev_byte]
    )
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(splits, offsets)
