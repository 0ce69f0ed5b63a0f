"""Store a tokenised corpus as Parquet files that support random access.

The ``tokens`` directory has one file per ``shard`` (a range partition of ``doc_id``), with one row
per document in ascending order: ``doc_id``, ``shard``, ``offset`` (the token offset within the
shard), ``n_tokens`` and the array column ``ids``. The small ``shards`` table stores each shard's
global token offset. Row groups and pages are small and indexed, so filters on ``doc_id`` or
``offset`` read only the pages they need, and metadata queries read no token IDs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, struct

from packcast.llm.texts import bounded_slices, sanitize_utf8
from packcast.llm.tokenizing import TextEncoder
from packcast.runtime import broadcast_if_small

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_end bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    ``dictionary`` encoding suits ordinary text, whose token IDs are unordered; ``delta`` suits
    sequential IDs. The ascending metadata columns are always delta-encoded. If ``shards`` is not
    set, the session's shuffle settings determine the number of files.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"
    shards: int | None = None

    def write_options(self) -> dict[str, object]:
        """Return the layout as Spark Parquet writer options."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can exceed the page size, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a tokenised corpus. The ``start`` column is a row's global token offset."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. Filters on ``doc_id`` skip pages."""
        return self._located(self._table("tokens", _TOKENS_SCHEMA))

    def metadata(self) -> DataFrame:
        """Return :meth:`documents` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token IDs at positions ``[start, end)``, one row per overlapping document."""
        shards_df = self._table("shards", _SHARDS_SCHEMA)
        overlapping_df = shards_df.where(
            (col("shard_end") > start) & (col("shard_start") < end)
        )
        shard_key = struct("shard", "shard_start")
        first, last = overlapping_df.agg(F.min(shard_key), F.max(shard_key)).first()
        tokens_df = self._table("tokens", _TOKENS_SCHEMA)
        if first is None or start >= end:
            return self._located(tokens_df.limit(0))
        shard, offset = col("shard"), col("offset")
        preceding_df = tokens_df.where(
            (shard == first.shard) & (offset <= max(start - first.shard_start, 0))
        )
        start_filter = (shard > first.shard) | (
            offset >= preceding_df.agg(F.max(offset)).first()[0]
        )
        end_filter = (shard < last.shard) | (offset < end - last.shard_start)
        tokens_df = tokens_df.where(
            shard.between(first.shard, last.shard) & start_filter & end_filter
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._located(tokens_df).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _located(self, tokens_df: DataFrame) -> DataFrame:
        shards_df = broadcast_if_small(self._table("shards", _SHARDS_SCHEMA))
        start = (col("shard_start") + col("offset")).alias("start")
        return tokens_df.join(shards_df, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenise each text once and write the token IDs to a new directory, sorted by ``doc_id``.

    A null or empty text is encoded as just the end-of-text token. Every row is written: null
    ``doc_id`` values sort first, and ties are broken by text. Empty input produces files with no
    documents, and other columns are ignored. Each text is stored untruncated in a single row, so
    it must have fewer than 500M tokens.
    """
    partition_args = [layout.shards] if layout.shards else []
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*partition_args, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(
            "doc_id",
            spark_partition_id().alias("shard"),
            sanitize_utf8("text").alias("text"),
        )
    )
    tokens_df = sorted_df.mapInArrow(partial(_encode_shard, encoder), _TOKENS_SCHEMA)
    tokens_df.write.options(**layout.write_options()).parquet(f"{path}/tokens")

    files = TokenFiles(docs.sparkSession, path)
    written_df = files._table("tokens", _TOKENS_SCHEMA)
    shard_sizes_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shard_end = F.sum("n").over(Window.orderBy("shard"))
    shards_df = shard_sizes_df.select(
        "shard",
        (shard_end - col("n")).alias("shard_start"),
        shard_end.alias("shard_end"),
    )
    shards_df.write.parquet(f"{path}/shards")
    return files


def _encode_shard(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            chunk = batch[row_slice]
            ids = encoder.encode(chunk["text"])
            offsets = next_offset + ids.offsets.to_numpy().astype(np.int64)
            next_offset = offsets[-1]
            columns = [
                chunk["doc_id"],
                chunk["shard"],
                offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
            )
