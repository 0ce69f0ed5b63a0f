"""Filter documents by ID, broadcasting small ID tables to avoid shuffling the texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# About 100 MB of IDs per executor.
MAX_BROADCAST_IDS = 2_000_000


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialised table ``ids``."""
    return _join_on_ids(docs, ids, "semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in the materialised table ``ids``."""
    return _join_on_ids(docs, ids, "anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_df = ids.select(col("doc_id").alias("listed_id"))
    if lookup_df.count() <= MAX_BROADCAST_IDS:
        lookup_df = broadcast(lookup_df)
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["listed_id"], how)
