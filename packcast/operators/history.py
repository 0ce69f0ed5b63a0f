"""Merge overlapping sources into a single weekly sales history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from packcast.domain import WEEK_KEYS
from packcast.operators.panel import filter_valid_facts


def aggregate_weekly_sales(*fact_dfs: DataFrame) -> DataFrame:
    """Union additive fact tables and return total ``y`` and ``n_rows`` per series and week."""
    valid_dfs = (filter_valid_facts(df).select(*WEEK_KEYS, "sold") for df in fact_dfs)
    combined_df = reduce(DataFrame.union, valid_dfs)
    total = F.sum(col("sold").cast("decimal(38,0)")).cast("double")
    return combined_df.groupBy(*WEEK_KEYS).agg(
        total.alias("y"), count("*").alias("n_rows")
    )


def deduplicate_cells(cells_df: DataFrame) -> DataFrame:
    """Keep the last non-empty sheet cell per series and week as ``y``, counting them in ``n_rows``."""
    last_value = max_by("y", struct("sheet_id", "line_no", "column_no"))
    grouped = filter_valid_facts(cells_df, value="y").groupBy(*WEEK_KEYS)
    return grouped.agg(last_value.alias("y"), count("*").alias("n_rows"))


def merge_by_precedence(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Take each series and week from the first source that has it, recorded in ``source_name``."""
    ranked_dfs = (
        df.withColumn("rank", lit(rank)) for rank, df in enumerate(sources.values())
    )
    return (
        reduce(DataFrame.unionByName, ranked_dfs)
        .groupBy(*WEEK_KEYS)
        .agg(
            lit(list(sources))[F.min("rank")].alias("source_name"),
            *(min_by(name, "rank").alias(name) for name in ("y", "n_rows")),
        )
    )
