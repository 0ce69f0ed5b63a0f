"""Skew-safe ranks and running totals that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from packcast.runtime import broadcast_if_small, checkpointed


def add_running_total(
    df: DataFrame,
    amount: Column,
    output_col: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per ``within`` group, including the current row.

    A plain window would sort each group in one task. Instead, rows are range-partitioned and summed
    per partition, and only one subtotal per partition and group is combined to compute offsets.
    The checkpoint pins the sampled range boundaries, so both reads see the same partitioning.
    The ``within`` columns must not be null.
    """
    partitioned_df = checkpointed(
        df.withColumn("_amount", amount)
        .repartitionByRange(*within, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    offset_window = Window.partitionBy(*within).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*within, "_range")
        .agg(F.sum("_amount").alias("_subtotal"))
        .withColumn(
            "_offset", F.sum("_subtotal").over(offset_window) - col("_subtotal")
        )
        .drop("_subtotal")
    )
    partition_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumn("_so_far", F.sum("_amount").over(partition_window))
        .join(broadcast_if_small(offsets_df), [*within, "_range"])
        .select(*df.columns, (col("_offset") + col("_so_far")).alias(output_col))
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group; safe for arbitrarily large groups."""
    return add_running_total(df, lit(1), output_col, order_by, within)


def top_n_per_group(
    df: DataFrame,
    count: int,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= count)


def flag_best_candidate(df: DataFrame, candidate_col: str, score: Column) -> DataFrame:
    """Add ``is_best`` for the candidate with the lowest aggregate ``score``; ties go by sort order.

    ``df`` is read twice and should be materialised first.
    """
    scores_df = (
        df.groupBy(candidate_col)
        .agg(score.alias("score"))
        .where(col("score").isNotNull())
    )
    best_row = scores_df.orderBy("score", candidate_col).first()
    is_best = col(candidate_col) == best_row[candidate_col] if best_row else lit(False)
    return df.withColumn("is_best", is_best)
