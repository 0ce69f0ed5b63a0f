"""Column profiling for fact tables: distributions, frequencies and crosstabs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_format,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    trunc,
    try_divide,
    when,
)

from packcast.operators.ranking import add_row_number, add_running_total
from packcast.runtime import broadcast_if_small, checkpointed, create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def preview_head_and_tail(
    df: DataFrame, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the ``first`` and ``last`` ``count`` rows, labelled in ``edge``, without a full sort."""
    non_null_df = df.dropna(subset=list(order_by))
    head_df, tail_df = (
        non_null_df.orderBy(*order_by, ascending=edge == "first")
        .limit(count)
        .select(lit(edge).alias("edge"), "*")
        for edge in ("first", "last")
    )
    return head_df.union(tail_df)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles of each numeric column.

    All statistics derive from value frequencies. Quartiles use cumulative frequencies, because
    Spark's exact ``percentile`` would collect a column's values in a single task.
    """
    value = col("value")
    frequency = col("frequency")
    frequencies_df = checkpointed(_value_frequencies(df, columns))
    n = F.sum(when(value.isNotNull(), frequency).otherwise(0))
    summary_df = broadcast_if_small(
        frequencies_df.groupBy("column_name").agg(
            n.alias("n"),
            (F.sum(frequency) - n).alias("n_null"),
            F.count(value).alias("n_distinct"),
            try_divide(F.sum(value.cast("double") * frequency), n).alias("mean"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )
    )
    cumulative_df = add_running_total(
        frequencies_df.where(value.isNotNull()),
        frequency,
        "through",
        ["value"],
        ["column_name"],
    )
    sum_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    dispersion_df = (
        cumulative_df.join(summary_df, "column_name")
        .groupBy("column_name")
        .agg(
            sqrt(try_divide(sum_squares, F.sum(frequency) - 1)).alias("std"),
            *(
                _quantile_from_ranks(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )
    names_df = create_local_df(df.sparkSession, zip(columns), "column_name string")
    return (
        names_df.join(summary_df, "column_name", "left")
        .join(dispersion_df, "column_name", "left")
        .fillna(0, ["n", "n_null", "n_distinct"])
        .select(
            *("column_name", "n", "n_null", "n_distinct", "mean", "std"),
            *("minimum", *QUARTILES, "maximum"),
            (col("n_distinct") <= 1).alias("is_constant"),
        )
    )


def drop_constant_columns(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Drop the columns that :func:`describe_columns` found to have at most one distinct value."""
    return df.drop(
        *(row.column_name for row in stats_df.where("is_constant").collect())
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null ``code`` per column as ``n``, ranked most frequent first in ``place``."""
    counts_df = (
        _value_frequencies(df, columns)
        .toDF("column_name", "code", "n")
        .dropna(subset="code")
    )
    return add_row_number(counts_df, "place", [desc("n"), "code"], ["column_name"])


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    frequencies_df = _value_frequencies(df, columns)
    return frequencies_df.groupBy("column_name").agg(
        F.count("value").alias("n_distinct")
    )


def crosstab(df: DataFrame, row_key: str, column_key: str, value: str) -> DataFrame:
    """Sum ``value`` for every combination of two columns' values, filling missing ones with 0.

    The grid is built from the aggregated cells, one block of ``column_key`` values at a time, so
    either axis can have high cardinality.
    """
    non_null_df = df.dropna(subset=[row_key, column_key, value])
    cells_df = checkpointed(
        non_null_df.groupBy(row_key, column_key).agg(F.sum(value).alias(value))
    )
    n_blocks = df.sparkSession.sparkContext.defaultParallelism
    column_keys_df = cells_df.select(column_key).distinct()
    column_keys_df = column_keys_df.withColumn(
        "_block", pmod(F.hash(column_key), lit(n_blocks))
    )
    block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
    row_keys_df = (
        cells_df.select(row_key)
        .distinct()
        .withColumn("_block", block_ids)
        .repartition(n_blocks)
    )
    grid_df = row_keys_df.join(broadcast_if_small(column_keys_df), "_block").select(
        row_key, column_key
    )
    return grid_df.join(cells_df, [row_key, column_key], "left").fillna(0, value)


def approx_quartiles(
    df: DataFrame, by: Sequence[str], value: str, accuracy: int = 1000
) -> DataFrame:
    """Compute exact count, min and max per group, and quartiles with rank error ``1 / accuracy``."""
    estimates = percentile_approx(value, list(QUARTILES.values()), accuracy)
    return (
        df.dropna(subset=[*by, value])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def approx_distinct_by_month(
    df: DataFrame, by: str, distinct_cols: Mapping[str, str], precision: int = 14
) -> DataFrame:
    """Estimate distinct counts per ``by`` and month, and over ``all`` months.

    ``distinct_cols`` maps output names to input columns. The overall counts merge the monthly HLL
    sketches, so the input is read once. The default precision has a standard error of about 0.8%.
    """
    monthly_df = (
        df.dropna(subset=[by, "ds"])
        .groupBy(by, trunc("ds", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                hll_sketch_agg(column, precision).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_df.withColumn("period_name", explode(periods))
        .groupBy(by, "period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                _estimate_cardinality(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Self-union the sketch so the estimate uses only its registers and is independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = df.unpivot([], list(columns), "column_name", "value")
    if dict(long_df.dtypes)["value"] in ("float", "double"):
        long_df = long_df.withColumn("value", nanvl("value", lit(None)))
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def _quantile_from_ranks(quantile: float) -> Column:
    """Linearly interpolate between the values on either side of rank ``quantile * (n - 1)``."""
    rank = quantile * (col("n") - 1)
    lower = F.min(when(col("through") > floor(rank), col("value"))).cast("double")
    upper = F.min(when(col("through") > ceil(rank), col("value"))).cast("double")
    return lower + (upper - lower) * F.max(rank - floor(rank))
