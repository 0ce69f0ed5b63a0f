"""Single-pass pairwise correlation of columns with missing values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnull,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from packcast.runtime import create_local_df

_PAIR_KEYS = ["column_a", "column_b"]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ordered column pair over its ``n`` complete rows.

    The result is null if either column is constant on those rows. The input is aggregated once,
    into moments per null pattern. Each pair then pools the patterns where both columns are non-null.
    """
    n = col("n")
    pair_window = Window.partitionBy(*_PAIR_KEYS)

    def mean_offset(mean_col: str) -> Column:
        return col(mean_col) - F.sum(n * col(mean_col)).over(pair_window) / F.sum(
            n
        ).over(pair_window)

    def pool_moment(moment_col: str, first_offset: str, second_offset: str) -> Column:
        return F.sum(n * (col(moment_col) + col(first_offset) * col(second_offset)))

    pearson = try_divide(
        pool_moment("covariance", "offset_a", "offset_b"),
        sqrt(
            pool_moment("a.var", "offset_a", "offset_a")
            * pool_moment("b.var", "offset_b", "offset_b")
        ),
    )
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    correlations_df = (
        _moments_by_null_pattern(df, columns)
        .withColumns(
            {"offset_a": mean_offset("a.mean"), "offset_b": mean_offset("b.mean")}
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum(n).alias("n"), when(both_vary, pearson).alias("correlation"))
    )
    pairs = product(columns, repeat=2)
    all_pairs_df = create_local_df(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    return all_pairs_df.join(correlations_df, _PAIR_KEYS, "left").fillna(0, "n")


def _moments_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments per null pattern and non-null pair. Spark deduplicates repeated aggregates."""

    def covariance_sql(a: str, b: str) -> str:
        return (
            f"var_pop(`{a}`)" if a == b else f"covar_pop(`{min(a, b)}`, `{max(a, b)}`)"
        )

    def moments_sql(a: str) -> str:
        mean = f"sum(`{a}`) / count(*)"
        return f"struct({mean} mean, {covariance_sql(a, a)} var, min(`{a}`) low, max(`{a}`) high)"

    pairs_sql = ", ".join(
        f"struct('{a}' column_a, '{b}' column_b, {moments_sql(a)} a, {moments_sql(b)} b,"
        f" {covariance_sql(a, b)} covariance)"
        for a, b in product(columns, repeat=2)
    )
    return (
        df.selectExpr(
            *(f"nanvl(double(`{name}`), null) AS `{name}`" for name in columns)
        )
        .groupBy(xxhash64(*(isnull(name) for name in columns)))
        .agg(count("*").alias("n"), expr(f"array({pairs_sql})").alias("pairs"))
        .select("n", inline("pairs"))
        .where(col("covariance").isNotNull())
    )
