"""Sales totals at each hierarchy level, and summary statistics of weekly totals.

The summaries expect one ``y`` per key and date, so the calendar length bounds their group sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    make_date,
    min_by,
    month,
    monthname,
    percentile,
    posexplode,
    struct,
    when,
    year,
)

from packcast.operators.profile import QUARTILES, crosstab


def hierarchy_totals(
    facts_df: DataFrame, levels: Mapping[str, str | None], value_col: str = "sold"
) -> DataFrame:
    """Compute the sum and row count per hierarchy level, member and date in a single scan.

    ``levels`` maps each level name to its column. A level mapped to ``None`` is the grand total
    and has a single member with ID 0.
    """
    members = [
        col(column) if column else lit(0).cast("long") for column in levels.values()
    ]
    return (
        facts_df.dropna(subset=["ds", value_col])
        .select(
            "ds", value_col, posexplode(array(*members)).alias("level", "member_id")
        )
        .dropna(subset="member_id")
        .groupBy("level", "member_id", "ds")
        .agg(F.sum(value_col).alias(value_col), count("*").alias("n_rows"))
        .withColumn("level_name", lit(list(levels))[col("level")])
        .select("level_name", "member_id", "ds", value_col, "n_rows")
    )


def totals_and_peaks(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' total, week count and peak week, breaking ties by earliest date."""
    return weekly_df.groupBy(*keys).agg(
        F.sum("y").alias("total_sold"),
        count("*").alias("n_weeks"),
        min_by("ds", struct(-col("y"), "ds")).alias("peak_ds"),
        F.max("y").alias("peak_sold"),
    )


def box_stats(
    weekly_df: DataFrame, keys: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group, with whiskers of up to ``iqr_factor`` * IQR."""
    y = col("y")
    q25 = col("q25")
    q75 = col("q75")
    lower_fence = q25 - iqr_factor * (q75 - q25)
    upper_fence = q75 + iqr_factor * (q75 - q25)
    return (
        _with_quartiles(weekly_df, keys)
        .groupBy(*keys, *QUARTILES)
        .agg(
            count("*").alias("n"),
            least(F.min(when(y >= lower_fence, y)), q25).alias("whisker_low"),
            greatest(F.max(when(y <= upper_fence, y)), q75).alias("whisker_high"),
            count_if(~y.between(lower_fence, upper_fence)).alias("n_outliers"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")
    )


def box_stats_by_period(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each series by year, and by month across all years."""
    periods = create_map(lit("year"), year("ds"), lit("month"), month("ds"))
    periods_df = weekly_df.select(
        *keys, "y", explode(periods).alias("period_kind", "period_no")
    )
    return box_stats(periods_df, [*keys, "period_kind", "period_no"])


def upper_fences(
    weekly_df: DataFrame, keys: Sequence[str], iqr_factor: float = 1.6
) -> DataFrame:
    """Compute the upper outlier fence, Q3 + ``iqr_factor`` * IQR, and count the weeks above it."""
    q25, q75 = col("q25"), col("q75")
    # Cross-multiply by integers so floating-point error cannot count a week exactly on the fence.
    ratio = Fraction(str(iqr_factor))
    is_outlier = (col("y") - q75) * ratio.denominator > (q75 - q25) * ratio.numerator
    return (
        _with_quartiles(weekly_df, keys)
        .groupBy(*keys, "q25", "q75")
        .agg(
            (q75 + iqr_factor * (q75 - q25)).alias("fence"),
            count_if(is_outlier).alias("n_above"),
        )
    )


def monthly_totals(weekly_df: DataFrame, key: str) -> DataFrame:
    """Sum ``y`` per key and month across all years, assigning each week to its ``ds`` month."""
    totals_df = crosstab(
        weekly_df.withColumn("month_no", month("ds")), key, "month_no", "y"
    )
    month_name = monthname(make_date(lit(2000), "month_no", lit(1)))
    return totals_df.select(key, "month_no", month_name.alias("month_name"), "y")


def _with_quartiles(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    quartiles = percentile("y", list(QUARTILES.values())).over(
        Window.partitionBy(*keys)
    )
    return weekly_df.withColumn("quartiles", quartiles).select(
        *keys,
        "y",
        *(col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)),
    )
