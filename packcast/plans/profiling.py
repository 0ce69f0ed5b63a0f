"""Jobs that profile the sales facts: column statistics, totals and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packcast.domain import PEAK_WEEKS
from packcast.operators import correlation, profile, totals
from packcast.operators.panel import (
    build_panel,
    exclude_dates,
    to_wide,
    aggregate_weekly_totals,
)
from packcast.plans import inputs
from packcast.sources.runs import Run

CATEGORICAL_COLUMNS = ("game_code", "outlet_id", "district_id", "region_id", "draw_id")
NUMERIC_COLUMNS = (*CATEGORICAL_COLUMNS, "sold")
HIERARCHY_LEVELS = {
    "network": None,
    "district": "district_id",
    "game": "game_code",
    "outlet": "outlet_id",
}
GAME_KEYS = ["game_code"]


def preview_sales(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the ``first`` and ``last`` few sales facts with a date, to show the date range."""
    return profile.preview_head_and_tail(
        inputs.sales(spark, data_dir), ["ds", "row_id"], count
    )


def profile_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile every numeric sales column, and write the sales without the constant columns."""
    run = Run.start(spark, "profile_sales", output_dir)
    sales = inputs.sales(spark, data_dir)
    column_stats = run.save(profile.describe_columns(sales, NUMERIC_COLUMNS), "profile")
    run.save(profile.drop_constant_columns(sales, column_stats), "sales")
    return column_stats


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked value counts for games, outlets, districts, regions and draws."""
    return profile.value_counts(inputs.sales(spark, data_dir), CATEGORICAL_COLUMNS)


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of games, outlets, districts, regions and draws."""
    return profile.distinct_counts(inputs.sales(spark, data_dir), CATEGORICAL_COLUMNS)


def district_game_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by district and game, with 0 for combinations that have no sales."""
    crosstab = profile.crosstab(
        inputs.sales(spark, data_dir), "district_id", "game_code", "sold"
    )
    return crosstab.withColumn("sold", crosstab["sold"].cast("double"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the numeric sales columns."""
    return correlation.correlation_matrix(
        inputs.sales(spark, data_dir), NUMERIC_COLUMNS
    )


def hierarchy_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales at the network, district, game and outlet levels."""
    return totals.hierarchy_totals(inputs.sales(spark, data_dir), HIERARCHY_LEVELS)


def game_totals_and_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's total sales and peak week."""
    return totals.totals_and_peaks(_load_weekly_game_sales(spark, data_dir), GAME_KEYS)


def game_series_without_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the games' weekly sales and exclude the New Year peaks, which obscure the trends."""
    game_panel = build_panel(inputs.sales(spark, data_dir), GAME_KEYS, min_history=1)
    return exclude_dates(game_panel.to_long("y"), PEAK_WEEKS).withColumnRenamed(
        "y", "sold"
    )


def game_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly sales to one column per game, for plotting."""
    return to_wide(_load_weekly_game_sales(spark, data_dir), GAME_KEYS)


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each game's weekly sales by year and by month."""
    return totals.box_stats_by_period(
        _load_weekly_game_sales(spark, data_dir), GAME_KEYS
    )


def game_upper_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's IQR-based upper outlier fence and count the weeks above it."""
    return totals.upper_fences(_load_weekly_game_sales(spark, data_dir), GAME_KEYS)


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each game's sales by month of the year."""
    monthly_sales = totals.monthly_totals(
        _load_weekly_game_sales(spark, data_dir), "game_code"
    )
    return monthly_sales.withColumnRenamed("y", "sold")


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the quantities sold per district and game, in one pass."""
    return profile.approx_quartiles(
        inputs.sales(spark, data_dir), ["district_id", *GAME_KEYS], "sold"
    )


def approx_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's distinct outlet and draw counts, per month and overall, in one pass."""
    distinct_cols = {"n_outlets": "outlet_id", "n_draws": "draw_id"}
    return profile.approx_distinct_by_month(
        inputs.sales(spark, data_dir), "game_code", distinct_cols
    )


def _load_weekly_game_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_weekly_totals(inputs.sales(spark, data_dir), GAME_KEYS)
