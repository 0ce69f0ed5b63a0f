"""Input loaders shared by multiple jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from packcast.domain import MIN_HISTORY
from packcast.functions.fill import fill_neighbor_mean, fill_zero
from packcast.operators.allocation import aggregate_actuals, get_latest_forecasts
from packcast.operators.panel import Panel, build_panel
from packcast.sources.sales_export import read_sales_csv, parse_valid_sales
from packcast.sources.series_panel import is_series_panel, load_panel
from packcast.sources.splits import read_split_folder
from packcast.sources.tables import SCHEMAS, read_table
from packcast.sources.wide_sheets import parse_sheets, read_sheets


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales fact table."""
    return read_table(spark, data_dir, "ticket_sales")


def exported_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the valid rows of the newer sales exports, from the files in ``folder`` if given."""
    if folder:
        return read_sales_csv(spark, folder)
    return parse_valid_sales(read_table(spark, data_dir, "export_lines"))


def read_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pack size, planned write-off and price for each game."""
    return read_table(spark, data_dir, "game_policy")


def splits(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read the prepared train/test splits for all folds, from the files in ``folder`` if given."""
    if folder:
        return read_split_folder(spark, folder)
    return read_table(spark, data_dir, "fold_features")


def read_sheet_cells(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the cells of the archived wide sheets, or of the files under ``folder`` if given."""
    if folder:
        return read_sheets(spark, folder)
    return parse_sheets(read_table(spark, data_dir, "archive_sheets"))


def read_saved_models(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the trees of each fold's saved model, from the table at ``path`` if given."""
    if path:
        return spark.read.schema(SCHEMAS["model_trees"]).parquet(path)
    return read_table(spark, data_dir, "model_trees")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each planner forecast."""
    return get_latest_forecasts(read_table(spark, data_dir, "planner_forecasts"))


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read actual sales, aggregated to one row per series and week."""
    return aggregate_actuals(read_table(spark, data_dir, "weekly_actuals"))


def load_observed_panel(
    spark: SparkSession, data_dir: str, panel_path: str | None = None
) -> Panel:
    """Load the series with enough history to model, leaving missing weeks as nulls.

    If ``panel_path`` is given, it is read instead of the raw sales. It can point to a stored series
    panel or to a long-format table with one ``y`` per series and week.
    """
    if panel_path and is_series_panel(spark, panel_path):
        return _filter_min_history(load_panel(spark, panel_path), "y")
    if panel_path:
        return build_panel(spark.read.parquet(panel_path), value="y")
    return build_panel(sales(spark, data_dir))


def load_filled_panel(
    spark: SparkSession, data_dir: str, panel_path: str | None = None
) -> Panel:
    """Load the observed panel with missing weeks imputed by the mean of neighbouring values."""
    if panel_path and is_series_panel(spark, panel_path):
        return _filter_min_history(load_panel(spark, panel_path), "y_neighbor")
    observed = load_observed_panel(spark, data_dir, panel_path)
    return observed.with_columns(y=fill_neighbor_mean(col("y")))


def load_zero_filled_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the observed panel with missing weeks filled with zero sales."""
    return load_observed_panel(spark, data_dir).with_columns(y=fill_zero(col("y")))


def _filter_min_history(panel: Panel, values: str) -> Panel:
    filtered_df = panel.frame.where(col("n_observed") >= MIN_HISTORY)
    return replace(panel, frame=filtered_df.select(*panel.keys, col(values).alias("y")))
