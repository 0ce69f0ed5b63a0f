"""Jobs that aggregate sales facts into aligned weekly series and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, size, when

from packcast.domain import CUTOFFS, MIN_HISTORY, SERIES_KEYS, WEEK_KEYS
from packcast.functions import fill
from packcast.operators import coverage, panel
from packcast.operators.backtest import assign_folds
from packcast.plans import inputs
from packcast.runtime import compute_task_count
from packcast.sources.runs import Run
from packcast.sources.series_panel import load_panel, save_panel
from packcast.sources.splits import SPLIT_KEYS

# Each write task sorts all its rows by fold and split, and each week appears in several folds.
FOLD_ROWS_PER_TASK = 2_000_000


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' observed and missing weeks, and rank the series by ascending length."""
    return coverage.rank_by_coverage(inputs.sales(spark, data_dir))


def series_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of series lengths, to help choose a minimum history."""
    return coverage.length_histogram(
        coverage.compute_series_lengths(inputs.sales(spark, data_dir))
    )


def dense_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and week, with missing values zero-filled in ``y_zero``."""
    dense = panel.build_panel(
        inputs.sales(spark, data_dir), min_history=1, every_week=True
    )
    return dense.with_columns(y_zero=fill.fill_zero(col("y"))).to_long("y", "y_zero")


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each gap with the last observed value."""
    observed = inputs.load_observed_panel(spark, data_dir)
    return observed.with_columns(y_forward=fill.fill_forward(col("y"))).to_long(
        "y", "y_forward"
    )


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each gap by linear interpolation between its observed neighbours."""
    observed = inputs.load_observed_panel(spark, data_dir)
    return observed.with_columns(y_linear=fill.fill_linear(col("y"))).to_long(
        "y", "y_linear"
    )


def prepare_filled_panels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write backward-filled and neighbour-mean-filled panels of the series with enough history."""
    run = Run.start(spark, "prepare_filled_panels", output_dir)
    fill_exprs = {
        "y_backward": fill.fill_backward(col("y")),
        "y_neighbor": fill.fill_neighbor_mean(col("y")),
    }
    filled = (
        inputs.load_observed_panel(spark, data_dir)
        .with_columns(**fill_exprs)
        .checkpointed()
    )
    run.save_all(
        backward_filled=filled.to_long("y_backward").withColumnRenamed(
            "y_backward", "y"
        ),
        neighbor_filled=filled.to_long("y_neighbor").withColumnRenamed(
            "y_neighbor", "y"
        ),
    )
    return filled.to_long("y", *fill_exprs)


def store_series_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one row per series, plus the calendar, so that backtests start without a shuffle.

    Series with enough history are also stored imputed, as ``y_neighbor``. With ``panel_path``, the
    sales are an incremental load, including late-arriving rows, added to the panel stored there.
    Short series are retained because later loads may bring them up to the minimum history.
    Returns the new panel with one row per series and date.
    """
    run = Run.start(spark, "store_series_panel", output_dir)
    all_series = panel.build_panel(inputs.sales(spark, data_dir), min_history=1)
    if panel_path:
        all_series = panel.sum_panels(load_panel(spark, panel_path), all_series)
    eligible_y = when(col("n_observed") >= MIN_HISTORY, col("y"))
    with_counts = all_series.evaluated("y").with_columns(
        n_observed=size(array_compact("y"))
    )
    filled = with_counts.with_columns(y_neighbor=fill.fill_neighbor_mean(eligible_y))
    stored = save_panel(filled, run.path("panel"))
    null_safe = stored.with_columns(y_neighbor=coalesce("y_neighbor", array()))
    return null_safe.to_long("y", "y_neighbor", carry=["n_observed"])


def compare_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out error of each fill method per game."""
    return coverage.leave_one_out_fill_errors(
        inputs.load_observed_panel(spark, data_dir), ["game_code"]
    )


def sample_series(
    spark: SparkSession, data_dir: str, *, count: int = 10, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of whole series for inspection."""
    sampled = panel.sample_series(
        inputs.load_observed_panel(spark, data_dir), count, seed
    )
    return sampled.to_long("y", carry=["pick_no"])


def rolling_origin_folds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the observed weeks of all series as five model-agnostic train/test folds."""
    run = Run.start(spark, "rolling_origin_folds", output_dir)
    sales = inputs.sales(spark, data_dir)
    n_tasks = compute_task_count(
        spark, sales.count() * len(CUTOFFS), FOLD_ROWS_PER_TASK
    )
    folds = assign_folds(
        panel.aggregate_weekly_totals(sales).repartition(n_tasks, *SERIES_KEYS)
    )
    folds = folds.select("fold", *WEEK_KEYS, "cutoff", "split_name", "step", "y")
    return run.save(folds, "folds", partition_by=SPLIT_KEYS)
