"""Jobs that forecast each series independently and evaluate the forecasts on held-out weeks.

With ``panel_path``, a job reads a stored panel, such as the output of ``prepare_filled_panels`` or
``consolidate_sales_history``, instead of the raw sales. A panel written by ``store_series_panel``
also avoids the calendar scan, the shuffle and the gap filling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from packcast.domain import CUTOFFS, HORIZON, MIN_HISTORY, SERIES_KEYS
from packcast.functions import arrays, errors
from packcast.functions.fill import fill_neighbor_mean
from packcast.functions.scalars import is_finite
from packcast.models.arima import Order, fit_arima, forecast_arima
from packcast.models.arima_search import search_arima
from packcast.models.current import ModelRegistry
from packcast.models.series_boosting import forecast_by_boosting
from packcast.models.smoothing import (
    ADDITIVE,
    MULTIPLICATIVE,
    Smoothing,
    fit_smoothing,
    forecast_smoothing,
)
from packcast.operators import backtest, features
from packcast.operators.allocation import join_actuals
from packcast.operators.history import deduplicate_cells
from packcast.operators.panel import Panel
from packcast.operators.ranking import flag_best_candidate
from packcast.plans import inputs
from packcast.runtime import broadcast_if_small
from packcast.sources.runs import Run

DAMPED_SPEC = Smoothing(damped=True)
DAMPED_SEASONAL_SPEC = Smoothing(damped=True, season=MULTIPLICATIVE)
DAMPED_FIELDS = (
    "alpha",
    "beta",
    "phi",
    "start_level",
    "start_trend",
    "final_level",
    "final_trend",
)

# Candidate models compared at the last cutoff, numbered from 1 in the output.
SMOOTHING_VARIANTS = (
    Smoothing(trend=MULTIPLICATIVE),
    DAMPED_SPEC,
    Smoothing(season=ADDITIVE),
    Smoothing(season=MULTIPLICATIVE),
    DAMPED_SEASONAL_SPEC,
)
ARIMA_ORDERS = (
    Order(0, 1, 0, 0),
    Order(4, 0, 0, 0),
    Order(1, 1, 1, 1),
    Order(1, 6, 0, 1),
    Order(6, 6, 0, 0),
    Order(10, 6, 0, 0),
    Order(4, 8, 0, 0),
    Order(12, 12, 0, 0),
    Order(6, 6, 2, 2),
)
SELECTED_ORDER = Order(1, 1, 1, 1)
SELECTED_COEFFICIENTS = ("ar", "ma", "sar", "sma")

# Default cutoffs for a stored panel, as offsets back from the last entry in its calendar.
CUTOFF_OFFSETS_FROM_END = (30, 26, 22, 18, 14)

FOLD_KEYS = ("cutoff", *SERIES_KEYS)
ERROR_METRICS = ("mae", "rmse")


def backtest_mean_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the training mean and the mean of the last four weeks at five cutoffs."""
    run = Run.start(spark, "backtest_mean_baselines", output_dir)
    folds = backtest.split_panel(
        inputs.load_filled_panel(spark, data_dir, panel_path), cutoffs
    )
    scored = backtest.add_error_metrics(backtest.forecast_baselines(folds))
    scored = run.save(
        scored.select("model", *FOLD_KEYS, "forecast", *ERROR_METRICS), "errors"
    )
    summary = broadcast_if_small(backtest.summarise_errors(scored, ["model"]))
    run.log_metrics(summary.withColumnRenamed("model", "run"), ERROR_METRICS)
    return scored.join(summary.toDF("model", "model_mae", "model_rmse"), "model")


def leak_free_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    panel_path: str | None = None,
) -> DataFrame:
    """Backtest the mean baselines without data leakage, scoring against observed sales only.

    Series are filtered and imputed using only the data up to each cutoff. Imputing the full series
    would leak the first test weeks into the last training values.
    """
    panel = inputs.load_observed_panel(spark, data_dir, panel_path)
    folds = (
        backtest.split_panel(panel, cutoffs, min_test=0)
        .where(size(array_compact("train")) >= MIN_HISTORY)
        .withColumn("train", fill_neighbor_mean(col("train")))
    )
    scored = backtest.add_error_metrics(backtest.forecast_baselines(folds))
    return scored.select("model", *FOLD_KEYS, "forecast", "n_test", *ERROR_METRICS)


def compare_smoothing_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFFS[-1],
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit five exponential smoothing variants to each series and flag the most accurate variant."""
    run = Run.start(spark, "compare_smoothing_variants", output_dir)
    candidates = [
        forecast_smoothing(fit_smoothing(col("train"), spec), lit(HORIZON))
        for spec in SMOOTHING_VARIANTS
    ]
    panel = inputs.load_filled_panel(spark, data_dir, panel_path)
    return _score_candidates(run, panel, cutoff, "variant", candidates)


def compare_sarima_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFFS[-1],
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit nine seasonal ARIMA orders to each series and flag the most accurate order."""
    run = Run.start(spark, "compare_sarima_orders", output_dir)
    candidates = [
        _arima_forecasts(fit_arima(col("train"), order)) for order in ARIMA_ORDERS
    ]
    panel = inputs.load_filled_panel(spark, data_dir, panel_path)
    return _score_candidates(run, panel, cutoff, "order_no", candidates)


def backtest_holt_winters(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest damped-trend smoothing at five cutoffs, and save each fit with its error metrics.

    Seasonality is fitted only at the last cutoff, the only one with two years of history.
    """
    run = Run.start(spark, "backtest_holt_winters", output_dir)
    folds = backtest.split_panel(
        inputs.load_filled_panel(spark, data_dir, panel_path), cutoffs
    )
    fits = folds.withColumn("model", _fit_holt_winters(cutoffs))
    forecasts = forecast_smoothing(col("model"), size("actual"))
    return _save_backtest(run, fits.withColumn("forecasts", forecasts))


def backtest_sarima(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest seasonal ARIMA (1,1,1)(1,0,1) at five cutoffs, and save the fits and metrics."""
    run = Run.start(spark, "backtest_sarima", output_dir)
    panel = inputs.load_filled_panel(spark, data_dir, panel_path)
    model = fit_arima(
        col("train"), SELECTED_ORDER, backtest.max_test_steps(panel, cutoffs)
    )
    folds = backtest.split_panel(panel, cutoffs).withColumn("model", model)
    return _save_backtest(
        run, folds.withColumn("forecasts", _arima_forecasts(col("model")))
    )


def compare_forecasters(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest both baselines, Holt-Winters and seasonal ARIMA, and flag the lowest RMSE.

    A series is included at a cutoff only if every model produced a forecast for it, so all models
    are evaluated on the same data.
    """
    run = Run.start(spark, "compare_forecasters", output_dir)
    panel = inputs.load_filled_panel(spark, data_dir, panel_path)
    folds = backtest.split_panel(panel, cutoffs)
    train = col("train")
    n_test = size("actual")
    steps = backtest.max_test_steps(panel, cutoffs)
    levels = backtest.baseline_levels(train)
    forecasters = {
        name: array_repeat(level, n_test) for name, level in levels.items()
    } | {
        "holt_winters": forecast_smoothing(_fit_holt_winters(cutoffs), n_test),
        "sarima": _arima_forecasts(fit_arima(train, SELECTED_ORDER, steps)),
    }
    scored = backtest.add_error_metrics(
        backtest.forecast_common_folds(folds, forecasters)
    )
    summary = run.save_fits(backtest.summarise_errors(scored, ["model"]), "summary")
    run.log_metrics(summary.withColumnRenamed("model", "run"), ERROR_METRICS)
    return flag_best_candidate(summary, "model", F.min("rmse"))


def backtest_stored_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (),
    folder: str | None = None,
    panel_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest four forecasters on a stored panel from any year, without reading the raw sales.

    The panel source is, in order of precedence, the table at ``panel_path``, the wide sheets under
    ``folder`` or the archived sheets. ``cutoffs`` defaults to five dates near its calendar's end.
    """
    run = Run.start(spark, "backtest_stored_panel", output_dir)
    if not panel_path:
        run.save(
            deduplicate_cells(inputs.read_sheet_cells(spark, data_dir, folder)), "panel"
        )
    panel = inputs.load_filled_panel(spark, data_dir, panel_path or run.path("panel"))
    dates = panel.calendar
    train = col("train")
    n_test = size("actual")
    cutoffs = cutoffs or [
        dates[-1 - offset] for offset in CUTOFF_OFFSETS_FROM_END if offset < len(dates)
    ]
    levels = backtest.baseline_levels(train) | {"naive": element_at(train, -1)}
    forecasters = {name: array_repeat(level, n_test) for name, level in levels.items()}
    forecasters["damped"] = forecast_smoothing(
        fit_smoothing(train, DAMPED_SPEC), n_test
    )
    scored = backtest.compute_wide_errors(
        backtest.split_panel(panel, cutoffs), forecasters
    )
    scored = run.save_fits(scored, "errors")
    run.log_metrics(
        backtest.summarise_wide_errors(scored, list(forecasters), "run"), ERROR_METRICS
    )
    return scored


def search_arima_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' seasonal ARIMA order by AIC, using only data up to the last cutoff."""
    panel = inputs.load_filled_panel(spark, data_dir)
    train = arrays.first_n(col("y"), panel.count_through(CUTOFFS[-1]))
    return panel.with_columns(best=search_arima(train)).frame.select(
        *SERIES_KEYS, "best.*"
    )


def store_series_models(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a damped-trend model for each full series, and forecast from the saved table."""
    run = Run.start(spark, "store_series_models", output_dir)
    models = _fit_damped_models(inputs.load_filled_panel(spark, data_dir))
    return run.save_fits(models, "models").select(
        *SERIES_KEYS,
        "last_ds",
        "naive_sse",
        *(f"model.{name}" for name in (*DAMPED_FIELDS, "sse")),
        forecast_smoothing(col("model"), lit(HORIZON)).alias("forecasts"),
    )


def advance_series_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models_path: str | None = None,
    export_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored smoothing models with newly exported weeks and reforecast.

    The first run for an ``output_dir`` loads the :func:`store_series_models` table at
    ``models_path``, or fits new models if no path is given. Later runs resume from the saved state
    and read only the exports: the files in ``export_folder`` if given, otherwise the
    ``export_lines`` table.
    """
    run = Run.start(spark, "advance_series_models", output_dir)
    registry = ModelRegistry(spark, run.shared_path("series_models"))
    if registry.read() is None:
        if models_path:
            registry.start(spark.read.parquet(models_path))
        else:
            registry.start(
                _fit_damped_models(inputs.load_filled_panel(spark, data_dir))
            )
    return registry.advance(
        inputs.exported_sales(spark, data_dir, export_folder)
    ).select(
        *(*SERIES_KEYS, *(f"fitted.{name}" for name in DAMPED_FIELDS), "n_observed"),
        col("last_ds").alias("new_ds"),
        col("model.final_level").alias("new_level"),
        col("model.final_trend").alias("new_trend"),
        forecast_smoothing(col("model"), lit(HORIZON)).alias("forecasts"),
    )


def forecast_stored_sarima(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a seasonal ARIMA model for each full series, and forecast from that table only.

    Each row holds the coefficients and the final state. Failed fits are saved with nulls.
    """
    run = Run.start(spark, "forecast_stored_sarima", output_dir)
    panel = inputs.load_filled_panel(spark, data_dir)
    fit = col("fit")
    fitted_fields = ("coefficients", "sse", "last_errors")
    models = panel.with_columns(fit=fit_arima(col("y"), SELECTED_ORDER)).frame.select(
        *SERIES_KEYS,
        *_history_summary(panel),
        "fit.last_values",
        *(when(fit["fitted"], fit[name]).alias(name) for name in fitted_fields),
    )
    state = struct("coefficients", "last_values", "last_errors")
    return run.save_fits(models, "models").select(
        *(*SERIES_KEYS, "last_ds", "naive_sse", "last_values"),
        *(
            get("coefficients", i).alias(name)
            for i, name in enumerate(SELECTED_COEFFICIENTS)
        ),
        *(
            "sse",
            "last_errors",
            forecast_arima(state, SELECTED_ORDER).alias("forecasts"),
        ),
    )


def forecast_series_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 14 weeks with per-series boosted trees trained on lag features."""
    panel = inputs.load_zero_filled_panel(spark, data_dir).with_columns(
        actual=col("y"), y=features.hide_last(col("y"), HORIZON)
    )
    feature_cols = (*features.SIGNALS, "last_year_sales")
    panel = features.add_last_year(features.add_signals(panel))
    forecast = forecast_by_boosting(
        col("y"), [col(name) for name in feature_cols], HORIZON
    )
    return panel.with_columns(forecast=forecast).to_long(
        "actual", "forecast", start=-HORIZON
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and sMAPE for each planner and series."""
    actual = col("actual")
    forecast = col("forecast")
    valid_forecasts = inputs.forecasts(spark, data_dir).where(is_finite(forecast))
    metrics = (errors.mae, errors.mse, errors.rmse, errors.smape)
    return (
        join_actuals(valid_forecasts, inputs.actuals(spark, data_dir))
        .groupBy("model", *SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            *(metric(actual, forecast).alias(metric.__name__) for metric in metrics),
        )
    )


def _fit_holt_winters(cutoffs: Sequence[date]) -> Column:
    is_last_cutoff = col("cutoff") == max(cutoffs)
    train = col("train")
    return coalesce(
        fit_smoothing(when(~is_last_cutoff, train), DAMPED_SPEC),
        fit_smoothing(when(is_last_cutoff, train), DAMPED_SEASONAL_SPEC),
    )


def _fit_damped_models(panel: Panel) -> DataFrame:
    model = fit_smoothing(col("y"), DAMPED_SPEC).alias("model")
    return panel.frame.select(*SERIES_KEYS, *_history_summary(panel), model)


def _history_summary(panel: Panel) -> tuple[Column, Column]:
    naive_sse = arrays.sum_of_squares(array_compact(arrays.difference(col("y"))))
    return array_max(panel.dates).alias("last_ds"), naive_sse.alias("naive_sse")


def _arima_forecasts(model: Column) -> Column:
    return arrays.let(model, lambda fit: when(fit["fitted"], fit["forecasts"]))


def _score_candidates(
    run: Run, panel: Panel, cutoff: date, id_col: str, candidates: list[Column]
) -> DataFrame:
    """Score each candidate's forecasts on a single fold, fitting all candidates in one pass."""
    fold = backtest.split_panel(panel, [cutoff], min_test=0)
    exploded = fold.select(
        *SERIES_KEYS,
        "actual",
        posexplode(array(*candidates)).alias(id_col, "forecasts"),
    ).withColumn(id_col, col(id_col) + 1)
    scored = backtest.add_error_metrics(exploded).select(
        id_col, *SERIES_KEYS, "forecasts", "rmse"
    )
    return flag_best_candidate(run.save_fits(scored, "errors"), id_col, avg("rmse"))


def _save_backtest(run: Run, folds: DataFrame) -> DataFrame:
    fits = run.save_fits(backtest.add_error_metrics(folds).drop("train"), "fits")
    run.log_metrics(backtest.summarise_errors(fits), ERROR_METRICS)
    return backtest.explode_forecasts(fits, FOLD_KEYS)
