"""Rolling-origin backtests: fold splitting, mean baselines and forecast error metrics.

A *folds* DataFrame has one row per series and cutoff, with the arrays ``train``, ``actual`` and
``test_dates``. A forecaster adds ``forecasts``, aligned with ``actual``, so scoring needs no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from packcast.domain import CUTOFFS, HORIZON
from packcast.functions import arrays
from packcast.operators.panel import Panel

RECENT_WEEKS = 4

# The recent mean replaces the overall mean only if it is better by more than rounding error.
MIN_IMPROVEMENT = 1e-9


def assign_folds(
    weekly_df: DataFrame, cutoffs: Sequence[date] = CUTOFFS, horizon: int = HORIZON
) -> DataFrame:
    """Explode each row into the folds it belongs to, labelled as ``train`` or ``test``.

    Folds are numbered from 1. For test rows, ``step`` is the week number after the cutoff.
    """
    days_after = datediff("ds", "cutoff")
    return (
        weekly_df.where(col("ds") <= max(cutoffs) + timedelta(weeks=horizon))
        .select("*", posexplode(lit(list(cutoffs))).alias("fold", "cutoff"))
        .where(days_after <= 7 * horizon)
        .withColumns(
            {
                "fold": col("fold") + 1,
                "split_name": when(days_after > 0, "test").otherwise("train"),
                "step": when(days_after > 0, ceil(days_after / 7).cast("int")),
            }
        )
    )


def max_test_steps(
    panel: Panel, cutoffs: Sequence[date] = CUTOFFS, horizon: int = HORIZON
) -> int:
    """Return the forecast length needed to cover any fold; exceeds ``horizon`` for daily data."""
    return max(
        horizon, *(_split_sizes(panel, cutoff, horizon)[1] for cutoff in cutoffs)
    )


def fold_bounds(
    panel: Panel,
    cutoffs: Sequence[date] = CUTOFFS,
    horizon: int = HORIZON,
    min_test: int = 1,
) -> Column:
    """Build an array of ``cutoff``, ``n_train`` and ``n_test`` for cutoffs with both splits."""
    bounds = []
    for cutoff in cutoffs:
        n_train, n_test = _split_sizes(panel, cutoff, horizon)
        if n_train and n_test >= min_test:
            bounds.append(f"struct(date'{cutoff}', {n_train}, {n_test})")
    bounds_type = "array<struct<cutoff: date, n_train: int, n_test: int>>"
    return expr(f"cast(array({', '.join(bounds)}) as {bounds_type})")


def split_panel(
    panel: Panel,
    cutoffs: Sequence[date] = CUTOFFS,
    horizon: int = HORIZON,
    min_test: int = 1,
) -> DataFrame:
    """Split a panel into folds: train through each cutoff, test on the next ``horizon`` weeks."""
    n_train = col("n_train")
    n_test = col("n_test")
    bounds = fold_bounds(panel, cutoffs, horizon, min_test)
    return panel.frame.select(*panel.keys, "y", inline(bounds)).select(
        "cutoff",
        *panel.keys,
        F.slice("y", 1, n_train).alias("train"),
        F.slice("y", n_train + 1, n_test).alias("actual"),
        F.slice(panel.dates, n_train + 1, n_test).alias("test_dates"),
    )


def baseline_levels(train: Column) -> dict[str, Column]:
    """Return each baseline's constant forecast: the overall or the recent training mean."""
    return {
        "mean": arrays.mean(train),
        f"last{RECENT_WEEKS}": arrays.mean(arrays.last_n(train, RECENT_WEEKS)),
    }


def forecast_baselines(folds: DataFrame) -> DataFrame:
    """Return one row per fold and baseline ``model``, repeating ``forecast`` in ``forecasts``."""
    levels = [
        struct(lit(model).alias("model"), level.alias("forecast"))
        for model, level in baseline_levels(col("train")).items()
    ]
    return folds.select("*", inline(array(*levels))).withColumn(
        "forecasts", array_repeat("forecast", size("actual"))
    )


def forecast_common_folds(
    folds: DataFrame, forecasters: Mapping[str, Column]
) -> DataFrame:
    """Return ``forecasts`` per fold and ``model``, dropping folds where any model fails."""
    results = [
        struct(lit(model).alias("model"), forecasts.alias("forecasts"))
        for model, forecasts in forecasters.items()
    ]

    def keep_if_complete(fold_results: Column) -> Column:
        return when(forall(fold_results["forecasts"], isnotnull), fold_results)

    return folds.select("*", inline(arrays.let(array(*results), keep_if_complete)))


def add_error_metrics(folds: DataFrame) -> DataFrame:
    """Add ``n_test``, ``mae`` and ``rmse`` over test dates with both a forecast and an actual."""
    errors = array_compact(arrays.elementwise_subtract(col("forecasts"), col("actual")))
    return (
        folds.withColumn("misses", errors)
        .withColumns(
            {
                "n_test": array_size("misses").cast("long"),
                "mae": arrays.mean_absolute(col("misses")),
                "rmse": arrays.root_mean_square(col("misses")),
            }
        )
        .drop("misses")
    )


def summarise_errors(errors_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average ``mae`` and ``rmse`` over the series of each cutoff, then over the cutoffs."""
    averages = [avg("mae").alias("mae"), avg("rmse").alias("rmse")]
    return errors_df.groupBy(*by, "cutoff").agg(*averages).groupBy(*by).agg(*averages)


def compute_wide_errors(
    folds: DataFrame, forecasters: Mapping[str, Column]
) -> DataFrame:
    """Return one row per fold with ``n_test`` and each ``<model>_mae`` and ``<model>_rmse``."""
    actual = col("actual")
    errors = {
        name: arrays.elementwise_subtract(forecasts, actual)
        for name, forecasts in forecasters.items()
    }
    metrics = {"mae": arrays.mean_absolute, "rmse": arrays.root_mean_square}
    return folds.withColumns(errors).select(
        *folds.drop("train", "actual", "test_dates").columns,
        size(actual).alias("n_test"),
        *(
            metric(col(model)).alias(f"{model}_{name}")
            for model in forecasters
            for name, metric in metrics.items()
        ),
    )


def summarise_wide_errors(
    errors_df: DataFrame, models: Sequence[str], model_col: str
) -> DataFrame:
    """Unpivot :func:`compute_wide_errors` output into ``model_col`` and summarise per model."""
    stack_args = ", ".join(f"'{model}', {model}_mae, {model}_rmse" for model in models)
    long_df = errors_df.selectExpr(
        "cutoff", f"stack({len(models)}, {stack_args}) as ({model_col}, mae, rmse)"
    )
    return summarise_errors(long_df, [model_col])


def explode_forecasts(folds: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return one row per fold and test date: ``id_cols``, ``ds``, ``actual`` and ``forecast``."""
    forecasts = coalesce(F.slice("forecasts", 1, size("actual")), array())
    zipped = arrays_zip("test_dates", "actual", forecasts)
    return folds.select(*id_cols, inline(zipped).alias("ds", "actual", "forecast"))


def select_best_baseline(
    panel: Panel, cutoffs: Sequence[date] = CUTOFFS, horizon: int = HORIZON
) -> DataFrame:
    """Select each series' baseline ``model`` with the lower ``score``, and its next ``forecast``.

    The score is the test RMSE averaged over the cutoffs; the forecast uses the whole series.
    """
    y = col("y")
    bounds = fold_bounds(panel, cutoffs, horizon)

    def score_baseline(model: str, level: Column) -> Column:
        def fold_rmse(fold: Column) -> Column:
            forecast = baseline_levels(arrays.first_n(y, fold["n_train"]))[model]
            actual = F.slice(y, fold["n_train"] + 1, fold["n_test"])
            return arrays.root_mean_square(arrays.subtract_scalar(actual, forecast))

        score = arrays.mean(transform(bounds, fold_rmse))
        return struct(
            lit(model).alias("model"), score.alias("score"), level.alias("forecast")
        )

    def select_best(scored: Column) -> Column:
        overall, recent = scored[0], scored[1]
        is_recent_better = overall["score"] - recent["score"] > MIN_IMPROVEMENT
        return array(when(is_recent_better, recent).otherwise(overall))

    candidates = array(
        *(score_baseline(*baseline) for baseline in baseline_levels(y).items())
    )
    return panel.frame.select(*panel.keys, inline(arrays.let(candidates, select_best)))


def forecast_recent_mean(
    facts: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[date] = CUTOFFS,
    weeks: int = RECENT_WEEKS,
) -> DataFrame:
    """Return the recent weekly mean (``forecast``) and next week's sales (``actual``) per fold.

    Series that start after a cutoff are excluded from it. Weeks without facts count as 0, so no
    calendar is needed and all cutoffs are computed in a single aggregation by series.
    """

    def sum_sales(after: date, n_weeks: int) -> Column:
        in_window = (col("ds") > after) & (
            col("ds") <= after + timedelta(weeks=n_weeks)
        )
        return F.sum(when(in_window, col("sold")).otherwise(0))

    folds = [
        struct(
            lit(cutoff).alias("cutoff"),
            (sum_sales(cutoff - timedelta(weeks=weeks), weeks) / weeks).alias(
                "forecast"
            ),
            sum_sales(cutoff, 1).alias("actual"),
        )
        for cutoff in cutoffs
    ]
    return (
        facts.where(col("ds") <= max(cutoffs) + timedelta(weeks=1))
        .groupBy(*keys)
        .agg(F.min("ds").alias("first_ds"), array(*folds).alias("folds"))
        .select(*keys, "first_ds", inline("folds"))
        .where(col("first_ds") <= col("cutoff"))
        .drop("first_ds")
    )


def _split_sizes(panel: Panel, cutoff: date, horizon: int) -> tuple[int, int]:
    n_train = panel.count_through(cutoff)
    return n_train, panel.count_through(cutoff + timedelta(weeks=horizon)) - n_train
