"""Test forecasting from stored panels and models instead of raw sales data."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from packcast.plans import (
    backtests,
    diagnostics_sql,
    inputs,
    loading,
    panels,
    panels_sql,
)
from packcast.sources.runs import Run, read_run_metrics
from tests import awkward_tables
from tests.support import (
    assert_same_table,
    get_single_output_path,
    get_physical_plan,
    run_duckdb_sql,
    query_series_by_key,
    week_date,
)


@pytest.fixture(scope="module")
def stored_panel(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("panels")
    panels.prepare_filled_panels(spark, small_dir, output_dir=str(output_dir))
    return get_single_output_path(
        output_dir, "prepare_filled_panels", "neighbor_filled"
    )


@pytest.mark.parametrize("name", ["mean_baselines", "holt_winters", "sarima"])
def test_backtest_from_stored_panel_matches_backtest_from_sales(
    spark, small_dir, stored_panel, name
):
    job = getattr(backtests, f"backtest_{name}")
    cutoffs = [week_date(60), week_date(120)]
    panel_result = job(
        spark, "nowhere", cutoffs=cutoffs, panel_path=stored_panel
    ).toArrow()
    assert set(panel_result["cutoff"].to_pylist()) == set(cutoffs)
    assert_same_table(panel_result, job(spark, small_dir, cutoffs=cutoffs).toArrow())


@pytest.fixture(scope="module")
def series_panel(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("series")
    panels.store_series_panel(spark, small_dir, output_dir=str(output_dir))
    return get_single_output_path(output_dir, "store_series_panel", "panel")


@pytest.mark.parametrize(
    "job", [backtests.backtest_sarima, backtests.leak_free_backtest]
)
def test_fitting_from_series_panel_uses_single_scan_without_shuffle(
    spark, small_dir, series_panel, job
):
    def capture_plan_and_save(run, df, name, original_save=Run.save):
        captured_plans.append(get_physical_plan(df))
        return original_save(run, df, name)

    captured_plans = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Run, "save", capture_plan_and_save)
        patch.delattr(inputs, "build_panel")
        result_df = job(spark, "nowhere", panel_path=series_panel)
    plan = [*captured_plans, get_physical_plan(result_df)][0]
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(n_observed,30)" in plan and plan.count(":array<") == 1
    assert_same_table(result_df.toArrow(), job(spark, small_dir).toArrow())


def test_incremental_series_panel_load_matches_full_load(spark, data_dir, tmp_path):
    sales_df = inputs.sales(spark, data_dir)
    panel_path = None
    in_first_batch = f"coalesce(ds < '{week_date(20)}' and row_id % 7 > 0 and outlet_id % 3 > 0, false)"
    for batch_id, condition in enumerate(
        [in_first_batch, "false", f"not {in_first_batch}"]
    ):
        (batch_dir := tmp_path / str(batch_id)).mkdir()
        pq.write_table(
            sales_df.where(condition).toArrow(), batch_dir / "ticket_sales.parquet"
        )
        options = {"panel_path": panel_path, "output_dir": str(batch_dir)}
        result_df = panels.store_series_panel(spark, str(batch_dir), **options)
        panel_path = get_single_output_path(batch_dir, "store_series_panel", "panel")
    assert_same_table(
        result_df.toArrow(), run_duckdb_sql(panels_sql.STORE_SERIES_PANEL, data_dir)
    )


def test_incomplete_series_panel_is_rejected(spark, tmp_path):
    (tmp_path / "series").mkdir()
    with pytest.raises(ValueError, match="no whole panel"):
        backtests.backtest_sarima(spark, "nowhere", panel_path=str(tmp_path))


def test_sheet_backtest_derives_cutoffs_from_date_range(spark, tmp_path):
    # Outlet 1 sells 0, 1, 2, ... and outlet 2 always 5. A later sheet corrects a week of outlet 2.
    lines = [f"{week_date(week)},{week},{5 if week else 99}" for week in range(30)]
    first_sheet = "\n".join(["date,1_1,1_2,1_3", *lines])
    sheets = [
        (1, "a.csv", first_sheet),
        (2, "b.csv", f"date,1_2,1_1\n{week_date(0)},5,"),
    ]
    awkward_tables.write_table(tmp_path, "archive_sheets", sheets)
    result_df = backtests.backtest_stored_panel(
        spark, str(tmp_path), output_dir=str(tmp_path)
    )
    metrics = (
        result_df.toPandas()
        .set_index(["outlet_id", "cutoff"])
        .drop(columns="game_code")
    )
    assert sorted(metrics.index) == [
        (outlet_id, week_date(week)) for outlet_id in (1, 2) for week in (3, 7, 11, 15)
    ]
    assert (
        set(metrics.pop("n_test")) == {14}
        and metrics.loc[2].abs().max(axis=None) < 1e-9
    )
    trend_metrics = metrics.loc[1, week_date(15)]
    assert (
        trend_metrics.mean_mae,
        trend_metrics.last4_mae,
        trend_metrics.naive_mae,
    ) == (15, 9, 7.5)
    assert (
        trend_metrics.naive_rmse == pytest.approx(72.5**0.5)
        and trend_metrics.damped_rmse < trend_metrics.naive_rmse
    )
    logged_mae_df = read_run_metrics(spark, str(tmp_path)).where(
        "run = 'naive' and metric = 'mae'"
    )
    assert logged_mae_df.first().value == 3.75


def test_consolidated_history_can_be_backtested(spark, small_dir, tmp_path):
    loading.consolidate_sales_history(spark, small_dir, output_dir=str(tmp_path))
    history_path = get_single_output_path(
        tmp_path, "consolidate_sales_history", "history"
    )
    metrics = backtests.backtest_stored_panel(
        spark, "nowhere", panel_path=history_path
    ).toPandas()
    assert metrics.cutoff.nunique() == 5 and np.isfinite(metrics.damped_rmse).all()


def _reference_errors_and_forecasts(y, ar, ma, sar, sma):
    """Compute residuals and forecasts by applying the SARIMA difference equation week by week."""
    diffs, residuals = [0.0] * 53, [0.0] * 53
    for observed_diff in [*np.diff(y), *[None] * 14]:
        predicted_diff = ar * diffs[-1] + sar * diffs[-52] - ar * sar * diffs[-53]
        predicted_diff += (
            ma * residuals[-1] + sma * residuals[-52] + ma * sma * residuals[-53]
        )
        diffs.append(predicted_diff if observed_diff is None else observed_diff)
        residuals.append(diffs[-1] - predicted_diff)
    return np.array(residuals[53:-14]), y[-1] + np.cumsum(diffs[-14:])


def test_stored_sarima_models_match_difference_equation(spark, data_dir):
    series = query_series_by_key(diagnostics_sql.ROLLING_MEAN, data_dir)
    models = backtests.forecast_stored_sarima(spark, data_dir).collect()
    assert len(models) == len(series)
    beats_ma_only = []
    for model in models:
        y = series[model.game_code, model.outlet_id]
        residuals, forecasts = _reference_errors_and_forecasts(
            y, model.ar, model.ma, model.sar, model.sma
        )
        np.testing.assert_allclose(model.forecasts, forecasts, atol=1e-6)
        np.testing.assert_allclose(model.last_errors, residuals[-53:], atol=1e-6)
        np.testing.assert_allclose(model.last_values, y[-54:])
        assert model.sse == pytest.approx(residuals @ residuals)
        ma_only_residuals = (
            _reference_errors_and_forecasts(y, 0, ma, 0, 0)[0]
            for ma in np.linspace(-1, 1, 41)
        )
        if model.naive_sse:
            beats_ma_only.append(
                model.sse < min(resid @ resid for resid in ma_only_residuals)
            )
    assert np.mean(beats_ma_only) > 0.5
