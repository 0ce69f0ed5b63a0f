"""Tests for incremental updates of stored smoothing models, checked against full recomputation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from packcast.models import current
from packcast.models.smoothing import (
    ADDITIVE,
    MULTIPLICATIVE,
    Smoothing,
    _initial_seasonal_terms,
    _run_smoothing,
    update_smoothing,
    fit_smoothing,
    forecast_smoothing,
)
from packcast.plans import backtests, backtests_sql
from packcast.runtime import stored
from tests import awkward_tables
from tests.support import (
    assert_same_table,
    get_single_output_path,
    create_panel,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)

SMOOTHING_VARIANTS = [
    Smoothing(damped=True),
    Smoothing(trend=MULTIPLICATIVE, damped=True),
    Smoothing(season=ADDITIVE, period=4),
    Smoothing(damped=True, season=MULTIPLICATIVE, period=4),
]


@pytest.fixture(scope="module")
def fitted(spark, small_dir, tmp_path_factory):
    """Return the fitted models' path and a directory with the flattened models and export lines."""
    output_dir = tmp_path_factory.mktemp("fitted")
    flat_models_df = backtests.store_series_models(
        spark, small_dir, output_dir=str(output_dir)
    )
    pq.write_table(flat_models_df.toArrow(), output_dir / "series_models.parquet")
    (output_dir / "export_lines.parquet").symlink_to(
        f"{small_dir}/export_lines.parquet"
    )
    return get_single_output_path(output_dir, "store_series_models", "models"), str(
        output_dir
    )


@pytest.mark.parametrize("form", SMOOTHING_VARIANTS)
def test_incremental_update_matches_full_recomputation(spark, form):
    drift = np.random.default_rng(2).normal(0.3, 2, (10, 4)).cumsum(axis=0)
    y = (60 + drift + [9, 0, -9, 0]).ravel()[:39]
    models_df = stored(
        create_panel(spark, [y[:29]])
        .with_columns(m=fit_smoothing(col("y"), form))
        .frame
    )
    model_after_gap = update_smoothing(
        col("m"), array_repeat(lit(None).cast("double"), 3)
    )
    before, after, forecast, forecast_after_gap = models_df.select(
        *("m", update_smoothing(col("m"), lit(y[29:].tolist()))),
        *(
            forecast_smoothing(col("m"), lit(8)),
            forecast_smoothing(model_after_gap, lit(5)),
        ),
    ).first()
    initial_state = np.array(before[:6])[:, None], _initial_seasonal_terms(
        y[:29, None], form
    )
    errors, level, trend, season = _run_smoothing(y[:, None], *initial_state, form)
    assert after[:6] == before[:6] and forecast_after_gap == pytest.approx(forecast[3:])
    assert after[6:9] == pytest.approx((*level, *trend, (errors**2).sum()))
    assert after.season == pytest.approx(np.roll(np.ravel(season), -39))


def test_update_job_matches_recursive_sql_and_uses_no_python_udfs(
    spark, small_dir, fitted, monkeypatch
):
    expected = run_duckdb_sql(backtests_sql.ADVANCED_SMOOTHING_STATES, fitted[1])
    result_df = backtests.advance_series_models(spark, small_dir)
    plans = []
    original_save = current.save_table
    assert_same_table(
        result_df.drop("forecasts").toArrow(), expected.drop_columns("forecasts")
    )
    expected_sorted = expected.sort_by(
        [("game_code", "ascending"), ("outlet_id", "ascending")]
    )
    np.testing.assert_allclose(
        [r[-1] for r in collect_sorted_rows(result_df)],
        expected_sorted["forecasts"].to_pylist(),
    )
    assert len(set(expected["n_observed"].to_pylist())) > 1

    def record_plan_and_save(df, path, options):
        plans.append(get_physical_plan(df))
        return original_save(df, path, options=options)

    monkeypatch.setattr(current, "save_table", record_plan_and_save)
    without_sales_df = backtests.advance_series_models(
        spark, fitted[1], models_path=fitted[0]
    )
    assert collect_sorted_rows(without_sales_df) == collect_sorted_rows(result_df)
    assert len(plans) == 2 and not any(
        "Python" in plan or "Arrow" in plan for plan in plans
    )


def test_incremental_updates_match_single_batch_and_are_idempotent(
    spark, fitted, tmp_path
):
    game, outlet = collect_sorted_rows(
        spark.read.parquet(fitted[0]).select("game_code", "outlet_id")
    )[0]
    # Synthetic export lines: a stale week, two rows in one week, a series with no model, a return.
    sales = [
        ("09-22", outlet, 99),
        ("10-06", outlet, 4),
        ("10-06", outlet, 5),
        ("10-13", -1, 7),
    ]
    sales += [("10-20", outlet, -3)]
    lines = [
        (n, "a.csv", f"1,2019-{d},{game},{o},1,1,1,{y}")
        for n, (d, o, y) in enumerate(sales)
    ]

    def run_update(output_name, n_lines):
        awkward_tables.write_table(tmp_path, "export_lines", lines[:n_lines])
        paths = {"models_path": fitted[0], "output_dir": str(tmp_path / output_name)}
        return collect_sorted_rows(
            backtests.advance_series_models(spark, str(tmp_path), **paths)
        )

    assert all(
        row[9] == 0 and row[7:9] == row[11:13] for row in run_update("stepwise", 1)
    )
    run_update("stepwise", 3)
    (tmp_path / "stepwise/series_models/000007-stopped").mkdir()
    batch_result = run_update("at_once", 5)
    assert run_update("stepwise", 5) == batch_result == run_update("at_once", 5)
    assert (batch_result[0][9], str(batch_result[0][10])) == (2, "2019-10-20")
    assert len(list((tmp_path / "at_once/series_models").iterdir())) == 2
