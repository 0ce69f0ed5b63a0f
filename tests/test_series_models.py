"""Test per-series models against known values, brute-force references and holdout accuracy."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from packcast.models.arima import Order, fit_arima
from packcast.models.smoothing import (
    ADDITIVE,
    MULTIPLICATIVE,
    Smoothing,
    fit_smoothing,
    forecast_smoothing,
)
from packcast.plans import backtests, backtests_sql, diagnostics_sql, panels_sql
from packcast.sources.runs import read_run_metrics
from tests import awkward_tables
from tests.support import (
    evaluate_array_function,
    get_single_output_path,
    collect_sorted_rows,
    run_duckdb_sql,
    query_series_by_key,
    week_date,
)


@pytest.fixture(scope="module")
def filled(small_dir):
    return query_series_by_key(diagnostics_sql.ROLLING_MEAN, small_dir)


def _rmse(actual, forecast):
    return float(np.sqrt(np.mean((np.asarray(actual) - forecast) ** 2)))


def _count_train_weeks(cutoff):
    return (cutoff - week_date(0)).days // 7 + 1


@pytest.mark.parametrize(
    ("form", "law"),
    [
        (Smoothing(), lambda t: 20 + 3 * t),
        (Smoothing(trend=MULTIPLICATIVE), lambda t: 20 * 1.02**t),
        (Smoothing(damped=True), lambda t: 500 - 400 * 0.95**t),
        (Smoothing(season=ADDITIVE, period=4), lambda t: 50 + 9 * (t % 4)),
        (
            Smoothing(season=MULTIPLICATIVE, period=4),
            lambda t: (200 + t) * (1 + t % 4 / 4),
        ),
    ],
)
def test_smoothing_extrapolates_series_matching_its_spec(spark, form, law):
    values = law(np.arange(68.0))
    (forecasts,) = evaluate_array_function(
        spark,
        lambda y: forecast_smoothing(fit_smoothing(y, form), lit(6)),
        [values[:62]],
    )
    assert forecasts == pytest.approx(values[62:], rel=2e-3)


def test_smoothing_handles_constant_short_and_non_positive_series(spark):
    def fit_and_forecast(y):
        return forecast_smoothing(
            fit_smoothing(y, backtests.DAMPED_SEASONAL_SPEC), lit(2)
        )

    series = [[7] * 110, [4], [5, 0, 5], [5, None, 5], []]
    assert evaluate_array_function(spark, fit_and_forecast, series) == [
        [7, 7],
        [4, 4],
        None,
        None,
        None,
    ]


def _run_damped_smoothing(y, alpha, beta, phi, level, trend):
    sse = 0.0
    for value in y:
        forecast = level + phi * trend
        sse += (value - forecast) ** 2
        new_level = alpha * value + (1 - alpha) * forecast
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * phi * trend
    return sse, level, trend


def test_stored_models_match_reference_and_grid_search_accuracy(spark, data_dir):
    series = query_series_by_key(diagnostics_sql.ROLLING_MEAN, data_dir)
    models = backtests.store_series_models(spark, data_dir).collect()
    assert len(models) == len(series)
    param_grid = np.array(list(product(np.linspace(0, 1, 11), repeat=3))).T
    for model in models:
        y = series[model[:2]]
        expected = _run_damped_smoothing(
            y, model.alpha, model.beta, model.phi, model.start_level, model.start_trend
        )
        assert (model.sse, model.final_level, model.final_trend) == pytest.approx(
            expected, abs=1e-7
        )
        trend_multipliers = np.cumsum(model.phi ** np.arange(1, 15))
        assert model.forecasts == pytest.approx(
            model.final_level + trend_multipliers * model.final_trend
        )
        assert all(0 <= param <= 1 for param in (model.alpha, model.beta, model.phi))
        assert model.naive_sse == pytest.approx((np.diff(y) ** 2).sum())
        assert model.sse <= model.naive_sse + 1e-6
        assert (
            model.sse
            <= 1.02 * _run_damped_smoothing(y, *param_grid, y[0], 0.0)[0].min() + 1e-6
        )


def _simulate_arima_series(ar, ma, length, seed=0):
    innovations = np.random.default_rng(seed).normal(size=length)
    diffs = np.zeros(length)
    for t in range(length):
        diffs[t] = innovations[t] + sum(
            c * diffs[t - lag] for lag, c in ar.items() if t >= lag
        )
        diffs[t] += sum(c * innovations[t - lag] for lag, c in ma.items() if t >= lag)
    return diffs.cumsum()


@pytest.mark.parametrize(
    ("order", "ar", "ma", "expected"),
    [
        (Order(2, 0), {1: 0.6, 2: -0.3}, {}, [0.6, -0.3]),
        (Order(1, 1), {1: 0.6}, {1: 0.4}, [0.6, 0.4]),
        (Order(0, 1, 1, 0), {4: 0.5}, {1: -0.7}, [-0.7, 0.5]),
        (Order(0, 1, 0, 1), {}, {1: 0.4, 4: -0.5, 5: -0.2}, [0.4, -0.5]),
    ],
)
def test_arima_recovers_true_coefficients(spark, order, ar, ma, expected):
    (fit,) = evaluate_array_function(
        spark,
        lambda y: fit_arima(y, order, period=4),
        [_simulate_arima_series(ar, ma, 3000)],
    )
    assert fit.coefficients == pytest.approx(expected, abs=0.06)


def test_arima_forecasts_match_difference_equation(spark):
    y = _simulate_arima_series({1: 0.5, 4: 0.3}, {1: 0.3}, 200)
    (fit,) = evaluate_array_function(
        spark, lambda y: fit_arima(y, Order(1, 1, 1, 1), 9, period=4), [y]
    )
    ar, ma, sar, sma = fit.coefficients
    diffs, residuals = [0.0] * 5, [0.0] * 5
    for observed_diff in [*np.diff(y), *[None] * 9]:
        predicted_diff = ar * diffs[-1] + sar * diffs[-4] - ar * sar * diffs[-5]
        predicted_diff += (
            ma * residuals[-1] + sma * residuals[-4] + ma * sma * residuals[-5]
        )
        diffs.append(predicted_diff if observed_diff is None else observed_diff)
        residuals.append(diffs[-1] - predicted_diff)
    assert fit.sse == pytest.approx(np.square(residuals).sum())
    assert fit.forecasts == pytest.approx(y[-1] + np.cumsum(diffs[-9:]))


def test_failed_arima_fit_does_not_affect_other_series(spark):
    series = [[6] * 5, [3], [1, float("inf"), 2, 3, 4], [1, None, 2, 3, 4]]
    fits = evaluate_array_function(
        spark, lambda y: fit_arima(y, backtests.SELECTED_ORDER, 2), series
    )
    assert [fit.fitted for fit in fits] == [True, True, False, False]
    assert [fit.forecasts for fit in fits[:2]] == [[6, 6], [3, 3]]


def _exact_log_likelihood(diffs, row):
    """Compute the log-likelihood from the full covariance matrix, using a long impulse response."""
    split_indices = np.cumsum([row.p, row.q, row.seasonal_p, row.seasonal_q])
    ar, ma, seasonal_ar, seasonal_ma, constant = np.split(
        np.array(row.coefficients), split_indices
    )

    def lag_polynomial_fft(nonseasonal_coefs, seasonal_coefs):
        seasonal_poly = np.zeros(52 * len(seasonal_coefs) + 1)
        seasonal_poly[::52] = [1, *seasonal_coefs]
        return np.fft.rfft(np.convolve([1, *nonseasonal_coefs], seasonal_poly), 2**18)

    freq_response = lag_polynomial_fft(ma, seasonal_ma) / lag_polynomial_fft(
        -ar, -seasonal_ar
    )
    n = len(diffs)
    covariance = np.fft.irfft(np.abs(freq_response) ** 2)[
        np.abs(np.subtract.outer(range(n), range(n)))
    ]
    centred = diffs - constant.sum()
    variance = centred @ np.linalg.solve(covariance, centred) / n
    return (
        -(n * (np.log(2 * np.pi * variance) + 1) + np.linalg.slogdet(covariance)[1]) / 2
    )


def test_order_search_matches_exact_likelihood_and_beats_random_walk(
    spark, small_dir, filled
):
    results = backtests.search_arima_orders(spark, small_dir).collect()
    assert len(results) == len(filled)
    for row in results:
        diffs = np.diff(filled[row[:2]][:113])
        if np.mean(diffs**2) < 1e-12:
            assert set(row[2:]) == {None}
            continue
        assert row.walk_aic == pytest.approx(
            112 * (np.log(2 * np.pi * np.mean(diffs**2)) + 1) + 2
        )
        assert row.log_likelihood == pytest.approx(
            _exact_log_likelihood(diffs, row), abs=1e-2
        )
        assert row.aic == pytest.approx(
            2 * (len(row.coefficients) + 1) - 2 * row.log_likelihood
        )
        assert row.aic <= row.walk_aic
    assert (
        np.mean([row.aic < row.walk_aic - 1 for row in results if row.aic is not None])
        > 0.8
    )


@pytest.mark.parametrize(
    ("job", "n_candidates"),
    [(backtests.compare_smoothing_variants, 5), (backtests.compare_sarima_orders, 9)],
)
def test_comparisons_flag_most_accurate_candidate(
    spark, small_dir, filled, job, n_candidates
):
    result = job(spark, small_dir).toPandas()
    candidate_col = result.columns[0]
    assert len(result) == n_candidates * len(filled)
    for row in result.itertuples(index=False):
        y = filled[row.game_code, row.outlet_id]
        if (
            candidate_col == "variant"
            and row.variant in (1, 4, 5)
            and y[:113].min() <= 0
        ):
            assert row.forecasts is None and np.isnan(row.rmse)
        else:
            assert row.rmse == pytest.approx(_rmse(y[113:127], row.forecasts))
    best = result[result.is_best]
    assert set(best[candidate_col]) == {
        result.groupby(candidate_col).rmse.mean().idxmin()
    }
    assert best.rmse.median() < np.median(
        [_rmse(y[113:127], y[112]) for y in filled.values()]
    )


@pytest.mark.parametrize(
    "job", [backtests.backtest_holt_winters, backtests.backtest_sarima]
)
def test_backtests_persist_fits_and_log_metrics(
    spark, small_dir, filled, tmp_path, job
):
    result = (
        job(spark, small_dir, output_dir=str(tmp_path)).toPandas().sort_values("ds")
    )
    rmse_by_cutoff, naive_rmses = {}, []
    for (cutoff, *key), fold_pdf in result.groupby(
        ["cutoff", "game_code", "outlet_id"]
    ):
        train, actual = np.split(
            filled[tuple(key)],
            [_count_train_weeks(cutoff), _count_train_weeks(cutoff) + 14],
        )[:2]
        assert list(fold_pdf.actual) == pytest.approx(actual)
        is_seasonal = job is backtests.backtest_holt_winters and len(train) == 113
        assert list(fold_pdf.forecast.isna()) == [is_seasonal and train.min() <= 0] * 14
        rmse_by_cutoff.setdefault(cutoff, []).append(
            _rmse(actual, fold_pdf.forecast.to_numpy())
        )
        naive_rmses.append(_rmse(actual, train[-1]))
    rmse_per_fit = np.array(list(rmse_by_cutoff.values()))
    assert np.nanmedian(rmse_per_fit) <= 1.25 * np.median(naive_rmses)

    fits_df = spark.read.parquet(get_single_output_path(tmp_path, job.__name__, "fits"))
    assert fits_df.where("model.sse >= 0").count() == np.isfinite(rmse_per_fit).sum()
    logged_rmse = (
        read_run_metrics(spark, str(tmp_path)).where("metric = 'rmse'").first()
    )
    assert logged_rmse.value == pytest.approx(np.nanmean(rmse_per_fit, axis=1).mean())


def test_forecasters_are_compared_on_common_folds(spark, awkward_dir):
    fold_keys = list(backtests.FOLD_KEYS)
    baselines = run_duckdb_sql(
        backtests_sql.BACKTEST_MEAN_BASELINES, awkward_dir
    ).to_pandas()
    rmse_by_fold = baselines.pivot(index=fold_keys, columns="model", values="rmse")
    for model in ("holt_winters", "sarima"):
        backtest_pdf = getattr(backtests, f"backtest_{model}")(
            spark, awkward_dir
        ).toPandas()
        backtest_pdf["square"] = (backtest_pdf.actual - backtest_pdf.forecast) ** 2
        rmse_by_fold[model] = np.sqrt(backtest_pdf.groupby(fold_keys).square.mean())
    assert rmse_by_fold.holt_winters.isna().any()
    expected = rmse_by_fold.dropna().groupby("cutoff").mean().mean()
    result = backtests.compare_forecasters(spark, awkward_dir).collect()
    assert {row.model: row.rmse for row in result} == pytest.approx(expected.to_dict())
    assert [row.model for row in result if row.is_best] == [expected.idxmin()]


def test_series_boosting_accuracy_is_comparable_to_mean_baseline(spark, small_dir):
    series = np.nan_to_num(
        list(query_series_by_key(panels_sql.FILL_FORWARD, small_dir).values())
    )
    result = backtests.forecast_series_boosting(spark, small_dir).toPandas()
    assert (
        len(result) == 14 * len(series) and result.actual.sum() == series[:, -14:].sum()
    )
    baseline_mae = np.abs(
        series[:, -14:] - series[:, :-14].mean(axis=1, keepdims=True)
    ).mean()
    assert (
        np.abs(result.actual - result.forecast).mean(skipna=False) <= 1.1 * baseline_mae
    )


def test_series_boosting_has_no_holdout_leakage(spark, awkward_dir, tmp_path):
    dates = (
        run_duckdb_sql(panels_sql.FILL_FORWARD, awkward_dir)["ds"]
        .unique()
        .sort()
        .to_pylist()
    )
    perturbed_rows = [
        (*row[:7], row[7] * 9, row[8]) if row[1] in dates[-14:] and row[7] else row
        for row in awkward_tables.generate_sales_rows()
    ]
    awkward_tables.write_table(tmp_path, "ticket_sales", perturbed_rows)
    before, after = (
        collect_sorted_rows(
            backtests.forecast_series_boosting(spark, input_dir).drop("actual")
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert before == after
