"""Tests for anomaly detection and stationarity, checked against single-series implementations."""

import math

import numpy as np
import pytest

from packcast.functions import stationarity
from packcast.operators.anomalies import esd_critical_value
from packcast.operators.decomposition import additive_decomposition
from packcast.plans import diagnostics, diagnostics_sql, panels_sql
from tests import awkward_tables
from tests.support import (
    evaluate_array_function,
    create_panel,
    collect_sorted_rows,
    run_duckdb_sql,
    query_series_by_key,
)


def _reference_trend(y):
    moving_avg = np.convolve(y, np.r_[0.5, np.ones(51), 0.5] / 52, "valid")
    head = np.polyval(np.polyfit(range(52), moving_avg[:52], 1), range(-26, 0))
    tail = np.polyval(np.polyfit(range(52), moving_avg[-52:], 1), range(52, 78))
    return np.r_[head, moving_avg, tail]


def _reference_anomalies(y):
    """Return ``(y, step, score)`` for each anomaly found by the seasonal hybrid ESD test."""
    detrended = y - _reference_trend(y)
    remaining = {t: y[t] - detrended[t % 52 :: 52].mean() for t in range(len(y))}
    candidates, n_anomalies = [], 0
    for step in range(1, 6):
        deviations = np.abs(
            np.array(list(remaining.values())) - np.median(list(remaining.values()))
        )
        if np.median(deviations) < 1e-9:
            break
        index = np.flatnonzero(deviations >= deviations.max() - 1e-9)[0]
        score = deviations[index] / (1.4826 * np.median(deviations))
        if score > esd_critical_value(len(remaining)):
            n_anomalies = step
        candidates.append((y[list(remaining)[index]], step, score))
        del remaining[list(remaining)[index]]
    return candidates[:n_anomalies]


def _reference_dickey_fuller(y):
    """Return ``(lags, statistic, critical, nonstationary)``, or None for an untestable series."""
    diffs, n = np.diff(y), len(y)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lags, start):
        x = np.array([[1, y[t], *diffs[t - lags : t]] for t in range(start, n - 1)])
        beta = np.linalg.lstsq(x, diffs[start:])[0]
        return x, beta, ((diffs[start:] - x @ beta) ** 2).sum()

    if np.isnan(y).any():
        return None
    x, _, sse = fit_ols(max_lags, max_lags)
    if np.linalg.matrix_rank(x) < max_lags + 2 or sse < 1e-15:
        return None
    lags = np.argmin(
        [len(x) * np.log(fit_ols(k, max_lags)[2]) + 2 * k for k in range(max_lags + 1)]
    )
    x, beta, sse = fit_ols(lags, lags)
    n_obs = len(x)
    statistic = beta[1] / math.sqrt(
        sse / (n_obs - lags - 2) * (np.linalg.pinv(x)[1] ** 2).sum()
    )
    critical = -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3
    return lags, statistic, critical, statistic > critical


def test_esd_critical_values_match_published_table():
    # Rosner's example: 54 observations at the 5% significance level.
    critical_values = [esd_critical_value(54 - n_removed) for n_removed in range(5)]
    assert critical_values == pytest.approx(
        [3.158, 3.151, 3.143, 3.136, 3.128], abs=1e-3
    )


def test_series_anomalies(spark, data_dir):
    series = query_series_by_key(diagnostics_sql.ROLLING_MEAN, data_dir)
    expected = [
        (*key, *anomaly)
        for key in sorted(series)
        for anomaly in _reference_anomalies(series[key])
    ]
    result = diagnostics.series_anomalies(spark, data_dir).drop("ds").collect()
    assert expected
    np.testing.assert_allclose(
        sorted(result, key=lambda row: (*row[:2], row.step)), expected
    )


def test_network_anomalies(spark, data_dir):
    totals_sql = "SELECT ds, sum(sold)::DOUBLE AS y FROM ticket_sales GROUP BY ds"
    totals = run_duckdb_sql(totals_sql, data_dir).drop_null().sort_by("ds").to_pydict()
    result = diagnostics.network_anomalies(spark, data_dir).orderBy("step").collect()
    np.testing.assert_allclose(
        [row[1:] for row in result], _reference_anomalies(np.array(totals["y"]))
    )
    assert result and all(
        totals["y"][totals["ds"].index(row.ds)] == row.y for row in result
    )


def test_adf_test(spark, data_dir):
    series = query_series_by_key(diagnostics_sql.ROLLING_MEAN, data_dir)
    result = diagnostics.adf_test(spark, data_dir).collect()
    assert len(result) == len(series)
    for row in result:
        assert row[2:] == pytest.approx(
            _reference_dickey_fuller(series[row[:2]]) or (None,) * 4
        )


def test_stationarity_report(spark, data_dir):
    filled = query_series_by_key(diagnostics_sql.ROLLING_MEAN, data_dir).values()
    observed = query_series_by_key(panels_sql.FILL_FORWARD, data_dir).values()
    preparations = {
        "detrended": query_series_by_key(
            diagnostics_sql.DECOMPOSE_ADDITIVE, data_dir, "scaled"
        ).values(),
        "filled": filled,
        "filled_diff1": [np.diff(y) for y in filled],
        "filled_diff2": [y[2:] - y[:-2] for y in filled],
        "zero_diff1": [np.diff(np.nan_to_num(y)) for y in observed],
    }
    expected = []
    for name, series in preparations.items():
        results = [_reference_dickey_fuller(y) for y in series]
        n_nonstationary = sum(result[3] for result in results if result)
        expected.append(
            (
                name,
                len(results),
                results.count(None),
                n_nonstationary,
                n_nonstationary / len(results),
            )
        )
    assert (
        collect_sorted_rows(diagnostics.stationarity_report(spark, data_dir))
        == expected
    )


def test_decomposition_requires_two_years_of_history(spark, tmp_path):
    awkward_tables.write_table(
        tmp_path, "ticket_sales", awkward_tables.generate_sales_rows(n_weeks=40)
    )
    for job in (diagnostics.decompose_additive, diagnostics.series_anomalies):
        assert job(spark, str(tmp_path)).collect() == []
    report_df = diagnostics.stationarity_report(spark, str(tmp_path))
    detrended_df = report_df.where("preparation = 'detrended'")
    assert detrended_df.where("n_series > 0 and n_untestable = n_series").count() == 1


@pytest.mark.parametrize("period", [4, 7])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, period):
    trend = 10 + 0.5 * np.arange(4 * period)
    seasonal = np.tile(np.arange(period) - (period - 1) / 2, 4)
    components = additive_decomposition(
        create_panel(spark, [trend + seasonal]), period
    ).frame.first()
    np.testing.assert_allclose(
        [components.trend, components.seasonal], [trend, seasonal], atol=1e-9
    )


def test_adf_and_kpss_distinguish_white_noise_from_random_walks(spark):
    noise = np.random.default_rng(3).normal(size=300)
    series = [noise, noise.cumsum(), noise.cumsum().cumsum(), [4] * 300, [1, 2]]
    nonstationary = evaluate_array_function(
        spark, lambda y: stationarity.dickey_fuller(y)["nonstationary"], series
    )
    assert nonstationary == [False, True, True, None, None]
    assert evaluate_array_function(spark, stationarity.kpss_diff_order, series[:4]) == [
        0,
        1,
        2,
        0,
    ]


def _reference_canova_hansen(y, period):
    """Return the Canova-Hansen statistic on Fourier terms, with residuals scaled per phase."""
    n = len(y)
    angles = (
        2
        * np.pi
        * np.outer(np.arange(1, n + 1), np.arange(1, period // 2 + 1))
        / period
    )
    fourier_terms = np.c_[np.cos(angles), np.sin(angles)][:, : period - 1]
    x = np.c_[np.ones(n), fourier_terms]
    residuals = y - x @ np.linalg.lstsq(x, y)[0]
    variances = [residuals[phase::period].var() for phase in range(period)]
    correction = 0
    for phase, phase_var in enumerate(variances):
        floored_var = max(phase_var, np.quantile(variances, 0.75), 1e-12)
        weeks = range(phase, n, period)
        residuals[phase::period] /= floored_var**0.5
        for k, t in enumerate(weeks, 1):
            expected_square = k * (len(weeks) - k) / (len(weeks) - 1)
            correction += (
                (1 - phase_var / floored_var)
                * expected_square
                * min(period, n - t)
                * period
            )
    partial_sums = (fourier_terms * residuals[:, None]).cumsum(axis=0)
    covariance = fourier_terms[:period].T @ fourier_terms[:period] / period
    return (
        np.trace(np.linalg.solve(covariance, partial_sums.T @ partial_sums))
        + correction
    ) / n**2


def test_seasonal_random_walk_requires_seasonal_differencing(spark):
    noise = np.random.default_rng(5).normal(size=(100, 4))
    stable = (noise + [5, 0, -5, 0]).ravel()
    seasonal_walk = noise.cumsum(axis=0).ravel()
    series = [stable, seasonal_walk, [3] * 400, seasonal_walk[:12]]
    results = evaluate_array_function(
        spark, lambda y: stationarity.seasonal_diff_order(y, period=4), series
    )
    assert [result.seasonal_diffs for result in results] == [0, 1, 0, 0]
    expected = [
        _reference_canova_hansen(stable, 4),
        _reference_canova_hansen(seasonal_walk, 4),
        None,
        None,
    ]
    assert [result.statistic for result in results] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("length", "least_power"), [(113, 0.3), (160, 0.8), (520, 0.95)]
)
def test_distinguishes_annual_seasonal_random_walk_from_noise(
    spark, length, least_power
):
    noise = np.random.default_rng(11).normal(size=(200, 10, 52))
    series = np.vstack([noise, noise.cumsum(axis=1)]).reshape(400, -1)[:, :length]
    orders = [
        row[1]
        for row in evaluate_array_function(
            spark, stationarity.seasonal_diff_order, series
        )
    ]
    false_positive_rate, power = (np.reshape(orders, (2, 200)) > 0).mean(axis=1)
    assert false_positive_rate <= 0.1 and power >= least_power


@pytest.mark.parametrize(
    ("length", "least_power"), [(113, 0.3), (160, 0.8), (520, 0.95)]
)
@pytest.mark.parametrize("peak_week", [3, 17])
def test_peak_week_variance_is_not_misclassified_as_random_walk(
    spark, length, least_power, peak_week
):
    noise = np.random.default_rng(12).normal(size=(400, 10, 52))
    seasonal = np.where(np.arange(52) == peak_week, 800, 100)
    series = (seasonal * (1 + 0.1 * np.vstack([noise, noise.cumsum(axis=1)]))).reshape(
        800, -1
    )
    orders = [
        r[1]
        for r in evaluate_array_function(
            spark, stationarity.seasonal_diff_order, series[:, :length]
        )
    ]
    false_positive_rate, power = (np.reshape(orders, (2, 400)) > 0).mean(axis=1)
    assert false_positive_rate <= 0.1 and power >= least_power


def test_seasonal_diff_orders(spark, small_dir):
    series = query_series_by_key(diagnostics_sql.ROLLING_MEAN, small_dir)
    result = diagnostics.seasonal_diff_orders(spark, small_dir).toPandas()
    assert len(result) == 5 * len(series)
    group_sizes = result.groupby(["cutoff", "seasonal_diffs"]).cutoff.transform("size")
    assert (result.n_series == group_sizes).all()
    tested = result.dropna()
    assert set(map(str, tested.cutoff)) == {"2018-10-28"}
    critical = stationarity.canova_hansen_critical(113)
    for row in tested.itertuples():
        expected = _reference_canova_hansen(
            series[row.game_code, row.outlet_id][:113], 52
        )
        assert row.statistic == pytest.approx(expected, rel=1e-5)
        assert row.seasonal_diffs == (expected > critical)
