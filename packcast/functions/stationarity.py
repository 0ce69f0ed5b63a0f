"""Autocorrelation and stationarity tests for a series stored as an array with no missing values.

These need regressions and sums over pairs of weeks, so they run as batched NumPy kernels.
"""

import math
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from packcast.domain import SEASON_LENGTH, SEED
from packcast.functions.batched import MAX_BLOCK_VALUES, apply_series_kernel

# Critical values at 5%. Dickey-Fuller with a constant: coefficients of 1, 1/T, 1/T^2 and 1/T^3
# (MacKinnon 2010). Level KPSS (Kwiatkowski et al. 1992).
ADF_CRITICAL = (-2.86154, -2.8903, -4.234, -40.04)
KPSS_CRITICAL = 0.463

# Number of white-noise series used to simulate the Canova-Hansen critical value for each length.
N_SIMULATED_SERIES = 4000
_CRITICAL_VALUE_CACHE: dict[tuple[int, int], float] = {}

# A series whose range is below this threshold is treated as constant.
MIN_SPAN = 1e-6
# A regression column is collinear if the preceding ones leave less than this fraction of its norm.
MIN_UNEXPLAINED_VARIANCE = 1e-10


def autocorrelations(values: Column) -> Column:
    """Compute the autocorrelations at lags 1 to n - 1 using FFT; all null for a constant series."""
    return apply_series_kernel(_autocorrelations, "array<double>", values)


def dickey_fuller(values: Column) -> Column:
    """Run the augmented Dickey-Fuller test with a constant, selecting the lag order by AIC.

    Returns a struct of ``lags``, ``statistic``, the 5% ``critical`` value and ``nonstationary``. All
    fields are null if the series has missing values, is too short, or is fitted with no residual error.
    """
    return_type = (
        "struct<lags: int, statistic: double, critical: double, nonstationary: boolean>"
    )
    return apply_series_kernel(_dickey_fuller, return_type, values)


def kpss_diff_order(values: Column, max_order: int = 2) -> Column:
    """Return the differencing order needed to pass a level KPSS test, capped at ``max_order``."""
    return apply_series_kernel(
        partial(_kpss_diff_order, max_order=max_order), "int", values
    )


def seasonal_diff_order(
    values: Column, period: int = SEASON_LENGTH, max_order: int = 5
) -> Column:
    """Estimate the seasonal differencing order needed for a stable seasonal pattern.

    Returns a struct of ``seasonal_diffs`` and the Canova-Hansen (1995) ``statistic`` of the
    undifferenced series. These are 0 and null if the series is shorter than ``2 * period + 5`` or all
    its cycles are identical. The test uses the 5% level from :func:`canova_hansen_critical` and is
    robust to seasonal heteroskedasticity (some weeks of the year being noisier than others).
    """
    kernel = partial(_seasonal_diff_order, period=period, max_order=max_order)
    return apply_series_kernel(
        kernel, "struct<statistic: double, seasonal_diffs: int>", values
    )


def canova_hansen_critical(length: int, period: int = SEASON_LENGTH) -> float:
    """Return the 5% critical value, simulated from white noise of this length; NaN if too short."""
    if (length, period) not in _CRITICAL_VALUE_CACHE:
        noise = np.random.default_rng(SEED).standard_normal(
            (N_SIMULATED_SERIES, length)
        )
        blocks = np.array_split(noise, noise.size // MAX_BLOCK_VALUES + 1)
        statistics = np.concatenate([_canova_hansen(block, period) for block in blocks])
        _CRITICAL_VALUE_CACHE[length, period] = np.quantile(statistics, 0.95)
    return _CRITICAL_VALUE_CACHE[length, period]


def _autocorrelations(series: np.ndarray) -> np.ndarray:
    n = series.shape[1]
    demeaned = series - series.mean(axis=1, keepdims=True)
    autocovariances = np.fft.irfft(np.abs(np.fft.rfft(demeaned, 2 * n)) ** 2)
    is_nonconstant = np.ptp(series, axis=1, keepdims=True) > 0
    return np.where(
        is_nonconstant, autocovariances[:, 1:n] / autocovariances[:, :1], np.nan
    )


def _dickey_fuller(series: np.ndarray) -> dict[str, np.ndarray]:
    n_series, n = series.shape
    lags = np.full(n_series, np.nan)
    statistic = np.full(n_series, np.nan)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if max_lags >= 0:
        lags = _select_lags_by_aic(series, max_lags)
    for lag_order in np.unique(lags[~np.isnan(lags)]).astype(int):
        mask = lags == lag_order
        statistic[mask] = _unit_root_t_ratio(series[mask], lag_order)
    critical = np.polynomial.polynomial.polyval(1 / (n - 1 - lags), ADF_CRITICAL)
    nonstationary = np.where(np.isnan(lags), np.nan, statistic > critical)
    return {
        "lags": lags,
        "statistic": statistic,
        "critical": critical,
        "nonstationary": nonstationary,
    }


def _adf_regression_matrix(series: np.ndarray, lags: int) -> np.ndarray:
    """Build one matrix per series: constant, lagged level, lagged differences, target difference."""
    differences = sliding_window_view(np.diff(series), lags + 1, axis=1)[:, :, ::-1]
    lagged_level = series[:, lags:-1, None]
    columns = [
        np.ones_like(lagged_level),
        lagged_level,
        differences[:, :, 1:],
        differences[:, :, :1],
    ]
    return np.concatenate(columns, axis=2)


def _select_lags_by_aic(series: np.ndarray, max_lags: int) -> np.ndarray:
    """Select the lag order by AIC. One QR factorisation per series gives every nested model's RSS."""
    matrix = _adf_regression_matrix(series, max_lags)
    r_factor = np.linalg.qr(np.nan_to_num(matrix), mode="r")
    residual_norms = np.abs(np.diagonal(r_factor, axis1=1, axis2=2))
    is_full_rank = (
        residual_norms > MIN_UNEXPLAINED_VARIANCE * np.linalg.norm(matrix, axis=1)
    ).all(axis=1)
    rss = np.cumsum(r_factor[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    aic = matrix.shape[1] * np.log(rss) + 2 * np.arange(max_lags + 1)
    return np.where(is_full_rank, aic.argmin(axis=1), np.nan)


def _unit_root_t_ratio(series: np.ndarray, lags: int) -> np.ndarray:
    """Compute the lagged level's t-ratio from the QR factor R by making it the last regressor."""
    matrix = _adf_regression_matrix(series, lags)[:, :, [0, *range(2, lags + 2), 1, -1]]
    r_factor = np.linalg.qr(matrix, mode="r")
    sigma = np.abs(r_factor[:, -1, -1]) / math.sqrt(matrix.shape[1] - lags - 2)
    return np.sign(r_factor[:, -2, -2]) * r_factor[:, -2, -1] / sigma


def _kpss_diff_order(series: np.ndarray, max_order: int) -> np.ndarray:
    order = np.zeros(len(series), dtype=int)
    is_nonstationary = np.ones(len(series), dtype=bool)
    for _ in range(min(max_order, series.shape[1])):
        n = series.shape[1]
        demeaned = series - series.mean(axis=1, keepdims=True)
        long_run_variance = (
            demeaned @ _bartlett_weights(n, int(4 * (n / 100) ** 0.25)) * demeaned
        ).sum(axis=1)
        statistic = (demeaned.cumsum(axis=1) ** 2).sum(axis=1) / (n * long_run_variance)
        is_nonstationary &= (np.ptp(series, axis=1) >= MIN_SPAN) & (
            statistic > KPSS_CRITICAL
        )
        order += is_nonstationary
        series = np.diff(series)
    return order


def _bartlett_weights(n: int, lags: int) -> np.ndarray:
    """Return the n-by-n Bartlett weight matrix used to estimate the long-run variance."""
    return np.maximum(1 - np.abs(np.arange(n)[:, None] - np.arange(n)) / (lags + 1), 0)


def _seasonal_diff_order(
    series: np.ndarray, period: int, max_order: int
) -> dict[str, np.ndarray]:
    statistic = _canova_hansen(series, period)
    is_unstable = statistic > canova_hansen_critical(series.shape[1], period)
    order = np.zeros(len(series), dtype=int)
    for _ in range(max_order):
        order += is_unstable
        series = series[:, period:] - series[:, :-period]
        critical = canova_hansen_critical(series.shape[1], period)
        is_unstable[is_unstable] = (
            _canova_hansen(series[is_unstable], period) > critical
        )
    return {"statistic": statistic, "seasonal_diffs": order}


def _canova_hansen(series: np.ndarray, period: int) -> np.ndarray:
    """Compute the Canova-Hansen statistic from squared cumulative residuals per seasonal phase.

    With a single pooled variance, the noise in one peak week would dominate the test, while a few
    cycles are too little data to estimate a full covariance matrix. High-variance phases are instead
    downweighted: each phase is standardized by its own variance, floored at the upper quartile of all
    phase variances.
    """
    n_series, n = series.shape
    if n < 2 * period + 5:
        return np.full(n_series, np.nan)
    padded = np.pad(series, ((0, 0), (0, -n % period)), constant_values=np.nan)
    cycles = padded.reshape(n_series, padded.shape[1] // period, period)
    variance = np.nanvar(cycles, axis=1, keepdims=True)
    is_constant = variance < MIN_SPAN**2
    upper_quartile = np.quantile(variance, 0.75, axis=2, keepdims=True)
    floored_variance = np.maximum(variance, upper_quartile).clip(MIN_SPAN**2)
    scaled = (cycles - np.nanmean(cycles, axis=1, keepdims=True)) / np.sqrt(
        floored_variance
    )
    # Make up a low-variance phase's remaining weight with the expected value under white noise.
    cycle_number = np.arange(1, cycles.shape[1] + 1)[:, None]
    phase_counts = np.bincount(np.arange(n) % period)
    expected_squares = cycle_number * (phase_counts - cycle_number) / (phase_counts - 1)
    squares = (
        scaled.cumsum(axis=1) ** 2
        + (1 - variance / floored_variance) * expected_squares
    )
    # Each phase's sum carries forward until that phase recurs. Subtract the non-seasonal level term.
    phase_term = squares.reshape(padded.shape)[:, :n] @ np.minimum(
        period, n - np.arange(n)
    )
    level_term = (scaled.reshape(padded.shape)[:, :n].cumsum(axis=1) ** 2).sum(
        axis=1
    ) / period
    return np.where(
        is_constant.all(axis=(1, 2)), np.nan, period * (phase_term - level_term) / n**2
    )
