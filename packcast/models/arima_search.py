"""Stepwise ARIMA order selection for each series (Hyndman and Khandakar 2008)."""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, when

from packcast.domain import SEASON_LENGTH
from packcast.functions import arrays
from packcast.functions.batched import apply_series_kernel
from packcast.models.arima import (
    Order,
    estimate_coefficients,
    lag_polynomials,
    coefficient_mask,
)

MAX_ORDER = Order(7, 7, 2, 2)

# Rows are (p, q, P, Q, constant). The first is the random walk baseline.
_INITIAL_CANDIDATES = np.array(
    [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 1),
        (1, 1, 0, 1, 0),
        (1, 0, 0, 0, 0),
        (0, 1, 0, 0, 0),
    ]
)
_ORDER_PAIR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if any(offset)
]
_NEIGHBOR_OFFSETS = np.array(
    [(*offset, 0, 0, 0) for offset in _ORDER_PAIR_OFFSETS]
    + [(0, 0, *offset, 0) for offset in _ORDER_PAIR_OFFSETS]
    + [(0, 0, 0, 0, -1), (0, 0, 0, 0, 1)]
)

# Below this mean squared difference, a series is treated as constant and has no defined likelihood.
_MIN_VARIANCE = 1e-12
_FITS_PER_BLOCK = 1000
_N_FREQUENCIES = 2048


def search_arima(
    train: Column, largest: Order = MAX_ORDER, period: int = SEASON_LENGTH
) -> Column:
    """Select an order by greedily searching neighbouring orders until the AIC stops improving.

    Returns a struct of the random walk's ``walk_aic`` and the best model's order, ``coefficients``,
    ``log_likelihood`` and ``aic``, all null for a constant series. Candidates are scored using
    their exact Gaussian likelihood at the least-squares coefficients; failed fits are skipped.
    """
    return_type = (
        "struct<walk_aic: double, p: int, q: int, seasonal_p: int, seasonal_q: int,"
        " coefficients: array<double>, log_likelihood: double, aic: double>"
    )
    search_result = apply_series_kernel(
        partial(_search_arima, largest=largest, period=period), return_type, train
    )

    def strip_padding(best_model: Column) -> Column:
        coefficients = when(
            best_model["aic"].isNotNull(), array_compact(best_model["coefficients"])
        )
        return best_model.withField("coefficients", coefficients)

    return arrays.let(search_result, strip_padding)


def _search_arima(
    series: np.ndarray, largest: Order, period: int
) -> dict[str, np.ndarray]:
    diffs = np.diff(series)
    n_series, length = diffs.shape
    max_orders = np.array([*largest, 1])
    variance = (diffs**2).sum(axis=1) / length
    has_variance = variance >= _MIN_VARIANCE

    best_order = np.zeros((n_series, 5), dtype=int)
    best_aic = np.full(n_series, np.inf)
    best_coefficients = [np.zeros((n_series, size)) for size in max_orders]
    visited = np.zeros((n_series, *(max_orders + 1)), dtype=bool)
    active_rows = np.flatnonzero(has_variance)
    offsets = _INITIAL_CANDIDATES
    while len(active_rows):
        rows = np.repeat(active_rows, len(offsets))
        orders = np.clip(
            best_order[active_rows, None] + offsets, 0, max_orders
        ).reshape(-1, 5)
        # Sorting by order groups fits of similar size into the same block.
        candidates = np.unique(
            np.column_stack([orders, rows])[~visited[(rows, *orders.T)]], axis=0
        )
        visited[(candidates[:, 5], *candidates[:, :5].T)] = True
        previous_aic = best_aic.copy()
        for start in range(0, len(candidates), _FITS_PER_BLOCK):
            block = candidates[start : start + _FITS_PER_BLOCK]
            orders, rows = block[:, :5], block[:, 5]
            coefficients = estimate_coefficients(
                diffs[rows],
                orders,
                period,
                [group[rows] for group in best_coefficients],
            )
            log_likelihood = _log_likelihood(diffs[rows], coefficients, period)
            aic = 2 * (orders.sum(axis=1) + 1) - 2 * log_likelihood
            np.fmin.at(best_aic, rows, np.where(np.isfinite(aic), aic, np.nan))
            is_best = np.isfinite(aic) & (aic == best_aic[rows])
            best_order[rows[is_best]] = orders[is_best]
            for group, fitted in zip(best_coefficients, coefficients):
                group[rows[is_best]] = 0
                group[rows[is_best], : fitted.shape[1]] = fitted[is_best]
        active_rows = np.flatnonzero(best_aic < previous_aic)
        offsets = _NEIGHBOR_OFFSETS

    result = {
        "walk_aic": 2 - 2 * _profile_likelihood(variance, 0.0, length),
        **dict(zip(Order._fields, best_order.T)),
        "log_likelihood": best_order.sum(axis=1) + 1 - best_aic / 2,
        "aic": best_aic,
    }
    result["aic"] = np.minimum(result["aic"], result["walk_aic"])
    scalar_fields = {
        name: np.where(has_variance, values, np.nan) for name, values in result.items()
    }
    active_mask = coefficient_mask(best_order, max_orders)
    return {
        **scalar_fields,
        "coefficients": np.where(active_mask, np.hstack(best_coefficients), np.nan),
    }


def _log_likelihood(
    diffs: np.ndarray, coefficients: list[np.ndarray], period: int
) -> np.ndarray:
    """Compute the exact log-likelihood, with the error variance profiled out (Durbin-Levinson)."""
    length = diffs.shape[1]
    values = np.ascontiguousarray(
        (diffs - coefficients[-1].sum(axis=1, keepdims=True)).T
    )
    covariance = np.ascontiguousarray(_autocovariances(coefficients, period, length).T)
    weights = np.zeros_like(values)
    variance = covariance[0]
    sum_squares = values[0] ** 2 / variance
    log_determinant = np.log(variance)
    for t in range(1, length):
        prev_weights = weights[: t - 1]
        partial_covariance = covariance[t] - np.einsum(
            "kr,kr->r", prev_weights, covariance[t - 1 : 0 : -1]
        )
        weights[t - 1] = partial_covariance / variance
        prev_weights -= weights[t - 1] * prev_weights[::-1]
        variance = variance * (1 - weights[t - 1] ** 2)
        error = values[t] - np.einsum("kr,kr->r", weights[:t], values[t - 1 :: -1])
        sum_squares += error**2 / variance
        log_determinant += np.log(variance)
    return _profile_likelihood(sum_squares / length, log_determinant, length)


def _profile_likelihood(
    variance: np.ndarray, log_determinant, length: int
) -> np.ndarray:
    return -(length * (np.log(2 * np.pi * variance) + 1) + log_determinant) / 2


def _autocovariances(
    coefficients: list[np.ndarray], period: int, length: int
) -> np.ndarray:
    """Convolve the non-seasonal and seasonal autocovariances, assuming unit error variance."""
    ar, ma, seasonal_ar, seasonal_ma = (
        lag_coefs for lag_coefs, _ in lag_polynomials(coefficients, period)
    )
    nonseasonal = _arma_autocovariances(ar, ma)
    seasonal = _arma_autocovariances(seasonal_ar, seasonal_ma)
    max_lag = _N_FREQUENCIES // 2
    nonseasonal = np.roll(nonseasonal, max_lag, axis=1)
    result = np.zeros((len(nonseasonal), length))
    for cycle in range(-(max_lag // period), (max_lag + length) // period + 1):
        offset = cycle * period - max_lag
        start = max(offset, 0)
        end = min(offset + _N_FREQUENCIES, length)
        result[:, start:end] += (
            seasonal[:, cycle, None] * nonseasonal[:, start - offset : end - offset]
        )
    return result


def _arma_autocovariances(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    return np.fft.irfft(_power_spectrum(ma) / _power_spectrum(ar))


def _power_spectrum(lag_coefs: np.ndarray) -> np.ndarray:
    """Return the squared magnitude of a lag polynomial at frequencies from 0 to pi."""
    frequencies = np.linspace(0, np.pi, _N_FREQUENCIES // 2 + 1)
    angles = np.outer(np.arange(1, lag_coefs.shape[1] + 1), frequencies)
    return (1 + lag_coefs @ np.cos(angles)) ** 2 + (lag_coefs @ np.sin(angles)) ** 2
