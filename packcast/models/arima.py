"""Per-series seasonal ARIMA with first-order non-seasonal differencing.

Coefficients minimise the conditional sum of squares within the stationary and invertible
region. They are ordered AR, MA, seasonal AR, seasonal MA and then the optional constant, which is
the mean difference. AR polynomials are ``1 - a B - ...`` and MA polynomials ``1 + m B + ...``.

An *orders* matrix has one row ``(p, q, P, Q, constant)`` per fit. Fits of different orders share a
block: each coefficient group is zero-padded to the largest order in the block.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat

from packcast.domain import HORIZON, SEASON_LENGTH
from packcast.functions.batched import apply_series_kernel
from packcast.models.least_squares import minimise_squares

# Upper bound on the modulus of a lag polynomial's inverse roots.
MAX_ROOT = 0.99


class Order(NamedTuple):
    """The numbers of AR, MA, seasonal AR and seasonal MA coefficients."""

    p: int
    q: int
    seasonal_p: int = 0
    seasonal_q: int = 0

    def memory(self, period: int) -> int:
        """Return the maximum lag in the model equation, at least 1."""
        return max(
            self.p + self.seasonal_p * period, self.q + self.seasonal_q * period, 1
        )


def fit_arima(
    train: Column, order: Order, steps: int = HORIZON, period: int = SEASON_LENGTH
) -> Column:
    """Fit a model of the given order, without a constant, and forecast ``steps`` values.

    Returns a struct of ``fitted``, ``coefficients``, ``sse``, ``forecasts`` and the final state:
    ``last_values`` and ``last_errors``. ``fitted`` is false if any forecast or residual is
    non-finite.
    """
    return_type = (
        "struct<fitted: boolean, coefficients: array<double>, sse: double,"
        " forecasts: array<double>, last_values: array<double>, last_errors: array<double>>"
    )
    return apply_series_kernel(
        partial(_fit_arima, order=order, steps=steps, period=period), return_type, train
    )


def forecast_arima(
    model: Column, order: Order, steps: int = HORIZON, period: int = SEASON_LENGTH
) -> Column:
    """Forecast from a stored model's coefficients and final state; null if they are null."""
    packed = concat(model["coefficients"], model["last_errors"], model["last_values"])
    kernel = partial(_forecast_arima, order=order, steps=steps, period=period)
    return apply_series_kernel(kernel, "array<double>", packed)


def estimate_coefficients(
    diffs: np.ndarray,
    orders: np.ndarray,
    period: int,
    initial_guess: list[np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Fit each differenced series at its own order, returning a zero-padded matrix per group.

    Each fit is warm-started from ``initial_guess``, truncated to its order, if that is stable.
    Otherwise it starts from zero.
    """
    group_sizes = orders.max(axis=0)
    split_indices = np.cumsum(group_sizes)[:-1]
    active_mask = coefficient_mask(orders, group_sizes)
    bound = np.where(active_mask, np.inf, 0.0)

    def is_feasible(coefficients: list[np.ndarray]) -> np.ndarray:
        return np.all(
            [
                _is_stable(lag_coefs)
                for lag_coefs, _ in lag_polynomials(coefficients, period)
            ],
            axis=0,
        )

    def residual_fn(params: np.ndarray, rows: np.ndarray) -> np.ndarray:
        coefficients = np.split(params, split_indices, axis=1)
        residuals = compute_residuals(diffs[rows], coefficients, period)
        residuals[~is_feasible(coefficients)] = np.nan
        return residuals

    def jacobian_fn(
        params: np.ndarray, residuals: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        # The filters commute, so each derivative is the residual series inverse-filtered by one
        # polynomial and then lagged.
        coefficients = np.split(params, split_indices, axis=1)
        jacobian = np.zeros((len(rows), params.shape[1], residuals.shape[1]))
        for offset, (lag_coefs, lag_step) in zip(
            [0, *split_indices], lag_polynomials(coefficients, period)
        ):
            filtered = -_apply_inverse_lag_polynomial(residuals, lag_coefs, lag_step)
            for i in range(lag_coefs.shape[1]):
                lag = (i + 1) * lag_step
                jacobian[:, offset + i, lag:] = filtered[:, :-lag]
        if group_sizes[-1]:
            unit_constant = [*coefficients[:-1], np.ones((len(rows), 1))]
            jacobian[:, -1] = compute_residuals(
                np.zeros_like(residuals), unit_constant, period
            )
        return jacobian

    initial_params = np.zeros(active_mask.shape)
    if initial_guess is not None:
        initial_params = (
            np.hstack(
                [group[:, :size] for group, size in zip(initial_guess, group_sizes)]
            )
            * active_mask
        )
        initial_params[
            ~is_feasible(np.split(initial_params, split_indices, axis=1))
        ] = 0
    params = minimise_squares(
        residual_fn, jacobian_fn, initial_params, -bound, bound, tolerance=1e-4
    )
    return np.split(params, split_indices, axis=1)


def coefficient_mask(orders: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the coefficients each order uses, with groups padded to ``group_sizes``."""
    return np.hstack(
        [
            np.arange(size) < n_used[:, None]
            for size, n_used in zip(group_sizes, orders.T)
        ]
    )


def lag_polynomials(
    coefficients: list[np.ndarray], period: int
) -> list[tuple[np.ndarray, int]]:
    """Return the four lag polynomials as (coefficients after the leading 1, lag step) pairs."""
    ar, ma, seasonal_ar, seasonal_ma, _ = coefficients
    return [(-ar, 1), (ma, 1), (-seasonal_ar, period), (seasonal_ma, period)]


def compute_residuals(
    diffs: np.ndarray, coefficients: list[np.ndarray], period: int
) -> np.ndarray:
    """Compute the one-step-ahead residuals, treating all pre-sample values as zero."""
    ar, ma, seasonal_ar, seasonal_ma = lag_polynomials(coefficients, period)
    centred = diffs - coefficients[-1].sum(axis=1, keepdims=True)
    return _apply_inverse_lag_polynomial(
        _apply_inverse_lag_polynomial(
            _apply_lag_polynomial(_apply_lag_polynomial(centred, *ar), *seasonal_ar),
            *ma
        ),
        *seasonal_ma
    )


def _fit_arima(
    series: np.ndarray, order: Order, steps: int, period: int
) -> dict[str, np.ndarray]:
    diffs = np.diff(series)
    coefficients = estimate_coefficients(
        diffs, np.tile([*order, 0], (len(series), 1)), period
    )
    residuals = compute_residuals(diffs, coefficients, period)
    max_lag = order.memory(period)
    last_values = series[:, -max_lag - 1 :]
    last_errors = residuals[:, -max_lag:]
    forecasts = _forecast_recursively(
        last_values, last_errors, coefficients, steps, period
    )
    return {
        "fitted": np.isfinite(forecasts).all(axis=1)
        & np.isfinite(residuals).all(axis=1),
        "coefficients": np.hstack(coefficients),
        "sse": (residuals**2).sum(axis=1),
        "forecasts": forecasts,
        "last_values": last_values,
        "last_errors": last_errors,
    }


def _forecast_arima(
    packed: np.ndarray, order: Order, steps: int, period: int
) -> np.ndarray:
    n_residuals = (packed.shape[1] - sum(order)) // 2
    *coefficients, residuals, values = np.hsplit(
        packed, np.cumsum([*order, 0, n_residuals])
    )
    return _forecast_recursively(values, residuals, coefficients, steps, period)


def _forecast_recursively(
    values: np.ndarray,
    residuals: np.ndarray,
    coefficients: list[np.ndarray],
    steps: int,
    period: int,
) -> np.ndarray:
    """Forecast ``steps`` values from the model equation, with future errors set to zero."""
    ar, ma, seasonal_ar, seasonal_ma = lag_polynomials(coefficients, period)
    # Inverting the AR filter recovers the observed differences and then extrapolates them.
    ar_filtered = _apply_lag_polynomial(
        _apply_lag_polynomial(np.diff(values), *ar), *seasonal_ar
    )
    ma_filtered = _apply_lag_polynomial(
        _apply_lag_polynomial(np.pad(residuals, ((0, 0), (0, steps))), *ma),
        *seasonal_ma
    )
    diffs = _apply_inverse_lag_polynomial(
        _apply_inverse_lag_polynomial(
            np.hstack([ar_filtered, ma_filtered[:, -steps:]]), *ar
        ),
        *seasonal_ar
    )
    return values[:, -1:] + diffs[:, -steps:].cumsum(axis=1)


def _apply_lag_polynomial(
    values: np.ndarray, lag_coefs: np.ndarray, lag_step: int
) -> np.ndarray:
    result = values.copy() if lag_coefs.size else values
    for i in range(lag_coefs.shape[1]):
        lag = (i + 1) * lag_step
        result[:, lag:] += lag_coefs[:, i, None] * values[:, :-lag]
    return result


def _apply_inverse_lag_polynomial(
    values: np.ndarray, lag_coefs: np.ndarray, lag_step: int
) -> np.ndarray:
    length = values.shape[1]
    degree = lag_coefs.shape[1]
    if degree == 0:
        return values
    if lag_step > 1:
        result = values.copy()
        for start in range(lag_step, length, lag_step):
            cycle = result[:, start : start + lag_step]
            for i, lag_start in zip(
                range(degree), range(start - lag_step, -1, -lag_step)
            ):
                cycle -= (
                    lag_coefs[:, i, None]
                    * result[:, lag_start : lag_start + cycle.shape[1]]
                )
        return result
    # Iterate one week at a time in time-major layout, so that each step reads contiguous rows.
    time_major = np.vstack(
        [np.zeros((degree, len(values))), np.ascontiguousarray(values.T)]
    )
    reversed_coefs = np.ascontiguousarray(lag_coefs.T[::-1])
    for i in range(degree + 1, len(time_major)):
        time_major[i] -= np.einsum(
            "kr,kr->r", reversed_coefs, time_major[i - degree : i]
        )
    return np.ascontiguousarray(time_major[degree:].T)


def _is_stable(lag_coefs: np.ndarray) -> np.ndarray:
    """Check that all inverse roots lie within ``MAX_ROOT``, using the Schur-Cohn step-down test."""
    lag_coefs = lag_coefs / MAX_ROOT ** np.arange(1, lag_coefs.shape[1] + 1)
    stable = np.ones(len(lag_coefs), dtype=bool)
    while lag_coefs.shape[1]:
        reflection_coef = lag_coefs[:, -1:]
        lag_coefs = lag_coefs[:, :-1]
        stable &= np.abs(reflection_coef[:, 0]) < 1
        lag_coefs = (lag_coefs - reflection_coef * lag_coefs[:, ::-1]) / (
            1 - reflection_coef**2
        )
    return stable
