"""Batched Levenberg-Marquardt optimisation, with independent parameters for each series."""

from collections.abc import Callable

import numpy as np


def minimise_squares(
    errors_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    slopes_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    max_steps: int = 40,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise each row's sum of squared residuals within bounds, starting from ``start``.

    ``errors_of(params, rows)`` returns residuals of shape (rows, time), and
    ``slopes_of(params, errors, rows)`` returns their Jacobian of shape (rows, parameters, time).
    A step is accepted only if it reduces the loss, so non-finite residuals mark infeasible
    parameters. Converged rows are excluded from later iterations.
    """
    params = start.copy()
    lower = np.broadcast_to(lower, start.shape)
    upper = np.broadcast_to(upper, start.shape)
    residuals = errors_of(params, np.arange(len(params)))
    loss = (residuals**2).sum(axis=1)
    damping = np.full(len(params), 1e-2)
    diagonal = np.arange(params.shape[1])
    rows = np.flatnonzero(np.isfinite(loss) & (loss > 0) & (lower < upper).any(axis=1))
    for _ in range(max_steps):
        if not len(rows):
            break
        current = params[rows]
        low = lower[rows]
        high = upper[rows]
        jacobian = slopes_of(current, residuals[rows], rows)
        gradient = np.einsum("rpt,rt->rp", jacobian, residuals[rows])
        hessian = jacobian @ jacobian.swapaxes(1, 2)
        at_bound = ((current <= low) & (gradient >= 0)) | (
            (current >= high) & (gradient <= 0)
        )
        free = ~at_bound & np.isfinite(hessian).all(axis=2)
        hessian = np.where(free[:, :, None] & free[:, None, :], hessian, 0.0)
        hessian[:, diagonal, diagonal] *= 1 + damping[rows, None]
        hessian[:, diagonal, diagonal] += 1e-12
        step = np.linalg.solve(hessian, np.where(free, gradient, 0.0)[:, :, None])[
            :, :, 0
        ]

        trial = np.clip(current - step, low, high)
        trial_residuals = errors_of(trial, rows)
        trial_loss = (trial_residuals**2).sum(axis=1)
        improved = trial_loss < loss[rows]
        converged = np.abs(loss[rows] - trial_loss) <= tolerance * loss[rows]
        accepted = rows[improved]
        params[accepted], residuals[accepted], loss[accepted] = (
            trial[improved],
            trial_residuals[improved],
            trial_loss[improved],
        )
        damping[rows] = np.maximum(damping[rows] * np.where(improved, 0.3, 10.0), 1e-6)
        rows = rows[~converged & (damping[rows] < 1e5)]
    return params
