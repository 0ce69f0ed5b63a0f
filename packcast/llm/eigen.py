"""The leading eigenpairs of a covariance matrix (Golub and Van Loan, *Matrix Computations*, 8.4).

The matrix is reduced to tridiagonal form once. Each eigenpair is then cheap to find, and only the
requested ones are computed.
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = np.finfo(float).eps
_MIN_PIVOT = 1e-200
_BISECTION_STEPS = 64
_INVERSE_ITERATIONS = 4

# Eigenvalues separated by less than this fraction of the largest belong to the same cluster.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues of a symmetric matrix and their eigenvectors.

    Eigenvalues are in descending order. Eigenvectors are unit-length rows, with signs chosen so
    that the largest-magnitude entry of each is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, off_diagonal, reflectors = _tridiagonalise(matrix / scale)
    eigenvalues = _bisect_eigenvalues(diagonal, off_diagonal, min(count, len(matrix)))
    eigenvectors = _inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing = eigenvectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
    )
    return eigenvalues * scale, eigenvectors * np.sign(largest_entries)


def _tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce to tridiagonal form with Householder reflections, overwriting ``matrix``.

    Return the diagonal, the off-diagonal and the unit Householder vectors.
    """
    reflectors = []
    for k in range(len(matrix) - 2):
        reflector = matrix[k + 1 :, k].copy()
        submatrix = matrix[k + 1 :, k + 1 :]
        if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
            matrix[k + 1, k] = -math.copysign(norm, reflector[0])
            reflector[0] -= matrix[k + 1, k]
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = 2 * (product - (reflector @ product) * reflector)
            submatrix -= np.column_stack([reflector, update]) @ np.array(
                [update, reflector]
            )
            reflectors.append(reflector)
    return np.diag(matrix), np.diag(matrix, -1), reflectors


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Find the ``count`` largest eigenvalues by vectorised bisection from the Gershgorin bound."""
    high = np.full(
        count, np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    )
    low = -high
    ranks = len(diagonal) - np.arange(count)
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        is_above = _sturm_count(diagonal, off_diagonal, midpoint) >= ranks
        low = np.where(is_above, low, midpoint)
        high = np.where(is_above, midpoint, high)
    return (low + high) / 2


def _sturm_count(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift as the negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    n_below = np.zeros(len(shifts), int)
    for entry, off_diagonal_sq in zip(diagonal, [0.0, *off_diagonal**2]):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _MIN_PIVOT] = -_MIN_PIVOT
        n_below += pivots < 0
    return n_below


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute each eigenvector, orthogonalising it against the previous ones in its cluster.

    Without orthogonalisation, close eigenvalues would all converge to the same vector.
    """
    scale = max(np.abs(eigenvalues).max(initial=0), 1.0)
    eigenvectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(diagonal))
    )
    cluster_start, shift = 0, math.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > _CLUSTER_GAP * scale:
            cluster_start = i
        shift = min(eigenvalue, shift - 10 * _EPSILON * scale)
        vector = eigenvectors[i]
        cluster_basis = eigenvectors[cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diagonal, vector, _EPSILON * scale
            )
            # A second Gram-Schmidt pass removes the rounding error left by the first.
            for _ in range(2):
                vector -= (cluster_basis @ vector) @ cluster_basis
            vector /= np.linalg.norm(vector)
        eigenvectors[i] = vector
    return eigenvectors


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system with partial pivoting and a minimum pivot size."""
    off_diagonal = np.append(off_diagonal, 0.0)
    # Each row holds the coefficients of three consecutive unknowns, then the right-hand side.
    current_row = np.array([diagonal[0], off_diagonal[0], 0.0, rhs[0]])
    upper_rows = []
    remaining_rows = np.column_stack(
        [off_diagonal[:-1], diagonal[1:], off_diagonal[1:], rhs[1:]]
    )
    for next_row in (*remaining_rows, np.zeros(4)):
        pivot_row, other_row = (
            (next_row, current_row)
            if abs(next_row[0]) > abs(current_row[0])
            else (current_row, next_row)
        )
        pivot_row[0] = math.copysign(max(abs(pivot_row[0]), min_pivot), pivot_row[0])
        upper_rows.append(pivot_row)
        _, coef1, coef2, row_rhs = other_row - other_row[0] / pivot_row[0] * pivot_row
        current_row = np.array([coef1, coef2, 0.0, row_rhs])
    solution = np.zeros(len(diagonal) + 2)
    for i, (pivot, coef1, coef2, row_rhs) in reversed(list(enumerate(upper_rows))):
        solution[i] = (
            row_rhs - coef1 * solution[i + 1] - coef2 * solution[i + 2]
        ) / pivot
    return solution[:-2]
