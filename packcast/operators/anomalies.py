"""Anomaly detection with the seasonal hybrid ESD test (Rosner 1983; Hochenbaum et al. 2017)."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, get, posexplode

from packcast.domain import SEASON_LENGTH
from packcast.functions.batched import apply_series_kernel
from packcast.operators.decomposition import additive_decomposition
from packcast.operators.panel import Panel

# Scales a median absolute deviation to the standard deviation of normal data.
MAD_TO_SIGMA = 1.4826
# Deviations that differ by less than this are treated as equal.
TOLERANCE = 1e-9


def detect_seasonal_anomalies(
    panel: Panel,
    max_anomalies: int = 5,
    significance: float = 0.05,
    period: int = SEASON_LENGTH,
) -> DataFrame:
    """Return one row per anomalous week, with the keys, ``ds``, ``y``, ``step`` and ``score``.

    Each series must be gap-free. After seasonal adjustment, each step removes the value farthest
    from the median of the remaining values. All removals up to the last significant one are
    anomalies, so that one large outlier cannot mask another.
    """
    kernel = partial(_run_esd_test, steps=max_anomalies, significance=significance)
    return_type = "struct<position: array<int>, score: array<double>>"
    esd_result = apply_series_kernel(kernel, return_type, col("y"), col("seasonal"))
    scored_panel = (
        additive_decomposition(panel, period)
        .evaluated("seasonal")
        .with_columns(removed=esd_result)
    )
    removals = posexplode(arrays_zip("position", "score")).alias("at", "removal")
    position = col("removal.position")
    return (
        scored_panel.frame.select(*panel.keys, "y", "removed.*")
        .select(*panel.keys, "y", removals)
        .where(position.isNotNull())
        .select(
            *panel.keys,
            get(panel.dates, position).alias("ds"),
            get("y", position).alias("y"),
            (col("at") + 1).alias("step"),
            "removal.score",
        )
    )


def esd_critical_value(sample_size: int, significance: float = 0.05) -> float:
    """Return the ESD critical value for the most extreme of ``sample_size`` normal values.

    For sample size ``m``, it is ``(m - 1) t / sqrt(m (m - 2 + t^2))``, where ``t`` is the two-sided
    Student's t quantile at ``significance / m``. Substituting ``t = sqrt(m - 2) tan(angle)`` allows
    solving for the angle by bisection.
    """
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        if (
            _student_t_central_probability(angle, sample_size - 2)
            < 1 - significance / sample_size
        ):
            low = angle
        else:
            high = angle
    return (sample_size - 1) / math.sqrt(sample_size) * math.sin(low)


def _student_t_central_probability(angle: float, dof: int) -> float:
    """Return P(|T| < sqrt(dof) tan(angle)), using Abramowitz and Stegun 26.7.3 and 26.7.4."""
    parity = dof % 2
    term, series_sum = math.cos(angle) ** parity, 0.0
    for power in range(parity, dof - 1, 2):
        series_sum += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    mass = math.sin(angle) * series_sum
    return 2 / math.pi * (angle + mass) if parity else mass


def _run_esd_test(
    series: np.ndarray, seasonal: np.ndarray, steps: int, significance: float
) -> dict[str, np.ndarray]:
    """Return the position and robust z-score of the value removed at each step.

    Positions after the last significant step are NaN.
    """
    values = series - seasonal
    n_series, n = values.shape
    rows = np.arange(n_series)
    remaining = np.broadcast_to(np.arange(n), values.shape)
    positions, scores = np.full((2, n_series, steps), np.nan)
    n_anomalies = np.zeros(n_series, dtype=int)
    has_spread = np.ones(n_series, dtype=bool)
    for step in range(min(steps, n - 2)):
        deviations = np.abs(values - np.median(values, axis=1, keepdims=True))
        mad = np.median(deviations, axis=1)
        has_spread &= mad >= TOLERANCE
        max_idx = (
            deviations >= deviations.max(axis=1, keepdims=True) - TOLERANCE
        ).argmax(axis=1)
        positions[:, step] = remaining[rows, max_idx]
        scores[:, step] = deviations[rows, max_idx] / (MAD_TO_SIGMA * mad)
        n_anomalies[
            has_spread & (scores[:, step] > esd_critical_value(n - step, significance))
        ] = (step + 1)
        keep_mask = np.arange(n - step) != max_idx[:, None]
        values = values[keep_mask].reshape(n_series, -1)
        remaining = remaining[keep_mask].reshape(n_series, -1)
    positions[np.arange(steps) >= n_anomalies[:, None]] = np.nan
    return {"position": positions, "score": scores}
