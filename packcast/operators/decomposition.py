"""Classical decomposition of each series into trend, seasonal and residual components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    col,
    concat,
    get,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from packcast.domain import SEASON_LENGTH
from packcast.functions import arrays
from packcast.operators.panel import Panel

# Near-zero tolerances: for dividing by a seasonal term, and for treating a value as positive.
MIN_SEASONAL = 1e-6
MIN_POSITIVE = 1e-9


def additive_decomposition(panel: Panel, period: int = SEASON_LENGTH) -> Panel:
    """Add ``trend``, ``seasonal`` and ``residual``, which sum to the gap-free ``y``.

    ``scaled`` is the detrended value divided by the seasonal term. All components are null if
    the calendar is shorter than two periods.
    """
    return (
        panel.with_columns(trend=centred_moving_average(col("y"), period))
        .with_columns(detrended=arrays.elementwise_subtract(col("y"), col("trend")))
        .with_columns(phases=_phase_means(col("detrended"), period))
        .with_columns(
            seasonal=_tile_cycle(
                arrays.subtract_scalar(col("phases"), arrays.mean(col("phases"))),
                col("trend"),
            )
        )
        .with_columns(
            residual=arrays.elementwise_subtract(col("detrended"), col("seasonal")),
            scaled=zip_with(
                "detrended",
                "seasonal",
                lambda value, term: when(F.abs(term) > MIN_SEASONAL, value / term),
            ),
        )
    )


def multiplicative_decomposition(panel: Panel, period: int = SEASON_LENGTH) -> Panel:
    """Add ``trend``, ``seasonal`` and ``residual``, whose product is the gap-free ``y``.

    The decomposition requires strictly positive values and trend; other series are dropped.
    """
    phases = col("phases")
    min_value = array_min(concat("y", "trend"))
    return (
        panel.with_columns(trend=centred_moving_average(col("y"), period))
        .evaluated("y", "trend")
        .where(min_value >= MIN_POSITIVE)
        .with_columns(detrended=_divide_arrays(col("y"), col("trend")))
        .with_columns(phases=_phase_means(col("detrended"), period))
        .with_columns(
            seasonal=_tile_cycle(
                _divide_arrays(phases, array_repeat(arrays.mean(phases), period)),
                col("trend"),
            )
        )
        .with_columns(residual=_divide_arrays(col("detrended"), col("seasonal")))
    )


def centred_moving_average(values: Column, period: int = SEASON_LENGTH) -> Column:
    """Compute the centred moving average over one period, linearly extrapolated at both ends.

    An even period uses a window of ``period + 1`` values, with half weight on the two endpoints.
    Returns null for series shorter than two periods.
    """
    half_window = period // 2
    smoothing_width = 2 - period % 2
    sums = arrays.rolling_sum(arrays.rolling_sum(values, period), smoothing_width)
    weight = smoothing_width * period
    centred_means = transform(
        arrays.drop_first_n(sums, 2 * half_window), lambda total: total / weight
    )

    def extrapolate_ends(means: Column) -> Column:
        head = _extrapolate_backward(means, period, half_window)
        tail = reverse(_extrapolate_backward(reverse(means), period, half_window))
        return when(
            size(means) + 2 * half_window >= 2 * period, concat(head, means, tail)
        )

    return arrays.let(centred_means, extrapolate_ends)


def _extrapolate_backward(values: Column, n_fitted: int, n_new: int) -> Column:
    """Backcast ``n_new`` points from a least-squares line through the first ``n_fitted`` values."""
    x_mean = (n_fitted - 1) / 2
    x_sum_squares = n_fitted * (n_fitted**2 - 1) / 12
    fit_values = arrays.first_n(values, n_fitted)
    slope = (
        arrays.total(transform(fit_values, lambda value, i: value * (i - x_mean)))
        / x_sum_squares
    )
    return arrays.let(
        struct(arrays.mean(fit_values).alias("level"), slope.alias("slope")),
        lambda line: transform(
            sequence(lit(-n_new), lit(-1)),
            lambda i: line["level"] + line["slope"] * (i - x_mean),
        ),
    )


def _phase_means(values: Column, period: int) -> Column:
    def compute_means(v: Column) -> Column:
        def phase_mean(_: Column, phase: Column) -> Column:
            return arrays.mean(
                arrays.take(v, sequence(phase, size(v) - 1, lit(period)))
            )

        return transform(arrays.first_n(v, period), phase_mean)

    return arrays.let(values, compute_means)


def _tile_cycle(cycle: Column, values: Column) -> Column:
    return arrays.let(
        cycle, lambda c: transform(values, lambda _, i: get(c, i % size(c)))
    )


def _divide_arrays(values: Column, divisors: Column) -> Column:
    return zip_with(values, divisors, lambda value, divisor: try_divide(value, divisor))
