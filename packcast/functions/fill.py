"""Impute missing values (nulls) in a series stored as an array. Observed values are unchanged."""

from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from packcast.functions import arrays
from packcast.functions.batched import apply_series_kernel

# Size of the window around a missing value, including the missing value itself.
NEIGHBORHOOD_SIZE = 8


def fill_zero(values: Column) -> Column:
    """Replace nulls with 0, treating them as no sales."""
    return transform(values, lambda value: coalesce(value, lit(0)))


def fill_forward(values: Column) -> Column:
    """Forward-fill nulls with the last observed value; leading nulls become 0."""
    return fill_zero(
        arrays.let(values, lambda v: arrays.take(v, _previous_observed_index(v)))
    )


def fill_backward(values: Column) -> Column:
    """Backfill nulls with the next observed value; trailing nulls stay null."""
    return arrays.let(values, lambda v: arrays.take(v, _next_observed_index(v)))


def fill_linear(values: Column) -> Column:
    """Linearly interpolate nulls by index; leading and trailing nulls stay null."""

    def interpolate(v: Column) -> Column:
        def interpolate_at(span: Column, index: Column) -> Column:
            start = get(v, span["before"])
            end = get(v, span["after"])
            fraction = try_divide(
                index - span["before"], span["after"] - span["before"]
            )
            return coalesce(get(v, index), start + (end - start) * fraction)

        spans = zip_with(
            _previous_observed_index(v),
            _next_observed_index(v),
            lambda before, after: struct(before.alias("before"), after.alias("after")),
        )
        return transform(spans, interpolate_at)

    return arrays.let(values.cast("array<double>"), interpolate)


def fill_neighbor_mean(values: Column, neighborhood: int = NEIGHBORHOOD_SIZE) -> Column:
    """Iteratively fill each null with the mean of its non-null neighbours until no nulls remain.

    Each pass uses only the values available before it, so a long gap fills inward from both ends.
    The number of passes is unbounded and varies by series, so this is the only fill that uses NumPy.
    An all-null series stays null.
    """
    before, after = neighborhood_bounds(neighborhood)
    return apply_series_kernel(
        partial(_neighbor_mean, before=before, after=after), "array<double>", values
    )


def neighborhood_bounds(neighborhood: int = NEIGHBORHOOD_SIZE) -> tuple[int, int]:
    """Return the number of preceding and following positions in the window."""
    if neighborhood < 3:
        raise ValueError(
            "A neighbourhood needs at least 3 positions to close leading gaps."
        )
    half = (neighborhood + 1) // 2
    return half, half - 1


def _neighbor_mean(series: np.ndarray, before: int, after: int) -> np.ndarray:
    padded = np.pad(series, ((0, 0), (before, after)), constant_values=np.nan)
    flat = padded.reshape(-1)
    is_missing = np.isnan(series)
    rows, columns = np.nonzero(is_missing & ~is_missing.all(axis=1, keepdims=True))
    gap_indices = rows * padded.shape[1] + columns + before
    window_offsets = np.arange(-before, after + 1)[:, None]
    has_value = ~np.isnan(flat)
    while len(gap_indices):
        neighbor_counts = has_value[gap_indices + window_offsets].sum(axis=0)
        is_fillable = neighbor_counts > 0
        fill_indices = gap_indices[is_fillable]
        gap_indices = gap_indices[~is_fillable]
        flat[fill_indices] = (
            np.nansum(flat[fill_indices + window_offsets], axis=0)
            / neighbor_counts[is_fillable]
        )
        has_value[fill_indices] = True
    return padded[:, before : before + series.shape[1]]


def _previous_observed_index(values: Column) -> Column:
    """Return the nearest non-null index at or before each position, or -1 if there is none."""
    return _flat_map_gaps(
        values, lambda start, end: array_repeat(start, end - _clip_at_zero(start))
    )


def _next_observed_index(values: Column) -> Column:
    """Return the nearest non-null index at or after each position, or the array size if there is none."""
    last_index = size(values) - 1
    return _flat_map_gaps(
        values, lambda start, end: array_repeat(end, least(end, last_index) - start)
    )


def _flat_map_gaps(values: Column, gap_fn) -> Column:
    """Flat-map ``gap_fn(start, end)`` over consecutive non-null indices, padded with -1 and the size."""
    indices = transform(values, lambda value, index: when(value.isNotNull(), index))

    def map_gaps(observed_indices: Column) -> Column:
        starts = concat(array(lit(-1)), observed_indices)
        ends = concat(observed_indices, array(size(values)))
        return flatten(zip_with(starts, ends, gap_fn))

    return arrays.let(F.filter(indices, lambda index: index.isNotNull()), map_gaps)


def _clip_at_zero(index: Column) -> Column:
    return greatest(index, lit(0))
